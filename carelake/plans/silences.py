"""Sites that stop delivering a feed.

A site is silent in a feed from one arrival of its files until the next, if more
than a given number of days lie between them.  A silence that no file has ended yet
is measured against the latest arrival of any feed from any site, so it shows as soon
as the rest of the network has moved on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 30
_DAY = 86_400_000_000  # microseconds


def site_of(file_name: str) -> Column:
    """Site code in a delivered file's path: its last folder; empty for a file without one."""
    return F.regexp_extract(file_name, r"/([^/]*)/[^/]*$", 1)


def site_arrivals(lines: DataFrame) -> DataFrame:
    """(feed, site, arrivals): the different arrival times of each site's files, from lines with their feed.

    Works on a stream as well.  A site's array has an entry per delivered file at most.
    Files without an arrival time (restored from backup) don't count.
    """
    known = lines.where(F.col("arrived_at").isNotNull())
    return known.groupBy("feed", site_of("file_name").alias("site")).agg(F.collect_set("arrived_at").alias("arrivals"))


def silences(arrivals: DataFrame, days: int = DAYS) -> DataFrame:
    """One row per silence: its last arrival, when the alert was due, and the arrival that ended it."""
    latest = arrivals.agg(F.max(F.unix_micros(F.array_max("arrivals")))).first()[0]
    times = F.array_sort(F.transform("arrivals", F.unix_micros))
    spans = arrivals.select("feed", "site", times.alias("times")).select(
        "feed", "site",
        F.inline(F.transform("times", lambda t, i: F.struct(t.alias("last"), F.get("times", i + 1).alias("next")))),
    )
    due = F.col("last") + F.lit(days * _DAY)
    return spans.where(F.coalesce("next", F.lit(latest).cast("long")) > due).select(
        "feed", "site", F.timestamp_micros("last").alias("lastArrival"), F.timestamp_micros(due).alias("alertAt"),
        F.timestamp_micros("next").alias("resumedAt"),
    )


SILENT_SITES_SQL = r"""
WITH files AS (
  SELECT 'patients' AS feed, file_name, arrived_at FROM patient_lines
  UNION ALL SELECT 'prescriptions', file_name, arrived_at FROM prescription_lines
  UNION ALL SELECT 'diagnoses', file_name, arrived_at FROM diagnosis_lines
), arrivals AS (
  SELECT DISTINCT feed, regexp_extract(file_name, '/([^/]*)/[^/]*$', 1) AS site, arrived_at
  FROM files WHERE arrived_at IS NOT NULL
), spans AS (
  SELECT *, LEAD(arrived_at) OVER (PARTITION BY feed, site ORDER BY arrived_at) AS resumed,
         MAX(arrived_at) OVER () AS latest
  FROM arrivals
)
SELECT feed, site, arrived_at AS lastArrival, arrived_at + INTERVAL 720 HOUR AS alertAt, resumed AS resumedAt
FROM spans WHERE COALESCE(resumed, latest) > arrived_at + INTERVAL 720 HOUR
"""
