"""Alerts for sites that stop delivering a feed, while files keep landing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.plans.silences import DAYS, silences, site_arrivals
from carelake.streaming.pipelines import SNAPSHOT_EVERY, _log_updates, _start
from carelake.streaming.tables import BatchLog, read_landing

KEYS = ["feed", "site"]
ALERT = ["feed", "site", "lastArrival", "alertAt"]


def start_silent_sites(
    spark: SparkSession, landing_dirs: Mapping[str, str], out_dir: str, checkpoint_dir: str, days: int = DAYS,
    max_files_per_trigger: int | None = None, available_now: bool = True,
    file_format: str = "parquet", snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Watch the landing folder of every feed (``{feed: folder}``) in one query.

    The query's checkpointed state holds each site's arrival times.  After every
    micro-batch all sites are compared with the latest arrival, and silences not
    reported before are appended to ``out_dir/alerts``: a site that sends nothing is
    reported once files of others show that the time is over.
    """
    log, alerts = BatchLog(f"{out_dir}/arrivals"), BatchLog(f"{out_dir}/alerts")
    keep = _log_updates(spark, log, KEYS, snapshot_every)

    def handle(updates: DataFrame, batch_id: int) -> None:
        keep(updates, batch_id)
        found = silences(log.read_latest(spark, KEYS, upto=batch_id), days).select(*ALERT)
        reported = alerts.read(spark, upto=batch_id - 1)
        if reported is not None:
            found = found.join(reported, ["feed", "site", "lastArrival"], "left_anti")
        alerts.write(found, batch_id)

    streams = [
        read_landing(spark, folder, max_files_per_trigger, file_format).select(F.lit(feed).alias("feed"), "file_name", "arrived_at")
        for feed, folder in landing_dirs.items()
    ]
    arrivals = site_arrivals(reduce(DataFrame.unionByName, streams))
    return _start(arrivals, handle, checkpoint_dir, available_now, "update")


def read_silent_sites(spark: SparkSession, out_dir: str, days: int = DAYS) -> DataFrame | None:
    """All silences by the files read so far; a file read late may have ended, split or removed one."""
    arrivals = BatchLog(f"{out_dir}/arrivals").read_latest(spark, KEYS)
    return None if arrivals is None else silences(arrivals, days)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Alerts as they were raised, with the micro-batch that raised each."""
    return BatchLog(f"{out_dir}/alerts").read(spark)
