"""Alerts for silent sites: raised without the site's next file, once each, in any order of reading."""

import datetime as dt
import tempfile

from carelake.sources.feeds import LINE_SCHEMA
from carelake.streaming.silences import read_alerts, read_silent_sites, start_silent_sites

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1, 8, 0)


def test_silent_sites(spark):
    root = tempfile.mkdtemp(prefix="silence-test-")
    folders = {"patients": f"{root}/patients", "diagnoses": f"{root}/diagnoses"}

    def land(feed, *files):
        rows = [(f"landing/{feed}/{site}/{day}.csv", 1, None if day is None else START + day * DAY, "") for site, day in files]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folders[feed])

    def run():
        start_silent_sites(spark, folders, f"{root}/out", f"{root}/checkpoint", snapshot_every=1).awaitTermination()
        alerts = sorted((r.batch_id, r.feed, r.site, (r.lastArrival - START).days) for r in read_alerts(spark, f"{root}/out").collect())
        now = read_silent_sites(spark, f"{root}/out").collect()
        assert all(r.alertAt == r.lastArrival + 30 * DAY for r in now)
        return [a[1:] for a in alerts], sorted(
            (r.feed, r.site, (r.lastArrival - START).days, r.resumedAt and (r.resumedAt - START).days) for r in now)

    # Exactly 30 days are no silence yet; files without an arrival time don't count.
    land("patients", ("a", 0), ("b", 0), ("b", None))
    land("diagnoses", ("a", 0), ("a", 30))
    assert run() == ([], [])
    # Another feed's file shows that both sites' patient files are overdue.
    land("diagnoses", ("a", 31))
    first = [("patients", "a", 0), ("patients", "b", 0)]
    assert run() == (first, [(*x, None) for x in first])
    assert run() == (first, [(*x, None) for x in first])
    # One site resumes; a file read late removes the other's first silence and starts a later one.
    land("patients", ("a", 50), ("b", 10))
    alerts, now = run()
    assert now == [("patients", "a", 0, 50), ("patients", "b", 10, None)]
    assert sorted(alerts) == sorted([*first, ("patients", "b", 10)])
