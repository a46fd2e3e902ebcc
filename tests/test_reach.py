"""Estimated reach against exact counts (hand-made rows are invented)."""

import datetime as dt
from carelake.plans import reach
from carelake.sources.feeds import read_feed

DIAGNOSIS = "file_name string, patientId int, diagYear int, diagMonth int"


def exact(rows, months):
    """Distinct patients by (year, month, level, region) from (region, patient, year, month) rows."""
    out = {}
    for region, _, year, month in {(r[0], 0, *r[2:]) for r in rows}:
        now = year * 12 + month
        span = [r for r in rows if 0 <= now - (r[2] * 12 + r[3]) < months]
        out[year, month, "region", region] = len({r[1] for r in span if r[0] == region})
        out[year, month, "network", ""] = len({r[1] for r in span})
    return out


def test_spans_and_regions_by_hand(spark):
    visits = [("s1", 1, 2023, 12), ("s1", 1, 2024, 1), ("s2", 1, 2024, 1), ("s2", 2, 2024, 1), ("s1", 3, 2024, 3), ("s1", 9, 2024, 13), ("s9", 4, 2024, 3)]
    sites = spark.createDataFrame([("s1", dt.date(2020, 1, 1), "north"), ("s2", dt.date(2020, 1, 1), "south")], "site string, valid_from date, region string")
    df = spark.createDataFrame([(f"x/{s}/f.csv", p, y, m) for s, p, y, m in visits * 2], DIAGNOSIS)
    summaries = reach.reach_summaries(df, sites)
    named = [({"s1": "north", "s2": "south"}.get(s, "unknown"), p, y, m) for s, p, y, m in visits if m <= 12]
    for months in (1, 2, 12):
        got = reach.patient_reach(summaries, months).collect()
        assert {tuple(r)[:4]: r.patientsEstimate for r in got} == exact(named, months) and len(got) == len(exact(named, months))
    asked = [((2023, 12), (2024, 1), None, 2), ((2023, 12), (2024, 3), ["north"], 2), ((2024, 2), (2024, 2), None, 0)]
    for first, last, names, n in asked:
        assert reach.patients_seen(summaries, first, last, names).first()[0] == n
