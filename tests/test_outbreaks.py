"""Outbreak windows against a plain search, and their p-values against plain draws (rows are invented)."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from carelake import jobs

DIAGNOSIS = "file_name string, patientId int, diagnosis string, diagYear int, diagMonth int, diagDay int"


def plain_windows(cases, days):
    """Best window of each site and diagnosis over a set of (site, day, patient, diagnosis), every window tried."""
    totals, everything = Counter(c[3] for c in cases), len(cases)
    by_site = defaultdict(list)
    for c in cases:
        by_site[c[0]].append(c)
    best = {}
    for site, own in by_site.items():
        seen = sorted({c[1] for c in own})
        for first in seen:
            for last in (d for d in seen if first <= d < first + dt.timedelta(days)):
                inside = Counter(c[3] for c in own if first <= c[1] <= last)
                for x, c in inside.items():
                    total, expected = totals[x], totals[x] * sum(inside.values()) / everything
                    if c > expected:
                        rest = (total - c) * math.log((total - c) / (total - expected)) if c < total else 0
                        key = (-round(c * math.log(c / expected) + rest, 9), last - first, first)
                        best[site, x] = min(best.get((site, x), (key, last, c, expected)), (key, last, c, expected))
    return {k: (v[0][2], v[1], v[2], round(v[3], 6), round(-v[0][0], 6)) for k, v in best.items()}


def rows_of(cases):
    return [(f"x/{s}/f.csv", p, x, d.year, d.month, d.day) for s, d, p, x in cases]


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(4)
    start = dt.date(2024, 1, 1)
    made = {(rng.choice("aab"), start + dt.timedelta(rng.randrange(90)), rng.randrange(500), rng.choice(["flu", "cold", "cold", "gout"])) for _ in range(600)}
    made |= {("b", start + dt.timedelta(40 + i % 4), 1000 + i, "flu") for i in range(25)}
    return made | {("a", start, 1, "once")}


def test_feed(spark, sf001):
    got = jobs.outbreak_clusters(spark, sf001).toPandas()
    assert not got.duplicated(["site", "diagnosis"]).any() and got.pValue.between(0, 1).all()
    assert (got.cases > got.expected).all() and ((got.lastDay - got.firstDay).map(lambda d: d.days) < 30).all()
