"""Sketch-based estimates stay within their promised error of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.functions.lines import year_month
from carelake.plans import estimates
from tests.conftest import feed


@pytest.fixture(scope="module")
def diagnoses(spark, sf001):
    return jobs.diagnoses(spark, sf001, doctor_text=True).cache()


def test_distinct_estimates_within_ten_percent(spark, diagnoses):
    rows = diagnoses.select(year_month("date").alias("yearMonth"), "doctorText", "patientId")
    exact = {
        r.yearMonth: (r.d, r.p, r.n)
        for r in rows.groupBy("yearMonth").agg(
            F.count_distinct("doctorText").alias("d"), F.count_distinct("patientId").alias("p"),
            F.count("*").alias("n"),
        ).collect()
    }
    docs = {r.yearMonth: r.doctorsEstimate for r in estimates.approx_active_doctors_per_month(diagnoses).collect()}
    pats = {r.yearMonth: r.patientsEstimate
            for r in estimates.approx_distinct_patients_per_month(diagnoses).collect()}
    assert set(docs) == set(exact) == set(pats)
    for m, (d, p, n) in exact.items():
        assert abs(docs[m] - d) <= max(1, 0.1 * d) and 0 <= docs[m] <= n
        assert abs(pats[m] - p) <= max(1, 0.1 * p) and 0 <= pats[m] <= n


def test_top_diagnoses_meet_the_error_bounds(spark, diagnoses):
    rows = diagnoses.select(year_month("date").alias("yearMonth"), "diagnosis")
    counts = {}
    for r in rows.groupBy("yearMonth", "diagnosis").count().collect():
        counts.setdefault(r.yearMonth, {})[r.diagnosis] = r["count"]
    got = {}
    for r in estimates.approx_top_diagnoses(diagnoses).collect():
        got.setdefault(r.yearMonth, {})[r.diagnosis] = r.estimate
    assert set(got) == set(counts)
    for m, c in counts.items():
        n = sum(c.values())
        ranked = sorted(c.values(), reverse=True)
        c5 = ranked[4] if len(ranked) >= 5 else 0
        assert 1 <= len(got[m]) <= 5
        for text, est in got[m].items():
            assert abs(est - c[text]) <= 0.01 * n
            assert c[text] >= c5 - 0.02 * n
        for text, exact in c.items():
            if exact >= c5 + 0.02 * n:
                assert text in got[m]


def test_size_quantiles_have_bounded_rank_error(spark, sf001):
    rx = jobs.prescriptions(spark, sf001)
    sizes = sorted(r.lines for r in rx.groupBy("prescriptionId").agg(F.count("*").alias("lines")).collect())
    m = len(sizes)
    out = {r.quantile: r.lines for r in estimates.approx_prescription_size_quantiles(rx).collect()}
    assert sorted(out) == [0.5, 0.9, 0.99]
    for q, v in out.items():
        assert v in sizes
        assert sum(s < v for s in sizes) <= (q + 0.01) * m
        assert sum(s <= v for s in sizes) >= (q - 0.01) * m


def test_sample_is_reproducible_and_near_its_fraction(spark, diagnoses):
    f = 0.05
    a = estimates.diagnosis_sample(diagnoses, f, seed=7)
    b = estimates.diagnosis_sample(diagnoses.repartition(3), f, seed=7)
    keys_a = sorted((r.file_name, r.line_no) for r in a.collect())
    assert keys_a == sorted((r.file_name, r.line_no) for r in b.collect())
    assert len(set(keys_a)) == len(keys_a)
    n = diagnoses.count()
    slack = 4 * math.sqrt(n * f * (1 - f)) + 2
    assert n * f - slack <= len(keys_a) <= n * f + slack
    per_month = {
        r.yearMonth: r["count"]
        for r in diagnoses.select(year_month("date").alias("yearMonth")).groupBy("yearMonth").count().collect()
    }
    sampled = {
        r.yearMonth: r["count"]
        for r in a.select(year_month("date").alias("yearMonth")).groupBy("yearMonth").count().collect()
    }
    for m, k in per_month.items():
        s = 4 * math.sqrt(k * f * (1 - f)) + 2
        assert k * f - s <= sampled.get(m, 0) <= k * f + s


def test_sample_edges(spark):
    from carelake.operators import ingest
    d = ingest.load_diagnoses(feed(spark, ["1,1,2024-01-01,flu,0"] * 3))
    assert estimates.diagnosis_sample(d, 0.0).count() == 0
    assert estimates.diagnosis_sample(d, 1.0).count() == 3
