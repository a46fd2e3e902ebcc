"""Answers do not depend on row order or partitioning; structural invariants hold."""

from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans import analyses
from carelake.sources.feeds import read_feed


def test_birth_year_counts_sum_to_the_load(spark, sf001):
    p = jobs.patients(spark, sf001)
    total = analyses.birth_year_counts(p).agg(F.sum("patientCount")).first()[0]
    assert total == p.count()
    per_year = {r.birthYear: r.patientCount for r in analyses.birth_year_counts(p).collect()}
    assert analyses.cohort_count(p, 1999).first().patientCount == per_year.get(1999, 0)
