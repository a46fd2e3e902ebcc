"""Physical plans stay inside the JVM, avoid Cartesian products and read only needed columns."""

import pytest

from carelake import jobs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    jobs.cohort_count, jobs.busiest_date, jobs.largest_prescription_date, jobs.epidemic_months,
    jobs.month_vote_shares, jobs.medicine_usage_by_month, jobs.diagnosis_prescription_join,
    jobs.patient_visit_summary, jobs.patient_upsert, jobs.unknown_patient_diagnoses,
    jobs.diagnosis_share_anomalies, jobs.diagnosis_year_over_year, jobs.approx_top_diagnoses,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_cartesian_nodes(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in BANNED:
        assert node not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.busiest_date(spark, sf001))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in plan
    assert "arrived_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_count_meds_never_materialises_the_join(spark, sf001):
    # Both join inputs are aggregates: the join sees one row per key per side.
    plan = _plan(jobs.count_meds(spark, sf001))
    assert plan.count("HashAggregate") >= 4


def test_repeated_lines_group_only_candidate_texts(spark, sf001):
    # Line hashes are counted first; full texts are grouped after a semi join on them.
    plan = _plan(jobs.repeated_diagnosis_lines(spark, sf001))
    assert "xxhash64" in plan and "LeftSemi" in plan
