"""The command-line runner writes a job's result."""

import tempfile

from carelake.__main__ import _job_names, main


def test_cli_runs_a_job_with_parameters(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    assert main(["top_busiest_dates", sf001, "--k", "3", "--year", "2024", "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert {"epidemic_months", "answer_report", "doctor_network_rank"} <= set(_job_names())
