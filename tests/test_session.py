"""Shared-folder helpers: lineage is cut by a written table in the checkpoint folder."""

from carelake.session import RECOMMENDED_CONF, scratch_path, shared_folder
from carelake.sources.feeds import materialize


def test_materialize_writes_under_the_shared_folder(spark):
    base = shared_folder(spark)
    assert base
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    out = materialize(df, "unit")
    assert sorted(tuple(r) for r in out.collect()) == [(i, 2 * i) for i in range(10)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and base.replace("file:", "") in plan


def test_scratch_paths_are_fresh(spark):
    assert scratch_path(spark, "x") != scratch_path(spark, "x")
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
