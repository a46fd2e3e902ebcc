"""Join helpers against plain joins, with hot keys forced through the salting path."""

import re

from pyspark.sql import functions as F

from carelake.operators.joins import hot_keys, joined_pair_counts, skew_aware_join


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_salted_join_equals_plain_join_on_hot_keys(spark):
    # Key 0 holds most left rows and has three right partners; key 5 is cold;
    # key 9 has no partner at all.
    left = spark.createDataFrame(
        [(0, f"l{i}") for i in range(500)] + [(5, "a"), (5, "a"), (9, "x")] + [(7, f"m{i}") for i in range(60)],
        "k int, lv string",
    )
    right = spark.createDataFrame(
        [(0, "r1"), (0, "r2"), (0, "r2"), (5, "s"), (7, "t"), (8, "u")], "k int, rv string"
    )
    salted = skew_aware_join(left, right, "k", rows_per_task=50)
    assert _rows(salted) == _rows(left.join(right, "k"))
    assert _rows(hot_keys(left, right, "k", 50)) == [(0, 30, True), (7, 2, True)]


def test_key_hot_on_the_right_only_is_split_and_a_lonely_one_dropped(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")] + [(0, f"x{i}") for i in range(90)], "k int, lv string")
    right = spark.createDataFrame([(1, f"r{i}") for i in range(80)] + [(2, "s")], "k int, rv string")
    assert _rows(hot_keys(left, right, "k", 40)) == [(0, 0, True), (1, 4, False)]
    assert _rows(skew_aware_join(left, right, "k", rows_per_task=40)) == _rows(left.join(right, "k"))


def test_every_hot_key_is_split(spark):
    left = spark.createDataFrame([(k, i) for k in range(1200) for i in range(3)], "k int, v int")
    right = spark.createDataFrame([(k,) for k in range(1200)], "k int")
    assert hot_keys(left, right, "k", 2).count() == 1200


def test_hot_keys_are_split_before_any_shuffle(spark):
    left = spark.createDataFrame([(i % 3, i) for i in range(300)], "k int, lv int")
    right = spark.createDataFrame([(i % 5, i) for i in range(50)], "k int, rv int")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        joined = skew_aware_join(left, right, "k", rows_per_task=100)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert _rows(joined) == _rows(left.join(right, "k"))
    finally:
        spark.conf.set(setting, before)
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert shuffles and all("_piece" in s for s in shuffles)


def test_pair_counts_equal_counting_the_join(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "c")], "k int, g string")
    right = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (4, 13)], "k int, h int")
    fast = joined_pair_counts(left, ["g"], right, [], "k", "n")
    slow = left.join(right, "k").groupBy("g", "k").agg(F.count("*").alias("n")).select("g", "k", "n")
    assert _rows(fast) == _rows(slow)
