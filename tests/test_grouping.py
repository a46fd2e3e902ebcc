"""Grouping, ranking and voting operators against direct Python computations."""

from collections import Counter

from pyspark.sql import functions as F

from carelake.operators import grouping as g

ROWS = [("m1", "d1", "flu"), ("m1", "d1", "cold"), ("m1", "d1", "flu"), ("m1", "d2", "cold"),
        ("m1", "d3", "Flu"), ("m1", "d3", "flu"), ("m2", "d1", "x"), ("m2", "d1", "x")]


def _df(spark):
    return spark.createDataFrame(ROWS, "m string, d string, item string")


def test_mode_tally_and_argmax(spark):
    df = _df(spark)
    modes = {(r.m, r.d): (r.item, r.modeCount) for r in g.group_mode(df, ["m", "d"], "item").collect()}
    assert modes == {("m1", "d1"): ("flu", 2), ("m1", "d2"): ("cold", 1),
                     ("m1", "d3"): ("Flu", 1), ("m2", "d1"): ("x", 2)}
    tally = g.vote_tally(g.group_mode(df, ["m", "d"], "item"), "m", "item")
    assert {(r.m, r.item): r.votes for r in tally.collect()} == {
        ("m1", "flu"): 1, ("m1", "cold"): 1, ("m1", "Flu"): 1, ("m2", "x"): 1}
    best = {r.m: (r.item, r.votes) for r in g.group_argmax(tally, "m", "item", "votes").collect()}
    assert best == {"m1": ("Flu", 1), "m2": ("x", 1)}


def test_counts_histograms_and_totals(spark):
    df = _df(spark)
    assert g.count_rows(df).first().n == len(ROWS)
    assert g.count_rows(df.where("false")).first().n == 0
    hist = {(r.m, r.d, r.item): r.n for r in g.group_histogram(df, ["m", "d"], "item").collect()}
    assert hist == dict(Counter(ROWS))
    members = {r.m: r.n for r in g.distinct_members(df, "m", "d").collect()}
    assert members == {"m1": 3, "m2": 1}
    totals = g.attach_group_total(g.count_by_key(df, ["m", "d"]), "m", "n", "total").collect()
    assert {(r.m, r.d): r.total for r in totals} == {("m1", "d1"): 6, ("m1", "d2"): 6,
                                                    ("m1", "d3"): 6, ("m2", "d1"): 2}


def test_top_rows_and_global_argmax(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", 2)], "k string, s long")
    assert tuple(g.top_one(df, "s", ["k"]).first()) == ("a", 3)
    ranked = [(r["rank"], r.k) for r in g.top_k(df, 3, "s", ["k"]).orderBy("rank").collect()]
    assert ranked == [(1, "a"), (2, "b"), (3, "d")]
    assert [tuple(r) for r in g.global_argmax(df, "k", "s").collect()] == [("a", 3)]
    assert g.global_argmax(df.where("false"), "k", "s").count() == 0
    assert g.top_one(df.where("false"), "s", ["k"]).count() == 0


def test_majority_and_ordered_concat(spark):
    df = spark.createDataFrame([("2024-02", "b", 2, 4), ("2024-01", "a", 2, 3), ("2023-12", "c", 1, 1)],
                               "m string, x string, votes long, total long")
    kept = df.where(g.strict_majority(df, "votes", "total"))
    assert sorted(r.m for r in kept.collect()) == ["2023-12", "2024-01"]
    text = g.ordered_concat(kept, "m", F.concat("m", F.lit(","), "x"), ";", "s").first().s
    assert text == "2023-12,c;2024-01,a"
    assert g.ordered_concat(kept.where("false"), "m", F.col("x"), ";", "s").first().s == ""
