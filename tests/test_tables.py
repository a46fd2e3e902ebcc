"""Row-level table operators on small hand-made lines."""

from carelake.operators import tables as t
from tests.conftest import feed


def test_filters_and_projections(spark):
    lines = feed(spark, ["1,a,b,1999-01-02", "x,a,b,1999-01-02", "2,a,b", "3,a,b,c,", "", "04,,,2000-3-4"])
    kept = t.filter_numeric_id(t.filter_field_count(lines, 4))
    assert [r.line_no for r in kept.orderBy("line_no").collect()] == [1, 6]
    typed = t.date_parts(t.cast_ints(t.project_fields(kept, ["id", "name", "addr", "dob"]), ["id"]), "dob", "birth")
    rows = [tuple(r) for r in typed.orderBy("id").collect()]
    assert rows == [(1, "a", "b", "1999-01-02", 1999, 1, 2), (4, "", "", "2000-3-4", 2000, 3, 4)]
    assert t.filter_year(typed, "birthYear", 2000).count() == 1
    keyed = t.month_key(typed, "dob", "m").select("m").orderBy("m").collect()
    assert [r.m for r in keyed] == ["1999-01", "2000-3"]


def test_views_and_parameterised_sql(spark):
    df = spark.createDataFrame([(1999, "a"), (2000, "b"), (1999, "c")], "y int, v string")
    t.register_views(people=df)
    out = t.sql_over_views(spark, "SELECT COUNT(*) AS n FROM people WHERE y = :year", {"year": 1999})
    assert out.first().n == 2
    renamed = t.project_keys(df, {"year": "y"})
    assert renamed.columns == ["year"]
    assert [r.v for r in t.sort_by_key(df, "v").collect()] == ["a", "b", "c"]
