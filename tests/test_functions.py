"""Column expressions against Python's own calendar and string rules."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.functions import calendar_date, field_count, line_field, month_index, present_field, year_month

PARTS = st.tuples(
    st.integers(min_value=-3, max_value=10002),
    st.integers(min_value=-1, max_value=14),
    st.integers(min_value=-1, max_value=32),
)


def _py_date(y, m, d):
    try:
        return dt.date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


@settings(max_examples=10, deadline=None)
@given(st.lists(PARTS, min_size=1, max_size=80))
def test_calendar_date_matches_python(spark, triples):
    extra = [(2024, 2, 29), (2023, 2, 29), (1900, 2, 29), (2000, 2, 29), (9999, 12, 31), (0, 1, 1)]
    rows = triples + extra
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [r.v for r in df.select(calendar_date("y", "m", "d").alias("v")).collect()]
    assert got == [_py_date(*t) for t in rows]


def test_month_index_is_consecutive(spark):
    df = spark.createDataFrame([(2023, 12), (2024, 1), (2024, 2)], "y int, m int")
    idx = [r.i for r in df.select(month_index("y", "m").alias("i")).collect()]
    assert idx[1] - idx[0] == 1 and idx[2] - idx[1] == 1 and idx[1] == 2024 * 12


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="ab,-", max_size=12), min_size=1, max_size=40))
def test_fields_and_month_keys_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    out = df.select(
        field_count("line").alias("n"),
        *[line_field("line", i).alias(f"f{i}") for i in (1, 2, 3)],
        present_field("line", 2).alias("p2"),
        year_month("line").alias("ym"),
    ).collect()
    for t, r in zip(texts, out):
        parts = t.split(",")
        assert r.n == len(parts)
        assert [r.f1, r.f2, r.f3] == [(parts[i] if i < len(parts) else "") for i in range(3)]
        if len(parts) >= 2:
            assert r.p2 == parts[1]
        assert r.ym == "-".join(t.split("-")[:2])
