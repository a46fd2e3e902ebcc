"""Row-level table operators: filters, projections, typing and ordering.

These are the small steps the loaders and analyses are built from, exposed as
DataFrame -> DataFrame functions for ad-hoc use.  All are narrow
transformations except ``sort_by_key``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.lines import (
    date_part,
    field_count,
    is_digits,
    line_field,
    strict_int,
    year_month,
)


def filter_field_count(lines: DataFrame, n: int, column: str = "line") -> DataFrame:
    """Lines with exactly ``n`` comma-separated fields, empty and trailing ones counted."""
    return lines.where(field_count(column) == n)


def filter_numeric_id(lines: DataFrame, position: int = 1, column: str = "line") -> DataFrame:
    """Lines whose field at ``position`` is one or more ASCII digits (drops headers and signed ids)."""
    return lines.where(is_digits(line_field(column, position)))


def filter_year(df: DataFrame, column: str, year: int | str) -> DataFrame:
    """Rows whose year column equals ``year``: as an integer, or as text when given text."""
    return df.where(F.col(column) == F.lit(year))


def project_fields(lines: DataFrame, names: Sequence[str], column: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Name the first fields of each line by position; surplus fields are ignored."""
    return lines.select(*keep, *[line_field(column, i + 1).alias(n) for i, n in enumerate(names)])


def cast_ints(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert text columns to 32-bit integers; values that are not strict integers become null."""
    return df.withColumns({c: strict_int(c) for c in columns})


def date_parts(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Add ``<prefix>Year``, ``<prefix>Month`` and ``<prefix>Day`` from the first three '-' parts."""
    return df.withColumns({
        f"{prefix}Year": strict_int(date_part(column, 1)),
        f"{prefix}Month": strict_int(date_part(column, 2)),
        f"{prefix}Day": strict_int(date_part(column, 3)),
    })


def month_key(df: DataFrame, column: str = "date", alias: str = "yearMonth") -> DataFrame:
    """Add the month key: the date text before its second '-', as written."""
    return df.withColumn(alias, year_month(column))


def project_keys(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Narrow and rename columns ahead of a join or aggregate ({new name: source column})."""
    return df.select(*[F.col(src).alias(name) for name, src in columns.items()])


def register_views(**tables: DataFrame) -> None:
    """Publish DataFrames as temporary views for SQL, one per keyword."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL over the published views, with named parameters bound safely (``:year``)."""
    return spark.sql(text, args=dict(args) if args else None)


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending order of the keys (binary text order for strings)."""
    return df.orderBy(*keys)
