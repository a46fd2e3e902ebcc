"""Grouping, ranking and voting building blocks.

Every operator here is an aggregate that Spark executes as a partial
(map-side) aggregate, a shuffle on the grouping keys and a final aggregate.
A hot key - one doctor writing a third of all lines, say - is therefore folded
to one row per task before the shuffle instead of landing in a single task.
Arg-max style selections are written as ``min``/``max`` over structs, which
aggregate the same way, instead of ranking windows that would sort a whole
group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def count_rows(df: DataFrame, alias: str = "n") -> DataFrame:
    """One row holding the number of rows (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_by_key(df: DataFrame, keys: Sequence[str] | str, alias: str = "n") -> DataFrame:
    """Rows per key combination, duplicates counted."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(alias))


def top_one(df: DataFrame, score: str, ties: Sequence[str] = ()) -> DataFrame:
    """The row with the highest score; ties go to the smallest tie columns.

    Planned as TakeOrderedAndProject: each task keeps its best row and only
    those rows meet, so there is no global sort.  Empty input gives no row.
    """
    return df.orderBy(F.col(score).desc(), *[F.col(t).asc() for t in _names(ties)]).limit(1)


def top_k(df: DataFrame, k: int, score: str, ties: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """The k highest-scoring rows numbered 1..k (ties broken by the tie columns).

    The limit runs first as a distributed top-k, so the numbering window
    only ever sees k rows.
    """
    order = [F.col(score).desc(), *[F.col(t).asc() for t in _names(ties)]]
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def group_argmax(
    df: DataFrame,
    keys: Sequence[str] | str,
    item: Sequence[str] | str,
    score: str,
) -> DataFrame:
    """Per group, the item with the highest score; ties go to the smallest item.

    Returns the keys, the item columns and the score.  Implemented as
    ``min(struct(-score, item...))`` so it aggregates partially like a sum.
    """
    keys, items = _names(keys), _names(item)
    best = F.min(F.struct((-F.col(score)).alias("neg"), *[F.col(i) for i in items])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(
        *keys, *[F.col("_best")[i].alias(i) for i in items], (-F.col("_best.neg")).alias(score)
    )


def global_argmax(df: DataFrame, item: Sequence[str] | str, score: str) -> DataFrame:
    """The single best row of the whole input by aggregation, or no row when empty."""
    items = _names(item)
    best = df.agg(
        F.min(F.struct((-F.col(score)).alias("neg"), *[F.col(i) for i in items])).alias("_best")
    )
    return best.where(F.col("_best").isNotNull()).select(
        *[F.col("_best")[i].alias(i) for i in items], (-F.col("_best.neg")).alias(score)
    )


def group_histogram(df: DataFrame, keys: Sequence[str] | str, item: str, alias: str = "n") -> DataFrame:
    """Count of each item within each group, one row per histogram entry."""
    return count_by_key(df, [*_names(keys), item], alias)


def group_mode(
    df: DataFrame, keys: Sequence[str] | str, item: str, count_alias: str = "modeCount"
) -> DataFrame:
    """Most frequent item per group with its count; exactly one per group, smallest item on ties."""
    hist = group_histogram(df, keys, item, "_n")
    return group_argmax(hist, keys, item, "_n").withColumnRenamed("_n", count_alias)


def vote_tally(modes: DataFrame, keys: Sequence[str] | str, item: str, alias: str = "votes") -> DataFrame:
    """Number of voters (rows of ``modes``) per group and chosen item."""
    return count_by_key(modes, [*_names(keys), item], alias)


def distinct_members(df: DataFrame, keys: Sequence[str] | str, member: str, alias: str = "n") -> DataFrame:
    """Exact number of distinct members per group."""
    return df.groupBy(*_names(keys)).agg(F.count_distinct(member).alias(alias))


def attach_group_total(df: DataFrame, keys: Sequence[str] | str, measure: str, alias: str) -> DataFrame:
    """Add the sum of ``measure`` over each key group to every row of the group.

    The group total is aggregated separately and joined back on the keys, so
    the work stays partial-aggregated; the totals table has one row per group.
    """
    keys = _names(keys)
    totals = df.groupBy(*keys).agg(F.sum(measure).cast("bigint").alias(alias))
    return df.join(totals, keys)


def strict_majority(df: DataFrame, votes: str, total: str) -> Column:
    """True when votes are more than half of total (integer test: 2 of 4 is not)."""
    return 2 * F.col(votes) > F.col(total)


def ordered_concat(
    df: DataFrame, order: str, item: Column, sep: str = ";", alias: str = "text"
) -> DataFrame:
    """One row: the items joined with ``sep`` in ascending order of ``order``; '' when empty.

    Only for small, bounded inputs such as one row per month.
    """
    pairs = F.sort_array(F.collect_list(F.struct(F.col(order).alias("k"), item.alias("v"))))
    return df.agg(F.array_join(F.transform(pairs, lambda p: p["v"]), sep).alias(alias))
