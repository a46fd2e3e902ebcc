"""Join building blocks that stay cheap when keys are many-to-many or skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources.feeds import materialize

# A list of so many hot keys, about 20 MB, is sent to all tasks.  More would need a
# join of at least as many times ``rows_per_task`` rows; they are matched by a shuffle.
BROADCAST_KEYS = 1_000_000


def joined_pair_counts(
    left: DataFrame,
    left_keys: Sequence[str],
    right: DataFrame,
    right_keys: Sequence[str],
    on: str,
    alias: str = "n",
) -> DataFrame:
    """Rows of ``left JOIN right USING (on)`` per (left_keys, on, right_keys), without the join.

    Each side is first aggregated to one row per its keys and ``on``; the
    join then matches counts and multiplies them.  This equals grouping the
    materialised join, but its input is the distinct keys only, so a value
    of ``on`` that is frequent on both sides costs one row per side instead
    of their product, and map-side aggregation folds hot keys before the
    shuffle.  Keys absent from either side drop out, as in an inner join.
    """
    lk, rk = list(left_keys), list(right_keys)
    lc = left.groupBy(*lk, on).agg(F.count(F.lit(1)).alias("_ln"))
    rc = right.groupBy(on, *rk).agg(F.count(F.lit(1)).alias("_rn"))
    return lc.join(rc, on).select(*lk, on, *rk, (F.col("_ln") * F.col("_rn")).alias(alias))


def hot_keys(left: DataFrame, right: DataFrame, on: str, rows_per_task: int) -> DataFrame:
    """Keys whose joined rows need more than one task: ``(on, _pieces, _split_left)``.

    Work is measured in output rows, the product of a key's rows on both
    sides, so a key that is frequent on either side is found.  A frequent key
    without a partner gets zero pieces.  There are at most as many such keys as
    ``rows_per_task`` goes into the rows of both sides and the output.
    """
    counts = left.groupBy(on).agg(F.count(F.lit(1)).alias("_ln")).join(
        right.groupBy(on).agg(F.count(F.lit(1)).alias("_rn")), on, "full"
    ).fillna(0, ["_ln", "_rn"])
    work = F.greatest(F.col("_ln") * F.col("_rn"), "_ln", "_rn")
    pieces = F.when((F.col("_ln") > 0) & (F.col("_rn") > 0), F.ceil(work / rows_per_task)).otherwise(0)
    return counts.where(work > rows_per_task).select(
        on, pieces.cast("int").alias("_pieces"), (F.col("_ln") >= F.col("_rn")).alias("_split_left")
    )


def skew_aware_join(
    left: DataFrame, right: DataFrame, on: str, rows_per_task: int = 2_000_000, hot: DataFrame | None = None,
) -> DataFrame:
    """Inner equi-join on ``on`` that splits hot keys across tasks.

    The rows of a hot key on its larger side go to one of ``_pieces`` sub-keys
    chosen by a hash of the row, and the rows of its other side are copied once
    per piece.  Every output pair is still produced exactly once, but a key
    holding a third of the data no longer lands in one task.  Hot keys without a
    partner are dropped before the shuffle; other keys join as usual (piece 0).
    ``hot`` may pass ``hot_keys`` output counted from a cheaper projection of the
    same inputs.  The list is written first and its rows are counted, so that it can
    be sent to all tasks and no side is shuffled by the key alone, whatever sizes
    Spark expects.
    """
    hot = materialize(hot_keys(left, right, on, rows_per_task) if hot is None else hot, "hot-keys")
    if hot.count() <= BROADCAST_KEYS:
        hot = F.broadcast(hot)

    def pieces(df: DataFrame, split: Column) -> DataFrame:
        own = F.array(F.pmod(F.xxhash64(*df.columns), F.greatest("_pieces", F.lit(1))).cast("int"))
        every = F.sequence(F.lit(0), F.col("_pieces") - 1)
        piece = (
            F.when(F.col("_pieces").isNull(), F.array(F.lit(0)))
            .when(F.col("_pieces") == 0, F.array().cast("array<int>"))
            .when(split, own).otherwise(every)
        )
        return df.join(hot, on, "left").select(*df.columns, F.explode(piece).alias("_piece"))

    return pieces(left, F.col("_split_left")).join(pieces(right, ~F.col("_split_left")), [on, "_piece"]).drop("_piece")
