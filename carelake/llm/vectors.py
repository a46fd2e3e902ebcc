"""Helpers for operators on tables of vectors: whole-number components and sums over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With smaller components, squared distances of vectors of up to 2,000 components fit in 64 bits.
COMPONENT_LIMIT = 2**25


def whole_numbers(vector: str | Column, scale: int, shift: int = 0) -> Column:
    """Each component c of a vector as the whole number floor(scale * c) + shift.

    Null if the vector is null or has a component that is null, not finite, or
    beyond ``COMPONENT_LIMIT`` once scaled.
    """
    column = F.col(vector) if isinstance(vector, str) else vector
    scaled = F.transform(column, lambda c: c.cast("double") * scale)
    usable = F.forall(scaled, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < COMPONENT_LIMIT))
    return F.when(usable, F.transform(scaled, lambda c: F.floor(c) + shift))


def of_common_length(rows: DataFrame, vector_col: str) -> tuple[DataFrame, int, int]:
    """Rows whose vector has the most frequent length (of several the greatest), that length, and their number.

    Rows without a vector, or with an empty one, never belong to them.
    """
    length = F.size(vector_col)
    sizes = rows.where(F.col(vector_col).isNotNull() & (length > 0)).groupBy(length.alias("length")).agg(
        F.count(F.lit(1)).alias("n")
    )
    top = sizes.orderBy(F.desc("n"), F.desc("length")).first()
    if top is None:
        return rows.where(F.lit(False)), 0, 0
    return rows.where(F.col(vector_col).isNotNull() & (length == top["length"])), top["length"], top["n"]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of whole-number vectors as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sum_over_rows(rows: DataFrame, cells: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: type) -> np.ndarray:
    """Sum of the arrays of ``size`` numbers (``int`` or ``float``) that ``cells`` makes of each batch of rows.

    Every task adds up its own batches, and Spark adds up the tasks' sums cell by
    cell, so the driver gets one number a cell however many tasks there are.
    """
    dtype = np.int64 if kind is int else np.float64

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype)
        for batch in batches:
            total += cells(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "value"])

    sums = rows.mapInArrow(totals, f"cell long, value {'long' if kind is int else 'double'}")
    found = sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size, dtype)
    out[found["cell"].to_numpy()] = found["value"].to_numpy()
    return out
