"""Helpers shared by the text operators: reading tables, Arrow columns, stored results."""

from __future__ import annotations

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import shared_folder
from carelake.sources.feeds import materialize, read_feed

# Rows that Spark sends to a Python worker at once.  Texts are long, so the
# default of 10,000 rows could need more memory than a worker has.
ROWS_PER_BATCH = 500


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table whose long text columns go through Python workers in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return read_feed(spark, data_dir, table)


def texts(column: pa.Array) -> list[str]:
    """The strings of an Arrow column; null becomes the empty text."""
    return [x or "" for x in column.to_pylist()]


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column; null becomes the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def store(df: DataFrame, name: str) -> DataFrame:
    """Compute a result once and cut its lineage.

    It is written to the cluster's shared folder, so losing an executor loses
    nothing.  A session without such a folder keeps it in Spark's cache, where
    a lost block is computed again.
    """
    if shared_folder(df.sparkSession):
        return materialize(df, name)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def shuffled(df: DataFrame) -> DataFrame:
    """The side of a join whose rows grow with the data.

    Both sides are then sorted by the key.  Sending this one whole to every task would
    build it in the driver's memory first, where it takes many times its size on disk.
    """
    return df.hint("merge")


def held_out(id_col: str, folds: int) -> Column:
    """True for the fixed share 1/folds of ids that models never learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))
