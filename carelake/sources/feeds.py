"""Access to the delivered feeds.

A feed is a table of raw lines, one row per line of a delivered file:
``file_name``, ``line_no`` (1-based), ``arrived_at`` (UTC, null for files
restored from backup) and ``line`` (never null, possibly empty).  Feeds are
stored as Parquet, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ("file_name", "line_no", "arrived_at", "line")
LINE_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"

PATIENT_FEED = "patient_lines"
PRESCRIPTION_FEED = "prescription_lines"
DIAGNOSIS_FEED = "diagnosis_lines"
LEGACY_DIAGNOSIS_FEED = "legacy_diagnosis_lines"
LEGACY_PRESCRIPTION_FEED = "legacy_prescription_lines"


def table_path(data_dir: str, table: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one line table from a data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered text files into the line-table layout.

    Text files are split across tasks, so a line's number inside its file is
    rebuilt without sending a file through one task: every split counts its
    lines, a running sum over the splits of a file gives each split's first
    line number, and rows inside a split keep their file order.
    ``arrived_at`` is the file's modification time.  A carriage return before
    a line break is kept in the line, as delivered.
    """
    # Lines end at '\n' only, so a carriage return stays part of its line, as delivered.
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    splits = raw.groupBy("file_name", "block_start").agg(
        F.count("*").alias("n"), F.min("row_id").alias("first_row_id")
    )
    before = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return raw.join(splits, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("row_id") - F.col("first_row_id") + F.col("offset") + 1).alias("line_no"),
        "arrived_at",
        "line",
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a result once and read it back, so later queries scan Parquet instead of recomputing.

    The table goes to a fresh folder under the cluster's shared checkpoint
    folder (``spark.checkpoint.dir``), which every executor can read and
    which survives the loss of any executor.  Without such a folder the
    DataFrame is returned as it is and recomputed from its lineage.
    """
    from carelake.session import scratch_path

    path = scratch_path(df.sparkSession, f"tables/{name}")
    if path is None:
        return df
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_new(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write a job's result to a new folder and return the table read back.

    That is ``name`` in ``out_dir``, where nothing may stand yet.  Without
    ``out_dir`` it is a folder of its own under the cluster's shared folder, or under
    the session's warehouse when none is set.  A row that fails its checks fails the
    write, which then commits nothing.
    """
    from carelake.session import scratch_path

    spark = df.sparkSession
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if out_dir:
        path = f"{out_dir.rstrip('/')}/{name}"
    else:
        path = scratch_path(spark, f"tables/{name}") or f"{warehouse}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame under a name for SQL and return it unchanged."""
    df.createOrReplaceTempView(name)
    return df
