"""Session settings the jobs are designed for, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution re-plans joins and shuffle
# sizes from runtime statistics (broadcasting a side only once its measured
# size is under the threshold), splits skewed join partitions, and UTC keeps
# arrival-time arithmetic independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "128MB",
}


# Settings for the streaming jobs: RocksDB keeps large keyed state (such as
# every day on which each doctor was active) on local disk instead
# of the executor heap, with changelog checkpoints to the checkpoint folder.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "carelake", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session names none.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory when one was set); iterative jobs cut their lineage there and
    multi-step jobs write their intermediate tables there.  The library never
    invents a machine-local folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str | None:
    """A fresh, unique folder name under the shared folder for one job's own tables."""
    base = shared_folder(spark)
    if base is None:
        return None
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
