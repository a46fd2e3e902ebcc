"""Shared fixtures: one local Spark session and helpers that build small feeds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from carelake.sources.feeds import LINE_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("carelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carelake-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


ARRIVAL = dt.datetime(2024, 6, 1, 12, 0, 0)


def feed(spark, lines, file_name="landing/x/s001/20240601_00001.csv", arrived_at=ARRIVAL):
    """A line table for one delivered file holding ``lines`` in order."""
    rows = [(file_name, i + 1, arrived_at, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def feeds(spark, files):
    """A line table from {file_name: (arrived_at, [lines])}."""
    rows = []
    for name, (arrived, lines) in files.items():
        rows += [(name, i + 1, arrived, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)
