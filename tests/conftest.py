"""Shared Spark session, test data directory check and common fixtures."""

import os
from functools import partial

import pytest
from pyspark.sql import SparkSession

from millrace.schemas import from_rows

QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01, sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST to expose time zone dependencies."""
    # Small test queries run much faster with the JVM's optimizing JIT compiler disabled.
    os.environ.setdefault("JAVA_TOOL_OPTIONS", QUICK_START_JVM)
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a ``table(rows, schema)`` factory for small DataFrames."""
    return partial(from_rows, spark)


@pytest.fixture
def path(tmp_path):
    """Return a temporary path that does not exist yet."""
    return str(tmp_path / "table")
