"""Helpers for building small test tables and comparing results with DuckDB."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def get_data_dir(dataset: str) -> str:
    """Return the raw table directory for a dataset such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted_rows(tuple(row) for row in df.collect())


def sorted_rows(values) -> list[tuple]:
    return sorted(values, key=_sort_key)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage in the block."""
    scala_context = spark.sparkContext._jsc.sc()
    stages = []
    tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        yield stages
    finally:
        spark.sparkContext.removeJobTag(tag)
    scala_context.listenerBus().waitUntilEmpty()
    tracker = scala_context.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    tracked_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    ]
    stages.extend(map(scala_context.statusStore().lastStageAttempt, tracked_ids))


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition in the query's final stage."""
    partition_ids = df.withColumn("_task", spark_partition_id()).toArrow()["_task"]
    return max(Counter(partition_ids.to_pylist()).values())


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _arrow_rows(table: pa.Table) -> list[tuple]:
    return sorted_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (1, value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11)
    return actual == expected


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    return str(data_type)
