"""Helpers for running the independent steps of a job concurrently."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.functions import ColumnOrName
from millrace.sources.csv_files import write_report
from millrace.sources.storage import join_path
from millrace.sources.tables import union_tables

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the steps concurrently, and return their results keyed by step name.

    This keeps one step's straggler tasks from leaving the cluster idle. If a step fails, its error
    is raised after the others finish, so no writes are still in progress when the job is retried.
    """
    futures = {}
    with ThreadPoolExecutor(len(steps)) as pool:
        for name, step in steps.items():
            # Each thread gets its own copy of the caller's job group, so cancellation propagates.
            futures[name] = pool.submit(inheritable_thread_target(spark)(step))
    return {name: future.result() for name, future in futures.items()}


def write_reports(
    spark: SparkSession,
    output_dir: str,
    reports: Mapping[str, tuple[DataFrame, Sequence[ColumnOrName]]],
) -> dict[str, DataFrame]:
    """Write each (df, sort_order) as a CSV in ``<output_dir>/gold/<name>``, and read it back."""
    steps = {
        name: partial(write_report, df, join_path(output_dir, "gold", name), sort_order)
        for name, (df, sort_order) in reports.items()
    }
    return run_concurrently(spark, steps)


def union_reports(reports: Mapping[str, DataFrame], columns: str) -> DataFrame:
    """Union the reports, selecting each name as ``report`` and the space-separated ``columns``."""
    labelled_reports = [
        df.withColumn("report", lit(name)) for name, df in reports.items()
    ]
    return union_tables(labelled_reports).select("report", *columns.split())
