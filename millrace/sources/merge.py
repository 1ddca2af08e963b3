"""Merge changes into a partitioned Parquet table without data loss if the job is interrupted.

Merged partitions are written once, to a staging directory hidden from readers. One atomic rename
commits them all as pending, and further renames publish each one. After an interruption, pending
partitions are read from the pending directory until the next merge publishes them.

Replaced partitions written by earlier runs are never deleted. They are archived under ``_replaced``
for the table owner to expire. Run one merge at a time, on a file system with atomic renames.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.skew import is_among
from millrace.schemas import Schema
from millrace.sources.storage import (
    OwnedDirectories,
    exists,
    join_path,
    move,
    list_subdirs,
)
from millrace.sources.tables import (
    read_partitions,
    read_partition,
    read_table,
    write_table,
)

_WRITING = "_writing"
_PENDING = "_pending"
_REPLACED = "_replaced"


class MergedTable:
    """A handle for one job run to read and merge into a table partitioned by a single column."""

    def __init__(self, path: str, schema: Schema, partition_col: str) -> None:
        self._path = path
        self._schema = schema
        self._column = partition_col
        self._pending = join_path(path, _PENDING)
        self._own = OwnedDirectories()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table, with either all or none of an interrupted merge's changes."""
        pending = list_subdirs(spark, self._pending)
        if not pending:
            return read_table(spark, self._path, self._schema)
        partitions = [name for name in list_subdirs(spark, self._path) if "=" in name]
        published = read_partitions(
            spark, self._path, set(partitions) - set(pending), self._schema
        )
        return published.union(
            read_partitions(spark, self._pending, pending, self._schema)
        )

    def read_partition(self, spark: SparkSession, value: int | str | None) -> DataFrame:
        """Read a single partition with the same consistency guarantee as `read`."""
        if exists(spark, self._pending):
            return self.read(spark).filter(col(self._column).eqNullSafe(value))
        return read_partition(spark, self._path, self._schema, self._column, value)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        Other partitions are neither read nor rewritten, and the write adds no shuffle. If
        ``merge_fn`` is idempotent, so is the merge, regardless of where it was interrupted.
        """
        spark = changes.sparkSession
        if exists(spark, self._pending):
            self._publish(spark)
            move(spark, self._pending, self._unused(_REPLACED))

        affected_partitions = [
            row[0] for row in changes.select(self._column).distinct().collect()
        ]
        if not affected_partitions:
            return
        existing = self.read(spark).filter(is_among(self._column, affected_partitions))
        merged = merge_fn(existing, changes).select(*existing.columns)
        staging_dir = self._unused(_WRITING)
        write_table(merged, staging_dir, partition_by=[self._column], rebalance=False)
        move(spark, staging_dir, self._pending)
        for name in self._publish(spark):
            self._own.add(spark, join_path(self._path, name))
        self._own.add(spark, self._pending)
        self._own.discard(spark, self._pending)

    def _publish(self, spark: SparkSession) -> list[str]:
        partitions = list_subdirs(spark, self._pending)
        archive_dir = self._unused(_REPLACED)
        for name in partitions:
            partition_dir = join_path(self._path, name)
            self._own.discard(spark, partition_dir)
            if exists(spark, partition_dir):
                move(spark, partition_dir, join_path(archive_dir, name))
            move(spark, join_path(self._pending, name), partition_dir)
        spark.catalog.refreshByPath(self._path)
        return partitions

    def _unused(self, area: str) -> str:
        return join_path(self._path, area, uuid.uuid4().hex)
