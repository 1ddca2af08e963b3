"""A streaming sink with one directory per micro-batch, readable without scanning its full history.

For keyed updates, a snapshot of the latest rows is written every few batches, so readers only need
the latest snapshot and the batches after it. A running stream deletes the directories it created
once two snapshots cover them. The last directories written by a previous run are left in place.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from millrace.schemas import Schema, as_schema
from millrace.sources.storage import (
    OwnedDirectories,
    exists,
    join_path,
    list_subdirs,
    touch,
)
from millrace.sources.tables import read_partitions

BATCH_ID = "batch_id"

_SNAPSHOTS_DIR = "_snapshots"
_COMPLETE_MARKER = "_COMPLETE"


class BatchLog:
    """Sink for a single run of a streaming query. With ``keys``, batches are upserts by key."""

    def __init__(
        self, output: str, keys: Sequence[str], batches_per_snapshot: int
    ) -> None:
        self._output = output
        self._keys = keys
        self._interval = batches_per_snapshot
        self._snapshots = join_path(output, _SNAPSHOTS_DIR)
        self._own = OwnedDirectories()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently: skip complete directories and overwrite incomplete ones."""
        spark = batch_df.sparkSession
        if not self._write_once(batch_df, _batch_dir(self._output, batch_id)):
            # Force evaluation, because the state store only advances if the batch is computed.
            batch_df.write.format("noop").mode("overwrite").save()
        if self._keys and (batch_id + 1) % self._interval == 0:
            latest_df = read_latest_rows(
                spark, self._output, batch_df.schema, self._keys
            )
            self._write_once(latest_df, _batch_dir(self._snapshots, batch_id))
        for table_path in (self._output, self._snapshots):
            self._own.discard(
                spark, _batch_dir(table_path, batch_id - 2 * self._interval)
            )

    def _write_once(self, df: DataFrame, path: str) -> bool:
        spark = df.sparkSession
        if exists(spark, join_path(path, _COMPLETE_MARKER)):
            return False
        df.write.parquet(path, mode="overwrite")
        touch(spark, join_path(path, _COMPLETE_MARKER))
        self._own.add(spark, path)
        return True


def read_latest_batch(spark: SparkSession, output: str, schema: Schema) -> DataFrame:
    """Read the latest completed batch, or return an empty DataFrame if there is none."""
    return _read_batches(
        spark,
        output,
        _list_completed_batches(spark, output)[-1:],
        as_schema(schema).toDDL(),
    ).drop(BATCH_ID)


def read_latest_rows(
    spark: SparkSession, output: str, schema: Schema, keys: Sequence[str]
) -> DataFrame:
    """Return the latest row and update count (``n_updates``) per key across completed batches."""
    schema = as_schema(schema)
    snapshots_path = join_path(output, _SNAPSHOTS_DIR)
    snapshot_ids = _list_completed_batches(spark, snapshots_path)[-1:]
    newer_batch_ids = [
        batch_id
        for batch_id in _list_completed_batches(spark, output)
        if batch_id > max(snapshot_ids, default=-1)
    ]
    updates_df = _read_batches(
        spark, output, newer_batch_ids, schema.toDDL()
    ).withColumn("n_updates", lit(1))
    snapshot_df = _read_batches(
        spark, snapshots_path, snapshot_ids, f"{schema.toDDL()}, n_updates bigint"
    )
    latest_row = max_by(struct(*schema.names), BATCH_ID).alias("last")
    by_key = snapshot_df.unionByName(updates_df).groupBy(*keys)
    return by_key.agg(latest_row, F.sum("n_updates").alias("n_updates")).select(
        "last.*", "n_updates"
    )


def _batch_dir(table_path: str, batch_id: int) -> str:
    return join_path(table_path, f"{BATCH_ID}={batch_id}")


def _list_completed_batches(spark: SparkSession, table_path: str) -> list[int]:
    """List completed batch IDs in order. Writes are sequential, so only the last can be partial."""
    name_parts = [name.partition("=") for name in list_subdirs(spark, table_path)]
    batch_ids = sorted(
        int(value) for column, _, value in name_parts if column == BATCH_ID
    )
    if batch_ids and not exists(
        spark, join_path(_batch_dir(table_path, batch_ids[-1]), _COMPLETE_MARKER)
    ):
        batch_ids.pop()
    return batch_ids


def _read_batches(
    spark: SparkSession, table_path: str, batch_ids: Sequence[int], schema_ddl: str
) -> DataFrame:
    partition_names = [f"{BATCH_ID}={batch_id}" for batch_id in batch_ids]
    return read_partitions(
        spark, table_path, partition_names, f"{schema_ddl}, {BATCH_ID} bigint"
    )
