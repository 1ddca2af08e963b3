"""Source, sink and checkpoint configuration for streaming queries.

Spark replays the last micro-batch after a failure, so every sink here is idempotent.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.schemas import Schema
from millrace.sources.tables import read_table
from millrace.streaming.batch_log import BatchLog

OutputMode = Literal["append", "update", "complete"]

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Stream:
    """Paths and micro-batch settings for a streaming job.

    Files or directories must appear in ``source`` atomically, for example through a rename. An
    output directory is tied to one checkpoint: to start from scratch, use new paths for both.

    ``files_per_batch`` limits the batch size; by default a batch reads all available files.
    ``state_partitions`` sets the number of state stores for a new checkpoint and defaults to the
    session's shuffle partitions. Every store is written in every batch. With ``catch_up_only``, the
    job stops after processing the data available at startup. Jobs that publish to a batch log
    retain ``2 * batches_per_snapshot`` batches.
    """

    source: str
    output: str
    checkpoint: str
    files_per_batch: int | None = None
    state_partitions: int | None = None
    catch_up_only: bool = False
    batches_per_snapshot: int = 20

    def watch(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Stream Parquet files from the source directory, which may initially be empty."""
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.source)

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append each finalized row to the output table exactly once; see `read_appended`."""
        writer = (
            df.writeStream.outputMode("append")
            .format("parquet")
            .option("path", self.output)
        )
        return self._start(df.sparkSession, writer)

    def publish(self, df: DataFrame) -> StreamingQuery:
        """Write the complete result after each batch; see `batch_log.read_latest_batch`."""
        sink = BatchLog(self.output, (), self.batches_per_snapshot)
        return self.for_each_batch(df, sink.write, "complete")

    def publish_updates(self, df: DataFrame, keys: Sequence[str]) -> StreamingQuery:
        """Write only the rows updated in each batch; see `batch_log.read_latest_rows`."""
        sink = BatchLog(self.output, keys, self.batches_per_snapshot)
        return self.for_each_batch(df, sink.write, "update")

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: OutputMode = "append",
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id)`` for each batch. The handler must be idempotent."""
        writer = df.writeStream.outputMode(mode).foreachBatch(handler)
        return self._start(df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.catch_up_only:
            writer = writer.trigger(availableNow=True)
        with _override_shuffle_partitions(spark, self.state_partitions):
            return writer.start()


def drain(query: StreamingQuery) -> None:
    """Process all available data, then stop the query between batches. Query failures propagate."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def read_appended(spark: SparkSession, output: str, schema: Schema) -> DataFrame:
    """Read all rows committed by `Stream.append`."""
    return read_table(spark, output, schema)


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Override shuffle partitions during query startup, when the session config is copied."""
    with _query_start_lock:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        if partitions:
            spark.conf.set(_SHUFFLE_PARTITIONS, partitions)
        try:
            yield
        finally:
            if partitions:
                spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
