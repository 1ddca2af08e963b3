"""Streaming upserts of rating changes into the silver ratings table."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.plans.ratings.changes import (
    RAW_CHANGES_SCHEMA,
    merge_changes,
    get_merge_target,
)
from millrace.streaming.runner import Stream


def start_rating_merges(spark: SparkSession, stream: Stream) -> StreamingQuery:
    """Merge each micro-batch of changes into the silver ratings table in the output directory.

    The table stores each rating's last change time, so the query is stateless and safely handles
    late or replayed changes.
    """
    changes_df = stream.watch(spark, RAW_CHANGES_SCHEMA)
    target_table = get_merge_target(stream.output)
    return stream.for_each_batch(
        changes_df, lambda batch_df, _: merge_changes(batch_df, target_table)
    )
