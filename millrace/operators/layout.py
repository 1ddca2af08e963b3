"""Helpers for partitioning, caching, and collapsing or expanding duplicate rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
)

from millrace.sources.storage import new_work_dir
from millrace.sources.tables import union_tables, write_table

COPIES_COLUMN = "copies"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised if needed to use every core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context, and unpersist it on exit.

    Lineage is preserved, so partitions on a lost executor are recomputed. A DataFrame that the
    caller has already cached stays cached.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work.

    A gzip file or Parquet row group is read by a single task regardless of its size. A scan that
    already uses most cores is returned unchanged, so large inputs are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > cores / 2 else df.repartition(cores)


def repartition_round_robin(df: DataFrame, num_partitions: int) -> DataFrame:
    """Distribute rows round-robin across ``num_partitions``, regardless of their values.

    Shuffling into few partitions makes each task fetch a large part of the data row by row. In that
    case, rows are instead written to one work directory per partition and read in columnar form.
    """
    if num_partitions > get_shuffle_partitions(df.sparkSession):
        return df.repartition(num_partitions)
    row_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    assigned_df = df.withColumn("_share", pmod(row_index, lit(num_partitions)))
    partition_id = col("_share")
    path = new_work_dir(df.sparkSession, "shares")
    staged_df = write_table(assigned_df, path, partition_by=["_share"], rebalance=False)
    partition_dfs = [
        staged_df.filter(partition_id == i).coalesce(1) for i in range(num_partitions)
    ]
    # Include an empty scan, or Spark would run the union of single-partition inputs in one task.
    return union_tables(
        [*partition_dfs, staged_df.filter(partition_id == num_partitions)]
    ).drop("_share")


def compact_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Coalesce a scan to ``num_partitions``, shuffling only if it has fewer than that."""
    if df.rdd.getNumPartitions() < num_partitions:
        return df.repartition(num_partitions)
    return df.coalesce(num_partitions)


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES_COLUMN))


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Restore the duplicate rows removed by `collapse_duplicates`."""
    return repeat_rows(df, COPIES_COLUMN, "_copy").drop(COPIES_COLUMN, "_copy")


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, chunk: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, with a zero-based copy index in ``index_col``.

    A row's copies are distributed across tasks in chunks, so even billions of copies do not end up
    in a single task or one large array.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    chunk_size = lit(chunk).cast("bigint")
    stride = lit(chunk * num_partitions).cast("bigint")
    count = col(count_col).cast("bigint")
    offset = col(index_col)
    initial_offsets = sequence(lit(0), least(count, stride) - 1, chunk_size)
    chunk_offsets = sequence(offset, count - 1, stride)
    copy_indices = sequence(offset, least(offset + chunk_size, count) - 1)
    return (
        df.filter(count > 0)
        .withColumn(index_col, explode(initial_offsets))
        .repartition(num_partitions, *df.columns, index_col)
        .withColumn(index_col, explode(chunk_offsets))
        .withColumn(index_col, explode(copy_indices))
    )
