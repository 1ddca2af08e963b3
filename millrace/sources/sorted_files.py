"""Write globally sorted Parquet files and derive row numbers from their order."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from millrace.functions import ColumnOrName
from millrace.operators.layout import get_shuffle_partitions
from millrace.schemas import from_rows
from millrace.sources.storage import new_work_dir

# Spark pads part numbers to five digits, so files beyond this limit would sort incorrectly by name.
_MAX_FILES = 100_000


def write_sorted(
    df: DataFrame, path: str, order: Sequence[ColumnOrName], files: int | None = None
) -> None:
    """Overwrite ``path`` with Parquet files that are globally sorted when read in file name order.

    Rows are range-partitioned on the full sort key, so a skewed value in the leading column is
    spread across tasks. If ``files`` is omitted, Spark adapts the file count to the data size.
    """
    if files is None and get_shuffle_partitions(df.sparkSession) <= _MAX_FILES:
        partitioned = df.repartitionByRange(*order)
    else:
        partitioned = df.repartitionByRange(
            min(files or _MAX_FILES, _MAX_FILES), *order
        )
    partitioned.sortWithinPartitions(*order).write.parquet(path, mode="overwrite")


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType, row_number_col: str
) -> DataFrame:
    """Read sorted files and prepend a global row number column starting at 1.

    Adding each file's offset to the row index within that file avoids shuffling the rows.
    `write_sorted` caps the file count, which bounds the size of the broadcast offset table.
    """
    df = spark.read.schema(schema).parquet(path)
    file_name = col("_metadata.file_name").alias("_file")
    row_counts = dict(sorted(df.groupBy(file_name).count().collect()))
    file_offsets = zip(row_counts, itertools.accumulate(row_counts.values(), initial=1))
    return (
        df.select("*", file_name, col("_metadata.row_index").alias("_index"))
        .join(
            broadcast(from_rows(spark, file_offsets, "_file string, _first bigint")),
            "_file",
        )
        .select((col("_first") + col("_index")).alias(row_number_col), *schema.names)
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], row_number_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a DataFrame of any size.

    The sorted rows are materialized in the shared work directory, so the numbers are stable
    across reads and task retries.
    """
    path = new_work_dir(df.sparkSession, "numbered")
    write_sorted(df, path, order)
    return read_with_row_numbers(df.sparkSession, path, df.schema, row_number_col)
