"""Read and write columnar tables in Parquet (the default) or ORC."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.schemas import Schema, as_schema, from_rows
from millrace.sources.storage import (
    exists,
    hadoop_path,
    join_path,
    temporary_work,
    new_work_dir,
)

WriteMode = Literal["error", "append", "ignore", "overwrite"]
FileFormat = Literal["parquet", "orc"]

_FILE_PATH_COLUMN = "_metadata.file_path"
_FOOTER_READER_THREADS = 16


class TableExistsError(FileExistsError):
    """Raised when a write in ``error`` mode targets an existing table, which is left unchanged."""


@dataclass(frozen=True)
class RawTable:
    """A source table stored as ``<name>.parquet`` in a data directory.

    Declaring the schema avoids a Spark job for schema inference.
    """

    name: str
    schema: str | None = None

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        return reader.parquet(join_path(data_dir, f"{self.name}.parquet"))


def read_table(
    spark: SparkSession, path: str, schema: Schema, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Read a table with an explicit schema.

    The schema also applies to partition columns, so ``code=01`` is read as the string '01' rather
    than the integer 1. It also allows an empty table to be read.
    """
    schema = as_schema(schema)
    return (
        spark.read.schema(schema).format(file_format).load(path).select(*schema.names)
    )


def read_evolving(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files with different schemas into a single DataFrame.

    Missing columns are filled with nulls, and numeric columns are promoted to the widest type.
    """
    return union_tables(read_grouped_by_schema(spark, paths, list_files(spark, *paths)))


def list_files(spark: SparkSession, *paths: str) -> list[str]:
    """Return the sorted URIs of the data files that a scan of ``paths`` would read."""
    files_df = (
        spark.read.format("binaryFile").load(list(paths)).select(_FILE_PATH_COLUMN)
    )
    return sorted(row[0] for row in files_df.collect())


def read_grouped_by_schema(
    spark: SparkSession, paths: Sequence[str], files: Sequence[str]
) -> list[DataFrame]:
    """Return one DataFrame per distinct Parquet schema in ``files``, as listed by `list_files`."""
    with ThreadPoolExecutor(_FOOTER_READER_THREADS) as pool:
        footer_schemas = list(pool.map(partial(_read_footer_schema, spark), files))
    files_by_schema = defaultdict(list)
    for file, footer_schema in zip(files, footer_schemas):
        files_by_schema[footer_schema].append(file)

    def read_group(group_files: list[str]) -> DataFrame:
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(group_files[0]))
        reader = spark.read.schema(spark.read.parquet(escaped_path).schema)
        return reader.parquet(*paths).filter(col(_FILE_PATH_COLUMN).isin(group_files))

    return [read_group(group_files) for group_files in files_by_schema.values()]


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    if not tables:
        raise FileNotFoundError("the input has no data files")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def read_partitions(
    spark: SparkSession, path: str, names: Iterable[str], schema: Schema
) -> DataFrame:
    """Read the named partitions of a table without listing any other partition directory."""
    schema = as_schema(schema)
    partition_dirs = [join_path(path, name) for name in sorted(names)]
    if not partition_dirs:
        return from_rows(spark, [], schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*partition_dirs).select(*schema.names)


def read_partition(
    spark: SparkSession, path: str, schema: Schema, column: str, value: int | str | None
) -> DataFrame:
    """Read one partition of a table, or return an empty DataFrame if the partition is missing.

    Filtering the whole table returns the same rows but lists every partition's files first. That
    fallback is only used for null and for values that Spark may have escaped in the directory name.
    """
    if value is None or not str(value).isalnum():
        return read_table(spark, path, schema).filter(col(column).eqNullSafe(value))
    name = f"{column}={value}"
    is_missing = not exists(spark, join_path(path, name)) and exists(spark, path)
    return read_partitions(spark, path, [] if is_missing else [name], schema)


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: WriteMode = "error",
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Write a table partitioned by ``partition_by`` and return a DataFrame that reads it back.

    Rows are rebalanced on the partition columns, so Spark writes a small partition as one file and
    splits a large one across tasks by size. Disabling ``rebalance`` avoids that shuffle, but each
    task then writes a file to every partition it has rows for.
    """
    output_df = (
        df.hint("rebalance", *map(col, partition_by))
        if partition_by and rebalance
        else df
    )
    writer = (
        output_df.write.format(file_format).mode(mode).partitionBy(list(partition_by))
    )
    try:
        writer.option("partitionOverwriteMode", "static").save(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_ALREADY_EXISTS":
            raise TableExistsError(path) from error
        raise
    return read_table(df.sparkSession, path, df.schema, file_format)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared work directory so that it survives executor loss."""
    return write_table(df, new_work_dir(df.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete the work directories that it created."""
    path = new_work_dir(spark, label)
    with temporary_work(spark):
        return write_table(build(), path)


def _read_footer_schema(spark: SparkSession, file: str) -> str:
    """Read the schema from a Parquet footer, as Spark's schema merging fails on differing types."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    file_system, file_path = hadoop_path(spark, unquote(file))
    footer = reader.readFooter(file_system.getConf(), file_path)
    return footer.getFileMetaData().getSchema().toString()
