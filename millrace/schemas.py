"""Helpers for defining schemas and small DataFrames in Python."""

import functools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Schema = StructType | str


def as_schema(schema: Schema) -> StructType:
    """Parse a DDL string such as ``"id bigint, name string"``, or return a StructType unchanged."""
    return StructType(list(_parse_ddl(schema))) if isinstance(schema, str) else schema


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, that needs no Python worker to read."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@functools.lru_cache
def _parse_ddl(schema: str) -> StructType:
    return StructType.fromDDL(schema)
