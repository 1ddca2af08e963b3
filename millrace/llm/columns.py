"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    sha2,
    struct,
    substring,
    unhex,
    zeroifnull,
)


def wrap_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns, nesting the input in a ``row`` struct to avoid name collisions."""
    return df.select(struct("*").alias("row"), *_alias_columns(working_cols))


def unwrap_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by `wrap_rows` and add results, replacing same-named columns."""
    remaining_cols = dict(result_cols)
    restored_cols = [
        remaining_cols.pop(name.lower(), col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*restored_cols, *_alias_columns(remaining_cols))


def to_utf8_bytes(text_col: str) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def digest(value: Column) -> Column:
    """Hash a string or binary value to 16 bytes for use as a join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
