"""Cast, filter and deduplicate raw rows, and audit how many rows each step removes."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from millrace.functions.clock import timestamp_ntz_literal
from millrace.functions.parsing import parse
from millrace.operators.layout import COPIES_COLUMN, cached, collapse_duplicates
from millrace.schemas import Schema, as_schema


class MissingColumnError(ValueError):
    """Raised when an input is missing required columns."""


def cast_to_schema(raw_df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name from a DataFrame of strings and cast them.

    Unparseable values become null; their rows are kept.
    """
    schema = as_schema(schema)
    missing = [name for name in schema.names if name not in raw_df.columns]
    if missing:
        raise MissingColumnError(f"the input lacks {missing}; it has {raw_df.columns}")

    string_cols, cast_cols = [], []
    for field in schema:
        columns = string_cols if isinstance(field.dataType, StringType) else cast_cols
        columns.append(parse(field.name, field.dataType).alias(field.name))
    # Predicate pushdown would repeat a cast in every downstream filter on it. Filters cannot be
    # pushed through a generator, so each value is cast once; string filters still reach the scan.
    pushdown_barrier = [inline(array(struct(*cast_cols)))] if cast_cols else []
    return raw_df.select(*string_cols, *pushdown_barrier).select(*schema.names)


def handle_missing(
    df: DataFrame,
    required_cols: Sequence[str],
    defaults: Mapping[str, float | str | bool],
) -> DataFrame:
    """Drop rows missing a required value, and fill other missing values from ``defaults``.

    Null and NaN both count as missing.
    """
    complete_df = df.dropna(subset=list(required_cols))
    return complete_df.fillna(dict(defaults)) if defaults else complete_df


def filter_time_range(
    df: DataFrame, time_col: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep rows in the half-open interval ``[start, end)``, so adjacent ranges do not overlap.

    Pass None to leave either side unbounded.
    """
    if start is not None:
        df = df.filter(col(time_col) >= timestamp_ntz_literal(start))
    return df if end is None else df.filter(col(time_col) < timestamp_ntz_literal(end))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep the row with the greatest ``by`` values for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result does not depend on row order. Using an
    aggregation instead of a window lets each task keep one row per key before the shuffle, and
    supports streaming. ``count_as`` names an optional column with the input row count per key.
    """
    order_cols = [*by, *(name for name in df.columns if name not in (*keys, *by))]
    count_aggs = [count("*").alias(count_as)] if count_as else []
    if len(order_cols) == 1:
        # A numeric max uses a hash aggregate, whereas a struct max requires a sort.
        deduped_df = df.groupBy(*keys).agg(
            F.max(order_cols[0]).alias(order_cols[0]), *count_aggs
        )
    else:
        deduped_df = df.groupBy(*keys).agg(
            F.max(struct(*order_cols)).alias("_best"), *count_aggs
        )
        deduped_df = deduped_df.select("*", "_best.*")
    return deduped_df.select(*df.columns, *([count_as] if count_as else []))


@dataclass(frozen=True, eq=False)
class FilterStep:
    """A cleaning step that keeps the rows for which the condition is true."""

    name: str
    condition: Column


@dataclass(frozen=True)
class DeduplicateStep:
    """A cleaning step that removes exact duplicate rows."""

    name: str


class CleaningPipeline:
    """An ordered list of named cleaning steps that produces both the clean rows and the audit."""

    def __init__(self, *steps: FilterStep | DeduplicateStep) -> None:
        self._steps = steps
        self._drops_repeats = any(isinstance(step, DeduplicateStep) for step in steps)

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every step. Filters run first to reduce the shuffle."""
        filtered_df = self._filter(df)
        return filtered_df.distinct() if self._drops_repeats else filtered_df

    def audit(self, df: DataFrame) -> DataFrame:
        """Compute ``step_no, step_name, n_in, n_kept, n_removed`` for each step in one pass."""
        return self._audit(self._with_copies(df))

    @contextmanager
    def audited(self, df: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the clean rows and the audit, which share one input scan within the context."""
        with cached(self._with_copies(df)) as counted_df:
            yield self._filter(counted_df).drop(COPIES_COLUMN), self._audit(counted_df)

    def _filter(self, df: DataFrame) -> DataFrame:
        for step in self._steps:
            if isinstance(step, FilterStep):
                df = df.filter(step.condition)
        return df

    def _with_copies(self, df: DataFrame) -> DataFrame:
        return (
            collapse_duplicates(df)
            if self._drops_repeats
            else df.withColumn(COPIES_COLUMN, lit(1))
        )

    def _audit(self, counted_df: DataFrame) -> DataFrame:
        # remaining[n] is the number of copies of a distinct row left after n steps.
        remaining = [col(COPIES_COLUMN)]
        for step in self._steps:
            if isinstance(step, FilterStep):
                remaining.append(when(step.condition, remaining[-1]).otherwise(0))
            else:
                remaining.append(least(remaining[-1], lit(1)))
        totals_df = counted_df.agg(
            array(*(zeroifnull(F.sum(n)) for n in remaining)).alias("left")
        )
        audit_rows = [
            struct(
                lit(step_no).alias("step_no"),
                lit(step.name).alias("step_name"),
                col("left")[step_no - 1].alias("n_in"),
                col("left")[step_no].alias("n_kept"),
            )
            for step_no, step in enumerate(self._steps, start=1)
        ]
        audit_df = totals_df.select(inline(array(*audit_rows)))
        return audit_df.withColumn("n_removed", col("n_in") - col("n_kept"))
