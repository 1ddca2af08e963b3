"""Column profiles, quantiles and contingency tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from millrace.operators.large_groups import BLOCK_WIDTH, accumulate
from millrace.operators.layout import COPIES_COLUMN, collapse_duplicates

# The rank error of an approximate quartile over n values is at most n / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 10_000


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min and max as numbers."""

    def build_aggs(values: Column) -> list[Column]:
        return [
            count(values).alias("n_values"),
            avg(values).alias("mean_value"),
            stddev_samp(values).alias("stddev_value"),
            F.min(values).alias("min_value"),
            F.max(values).alias("max_value"),
        ]

    return _profile(df, columns, build_aggs)


def summarize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact count, min and max, and its approximate quartiles."""

    def build_aggs(values: Column) -> list[Column]:
        return [
            count(values).alias("n_values"),
            F.min(values).alias("min_value"),
            *approximate_quartiles(values),
            F.max(values).alias("max_value"),
        ]

    return _profile(df, columns, build_aggs)


def approximate_quartiles(
    values: Column, accuracy: int = QUARTILE_ACCURACY
) -> list[Column]:
    """Build ``p25``, ``p50`` and ``p75`` aggregates that share one bounded, mergeable sketch."""
    quartiles = percentile_approx(values, [0.25, 0.5, 0.75], accuracy)
    return [
        quartiles[index].alias(name) for index, name in enumerate(["p25", "p50", "p75"])
    ]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Compute exact quantiles of an integer column per group, one column per named probability.

    For n non-null values, quantile p is interpolated at zero-based position p * (n - 1). Spark's
    built-in ``percentile`` holds all of a group's distinct values in one task's memory. Here they
    stay distributed, and their positions are derived from a cumulative count.
    """
    values = col(value_col)
    counts_df = collapse_duplicates(
        df.filter(values.isNotNull()).select(*keys, value_col)
    )
    cumulative_df = accumulate(
        counts_df, keys, values, {"rows": COPIES_COLUMN}, block_width
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (col("total_rows") - 1) * probability
        lower = F.min(when(col("running_rows") > floor(position), values))
        upper = F.min(when(col("running_rows") > ceil(position), values))
        return lower + F.max(position % 1) * (upper - lower)

    return cumulative_df.groupBy(*keys).agg(
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )


def category_counts(
    category_col: str, aliases: Mapping[object, str], other_alias: str
) -> list[Column]:
    """Build the count aggregates for a contingency table, one per category value in ``aliases``.

    A final count, named ``other_alias``, covers nulls and all remaining values. Empty cells are 0.
    """
    values = col(category_col)
    is_other = values.isNull() | ~values.isin(list(aliases))
    return [
        *(count_if(values == value).alias(name) for value, name in aliases.items()),
        count_if(is_other).alias(other_alias),
    ]


def _profile(
    df: DataFrame, columns: Sequence[str], build_aggs: Callable[[Column], list[Column]]
) -> DataFrame:
    """Return one row per column with its ``column_name`` and statistics, in a single pass."""
    column_stats = [
        struct(lit(name).alias("column_name"), *build_aggs(col(name).cast("double")))
        for name in columns
    ]
    return df.agg(array(*column_stats).alias("rows")).select(inline("rows"))
