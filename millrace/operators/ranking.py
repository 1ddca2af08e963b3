"""Top-k selection and ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, rank

from millrace.functions import ColumnOrName


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows in sort order, with a one-based ``rank_no`` as the first column.

    Each task keeps only its local top ``k`` rows, which avoids a global sort.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("rank_no"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``rank_no``.

    For ``n`` up to 1000, Spark applies the limit in each task before the shuffle, so a large group
    is not sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).filter(col("rank_no") <= n)


def with_rank(
    summary_df: DataFrame, rank_col: str, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank by descending value, nulls last; ties share a rank and leave a gap (1, 1, 3).

    Each group is processed by a single task, which suits aggregated data such as one row per zone
    or commune. To rank raw rows, see `millrace.operators.large_groups.with_ranks`.
    """
    window = Window.partitionBy(*keys).orderBy(desc_nulls_last(value_col))
    return summary_df.withColumn(rank_col, rank().over(window))
