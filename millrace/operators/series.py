"""Window functions for time series aggregated to one row per key and period.

Each key's series is processed by a single task, but its length is bounded by the number of periods
regardless of the raw data volume. For windows over raw rows, see `millrace.operators.large_groups`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import lag, unix_date, when

from millrace.functions import ColumnOrName, as_column


def lag_row(
    value: ColumnOrName, order_by: ColumnOrName, keys: Sequence[str] = ()
) -> Column:
    """Return the previous row's value regardless of any time gap, or null for the first row."""
    return lag(value).over(_ordered_window(keys, order_by))


def lag_period(
    value: ColumnOrName, period: ColumnOrName, keys: Sequence[str] = ()
) -> Column:
    """Return the value at ``period - 1``, or null if that period has no row."""
    period = as_column(period).cast("bigint")
    is_adjacent = lag_row(period, period, keys) == period - 1
    return when(is_adjacent, lag_row(value, period, keys))


def trailing_rows_window(
    num_rows: int, order_by: ColumnOrName, keys: Sequence[str] = ()
) -> WindowSpec:
    """Return a window of up to ``num_rows`` rows ending at the current row."""
    return _ordered_window(keys, order_by).rowsBetween(1 - num_rows, Window.currentRow)


def trailing_days_window(
    num_days: int, date: ColumnOrName, keys: Sequence[str] = ()
) -> WindowSpec:
    """Return a window over the last ``num_days`` calendar days; missing days mean fewer rows."""
    return _ordered_window(keys, unix_date(date)).rangeBetween(
        1 - num_days, Window.currentRow
    )


def _ordered_window(keys: Sequence[str], order_by: ColumnOrName) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order_by)
