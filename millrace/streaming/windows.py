"""Event-time window aggregations with watermark-based state eviction."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, pmod, timestamp_seconds

from millrace.functions.clock import to_epoch_seconds, from_epoch_seconds


def aggregate_tumbling_windows(
    events_df: DataFrame,
    time_column: str,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    window_size: timedelta,
    watermark_delay: timedelta,
) -> DataFrame:
    """Aggregate events by ``window_start`` and ``keys``, using a ``timestamp_ntz`` event time.

    A window closes once the maximum event time is ``watermark_delay`` past its end. In append mode
    it is then emitted once, its state is evicted, and late events for it are dropped.
    """
    # Watermarks need an instant, so interpret the wall-clock time as UTC, which has no DST gaps.
    # The watermark starts at 1970: earlier events keep their own windows, but those close with
    # the first window of 1970.
    seconds = col("_seconds")
    window_start = from_epoch_seconds(
        seconds - pmod(seconds, lit(_to_seconds(window_size)))
    )
    window = F.window("_instant", f"{_to_seconds(window_size)} seconds")
    return (
        events_df.filter(isnotnull(time_column))
        .withColumn("_seconds", to_epoch_seconds(time_column))
        .withColumn("_instant", timestamp_seconds(greatest(seconds, lit(0))))
        .withWatermark("_instant", f"{_to_seconds(watermark_delay)} seconds")
        .groupBy(window, window_start.alias("window_start"), *keys)
        .agg(*aggregates)
        .drop("window")
    )


def _to_seconds(duration: timedelta) -> int:
    return duration // timedelta(seconds=1)
