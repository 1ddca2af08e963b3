"""Time series reports for taxi trips."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofweek,
    explode,
    hour,
    lit,
    to_date,
)

from millrace.functions import clock
from millrace.functions.exact import cents, divide_half_up, from_cents, percent
from millrace.operators.large_groups import with_running_totals
from millrace.operators.series import (
    lag_period,
    lag_row,
    trailing_days_window,
    trailing_rows_window,
)
from millrace.plans.taxi import trips as trip
from millrace.plans.taxi.trips import PICKUP, PICKUP_ZONE

MOVING_AVERAGE_DAYS = 7


def daily_trend(
    billed_trips: DataFrame, window_size: int = MOVING_AVERAGE_DAYS
) -> DataFrame:
    """Compute daily trip count and revenue, the change from the previous row and a moving average.

    Days without trips have no row, so the row-based lag and moving average skip them.
    """
    revenue = col("cents")
    prev_revenue = col("previous_cents")
    return (
        _aggregate_daily_totals(billed_trips)
        .withColumn("previous_cents", lag_row("cents", "pickup_date"))
        .select(
            "pickup_date",
            "n_trips",
            from_cents(revenue).alias("revenue"),
            from_cents(prev_revenue).alias("prev_revenue"),
            from_cents(revenue - prev_revenue).alias("revenue_change"),
            percent(revenue - prev_revenue, prev_revenue, 1).alias("change_pct"),
            _moving_average_revenue(
                trailing_rows_window(window_size, "pickup_date")
            ).alias("moving_avg"),
        )
    )


def compute_zone_moving_average(
    trips: DataFrame, window_days: int = MOVING_AVERAGE_DAYS
) -> DataFrame:
    """Compute each zone's daily revenue and its moving average over trailing calendar days.

    Days without trips are excluded from the average.
    """
    window = trailing_days_window(window_days, "pickup_date", [PICKUP_ZONE])
    return _aggregate_daily_totals(
        trip.filter_billed_in_month(trips), PICKUP_ZONE
    ).select(
        PICKUP_ZONE,
        "pickup_date",
        from_cents("cents").alias("revenue"),
        count("cents").over(window).cast("int").alias("n_days"),
        _moving_average_revenue(window).alias("moving_avg"),
    )


def compute_zone_running_revenue(trips: DataFrame) -> DataFrame:
    """Add the zone's running trip count and revenue to each trip, including same-second ties."""
    billed_trips = trip.filter_billed_in_month(trips).select(
        PICKUP_ZONE, PICKUP, "total_amount"
    )
    measures = {"trips": lit(1), "revenue": cents("total_amount")}
    running_totals = with_running_totals(
        billed_trips, [PICKUP_ZONE], clock.to_epoch_seconds(PICKUP), measures
    )
    return running_totals.withColumn("running_revenue", from_cents("running_revenue"))


def build_hourly_series(trips: DataFrame) -> DataFrame:
    """Compute trip count and revenue for every hour of each file month, filling gaps with zero."""
    month_hours = clock.hours_of_month(clock.parse_year_month("file_month"))
    months = trips.select("file_month").distinct()
    hours = months.select(explode(month_hours).alias("hour_start"))
    totals = (
        trip.filter_billed_in_month(trips)
        .groupBy(to_date(PICKUP).alias("day"), hour(PICKUP).alias("hour"))
        .agg(*trip.count_and_revenue_aggregates())
        .select(
            clock.timestamp_at_hour("day", "hour").alias("hour_start"),
            "n_trips",
            "revenue",
        )
    )
    return hours.join(totals, "hour_start", "left").fillna(0, ["n_trips", "revenue"])


def build_time_profile(trips: DataFrame) -> DataFrame:
    """Compute clean trip count, revenue and average minutes by weekday (1 is Sunday) and hour."""
    group_keys = [
        dayofweek(PICKUP).alias("pickup_weekday"),
        hour(PICKUP).alias("pickup_hour"),
    ]
    avg_duration = (avg(trip.duration_tenths()) / 10).alias("avg_duration")
    return (
        trips.filter(trip.is_clean())
        .groupBy(*group_keys)
        .agg(*trip.count_and_revenue_aggregates(), avg_duration)
    )


def compute_monthly_trend(trips: DataFrame) -> DataFrame:
    """Compute monthly trip count and revenue, with the change from the previous calendar month."""
    monthly_totals = trips.groupBy("pickup_month").agg(
        count("*").alias("n_trips"), F.sum(cents("total_amount")).alias("cents")
    )
    month_index = clock.month_index(clock.parse_year_month("pickup_month"))
    revenue = col("cents")
    prev_revenue = col("previous_cents")
    return monthly_totals.withColumn(
        "previous_cents", lag_period("cents", month_index)
    ).select(
        "pickup_month",
        "n_trips",
        from_cents(revenue).alias("revenue"),
        (col("n_trips") - lag_period("n_trips", month_index)).alias("trips_change"),
        percent(revenue - prev_revenue, prev_revenue, 1).alias("revenue_change_pct"),
    )


def _aggregate_daily_totals(billed_trips: DataFrame, *keys: str) -> DataFrame:
    grouped = billed_trips.groupBy(*keys, to_date(PICKUP).alias("pickup_date"))
    return grouped.agg(
        count("*").alias("n_trips"), F.sum(cents("total_amount")).alias("cents")
    )


def _moving_average_revenue(window: WindowSpec) -> Column:
    return from_cents(
        divide_half_up(F.sum("cents").over(window), count("cents").over(window))
    )
