"""Streaming jobs that process incoming taxi trip files."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.clock import parse_year_month, month_start
from millrace.operators.joins import broadcast_if_small
from millrace.plans.taxi import trips as trip
from millrace.plans.taxi.files import (
    SOURCE_COLUMN_NAMES,
    TRIPS_SCHEMA,
    standardize_columns,
)
from millrace.plans.taxi.trips import DROPOFF_ZONE, PICKUP, PICKUP_ZONE
from millrace.plans.taxi.zones import with_zone_names
from millrace.streaming import batch_log, runner
from millrace.streaming.runner import Stream
from millrace.streaming.windows import aggregate_tumbling_windows

_TOTALS_SCHEMA = "n_trips bigint, revenue double"
_ROUTE_KEYS = (PICKUP_ZONE, DROPOFF_ZONE)


def start_clean_trips(
    spark: SparkSession, stream: Stream, zones: DataFrame
) -> StreamingQuery:
    """Append each clean trip, with its borough and duration, to the output table."""
    clean_df = _read_trip_stream(spark, stream).filter(trip.is_clean())
    duration = trip.duration_minutes().alias("duration_min")
    enriched_df = with_zone_names(clean_df, broadcast_if_small(zones))
    return stream.append(
        enriched_df.select(PICKUP, PICKUP_ZONE, "borough", duration, "total_amount")
    )


def read_clean_trips(spark: SparkSession, output: str) -> DataFrame:
    """Read the trips appended by `start_clean_trips`."""
    derived_fields = "borough string, duration_min double"
    schema = f"{PICKUP} timestamp_ntz, {PICKUP_ZONE} bigint, {derived_fields}, total_amount double"
    return runner.read_appended(spark, output, schema)


def start_borough_totals(
    spark: SparkSession, stream: Stream, zones: DataFrame
) -> StreamingQuery:
    """Publish the count and revenue of positive-fare trips per borough after each batch.

    Defaults to one state partition, since there are few boroughs and tasks pre-aggregate their rows.
    """
    paid_trips_df = with_zone_names(
        _filter_positive_fares(_read_trip_stream(spark, stream)),
        broadcast_if_small(zones),
    )
    totals_df = paid_trips_df.groupBy("borough").agg(
        *trip.count_and_revenue_aggregates()
    )
    stream = replace(stream, state_partitions=stream.state_partitions or 1)
    return stream.publish(totals_df)


def read_borough_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest totals published by `start_borough_totals`."""
    return batch_log.read_latest_batch(
        spark, output, f"borough string, {_TOTALS_SCHEMA}"
    )


def start_route_updates(spark: SparkSession, stream: Stream) -> StreamingQuery:
    """After each batch, publish updated totals for routes with new positive-fare trips."""
    totals_df = (
        _filter_positive_fares(_read_trip_stream(spark, stream))
        .groupBy(*_ROUTE_KEYS)
        .agg(*trip.count_and_revenue_aggregates())
    )
    return stream.publish_updates(totals_df, _ROUTE_KEYS)


def read_route_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read each route's latest totals and ``n_updates`` from the `start_route_updates` output."""
    schema = f"{PICKUP_ZONE} bigint, {DROPOFF_ZONE} bigint, {_TOTALS_SCHEMA}"
    return batch_log.read_latest_rows(spark, output, schema, _ROUTE_KEYS)


def start_window_totals(
    spark: SparkSession,
    stream: Stream,
    size: timedelta = timedelta(hours=1),
    delay: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Append the trip count and revenue per pickup zone as each pickup-time window closes.

    Pickups later than their file's month are filtered out. Otherwise one far-future timestamp would
    advance the watermark past every window, and all subsequent trips would be dropped as late.
    """
    is_valid_pickup = month_start(PICKUP) <= parse_year_month("file_month")
    trips_df = _read_trip_stream(spark, stream).filter(is_valid_pickup)
    totals_df = aggregate_tumbling_windows(
        trips_df,
        PICKUP,
        [PICKUP_ZONE],
        trip.count_and_revenue_aggregates(),
        size,
        delay,
    )
    return stream.append(totals_df)


def read_window_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the totals for the windows finalized by `start_window_totals`."""
    schema = f"window_start timestamp_ntz, {PICKUP_ZONE} bigint, {_TOTALS_SCHEMA}"
    return runner.read_appended(spark, output, schema)


def _read_trip_stream(spark: SparkSession, stream: Stream) -> DataFrame:
    source_fields = (f"{name} bigint" for name in SOURCE_COLUMN_NAMES.values())
    return standardize_columns(
        stream.watch(spark, ", ".join([TRIPS_SCHEMA, *source_fields]))
    )


def _filter_positive_fares(trips_df: DataFrame) -> DataFrame:
    return trips_df.filter(col("fare_amount") > 0)
