"""Queries over ``taxi_trips`` and ``taxi_zones``."""

import logging
import operator
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType

from millrace.functions.clock import (
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    from_epoch_seconds,
)
from millrace.functions.exact import cents
from millrace.operators import statistics
from millrace.operators.cleaning import handle_missing, filter_time_range
from millrace.operators.user_functions import flat_map_rows, map_batches, reduce_by_key
from millrace.plans import catalog
from millrace.plans.taxi import files, job, profile, tips, trends, zones
from millrace.plans.taxi import trips as trip
from millrace.plans.taxi.trips import DROPOFF, MAX_DURATION_MINUTES, PICKUP, PICKUP_ZONE
from millrace.sources.storage import join_path, new_work_dir
from millrace.sources.tables import write_table
from millrace.sources.views import run_sql, list_views

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (PICKUP, PICKUP_ZONE, "total_amount")
OPTIONAL_DEFAULTS = {"passenger_count": 0, "tip_amount": 0, "cbd_congestion_fee": 0}

CARD_TRIPS_SQL = """
    SELECT tpep_pickup_datetime, trip_distance, total_amount
    FROM trips
    WHERE payment_type = :card AND total_amount > 0
"""
ZONE_REVENUE_SQL = """
    WITH totals AS (
        SELECT pu_location_id, count(*) AS n_trips, sum(bigint(rint(total_amount * 100))) AS cents
        FROM trips
        GROUP BY pu_location_id
    )
    SELECT pu_location_id, borough, zone_name, n_trips, cents / 100 AS revenue
    FROM totals LEFT JOIN zones ON location_id = pu_location_id
    ORDER BY revenue DESC NULLS LAST, pu_location_id
"""
HOURLY_TIPS_SQL = """
    WITH totals AS (
        SELECT hour(tpep_pickup_datetime) AS pickup_hour, count(*) AS n_trips,
            count(tip_amount) AS n_tips, sum(bigint(rint(tip_amount * 100))) AS cents
        FROM trips
        WHERE payment_type = :card
        GROUP BY pickup_hour
    )
    -- trunc(2x) - trunc(x) is x to the nearest whole cent, halves away from zero.
    SELECT pickup_hour, n_trips, (2 * cents DIV n_tips - cents DIV n_tips) / 100 AS avg_tip
    FROM totals
    ORDER BY pickup_hour NULLS FIRST
"""


# Raw data profiling


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return ``n`` arbitrary trips. Spark stops scanning once it reaches the limit."""
    return _load_trips(spark, data_dir).limit(n)


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips with passengers: count, distances and the longest trip's total."""
    return profile.summarize_trips(_load_trips(spark, data_dir))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and range of raw distances, fares and totals."""
    return statistics.describe(_load_trips(spark, data_dir), profile.MEASURE_COLUMNS)


def summary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate quartiles of raw distances, fares and totals."""
    return statistics.summarize(_load_trips(spark, data_dir), profile.MEASURE_COLUMNS)


def passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by number of passengers."""
    return profile.count_trips_by_passengers(_load_trips(spark, data_dir))


# Cleaning and enrichment


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with duration, distance in km, fare per km, distance class and validity."""
    derived_columns = [
        "duration_min",
        "distance_km",
        "fare_per_km",
        "distance_class",
        "is_clean",
    ]
    return trip.enrich(_load_trips(spark, data_dir)).select(
        PICKUP, PICKUP_ZONE, "fare_amount", *derived_columns
    )


def distance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short, medium and long trips, and how many of each are removed by cleaning."""
    return profile.count_trips_by_distance_class(_load_trips(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips removed by each cleaning rule."""
    return profile.audit_cleaning_rules(_load_trips(spark, data_dir))


def period_extract(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2024, 2, 1),
) -> DataFrame:
    """Select the main columns of trips picked up in a period, regardless of source file."""
    period_trips = filter_time_range(_load_trips(spark, data_dir), PICKUP, start, end)
    return period_trips.select(
        PICKUP, "trip_distance", PICKUP_ZONE, "tip_amount", "total_amount"
    )


def missing_values(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    defaults: Mapping[str, float] = OPTIONAL_DEFAULTS,
) -> DataFrame:
    """Drop trips missing a required value, and fill missing optional values with defaults."""
    columns = dict.fromkeys([*required, *defaults, "trip_distance"])
    return handle_missing(
        _load_trips(spark, data_dir).select(*columns), required, defaults
    )


def unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, average duration and average fare per kilometre of billed trips."""
    return profile.compute_unit_costs(_load_trips(spark, data_dir))


def fare_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare per kilometre is an outlier for their distance class."""
    trip_columns = [PICKUP, PICKUP_ZONE, "trip_distance", "fare_amount"]
    anomaly_columns = ["distance_class", "fare_per_km", "q1", "q3", "side"]
    return profile.detect_fare_anomalies(_load_trips(spark, data_dir)).select(
        *trip_columns, *anomaly_columns
    )


# Zones and routes


def zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clean trip count, revenue, average tip and average duration per pickup zone."""
    return zones.compute_zone_stats(
        _load_trips(spark, data_dir), _load_zones(spark, data_dir)
    )


def zone_tip_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pickup zones by average tip."""
    return zones.rank_zones_by_tip(zone_stats(spark, data_dir))


def listed_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw revenue for pickup zones present in the zone lookup table."""
    return zones.compute_zone_revenue(
        _load_trips(spark, data_dir), _load_zones(spark, data_dir), how="inner"
    )


def borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw trip count and revenue per pickup borough."""
    return zones.compute_borough_revenue(
        _load_trips(spark, data_dir), _load_zones(spark, data_dir)
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes."""
    return zones.get_top_routes(
        _load_trips(spark, data_dir), _load_zones(spark, data_dir)
    )


def trip_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank billed trips within each pickup zone."""
    return zones.compute_trip_ranks(_load_trips(spark, data_dir))


def ranked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank billed trips within each pickup zone, keeping all columns."""
    return zones.rank_trip_records(_load_trips(spark, data_dir))


def most_expensive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most expensive trips per pickup zone, keeping all columns."""
    return zones.get_most_expensive_records(_load_trips(spark, data_dir))


# Time series


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with its change and a seven-day moving average."""
    return trends.daily_trend(trip.filter_billed_in_month(_load_trips(spark, data_dir)))


def time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and average duration by weekday and hour."""
    return trends.build_time_profile(_load_trips(spark, data_dir))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly trip count and revenue, including hours with no trips."""
    return trends.build_hourly_series(_load_trips(spark, data_dir))


def zone_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily revenue and its moving average over seven calendar days."""
    return trends.compute_zone_moving_average(_load_trips(spark, data_dir))


def zone_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billed trip with its zone's running trip count and revenue."""
    return trends.compute_zone_running_revenue(_load_trips(spark, data_dir))


# SQL queries


def sql_card_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card-paid trips with a positive total."""
    tables = {"trips": _load_trips(spark, data_dir)}
    return run_sql(spark, CARD_TRIPS_SQL, tables, card=trip.PAYMENT_TYPE_CARD)


def sql_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw trip count and revenue per pickup zone, with borough and zone names."""
    tables = {
        "trips": _load_trips(spark, data_dir),
        "zones": _load_zones(spark, data_dir),
    }
    result = run_sql(spark, ZONE_REVENUE_SQL, tables)
    log.info("views of the session: %s", list_views(spark))
    return result


def sql_hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and average tip of card-paid trips by hour of day."""
    tables = {"trips": _load_trips(spark, data_dir)}
    return run_sql(spark, HOURLY_TIPS_SQL, tables, card=trip.PAYMENT_TYPE_CARD)


# Files


def write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier months, then try writing the latest month with each write mode."""
    earlier_trips, latest_trips = _split_latest_month(_load_trips(spark, data_dir))
    write_steps = [
        (mode, latest_trips) for mode in ("append", "ignore", "error", "overwrite")
    ]
    return files.write_batches(
        [("error", earlier_trips), *write_steps], new_work_dir(spark, "trips")
    )


def orc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips as ORC and read them back."""
    path = new_work_dir(spark, "trips-orc")
    return write_table(
        _load_trips(spark, data_dir), path, mode="overwrite", file_format="orc"
    )


def files_compaction(
    spark: SparkSession,
    data_dir: str,
    n_rebalanced_files: int = 8,
    n_compacted_files: int = 2,
) -> DataFrame:
    """Rewrite the trips as evenly sized files, then compact them into fewer files."""
    output = new_work_dir(spark, "trip-layouts")
    return files.rebalance_and_compact(
        _load_trips(spark, data_dir), output, n_rebalanced_files, n_compacted_files
    )


# Tip model


def tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors and tip labels for valid trips."""
    return tips.build_feature_table(_load_trips(spark, data_dir))


def tip_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tip model on all valid trips and return its coefficients and training metrics."""
    return tips.fit_and_summarize(_load_trips(spark, data_dir))


def tip_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest month's tips with a model trained on the earlier months."""
    return tips.fit_and_predict(*_split_latest_month(_load_trips(spark, data_dir)))


def tip_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's predicted tip, with the model's test set metrics."""
    _, predictions = tips.fit_and_evaluate(_load_trips(spark, data_dir))
    return predictions


# Reports from stored tables


def stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean trips by month, then report on times, routes, tips and fare anomalies."""
    output = new_work_dir(spark, "taxi-reports")
    table_path = join_path(output, "silver", "trips")
    files.write_by_pickup_month(
        trip.clean_and_deduplicate(_load_trips(spark, data_dir)), table_path
    )
    return job.run_reports(spark, table_path, _load_zones(spark, data_dir), output)


def period_reports(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2024, 2, 1),
) -> DataFrame:
    """Write billed trips by month, then report a period's daily revenue and most expensive trips."""
    output = new_work_dir(spark, "taxi-period")
    table_path = join_path(output, "silver", "billed_trips")
    files.write_by_pickup_month(
        trip.filter_billed_with_pickup_time(_load_trips(spark, data_dir)), table_path
    )
    zone_lookup = _load_zones(spark, data_dir)
    return job.run_period_reports(
        spark, table_path, zone_lookup, output, start=start, end=end
    )


# Python UDFs


def trip_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's average speed with a vectorized Python function."""
    input_columns = [PICKUP, DROPOFF, "trip_distance"]
    trips = _load_trips(spark, data_dir).select(*input_columns, PICKUP_ZONE)
    return map_batches(trips, speeds_kmh, input_columns, "speed_kmh", DoubleType())


def speeds_kmh(pickups: pa.Array, dropoffs: pa.Array, miles: pa.Array) -> pa.Array:
    """Compute km/h from wall-clock duration; null unless distance and duration are positive."""
    hours = pc.divide(pc.seconds_between(pickups, dropoffs), float(SECONDS_PER_HOUR))
    speeds = pc.divide(pc.multiply(miles, float(trip.KM_PER_MILE)), hours)
    return pc.if_else(pc.and_(pc.greater(miles, 0), pc.greater(hours, 0)), speeds, None)


def trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each trip into one row per clock hour it overlaps, using a Python function."""
    # Passing epoch seconds to Python is much cheaper than serializing datetime objects.
    intervals = _load_trips(spark, data_dir).select(
        to_epoch_seconds(PICKUP).alias("pickup"),
        to_epoch_seconds(DROPOFF).alias("dropoff"),
        PICKUP_ZONE,
    )
    schema = (
        f"{PICKUP} bigint, {PICKUP_ZONE} bigint, hour_start bigint, seconds_in_hour int"
    )
    segments = flat_map_rows(intervals, cut_at_hours, schema)
    return segments.withColumns(
        {name: from_epoch_seconds(name) for name in (PICKUP, "hour_start")}
    )


def cut_at_hours(
    pickup: int | None, dropoff: int | None, zone: int | None
) -> Iterator[tuple]:
    """Yield (pickup, zone, hour start, seconds in hour) per hour of a trip with a valid duration."""
    if pickup is None or dropoff is None:
        return
    if 0 < dropoff - pickup < MAX_DURATION_MINUTES * 60:
        for hour in range(
            pickup - pickup % SECONDS_PER_HOUR, dropoff, SECONDS_PER_HOUR
        ):
            yield pickup, zone, hour, min(dropoff, hour + SECONDS_PER_HOUR) - max(
                pickup, hour
            )


def folded_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue in cents per pickup zone and overall, using a Python reduce function."""
    amounts = _load_trips(spark, data_dir).withColumn(
        "total_cents", cents("total_amount")
    )
    per_zone = reduce_by_key(amounts, [PICKUP_ZONE], "total_cents", operator.add)
    overall = reduce_by_key(per_zone, [], "total_cents", operator.add)
    return per_zone.select(lit("zone").alias("fold_level"), "*").unionByName(
        overall.withColumn("fold_level", lit("all")), allowMissingColumns=True
    )


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.TAXI_TRIPS.load(spark, data_dir)


def _load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.TAXI_ZONES.load(spark, data_dir)


def _split_latest_month(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_latest = col("file_month") == trips.agg(F.max("file_month")).first()[0]
    return trips.filter(~is_latest), trips.filter(is_latest)
