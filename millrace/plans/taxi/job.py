"""Taxi jobs. Each overwrites its own part of the output directory and returns its result.

``source`` is a directory of monthly Parquet or CSV files, ``stored`` is the path of a trip table
partitioned by pickup month, and ``zone_list`` is the path of the zone lookup CSV. Periods run from
``start`` (inclusive) to ``end`` (exclusive).
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.functions.exact import sum_money
from millrace.ml.regression import NothingToLearnError
from millrace.operators.cleaning import filter_time_range
from millrace.plans.steps import union_reports, write_reports
from millrace.plans.taxi import profile, tips, trends
from millrace.plans.taxi import trips as trip
from millrace.plans.taxi import zones as by_zone
from millrace.plans.taxi.files import (
    TRIPS_SCHEMA,
    read_period,
    read_trips,
    read_zones,
    write_by_pickup_month,
)
from millrace.plans.taxi.trips import PICKUP, PICKUP_ZONE
from millrace.schemas import as_schema
from millrace.sources.csv_files import write_report
from millrace.sources.storage import join_path, temporary_work
from millrace.sources.tables import write_table
from millrace.sources.verify import verify_write

log = logging.getLogger(__name__)

_REPORT_COLUMNS = """
    pickup_weekday pickup_hour pu_location_id do_location_id distance_class side n_trips revenue
    avg_duration rank_no pu_borough pu_zone_name do_borough do_zone_name borough zone_name avg_tip
    tip_rank fare_total q1 q3
"""
_PERIOD_COLUMNS = """
    pickup_date pu_location_id rank_no n_trips revenue prev_revenue revenue_change change_pct
    moving_avg borough zone_name total_amount share_pct
"""


def run_history(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest all monthly files, regardless of schema, into one typed and verified bronze table.

    Values are not cleaned or modified. The job fails if a value cannot be cast losslessly.
    """
    trips = read_trips(spark, source).select(*as_schema(TRIPS_SCHEMA).names)
    path = join_path(output, "bronze", "trips")
    # Each task reads only a few files, so partitioning by file month needs no shuffle.
    bronze_trips = write_table(
        trips, path, mode="overwrite", partition_by=["file_month"], rebalance=False
    )
    verify_write(trips, path, ["file_month"])
    return bronze_trips


def run_months(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write all clean trips partitioned by pickup month, and report the month-over-month change.

    Rows are deduplicated. Late-arriving rows count toward their pickup month if a source file
    covers that month, which excludes rows with out-of-range timestamps.
    """
    clean_trips = trip.clean_and_deduplicate(read_trips(spark, source))
    silver_trips = write_by_pickup_month(
        clean_trips, join_path(output, "silver", "trips")
    )
    path = join_path(output, "gold", "monthly_trend")
    return write_report(
        trends.compute_monthly_trend(silver_trips), path, ["pickup_month"]
    )


def run_billed(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write billed trips partitioned by pickup month, for revenue reports over any period."""
    billed_trips = trip.filter_billed_with_pickup_time(read_trips(spark, source))
    return write_by_pickup_month(
        billed_trips, join_path(output, "silver", "billed_trips")
    )


def run_reports(
    spark: SparkSession,
    stored: str,
    zones: DataFrame,
    output: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Write the time profile, busiest routes, tip ranking and fare anomalies of stored clean trips.

    Reads only the period's partitions. Anomalous trips are written in full as Parquet. Returns the
    union of the other reports, as read back, and the anomalies aggregated by distance class and side.
    """
    trips = read_period(spark, stored, start, end)
    zones = by_zone.nullify_empty_labels(zones)
    tip_ranking = by_zone.rank_zones_by_tip(by_zone.compute_zone_stats(trips, zones))
    report_specs = {
        "taxi_time_profile": (
            trends.build_time_profile(trips),
            ["pickup_weekday", "pickup_hour"],
        ),
        "taxi_top_routes": (by_zone.get_top_routes(trips, zones), ["rank_no"]),
        "taxi_zone_tip_ranking": (tip_ranking, ["tip_rank", PICKUP_ZONE]),
    }
    reports = write_reports(spark, output, report_specs)
    path = join_path(output, "gold", "taxi_fare_anomalies")
    anomalies = write_table(
        profile.detect_fare_anomalies(trips), path, mode="overwrite"
    )
    reports["taxi_fare_anomalies"] = anomalies.groupBy(
        "distance_class", "side", "q1", "q3"
    ).agg(count("*").alias("n_trips"), sum_money("fare_amount").alias("fare_total"))
    return union_reports(reports, _REPORT_COLUMNS)


def run_period_reports(
    spark: SparkSession,
    stored: str,
    zones: DataFrame,
    output: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Write a period's daily revenue and most expensive trips per zone from stored billed trips.

    Reads only the period's partitions. Returns the union of both reports, as read back.
    """
    billed_trips = read_period(spark, stored, start, end)
    zones = by_zone.nullify_empty_labels(zones)
    report_specs = {
        "daily_trend": (trends.daily_trend(billed_trips), ["pickup_date"]),
        "top_trips": (
            by_zone.get_most_expensive_trips(billed_trips, zones),
            [PICKUP_ZONE, "rank_no"],
        ),
    }
    return union_reports(write_reports(spark, output, report_specs), _PERIOD_COLUMNS)


def run_daily_trend(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Report daily revenue with its change and moving average."""
    trend = trends.daily_trend(_read_billed_trips(spark, source, start, end))
    return write_report(
        trend, join_path(output, "gold", "daily_trend"), ["pickup_date"]
    )


def run_zone_report(
    spark: SparkSession, source: str, zone_list: str, output: str
) -> DataFrame:
    """Write statistics for each pickup zone, and report the top zones by revenue and tips."""
    trips = read_trips(spark, source)
    stats = by_zone.compute_zone_stats(trips, read_zones(spark, zone_list))
    stats = write_table(
        stats, join_path(output, "gold", "zone_stats"), mode="overwrite"
    )

    n_raw = trips.count()
    n_clean = stats.agg(F.sum("n_trips")).first()[0] or 0
    log.info("trips: %d raw rows, %d kept, %d removed", n_raw, n_clean, n_raw - n_clean)
    path = join_path(output, "gold", "zone_leaderboards")
    return write_report(by_zone.build_leaderboards(stats), path, ["ranking", "rank_no"])


def run_dearest_trips(
    spark: SparkSession,
    source: str,
    zone_list: str,
    output: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Report each zone's most expensive trips with their share of the zone's revenue."""
    billed_trips = _read_billed_trips(spark, source, start, end)
    top_trips = by_zone.get_most_expensive_trips(
        billed_trips, read_zones(spark, zone_list)
    )
    path = join_path(output, "gold", "dearest_trips")
    return write_report(top_trips, path, [PICKUP_ZONE, "rank_no"])


def run_tip_model(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Fit, evaluate and save the tip model, then write every valid trip with its prediction."""
    with temporary_work(spark):
        model, predictions = tips.fit_and_evaluate(read_trips(spark, source))
        if predictions.filter(col("subset") == "train").isEmpty():
            raise NothingToLearnError(
                f"{source} has no usable trips to learn tips from"
            )
        model.write().overwrite().save(join_path(output, "models", "tip"))
        return write_table(
            predictions, join_path(output, "gold", "predicted_tips"), mode="overwrite"
        )


def _read_billed_trips(
    spark: SparkSession, source: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    return trip.filter_billed_in_month(
        filter_time_range(read_trips(spark, source), PICKUP, start, end)
    )
