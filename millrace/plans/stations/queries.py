"""Queries over ``station_feeds``."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.layout import ensure_parallelism
from millrace.plans import catalog
from millrace.plans.stations import feeds


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings, deduplicated by station and report time."""
    return feeds.extract_readings(
        ensure_parallelism(catalog.STATION_FEEDS.load(spark, data_dir))
    )


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest availability of every station, with its name and capacity."""
    documents = catalog.STATION_FEEDS.load(spark, data_dir)
    latest_readings = feeds.get_latest_readings(ensure_parallelism(documents))
    return feeds.build_availability(
        latest_readings, feeds.get_station_details(documents)
    )


def bike_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate available bikes by bike type and renting status."""
    return feeds.count_bikes_by_type(
        ensure_parallelism(catalog.STATION_FEEDS.load(spark, data_dir))
    )
