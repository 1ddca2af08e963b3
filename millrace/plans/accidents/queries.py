"""Queries over ``accidents``, ``accident_places``, ``accident_vehicles``, ``accident_persons``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import catalog
from millrace.plans.accidents import job, reports
from millrace.sources.json_files import write_json
from millrace.sources.storage import join_path, new_work_dir


def severity_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons by weather and injury severity."""
    return reports.count_severity_by_weather(
        *_load_accidents_and_persons(spark, data_dir)
    )


def by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by weekday and hour of day."""
    return reports.count_by_weekday_and_hour(catalog.ACCIDENTS.load(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly trend in accidents and fatalities."""
    return reports.compute_yearly_trend(*_load_accidents_and_persons(spark, data_dir))


def department_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by accident count."""
    return reports.rank_departments(*_load_accidents_and_persons(spark, data_dir))


def road_user_profile(
    spark: SparkSession,
    data_dir: str,
    age_boundaries: Sequence[int] = reports.AGE_BAND_BOUNDARIES,
) -> DataFrame:
    """Count persons and fatalities by age band and road user category."""
    return reports.build_road_user_profile(
        *_load_accidents_and_persons(spark, data_dir), age_boundaries
    )


def _load_accidents_and_persons(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return catalog.ACCIDENTS.load(spark, data_dir), catalog.ACCIDENT_PERSONS.load(
        spark, data_dir
    )
