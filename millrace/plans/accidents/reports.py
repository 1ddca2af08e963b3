"""Accident and casualty reports. Persons with no matching accident are always excluded.

Where possible, persons are pre-aggregated per accident before the join. This makes the join
one-to-one and avoids skew from accidents that involve many persons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    isnotnull,
    zeroifnull,
)

from millrace.functions.bands import bucketize
from millrace.functions.parsing import parse_hour
from millrace.operators.joins import join_skew_adaptive
from millrace.operators.ranking import with_rank
from millrace.operators.series import lag_period
from millrace.operators.statistics import category_counts
from millrace.plans.accidents.tables import accident_date, each_accident, each_person

# Maps each ``grav`` severity code to its count column.
SEVERITY_COLUMNS = {
    1: "n_unhurt",
    2: "n_killed",
    3: "n_hospitalised",
    4: "n_slightly_hurt",
}
SEVERITY_KILLED = 2

# Inclusive lower bound of each age band after the first.
AGE_BAND_BOUNDARIES = (18, 25, 45, 65)


def build_crosstab(facts: DataFrame) -> DataFrame:
    """Count persons and accidents in `person_facts` by weather, road, vehicle and severity."""
    return facts.groupBy("atm", "catr", "catv", "grav").agg(
        count("*").alias("n_persons"), count_distinct("num_acc").alias("n_accidents")
    )


def count_severity_by_weather(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Count persons per weather code, with one column per severity and one for unknown values."""
    count_exprs = [
        *category_counts("grav", SEVERITY_COLUMNS, "n_unknown"),
        count("*").alias("n_persons"),
    ]
    counts_df = each_person(persons, "grav").groupBy("num_acc").agg(*count_exprs)
    sum_exprs = [F.sum(name).alias(name) for name in counts_df.drop("num_acc").columns]
    return (
        each_accident(accidents, "atm")
        .join(counts_df, "num_acc")
        .groupBy("atm")
        .agg(*sum_exprs)
    )


def count_by_weekday_and_hour(accidents: DataFrame) -> DataFrame:
    """Count accidents by weekday (1 is Sunday) and hour. Unparseable values are grouped as null."""
    return (
        each_accident(accidents, "an", "mois", "jour", "hrmn")
        .groupBy(
            dayofweek(accident_date()).alias("accident_weekday"),
            parse_hour("hrmn").alias("accident_hour"),
        )
        .agg(count("*").alias("n_accidents"))
    )


def compute_yearly_trend(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Count accidents and fatalities per year, with the year-over-year change in accidents."""
    prev_count = lag_period("n_accidents", "an")
    change_pct = 100.0 * (col("n_accidents") - prev_count) / prev_count
    yearly_df = _count_casualties_by(accidents, persons, "an")
    return yearly_df.select(
        "an", "n_accidents", "n_killed", change_pct.alias("change_pct")
    )


def rank_departments(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Count accidents, persons and fatalities per department, and add ``accident_rank``."""
    return with_rank(
        _count_casualties_by(accidents, persons, "dep"), "accident_rank", "n_accidents"
    )


def build_road_user_profile(
    accidents: DataFrame,
    persons: DataFrame,
    age_boundaries: Sequence[int] = AGE_BAND_BOUNDARIES,
) -> DataFrame:
    """Count persons and fatalities by age band and road user category."""
    road_users_df = each_person(persons, "catu", "grav", "an_nais")
    joined_df = join_skew_adaptive(
        road_users_df, each_accident(accidents, "an"), ["num_acc"]
    )
    age = col("an").cast("bigint") - col("an_nais")
    return joined_df.groupBy(
        age_band(age, age_boundaries).alias("age_band"), "catu"
    ).agg(*_casualty_aggregates())


def age_band(age: Column, boundaries: Sequence[int]) -> Column:
    """Return an age band label such as '18-24' or '65+', or 'unknown' if null or negative."""
    lower_bounds = [0, *boundaries]
    range_labels = [
        f"{start}-{end - 1}" for start, end in zip(lower_bounds, boundaries)
    ]
    return bucketize(
        age,
        lower_bounds,
        ["unknown", *range_labels, f"{lower_bounds[-1]}+"],
        null_label="unknown",
    )


def _casualty_aggregates() -> list[Column]:
    return [
        count("*").alias("n_persons"),
        count_if(col("grav") == SEVERITY_KILLED).alias("n_killed"),
    ]


def _count_casualties_by(
    accidents: DataFrame, persons: DataFrame, key: str
) -> DataFrame:
    """Count accidents, persons and fatalities per non-null value of the accident column ``key``."""
    counts_df = (
        each_person(persons, "grav").groupBy("num_acc").agg(*_casualty_aggregates())
    )
    return (
        each_accident(accidents.filter(isnotnull(key)), key)
        .join(counts_df, "num_acc", "left")
        .groupBy(key)
        .agg(
            count("*").alias("n_accidents"),
            zeroifnull(F.sum("n_persons")).alias("n_persons"),
            zeroifnull(F.sum("n_killed")).alias("n_killed"),
        )
    )
