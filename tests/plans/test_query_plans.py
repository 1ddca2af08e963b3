"""Physical plan checks for the optimizations that keep queries efficient on large tables."""

import re

import pytest

from millrace.plans.accidents import queries as accidents
from millrace.plans.property_sales import queries as sales
from millrace.plans.ratings import queries as ratings
from millrace.plans.stations import queries as stations
from millrace.plans.taxi import queries as taxi
from millrace.plans.words import queries as words
from tests.helpers import get_data_dir, get_final_plan, settings


@pytest.fixture
def plan_of(spark):
    return lambda query: get_final_plan(query(spark, get_data_dir("sf0.001")))


def get_scanned_columns(plan: str, table_name: str) -> list[set[str]]:
    """Return the set of columns read by each FileScan of the table."""
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}." in line
    ]
    return [set(re.findall(r"(\w+)#", line.split("Batched")[0])) for line in scans]


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        yield


def test_unused_columns_are_pruned(plan_of):
    (trip_columns,) = get_scanned_columns(plan_of(taxi.borough_revenue), "taxi_trips")
    assert trip_columns == {"pu_location_id", "total_amount"}
    assert get_scanned_columns(plan_of(accidents.department_ranking), "accidents") == [
        {"num_acc", "dep"}
    ]


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (taxi.period_extract, "GreaterThanOrEqual(tpep_pickup_datetime"),
        (taxi.sql_card_trips, "EqualTo(payment_type,1)"),
        (ratings.ratings_csv_read, "StringStartsWith(file_name,ratings_)"),
        (stations.readings, "EqualTo(feed,station_status)"),
    ],
)
def test_predicates_are_pushed_down(plan_of, query, pushed):
    assert pushed in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        taxi.describe,
        taxi.unit_costs,
        taxi.trip_ranks,
        taxi.folded_totals,
        taxi.zone_stats,
    ],
)
def test_trips_table_is_scanned_once(plan_of, query):
    assert len(get_scanned_columns(plan_of(query), "taxi_trips")) == 1


@pytest.mark.parametrize(
    "query",
    [
        taxi.fare_anomalies,
        taxi.hourly_series,
        taxi.zone_running_revenue,
        ratings.user_next_rating,
        sales.cleaning_audit,
        stations.bike_kinds,
        words.most_frequent_words,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InArrow|InPandas", plan_of(query)
    )
