"""Data profiling for raw trips: counts, costs and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    broadcast,
    col,
    count,
    count_if,
    struct,
    when,
)

from millrace.functions.exact import from_cents
from millrace.operators.cleaning import CleaningPipeline, FilterStep
from millrace.operators.statistics import exact_quantiles
from millrace.plans.taxi import trips as trip

MEASURE_COLUMNS = ("trip_distance", "fare_amount", "total_amount")

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5


def summarize_trips(trips: DataFrame) -> DataFrame:
    """Summarize occupied trips: count, distances, maximum total and the longest trip's total."""
    longest_trip = F.max(struct("trip_distance", "total_amount"))
    return trips.filter(trip.has_passengers_and_distance()).agg(
        count("*").alias("n_trips"),
        avg("trip_distance").alias("avg_distance"),
        F.max("trip_distance").alias("max_distance"),
        F.max("total_amount").alias("max_total"),
        longest_trip["total_amount"].alias("longest_trip_total"),
    )


def count_trips_by_passengers(trips: DataFrame) -> DataFrame:
    """Count trips by passenger count, sorted ascending with nulls first."""
    counts = trips.groupBy("passenger_count").agg(count("*").alias("n_trips"))
    return counts.orderBy(asc_nulls_first("passenger_count"))


def count_trips_by_distance_class(trips: DataFrame) -> DataFrame:
    """Count total, clean and removed trips per distance class."""
    counts = trips.groupBy(trip.distance_class().alias("distance_class")).agg(
        count("*").alias("n_trips"), count_if(trip.is_clean()).alias("n_clean")
    )
    return counts.withColumn("n_removed", col("n_trips") - col("n_clean"))


def audit_cleaning_rules(trips: DataFrame) -> DataFrame:
    """Count the trips removed by each of the three cleaning rules, applied in order."""
    return CleaningPipeline(
        FilterStep("distance", col("trip_distance") > 0),
        FilterStep("fare", col("fare_amount") >= 0),
        FilterStep("duration", trip.has_plausible_duration()),
    ).audit(trips)


def compute_unit_costs(trips: DataFrame) -> DataFrame:
    """Compute the count, average duration in minutes and average fare per km of billed trips.

    A single aggregation computes all three, so the input is scanned once and needs no caching.
    """
    return trips.filter(trip.is_billed()).agg(
        count("*").alias("n_trips"),
        (avg(trip.duration_seconds()) / 60).alias("avg_duration"),
        from_cents(avg(trip.fare_cents_per_km())).alias("avg_fare_per_km"),
    )


def detect_fare_anomalies(
    trips: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return clean trips whose fare per kilometre is an IQR outlier for their distance class.

    Adds ``distance_class``, ``fare_per_km``, the class's exact ``q1`` and ``q3``, and ``side``
    ('low' or 'high'). Fares are compared in cents, where the quartiles and default bounds are
    exact in floating point, so a trip exactly on a bound is never flagged.
    """
    enriched_trips = trips.filter(trip.is_clean()).withColumns(
        {
            "distance_class": trip.distance_class(),
            "fare_per_km": trip.fare_cents_per_km(),
        }
    )
    quartiles = exact_quantiles(
        enriched_trips, ["distance_class"], "fare_per_km", {"q1": 0.25, "q3": 0.75}
    )
    fare = col("fare_per_km")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    side = when(fare < q1 - margin, "low").when(fare > q3 + margin, "high")
    return (
        enriched_trips.join(
            broadcast(quartiles), "distance_class"
        )  # One row per class.
        .withColumn("side", side)
        .filter(col("side").isNotNull())
        .withColumns({name: from_cents(name) for name in ("fare_per_km", "q1", "q3")})
    )
