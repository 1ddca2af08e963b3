"""Derived trip columns and the filters that select trips for each report.

The filters differ intentionally, and null inputs pass none of them:

* `is_clean` requires a plausible distance, fare and duration, for averages;
* `is_billed` requires a positive distance and total amount, for revenue;
* `in_file_month` excludes late-arriving rows and invalid timestamps, for time series;
* `has_passengers_and_distance` requires a positive distance and at least one passenger.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    rint,
    when,
)

from millrace.functions.bands import bucketize
from millrace.functions.clock import (
    parse_year_month,
    format_year_month,
    month_start,
    seconds_between,
)
from millrace.functions.exact import cents, divide_half_up, from_cents, sum_money

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PICKUP_ZONE = "pu_location_id"
DROPOFF_ZONE = "do_location_id"

# Card payment code, miles-to-kilometres factor, and upper bound for a plausible duration.
PAYMENT_TYPE_CARD = 1
KM_PER_MILE = Fraction("1.60934")
MAX_DURATION_MINUTES = 180

# Distance class labels (short, medium, long) and the lower bounds of the last two, in kilometres.
DISTANCE_CLASSES = ("courte", "moyenne", "longue")
DISTANCE_CLASS_EDGES_KM = (2, 8)

_SECONDS_PER_TENTH_MINUTE = 6


def duration_seconds() -> Column:
    """Return the wall-clock seconds from pickup to drop-off, which may be negative."""
    return seconds_between(PICKUP, DROPOFF)


def duration_tenths() -> Column:
    """Return the duration in tenths of a minute, rounded to an integer."""
    return divide_half_up(duration_seconds(), lit(_SECONDS_PER_TENTH_MINUTE))


def duration_minutes() -> Column:
    """Return the duration in minutes, rounded to one decimal place."""
    return duration_tenths() / 10


def distance_km() -> Column:
    """Convert the metered trip distance from miles to kilometres."""
    return col("trip_distance") * float(KM_PER_MILE)


def distance_class() -> Column:
    """Bucket the distance into `DISTANCE_CLASSES`. Unknown distances are classified as long."""
    return bucketize(
        distance_km(), DISTANCE_CLASS_EDGES_KM, DISTANCE_CLASSES, DISTANCE_CLASSES[-1]
    )


def fare_cents_per_km() -> Column:
    """Return the fare per kilometre in whole cents as a double; null unless distance is positive.

    Outliers that would overflow 64 bits fall back to decimal division, then to double division.
    """
    fare = col("fare_amount")
    miles = col("trip_distance")

    def compute_exact_rate(to_hundredths: Callable[[Column], Column]) -> Column:
        scaled_km = to_hundredths(miles) * KM_PER_MILE.numerator
        return divide_half_up(
            to_hundredths(fare), scaled_km, factor=100 * KM_PER_MILE.denominator
        )

    def to_decimal_hundredths(value: Column) -> Column:
        return (value.cast("decimal(26,2)") * 100).cast("decimal(26,0)")

    max_operand = greatest(F.abs(fare), miles)
    approx_rate = rint(fare / distance_km() * 100)
    rate = (
        when(max_operand < 1e11, compute_exact_rate(cents))
        .when(
            (max_operand < 1e24) & (F.abs(approx_rate) < 1e18),
            compute_exact_rate(to_decimal_hundredths),
        )
        .otherwise(approx_rate)
    )
    return when(miles > 0, rate)


def has_plausible_duration() -> Column:
    """Check that `duration_minutes` is strictly between 0 and `MAX_DURATION_MINUTES`."""
    rounding_margin = _SECONDS_PER_TENTH_MINUTE // 2
    min_seconds = rounding_margin
    max_seconds = MAX_DURATION_MINUTES * 60 - rounding_margin - 1
    # Comparing against the midpoint evaluates the duration once; ``between`` evaluates it twice.
    return (
        F.abs(duration_seconds() - (min_seconds + max_seconds) / 2)
        <= (max_seconds - min_seconds) / 2
    )


def is_clean() -> Column:
    """Check for a positive distance, a non-negative fare (no refunds) and a plausible duration."""
    return (
        (col("trip_distance") > 0)
        & (col("fare_amount") >= 0)
        & has_plausible_duration()
    )


def is_billed() -> Column:
    """Check for a positive distance and a positive total amount."""
    return (col("trip_distance") > 0) & (col("total_amount") > 0)


def in_file_month() -> Column:
    """Check that the pickup time falls within the month of the row's source file."""
    return month_start(PICKUP) == parse_year_month("file_month")


def has_passengers_and_distance() -> Column:
    """Check for a positive distance and at least one passenger."""
    return (col("trip_distance") > 0) & (col("passenger_count") > 0)


def filter_billed_in_month(trips: DataFrame) -> DataFrame:
    """Return billed trips picked up in their file's month, for revenue series and rankings."""
    return trips.filter(is_billed() & in_file_month())


def clean_and_deduplicate(trips: DataFrame) -> DataFrame:
    """Return deduplicated clean trips picked up in a month covered by any source file.

    This keeps late-arriving rows but drops invalid timestamps that match no file month.
    """
    file_months = [
        row.file_month for row in trips.select("file_month").distinct().collect()
    ]
    return trips.filter(
        is_clean() & format_year_month(PICKUP).isin(file_months)
    ).distinct()


def filter_billed_with_pickup_time(trips: DataFrame) -> DataFrame:
    """Return billed trips with a non-null pickup time, including late-arriving rows."""
    return trips.filter(is_billed() & isnotnull(PICKUP))


def enrich(trips: DataFrame) -> DataFrame:
    """Add ``duration_min, distance_km, fare_per_km, distance_class, is_clean`` to every trip."""
    return trips.withColumns(
        {
            "duration_min": duration_minutes(),
            "distance_km": distance_km(),
            "fare_per_km": from_cents(fare_cents_per_km()),
            "distance_class": distance_class(),
            "is_clean": coalesce(is_clean(), lit(False)),
        }
    )


def count_and_revenue_aggregates() -> list[Column]:
    """Return aggregates for ``n_trips`` and ``revenue``, the exact sum of non-null totals."""
    return [count("*").alias("n_trips"), sum_money("total_amount").alias("revenue")]
