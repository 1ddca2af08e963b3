"""Reports by zone, borough and route.

Trips are aggregated by zone ID first, so only the small result is joined to the zone lookup table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
)

from millrace.functions.exact import cents, from_cents, mean_money, percent, ratio
from millrace.functions.parsing import null_if_empty
from millrace.operators.joins import JoinType, lookup
from millrace.operators.large_groups import rank_values, with_ranks
from millrace.operators.ranking import top_k, top_n_per_group, with_rank
from millrace.plans.taxi import trips as trip
from millrace.plans.taxi.trips import DROPOFF_ZONE, PICKUP, PICKUP_ZONE

# Rows per leaderboard, minimum trips for a busy zone, and most expensive trips reported per zone.
LEADERBOARD_SIZE = 10
BUSY_ZONE_TRIP_THRESHOLD = 1_000
TOP_TRIPS_PER_ZONE = 3


def nullify_empty_labels(zones: DataFrame) -> DataFrame:
    """Replace empty borough and zone names with null, matching CSV reader behaviour."""
    return zones.withColumns(
        {name: null_if_empty(name) for name in ("borough", "zone_name")}
    )


def with_zone_names(
    df: DataFrame,
    zones: DataFrame,
    join_key: str = PICKUP_ZONE,
    *,
    how: JoinType = "left",
    prefix: str = "",
) -> DataFrame:
    """Add ``borough`` and ``zone_name`` after the zone ID column, with nulls if unmatched."""
    label_cols = ["borough", "zone_name"]
    zone_lookup = zones.select("location_id", *label_cols)
    joined = lookup(df, zone_lookup, join_key, "location_id", how=how, prefix=prefix)
    insert_index = df.columns.index(join_key) + 1
    added_cols = [prefix + name for name in label_cols]
    return joined.select(
        *df.columns[:insert_index], *added_cols, *df.columns[insert_index:]
    )


def compute_zone_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate clean trips by pickup zone: count, revenue, mean tip and mean duration (minutes)."""
    by_zone = trips.filter(trip.is_clean()).groupBy(PICKUP_ZONE)
    stats = by_zone.agg(
        *trip.count_and_revenue_aggregates(),
        mean_money("tip_amount").alias("avg_tip"),
        ratio(F.sum(trip.duration_tenths()), count("*") * 10, 2).alias("avg_duration"),
    )
    return with_zone_names(stats, zones)


def build_leaderboards(
    stats: DataFrame,
    size: int = LEADERBOARD_SIZE,
    busy_threshold: int = BUSY_ZONE_TRIP_THRESHOLD,
) -> DataFrame:
    """Build the 'revenue' and 'tip' (busy zones only) rankings from `compute_zone_stats` output."""

    def build_leaderboard(
        name: str, candidates: DataFrame, metric_col: str
    ) -> DataFrame:
        order = [desc_nulls_last(metric_col), asc_nulls_last(PICKUP_ZONE)]
        return top_k(candidates, order, size).select(lit(name).alias("ranking"), "*")

    busy_zones = stats.filter(col("n_trips") >= busy_threshold)
    return build_leaderboard("revenue", stats, "revenue").unionByName(
        build_leaderboard("tip", busy_zones, "avg_tip")
    )


def rank_zones_by_tip(stats: DataFrame) -> DataFrame:
    """Rank the zones from `compute_zone_stats` by average tip, adding ``tip_rank``."""
    return with_rank(stats.drop("revenue", "avg_duration"), "tip_rank", "avg_tip")


def compute_zone_revenue(
    trips: DataFrame, zones: DataFrame, how: JoinType = "left"
) -> DataFrame:
    """Compute trip count and revenue per pickup zone, ordered by descending revenue.

    An 'inner' join drops zones missing from the lookup table.
    """
    totals = trips.groupBy(PICKUP_ZONE).agg(*trip.count_and_revenue_aggregates())
    enriched = with_zone_names(totals, zones, how=how)
    return enriched.orderBy(desc_nulls_last("revenue"), PICKUP_ZONE)


def compute_borough_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count and revenue per pickup borough, grouping unknown boroughs under null."""
    totals = trips.groupBy(PICKUP_ZONE).agg(
        count("*").alias("n_trips"), F.sum(cents("total_amount")).alias("cents")
    )
    return (
        with_zone_names(totals, zones)
        .groupBy("borough")
        .agg(
            F.sum("n_trips").alias("n_trips"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
    )


def get_top_routes(
    trips: DataFrame, zones: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the (pickup, drop-off) zone pairs with the most clean trips, with both zone names."""
    route_keys = [PICKUP_ZONE, DROPOFF_ZONE]
    has_route = isnotnull(PICKUP_ZONE) & isnotnull(DROPOFF_ZONE)
    by_route = trips.filter(has_route & trip.is_clean()).groupBy(*route_keys)
    routes = top_k(
        by_route.agg(count("*").alias("n_trips")), [desc("n_trips"), *route_keys], size
    )
    for join_key, prefix in zip(route_keys, ["pu_", "do_"]):
        routes = with_zone_names(routes, zones, join_key, prefix=prefix)
    label_cols = ["pu_borough", "pu_zone_name", "do_borough", "do_zone_name"]
    return routes.select("rank_no", *route_keys, *label_cols, "n_trips")


def get_most_expensive_trips(
    billed_trips: DataFrame, zones: DataFrame, top_n: int = TOP_TRIPS_PER_ZONE
) -> DataFrame:
    """Return each zone's highest billed trip totals and their percentage of the zone's revenue.

    Both are derived from counts per zone and total, to avoid sorting or shuffling individual trips.
    """
    counts = _select_zone_and_cents(billed_trips).groupBy(PICKUP_ZONE, "cents").count()
    revenue = counts.groupBy(PICKUP_ZONE).agg(
        F.sum(col("cents") * col("count")).alias("zone_cents")
    )
    repeat_indices = sequence(lit(1), least("count", lit(top_n)))
    candidates = counts.select(PICKUP_ZONE, "cents", explode(repeat_indices))
    top_trips = top_n_per_group(candidates, [PICKUP_ZONE], [desc("cents")], top_n)

    revenue = revenue.withColumnRenamed(PICKUP_ZONE, "zone")
    shares = top_trips.join(revenue, col(PICKUP_ZONE).eqNullSafe(col("zone"))).select(
        PICKUP_ZONE,
        "rank_no",
        from_cents("cents").alias("total_amount"),
        percent("cents", "zone_cents", 3).alias("share_pct"),
    )
    return with_zone_names(shares, zones).select(
        PICKUP_ZONE, "rank_no", "borough", "zone_name", "total_amount", "share_pct"
    )


def get_most_expensive_records(
    trips: DataFrame, top_n: int = TOP_TRIPS_PER_ZONE
) -> DataFrame:
    """Return the full records of each zone's most expensive trips, with ``rank_no``.

    Ties are broken by earliest pickup time.
    """
    order = [desc("total_amount"), PICKUP, *trips.drop("total_amount", PICKUP).columns]
    return top_n_per_group(
        trip.filter_billed_in_month(trips), [PICKUP_ZONE], order, top_n
    )


def rank_trip_records(trips: DataFrame) -> DataFrame:
    """Return full trip records with their per-zone ranks by total amount and revenue share."""
    billed_trips = trip.filter_billed_in_month(trips).withColumn(
        "cents", cents("total_amount")
    )
    share = percent("cents", "group_total", 3).alias("share_pct")
    ranked = with_ranks(billed_trips, [PICKUP_ZONE], "cents")
    return ranked.select(*trips.columns, "rank_no", "dense_rank_no", share)


def compute_trip_ranks(trips: DataFrame) -> DataFrame:
    """Compute each trip's per-zone row number, rank and dense rank by total, and revenue share."""
    return rank_values(
        _select_zone_and_cents(trip.filter_billed_in_month(trips)),
        [PICKUP_ZONE],
        "cents",
    ).select(
        PICKUP_ZONE,
        "row_no",
        from_cents("cents").alias("total_amount"),
        "rank_no",
        "dense_rank_no",
        from_cents("group_total").alias("zone_revenue"),
        percent("cents", "group_total", 3).alias("share_pct"),
    )


def _select_zone_and_cents(billed_trips: DataFrame) -> DataFrame:
    return billed_trips.select(PICKUP_ZONE, cents("total_amount").alias("cents"))
