"""DuckDB reference SQL for the taxi queries, run against the raw tables."""

from millrace.plans.duckdb_terms import (
    to_hundredths,
    money_mean,
    money_sum,
    round_divide,
    union_reports,
)

_REVENUE = f"{money_sum('total_amount')} AS revenue"
_FARE_PER_KM = round_divide(
    f"{to_hundredths('fare_amount')} * 100000",
    f"{to_hundredths('trip_distance')} * 160934",
    2,
)
_ZONE_LOOKUP_JOIN = "LEFT JOIN taxi_zones ON location_id = pu_location_id"

_TRIPS_CTES = f"""
WITH enriched AS (
    SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS seconds,
        {round_divide("seconds", "60", 1)} AS duration_min,
        trip_distance * 1.60934::DOUBLE AS distance_km,
        CASE WHEN distance_km > 0 THEN {_FARE_PER_KM} END AS fare_per_km,
        CASE WHEN distance_km < 2 THEN 'courte' WHEN distance_km < 8 THEN 'moyenne'
            ELSE 'longue' END AS distance_class,
        coalesce(duration_min > 0 AND duration_min < 180 AND distance_km > 0 AND fare_amount >= 0,
            false) AS is_clean
    FROM taxi_trips
), clean AS (
    SELECT * FROM enriched WHERE is_clean
), billed AS (
    SELECT *, {to_hundredths("total_amount")} AS cents, tpep_pickup_datetime::DATE AS pickup_date
    FROM taxi_trips
    WHERE total_amount > 0 AND trip_distance > 0
        AND strftime(tpep_pickup_datetime, '%Y-%m') = file_month
)"""

ALL_TRIPS = "SELECT * FROM taxi_trips"

OVERVIEW = """
WITH occupied AS (SELECT * FROM taxi_trips WHERE passenger_count > 0 AND trip_distance > 0)
SELECT count(*) AS n_trips, avg(trip_distance) AS avg_distance, max(trip_distance) AS max_distance,
    max(total_amount) AS max_total,
    max(total_amount) FILTER (trip_distance = (SELECT max(trip_distance) FROM occupied))
        AS longest_trip_total
FROM occupied"""

MEASURE_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count({column}) AS n_values, avg({column}) AS mean_value,
        stddev_samp({column}) AS stddev_value, min({column}) AS min_value, max({column}) AS max_value
    FROM taxi_trips""" for column in ("trip_distance", "fare_amount", "total_amount"))

PASSENGER_COUNTS = (
    "SELECT passenger_count, count(*) AS n_trips FROM taxi_trips GROUP BY ALL"
)

ZONE_SKEW = """
SELECT pu_location_id, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
    count(*) / avg(count(*)) OVER () AS skew_ratio
FROM taxi_trips GROUP BY pu_location_id"""

ENRICHED_TRIPS = f"""{_TRIPS_CTES}
SELECT tpep_pickup_datetime, pu_location_id, fare_amount, duration_min, distance_km, fare_per_km,
    distance_class, is_clean
FROM enriched"""

LABELLED_CLEAN_TRIPS = f"""{_TRIPS_CTES}
SELECT tpep_pickup_datetime, pu_location_id, borough, duration_min, total_amount
FROM clean {_ZONE_LOOKUP_JOIN}"""

DISTANCE_CLASSES = f"""{_TRIPS_CTES}
SELECT distance_class, count(*) AS n_trips, count(*) FILTER (is_clean) AS n_clean,
    count(*) FILTER (NOT is_clean) AS n_removed
FROM enriched GROUP BY distance_class"""

CLEANING_AUDIT = f"""{_TRIPS_CTES}, remaining AS (
    SELECT [count(*), count(*) FILTER (trip_distance > 0),
        count(*) FILTER (trip_distance > 0 AND fare_amount >= 0), count(*) FILTER (is_clean)] AS n
    FROM enriched
)
SELECT *, n_in - n_kept AS n_removed FROM (
    SELECT unnest([1, 2, 3]) AS step_no, unnest(['distance', 'fare', 'duration']) AS step_name,
        unnest(n[1:3]) AS n_in, unnest(n[2:4]) AS n_kept
    FROM remaining)"""

TRIPS_OF_JANUARY_2024 = """
SELECT tpep_pickup_datetime, trip_distance, pu_location_id, tip_amount, total_amount
FROM taxi_trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2024-01'"""

IMPUTED_TRIPS = """
SELECT tpep_pickup_datetime, pu_location_id, total_amount,
    coalesce(passenger_count, 0) AS passenger_count, coalesce(tip_amount, 0) AS tip_amount,
    coalesce(cbd_congestion_fee, 0) AS cbd_congestion_fee, trip_distance
FROM taxi_trips
WHERE tpep_pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL
    AND total_amount IS NOT NULL"""

UNIT_COSTS = f"""{_TRIPS_CTES}
SELECT count(*) AS n_trips, avg(seconds) / 60 AS avg_duration,
    avg({to_hundredths("fare_per_km")}) / 100 AS avg_fare_per_km
FROM enriched WHERE trip_distance > 0 AND total_amount > 0"""

FARE_ANOMALIES = f"""{_TRIPS_CTES}, fenced AS (
    SELECT *, {to_hundredths("fare_per_km")}::DOUBLE AS fare,
        quantile_cont(fare, 0.25) OVER class AS low, quantile_cont(fare, 0.75) OVER class AS high
    FROM clean WINDOW class AS (PARTITION BY distance_class)
)
SELECT tpep_pickup_datetime, pu_location_id, trip_distance, fare_amount, distance_class,
    fare_per_km, low / 100 AS q1, high / 100 AS q3,
    CASE WHEN fare < low THEN 'low' ELSE 'high' END AS side
FROM fenced WHERE greatest(low - fare, fare - high) > 1.5 * (high - low)"""

ZONE_STATS = f"""{_TRIPS_CTES}
SELECT pu_location_id, borough, zone_name, count(*) AS n_trips, {_REVENUE},
    {money_mean("tip_amount")} AS avg_tip, {money_mean("duration_min")} AS avg_duration
FROM clean {_ZONE_LOOKUP_JOIN} GROUP BY pu_location_id, borough, zone_name"""

ZONE_LEADERBOARDS = " UNION ALL ".join(
    f"""(
    SELECT '{ranking}' AS ranking,
        row_number() OVER (ORDER BY {measure} DESC NULLS LAST, pu_location_id NULLS LAST)::INT
            AS rank_no, *
    FROM ({ZONE_STATS}) WHERE n_trips >= {min_trips} QUALIFY rank_no <= 10)"""
    for ranking, measure, min_trips in [
        ("revenue", "revenue", 0),
        ("tip", "avg_tip", 1000),
    ]
)

ZONE_TIP_RANKING = f"""
SELECT pu_location_id, borough, zone_name, n_trips, avg_tip,
    rank() OVER (ORDER BY avg_tip DESC NULLS LAST)::INT AS tip_rank
FROM ({ZONE_STATS})"""

ZONE_REVENUE = f"""
SELECT pu_location_id, borough, zone_name, count(*) AS n_trips, {_REVENUE}
FROM taxi_trips {_ZONE_LOOKUP_JOIN} GROUP BY ALL"""

LISTED_ZONE_REVENUE = f"""
SELECT * FROM ({ZONE_REVENUE}) WHERE pu_location_id IN (SELECT location_id FROM taxi_zones)"""

BOROUGH_REVENUE = f"""
SELECT borough, count(*) AS n_trips, {_REVENUE} FROM taxi_trips {_ZONE_LOOKUP_JOIN} GROUP BY borough"""

TOP_ROUTES = f"""{_TRIPS_CTES}, routes AS (
    SELECT pu_location_id, do_location_id, count(*) AS n_trips
    FROM clean WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n_trips DESC, pu_location_id, do_location_id)::INT AS rank_no,
    pu_location_id, do_location_id, origin.borough AS pu_borough, origin.zone_name AS pu_zone_name,
    goal.borough AS do_borough, goal.zone_name AS do_zone_name, n_trips
FROM routes
LEFT JOIN taxi_zones origin ON origin.location_id = pu_location_id
LEFT JOIN taxi_zones goal ON goal.location_id = do_location_id
QUALIFY rank_no <= 10"""

_RANKED_TRIPS = f"""{_TRIPS_CTES}
SELECT * EXCLUDE (cents, pickup_date), row_number() OVER dearest AS row_no,
    rank() OVER dearest AS rank_no, dense_rank() OVER dearest AS dense_rank_no,
    (sum(cents) OVER whole)::DOUBLE / 100 AS zone_revenue,
    {round_divide("100 * cents", "sum(cents) OVER whole", 3)} AS share_pct
FROM billed
WINDOW whole AS (PARTITION BY pu_location_id),
    dearest AS (PARTITION BY pu_location_id ORDER BY cents DESC)"""

TRIP_RANKS = f"""
SELECT pu_location_id, row_no, total_amount, rank_no, dense_rank_no, zone_revenue, share_pct
FROM ({_RANKED_TRIPS})"""

RANKED_RECORDS = f"SELECT * EXCLUDE (row_no, zone_revenue) FROM ({_RANKED_TRIPS})"

MOST_EXPENSIVE_RECORDS = f"""{_TRIPS_CTES}
SELECT * EXCLUDE (cents, pickup_date),
    row_number() OVER (
        PARTITION BY pu_location_id
        ORDER BY cents DESC, tpep_pickup_datetime, tpep_dropoff_datetime NULLS FIRST,
            passenger_count NULLS FIRST, trip_distance, do_location_id NULLS FIRST,
            payment_type NULLS FIRST, fare_amount NULLS FIRST, tip_amount NULLS FIRST,
            cbd_congestion_fee NULLS FIRST)::INT AS rank_no
FROM billed QUALIFY rank_no <= 3"""

MOST_EXPENSIVE_TRIPS = f"""
SELECT pu_location_id, row_no::INT AS rank_no, borough, zone_name, total_amount, share_pct
FROM ({TRIP_RANKS}) {_ZONE_LOOKUP_JOIN} WHERE row_no <= 3"""

DAILY_TREND = f"""{_TRIPS_CTES}, days AS (
    SELECT pickup_date, count(*) AS n_trips, sum(cents) AS today,
        lag(sum(cents)) OVER (ORDER BY pickup_date) AS previous
    FROM billed GROUP BY pickup_date
)
SELECT pickup_date, n_trips, today::DOUBLE / 100 AS revenue, previous::DOUBLE / 100 AS prev_revenue,
    (today - previous)::DOUBLE / 100 AS revenue_change,
    {round_divide("100 * (today - previous)", "previous", 1)} AS change_pct,
    {round_divide("sum(today) OVER recent", "100 * count(*) OVER recent", 2)} AS moving_avg
FROM days WINDOW recent AS (ORDER BY pickup_date ROWS 6 PRECEDING)"""

MONTHLY_TREND = f"""{_TRIPS_CTES}, months AS (
    SELECT date_trunc('month', tpep_pickup_datetime) AS first_day, count(*) AS n_trips,
        sum({to_hundredths("total_amount")}) AS cents
    FROM (SELECT DISTINCT * FROM clean)
    WHERE strftime(tpep_pickup_datetime, '%Y-%m') IN (SELECT file_month FROM taxi_trips)
    GROUP BY first_day
)
SELECT strftime(this.first_day, '%Y-%m') AS pickup_month, this.n_trips,
    this.cents::DOUBLE / 100 AS revenue, this.n_trips - previous.n_trips AS trips_change,
    {round_divide("100 * (this.cents - previous.cents)", "previous.cents", 1)} AS revenue_change_pct
FROM months this
LEFT JOIN months previous ON previous.first_day = this.first_day - INTERVAL 1 MONTH"""

TIME_PROFILE = f"""{_TRIPS_CTES}
SELECT (dayofweek(tpep_pickup_datetime) + 1)::INT AS pickup_weekday,
    hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS n_trips, {_REVENUE},
    avg(round(duration_min * 10)) / 10 AS avg_duration
FROM clean GROUP BY ALL"""

HOURLY_SERIES = f"""{_TRIPS_CTES}, hours AS (
    SELECT unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT strptime(file_month, '%Y-%m') AS first_day FROM taxi_trips)
)
SELECT hour_start, count(cents) AS n_trips, coalesce(sum(cents), 0)::DOUBLE / 100 AS revenue
FROM hours LEFT JOIN billed ON hour_start = date_trunc('hour', tpep_pickup_datetime)
GROUP BY hour_start"""

ZONE_MOVING_AVERAGE = f"""{_TRIPS_CTES}
SELECT pu_location_id, pickup_date, today::DOUBLE / 100 AS revenue,
    (count(*) OVER recent)::INT AS n_days,
    {round_divide("sum(today) OVER recent", "100 * count(*) OVER recent", 2)} AS moving_avg
FROM (SELECT pu_location_id, pickup_date, sum(cents) AS today FROM billed GROUP BY ALL)
WINDOW recent AS (
    PARTITION BY pu_location_id ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING)"""

ZONE_RUNNING_REVENUE = f"""{_TRIPS_CTES}
SELECT pu_location_id, tpep_pickup_datetime, total_amount, count(*) OVER so_far AS running_trips,
    (sum(cents) OVER so_far)::DOUBLE / 100 AS running_revenue
FROM billed WINDOW so_far AS (PARTITION BY pu_location_id ORDER BY tpep_pickup_datetime)"""

CARD_TRIPS = """
SELECT tpep_pickup_datetime, trip_distance, total_amount
FROM taxi_trips WHERE payment_type = 1 AND total_amount > 0"""

HOURLY_TIPS = f"""
SELECT hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS n_trips,
    {money_mean("tip_amount")} AS avg_tip
FROM taxi_trips WHERE payment_type = 1 GROUP BY pickup_hour"""

TABLE_AFTER_EACH_WRITE = " UNION ALL ".join(
    f"""
    SELECT {step} AS step_no, '{mode}' AS write_mode, {step} = 4 AS refused, count(*) AS n_trips,
        {_REVENUE}
    FROM taxi_trips WHERE file_month {operator} (SELECT max(file_month) FROM taxi_trips)"""
    for step, mode, operator in [
        (1, "error", "<"),
        (2, "append", "<="),
        (3, "ignore", "<="),
        (4, "error", "<="),
        (5, "overwrite", "="),
    ]
)

TIP_MODEL_TRIPS = """
SELECT * FROM taxi_trips
WHERE fare_amount > 0 AND fare_amount < 200 AND trip_distance > 0 AND trip_distance < 100
    AND tip_amount >= 0 AND tip_amount < 100 AND passenger_count >= 1
    AND payment_type IS NOT NULL"""

TIP_FEATURES = f"""
SELECT [trip_distance, fare_amount, passenger_count, payment_type]::DOUBLE[] AS features, tip_amount
FROM ({TIP_MODEL_TRIPS})"""

TRIP_HOURS = """
WITH pieces AS (
    SELECT *, unnest(range(date_trunc('hour', tpep_pickup_datetime), tpep_dropoff_datetime,
        INTERVAL 1 HOUR)) AS hour_start
    FROM taxi_trips
    WHERE date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) BETWEEN 1 AND 10799
)
SELECT tpep_pickup_datetime, pu_location_id, hour_start,
    date_diff('second', greatest(hour_start, tpep_pickup_datetime),
        least(hour_start + INTERVAL 1 HOUR, tpep_dropoff_datetime))::INT AS seconds_in_hour
FROM pieces"""

CENTS_PER_ZONE_AND_OVERALL = f"""
SELECT CASE grouping(pu_location_id) WHEN 0 THEN 'zone' ELSE 'all' END AS fold_level,
    pu_location_id, sum({to_hundredths("total_amount")})::BIGINT AS total_cents
FROM taxi_trips GROUP BY ROLLUP (pu_location_id) HAVING total_cents IS NOT NULL"""

TRIP_SPEEDS = f"""{_TRIPS_CTES}
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pu_location_id,
    CASE WHEN trip_distance > 0 AND seconds > 0 THEN distance_km / (seconds / 3600) END AS speed_kmh
FROM enriched"""

_NORMALIZED_ZONES_CTE = """taxi_zones AS (
    SELECT location_id, nullif(borough, '') AS borough, nullif(zone_name, '') AS zone_name
    FROM main.taxi_zones)"""

_ANOMALY_TOTALS = f"""
SELECT distance_class, side, q1, q3, count(*) AS n_trips, {money_sum("fare_amount")} AS fare_total
FROM ({FARE_ANOMALIES}) GROUP BY ALL"""

_COMBINED_REPORTS = union_reports(
    {
        "taxi_time_profile": TIME_PROFILE,
        "taxi_top_routes": TOP_ROUTES,
        "taxi_zone_tip_ranking": ZONE_TIP_RANKING,
        "taxi_fare_anomalies": _ANOMALY_TOTALS,
    },
    """pickup_weekday, pickup_hour, pu_location_id, do_location_id, distance_class, side, n_trips,
    revenue, avg_duration, rank_no, pu_borough, pu_zone_name, do_borough, do_zone_name, borough,
    zone_name, avg_tip, tip_rank, fare_total, q1, q3""",
)

CLEAN_TRIP_REPORTS = f"""
WITH {_NORMALIZED_ZONES_CTE}, taxi_trips AS (
    SELECT DISTINCT * FROM main.taxi_trips
    WHERE strftime(tpep_pickup_datetime, '%Y-%m') IN (SELECT file_month FROM main.taxi_trips))
{_COMBINED_REPORTS}"""

_REVENUE_REPORTS = union_reports(
    {"daily_trend": DAILY_TREND, "top_trips": MOST_EXPENSIVE_TRIPS},
    """pickup_date, pu_location_id, rank_no, n_trips, revenue, prev_revenue, revenue_change,
    change_pct, moving_avg, borough, zone_name, total_amount, share_pct""",
)

# Setting file_month to '2024-01' on every row restricts both reports to January 2024 pickups.
REPORTS_OF_JANUARY_2024 = f"""
WITH {_NORMALIZED_ZONES_CTE},
    taxi_trips AS (SELECT * REPLACE ('2024-01' AS file_month) FROM main.taxi_trips)
{_REVENUE_REPORTS}"""
