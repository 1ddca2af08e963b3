"""DuckDB reference SQL for the station queries, run against the raw table."""


def _whole(json_expr: str, type_name: str) -> str:
    is_integer = f"json_type({json_expr}) IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(({json_expr})::VARCHAR AS {type_name}) END"


def _extract_json_field(field_name: str, type_name: str) -> str:
    return (
        _whole(f"json_extract(entry, '$.{field_name}')", type_name)
        + f" AS {field_name}"
    )


_ENTRIES_CTES = f"""
WITH arrays AS (
    SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.data.stations[*]')
        AS stations
    FROM station_feeds
), entries AS (
    SELECT *, {_extract_json_field("station_id", "BIGINT")}, {_extract_json_field("last_reported", "BIGINT")},
        {_extract_json_field("num_bikes_available", "INT")}, {_extract_json_field("num_docks_available", "INT")},
        {_extract_json_field("capacity", "INT")},
        CASE json_type(entry, '$.name') WHEN 'VARCHAR' THEN entry ->> '$.name' END AS name
    FROM (
        SELECT poll_id, feed, fetched_at, unnest(stations) AS entry,
            generate_subscripts(stations, 1) AS place
        FROM arrays)
), readings AS (
    SELECT * EXCLUDE (name, capacity) FROM entries
    WHERE feed = 'station_status' AND station_id IS NOT NULL AND last_reported IS NOT NULL
)"""

READINGS = f"""{_ENTRIES_CTES}
SELECT station_id, last_reported, num_bikes_available, num_docks_available,
    count(*) OVER (PARTITION BY station_id, last_reported) AS n_seen
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY station_id, last_reported ORDER BY poll_id DESC, place DESC) = 1"""

AVAILABILITY = f"""{_ENTRIES_CTES}, details AS (
    SELECT station_id, name, capacity FROM entries WHERE feed = 'station_information'
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY fetched_at DESC, poll_id DESC, place DESC) = 1
)
SELECT station_id, name, capacity, last_reported, num_bikes_available, num_docks_available
FROM readings LEFT JOIN details USING (station_id)
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY last_reported DESC, poll_id DESC, place DESC) = 1"""

BIKES_BY_TYPE = f"""{_ENTRIES_CTES}, objects AS (
    SELECT json_extract(entry, '$.is_renting')::VARCHAR AS flag,
        unnest(json_extract(entry, '$.num_bikes_available_types[*]')) AS counts
    FROM readings
), members AS (
    SELECT flag, unnest(json_keys(counts)) AS bike_kind, unnest(json_extract(counts, '$.*')) AS n
    FROM objects
)
SELECT bike_kind,
    CASE WHEN flag IN ('1', 'true') THEN true WHEN flag IN ('0', 'false') THEN false END
        AS is_renting,
    count(*) AS n_observations, avg(bikes) AS avg_bikes, max(bikes) AS max_bikes
FROM (SELECT *, {_whole("n", "BIGINT")} AS bikes FROM members)
WHERE bikes IS NOT NULL GROUP BY ALL"""
