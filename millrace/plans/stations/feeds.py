"""Parse General Bikeshare Feed Specification (GBFS) station status and information feeds.

Each input row is one fetched document. Malformed documents are skipped, and missing or wrongly
typed fields become null. All transformations also support streaming input, except that the
station details must be a static DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, isnotnull

from millrace.functions import variants
from millrace.operators.cleaning import deduplicate_by_key
from millrace.sources.json_files import explode_json_array

DOCUMENTS_SCHEMA = (
    "poll_id bigint, feed string, fetched_at timestamp_ntz, payload string"
)
STATUS_FEED = "station_status"
INFORMATION_FEED = "station_information"

_COUNTS_SCHEMA = "num_bikes_available int, num_docks_available int"


def extract_readings(documents: DataFrame) -> DataFrame:
    """Keep the last status entry per station and report time, counting entries in ``n_seen``."""
    key_columns = ["station_id", "last_reported"]
    order_columns = ["poll_id", "place"]
    entries = _parse_status_entries(documents, _COUNTS_SCHEMA)
    return deduplicate_by_key(
        entries, key_columns, by=order_columns, count_as="n_seen"
    ).drop(*order_columns)


def get_latest_readings(documents: DataFrame) -> DataFrame:
    """Return each station's latest counts by report time, even if polls arrive out of order."""
    entries = _parse_status_entries(documents, _COUNTS_SCHEMA)
    latest = deduplicate_by_key(
        entries, ["station_id"], by=["last_reported", "poll_id", "place"]
    )
    return latest.drop("poll_id", "place")


def get_station_details(documents: DataFrame) -> DataFrame:
    """Return each station's most recently fetched ``name`` and ``capacity``."""
    # Parse the name as a variant, because a string field would also accept numbers and objects.
    entries = _entries(documents, INFORMATION_FEED, "name variant, capacity int")
    details = entries.withColumn("name", variants.text("name"))
    latest = deduplicate_by_key(
        details, ["station_id"], by=["fetched_at", "poll_id", "place"]
    )
    return latest.select("station_id", "name", "capacity")


def build_availability(latest_readings: DataFrame, details: DataFrame) -> DataFrame:
    """Left join the latest readings to the station details. Unknown stations get null details."""
    reading_columns = latest_readings.drop("station_id").columns
    return latest_readings.join(details, "station_id", "left").select(
        *details.columns, *reading_columns
    )


def count_bikes_by_type(documents: DataFrame) -> DataFrame:
    """Aggregate available bikes by bike type and renting status, over all status entries.

    Each network defines its own bike types and encodes flags as numbers or booleans, so both
    fields are read as variants.
    """
    entries = _parse_status_entries(
        documents, "is_renting variant, num_bikes_available_types variant"
    )
    counts_by_type = variants.as_object_array("num_bikes_available_types")
    observations = (
        entries.withColumn("is_renting", variants.as_boolean("is_renting"))
        .select("is_renting", explode(counts_by_type).alias("counts"))
        .select("is_renting", explode("counts").alias("bike_kind", "bikes"))
        .withColumn("bikes", variants.as_bigint("bikes"))
    )
    stats_by_type = observations.groupBy("bike_kind", "is_renting").agg(
        count("bikes").alias("n_observations"),
        avg("bikes").alias("avg_bikes"),
        F.max("bikes").alias("max_bikes"),
    )
    return stats_by_type.filter(col("n_observations") > 0)


def _entries(documents: DataFrame, feed: str, fields_ddl: str) -> DataFrame:
    """Return one feed's entries that have a station id, parsing only the requested fields."""
    feed_documents = documents.filter(col("feed") == feed).select(
        "poll_id", "fetched_at", "payload"
    )
    entries = explode_json_array(
        feed_documents, "payload", "data.stations", f"station_id bigint, {fields_ddl}"
    )
    return entries.filter(isnotnull("station_id"))


def _parse_status_entries(documents: DataFrame, fields_ddl: str) -> DataFrame:
    entries = _entries(documents, STATUS_FEED, f"last_reported bigint, {fields_ddl}")
    return entries.filter(isnotnull("last_reported")).drop("fetched_at")
