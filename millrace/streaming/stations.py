"""Track current bike station availability from a stream of status documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.plans.stations import feeds
from millrace.sources.tables import materialize
from millrace.streaming.batch_log import read_latest_rows
from millrace.streaming.runner import Stream

_KEY_COLUMNS = ("station_id",)
_AVAILABILITY_SCHEMA = """
    station_id bigint, name string, capacity int, last_reported bigint, num_bikes_available int,
    num_docks_available int
"""


def start_availability(
    spark: SparkSession, stream: Stream, information: DataFrame
) -> StreamingQuery:
    """Publish the latest reading for every station that appears in each micro-batch.

    The state holds one reading per station with no watermark, so late readings are accepted and
    inactive stations are never evicted. The ``information`` documents are parsed once at startup.
    """
    details_df = materialize(feeds.get_station_details(information), "station-details")
    latest_df = feeds.get_latest_readings(stream.watch(spark, feeds.DOCUMENTS_SCHEMA))
    return stream.publish_updates(
        feeds.build_availability(latest_df, details_df), _KEY_COLUMNS
    )


def read_availability(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest availability per station published by `start_availability`."""
    return read_latest_rows(spark, output, _AVAILABILITY_SCHEMA, _KEY_COLUMNS).drop(
        "n_updates"
    )
