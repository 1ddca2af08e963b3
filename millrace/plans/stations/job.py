"""Batch job that builds the current station availability table from raw feed documents."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.stations import feeds
from millrace.sources.storage import join_path
from millrace.sources.tables import read_table, write_table


def run(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write and return every station's latest availability, overwriting existing output.

    ``source`` is a Parquet table with one fetched document per row.
    """
    documents = read_table(spark, source, feeds.DOCUMENTS_SCHEMA)
    availability = feeds.build_availability(
        feeds.get_latest_readings(documents), feeds.get_station_details(documents)
    )
    return write_table(
        availability, join_path(output, "gold", "availability"), mode="overwrite"
    )
