"""Read source trip and zone files, and manage the file layout of trip tables."""

from collections.abc import Sequence
from datetime import datetime
from fnmatch import fnmatch

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_substr, zeroifnull

from millrace.functions.clock import parse_year_month, format_year_month
from millrace.functions.exact import cents, from_cents, sum_money
from millrace.functions.parsing import cast_lossless
from millrace.operators.cleaning import filter_time_range
from millrace.operators.layout import compact_partitions, repartition_round_robin
from millrace.plans.taxi.trips import (
    DROPOFF_ZONE,
    PICKUP,
    PICKUP_ZONE,
    count_and_revenue_aggregates,
)
from millrace.schemas import as_schema, from_rows
from millrace.sources.csv_files import MULTILINE_DIALECT, read_csv, read_csv_layouts
from millrace.sources.storage import join_path, temporary_work
from millrace.sources.tables import (
    TableExistsError,
    WriteMode,
    list_files,
    read_grouped_by_schema,
    read_table,
    union_tables,
    write_table,
)
from millrace.sources.verify import VerificationError, fingerprint

TRIPS_SCHEMA = """
    tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint,
    trip_distance double, pu_location_id bigint, do_location_id bigint, payment_type int,
    fare_amount double, tip_amount double, total_amount double, cbd_congestion_fee double,
    file_month string
"""
ZONES_SCHEMA = (
    "location_id bigint, borough string, zone_name string, service_zone string"
)

# Names of the two zone columns in the public monthly files.
SOURCE_COLUMN_NAMES = {PICKUP_ZONE: "PULocationID", DROPOFF_ZONE: "DOLocationID"}

_FILE_MONTH_PATTERN = (
    r"(?<=file_month=)[0-9]{4}-[0-9]{2}|[0-9]{4}-[0-9]{2}(?=\.[a-z0-9.]+$)"
)
_CSV_GLOB = "*.csv*"


def read_trips(spark: SparkSession, *paths: str) -> DataFrame:
    """Read monthly Parquet and CSV files, conforming column names and types to `TRIPS_SCHEMA`.

    Files may differ in columns, column order and numeric types. The result has the union of their
    columns. The job fails if a value cannot be cast losslessly to its declared type.
    """
    schema = as_schema(TRIPS_SCHEMA)
    files = list_files(spark, *paths)
    parquet_files = [
        file for file in files if not fnmatch(file.rpartition("/")[2], _CSV_GLOB)
    ]
    dfs = read_grouped_by_schema(spark, paths, parquet_files)
    if len(parquet_files) < len(files):
        dfs += read_csv_layouts(
            spark, list(paths), schema.names, file_pattern=_CSV_GLOB
        )

    def cast_to_schema(df: DataFrame) -> DataFrame:
        known_fields = [field for field in df.schema if field.name in schema.names]
        return df.withColumns(
            {f.name: cast_lossless(f, schema[f.name].dataType) for f in known_fields}
        )

    return union_tables(
        [
            from_rows(spark, [], schema),
            *(cast_to_schema(standardize_columns(df)) for df in dfs),
        ]
    )


def read_period(
    spark: SparkSession, table_path: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Read the trips picked up in a period, using partition pruning on ``pickup_month``."""
    trips = read_table(spark, table_path, f"{TRIPS_SCHEMA}, pickup_month string")
    first_day = parse_year_month("pickup_month").cast("timestamp_ntz")
    first_month = start and datetime(start.year, start.month, 1)
    pruned_trips = filter_time_range(
        trips.withColumn("first_day", first_day), "first_day", first_month, end
    )
    return filter_time_range(pruned_trips.drop("first_day"), PICKUP, start, end)


def write_by_pickup_month(trips: DataFrame, path: str) -> DataFrame:
    """Overwrite a trip table, partitioned by pickup month for `read_period`, and read it back."""
    trips_with_month = trips.withColumn("pickup_month", format_year_month(PICKUP))
    return write_table(
        trips_with_month, path, mode="overwrite", partition_by=["pickup_month"]
    )


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of a batch or streaming read of trip files to match `TRIPS_SCHEMA`.

    The zone columns may use their `SOURCE_COLUMN_NAMES`. A missing ``file_month`` is parsed from a
    directory name such as ``file_month=2024-01`` or a file name such as ``trips_2024-01.parquet``.
    """
    month = regexp_substr(col("_metadata.file_path"), lit(_FILE_MONTH_PATTERN))
    fallbacks = {
        "file_month": month,
        **{
            name: col(source)
            for name, source in SOURCE_COLUMN_NAMES.items()
            if source in df.columns
        },
    }
    columns = {
        name: coalesce(name, fallback) if name in df.columns else fallback
        for name, fallback in fallbacks.items()
    }
    return df.withColumns(columns).drop(*SOURCE_COLUMN_NAMES.values())


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup table from a CSV file with a header."""
    return read_csv(spark, path, ZONES_SCHEMA, MULTILINE_DIALECT)


def aggregate_by_file_month(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and any congestion fees by ``file_month``."""
    return trips.groupBy("file_month").agg(
        *count_and_revenue_aggregates(),
        count("cbd_congestion_fee").alias("n_with_fee"),
        sum_money("cbd_congestion_fee").alias("fee_total"),
    )


def write_batches(steps: Sequence[tuple[WriteMode, DataFrame]], path: str) -> DataFrame:
    """Write each batch to one table with its write mode, recording table totals after each write.

    A write rejected because the table exists does not stop later writes. Returns the columns
    ``step_no, write_mode, refused, n_trips, revenue``.
    """
    spark = steps[0][1].sparkSession
    results = []
    for step_no, (mode, batch) in enumerate(steps, start=1):
        try:
            table, rejected = write_table(batch, path, mode=mode), False
        except TableExistsError:
            table, rejected = read_table(spark, path, batch.schema), True
        results.append(
            (
                step_no,
                mode,
                rejected,
                *table.agg(*count_and_revenue_aggregates()).first(),
            )
        )
    schema = "step_no int, write_mode string, refused boolean, n_trips bigint, revenue double"
    return from_rows(spark, results, schema)


def rebalance_and_compact(
    trips: DataFrame, output: str, n_rebalanced_files: int, n_compacted_files: int
) -> DataFrame:
    """Write trips as evenly sized files, compact them into fewer files, and verify both layouts.

    Round-robin partitioning balances the first layout regardless of data skew. Compacting to a few
    files avoids a shuffle, but each is written by a single task. Fails unless both layouts match
    the input checksum. Returns the columns ``layout, n_files, n_trips, revenue, max_file_rows``.
    """
    with temporary_work(trips.sparkSession):
        repartitioned = repartition_round_robin(trips, n_rebalanced_files)
        rebalanced = write_table(
            repartitioned, join_path(output, "rebalanced"), mode="overwrite"
        )
    merged = compact_partitions(rebalanced, n_compacted_files)
    compacted = write_table(merged, join_path(output, "compacted"), mode="overwrite")

    expected = tuple(trips.agg(count("*"), fingerprint(trips.columns)).first())
    layouts = []
    for name, table in [("rebalanced", rebalanced), ("compacted", compacted)]:
        stats = _collect_file_stats(table)
        if (stats.n_trips, stats.checksum) != expected:
            raise VerificationError(
                f"the {name} files in {output} do not hold the input's rows"
            )
        n_files = len(table.inputFiles())
        layouts.append(
            (name, n_files, stats.n_trips, stats.revenue, stats.max_file_rows)
        )
    schema = "layout string, n_files int, n_trips bigint, revenue double, max_file_rows bigint"
    return from_rows(trips.sparkSession, layouts, schema)


def _collect_file_stats(table: DataFrame) -> Row:
    file_stats = table.groupBy("_metadata.file_name").agg(
        count("*").alias("rows"),
        F.sum(cents("total_amount")).alias("cents"),
        fingerprint(table.columns).alias("checksum"),
    )
    return file_stats.agg(
        zeroifnull(F.sum("rows")).alias("n_trips"),
        from_cents(F.sum("cents")).alias("revenue"),
        zeroifnull(F.max("rows")).alias("max_file_rows"),
        F.sum("checksum").alias("checksum"),
    ).first()
