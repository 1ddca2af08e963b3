"""Ratings jobs that build silver tables, reports and recommendations from two CSV inputs."""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructField, StructType

from millrace.operators.layout import cached
from millrace.plans.ratings import changes, profiles, recommendations, reports, silver
from millrace.plans.steps import run_concurrently
from millrace.schemas import as_schema, from_rows
from millrace.sources.csv_files import Dialect, read_csv
from millrace.sources.storage import join_path, temporary_work
from millrace.sources.tables import read_table, write_table

# Source file names and their expected CSV headers.
RATINGS_FILE = "ratings.csv"
RATINGS_HEADER = ("userId", "movieId", "rating", "timestamp")
FILMS_FILE = "movies.csv"
FILMS_HEADER = ("movieId", "title", "genres")

_SUMMARY_SCHEMA = (
    "dataset string, n_rows bigint, n_removed bigint, sum_n_ratings bigint"
)


def run(
    spark: SparkSession, source: str, output: str, *, line_breaks: bool = False
) -> DataFrame:
    """Clean ``ratings.csv`` and ``movies.csv`` and build reports, overwriting existing output.

    Each input is a file or a directory of files. A header mismatch or an unclosed quote in a title
    fails the job; multiline titles require ``line_breaks``. Tables are written to
    ``<output>/silver``. Reports are computed from those tables and written to ``<output>/gold``.

    Returns one row per ``dataset`` read or written, with ``n_rows``, ``n_removed`` (rows dropped by
    cleaning, for silver tables) and ``sum_n_ratings`` (to reconcile reports with the ratings).
    """
    read_raw = partial(_read_raw_table, spark, source, Dialect(line_breaks=line_breaks))
    raw_tables = {
        "ratings": read_raw(RATINGS_FILE, RATINGS_HEADER, silver.RAW_RATINGS_SCHEMA),
        "films": read_raw(FILMS_FILE, FILMS_HEADER, silver.RAW_FILMS_SCHEMA),
    }
    silver_tables = _write_silver(spark, raw_tables, join_path(output, "silver"))
    gold_reports = _write_reports(
        spark, **silver_tables, folder=join_path(output, "gold")
    )

    summary_steps = {
        name: partial(_summarize_table, name, raw_tables[name], silver_tables[name])
        for name in silver_tables
    }
    summary_steps |= {
        name: partial(_summarize_report, name, report)
        for name, report in gold_reports.items()
    }
    return from_rows(
        spark, chain(*run_concurrently(spark, summary_steps).values()), _SUMMARY_SCHEMA
    )


def run_changes(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert new and corrected ratings from Parquet files into the silver table.

    Returns the counts of ratings kept, updated and inserted since the initial load.
    """
    path = join_path(output, "silver", "ratings")
    changes_df = read_table(spark, source, changes.RAW_CHANGES_SCHEMA)
    changes.merge_changes(changes_df, changes.get_merge_target(path))
    return (
        changes.read_merged_ratings(spark, path)
        .groupBy("outcome")
        .agg(count("*").alias("n_ratings"))
    )


def run_recommendations(spark: SparkSession, output: str) -> DataFrame:
    """Train on the silver ratings and write ten recommendations per user."""
    ratings = silver.read_ratings(spark, join_path(output, "silver", "ratings"))
    path = join_path(output, "gold", "recommendations")
    with temporary_work(spark):
        return write_table(recommendations.recommend(ratings), path, mode="overwrite")


def run_user_profiles(spark: SparkSession, stored: str, output: str) -> DataFrame:
    """Write user profiles from the silver ``ratings`` and ``films`` tables under ``stored``."""
    ratings = silver.read_ratings(spark, join_path(stored, "ratings"))
    films = read_table(spark, join_path(stored, "films"), silver.SILVER_FILMS_SCHEMA)
    path = join_path(output, "gold", "user_profiles")
    with temporary_work(spark):
        return write_table(
            profiles.build_user_profiles(ratings, films), path, mode="overwrite"
        )


def _read_raw_table(
    spark: SparkSession,
    source: str,
    dialect: Dialect,
    file: str,
    header: Sequence[str],
    schema: str,
) -> DataFrame:
    target_schema = as_schema(schema)
    source_fields = [
        StructField(name, field.dataType) for name, field in zip(header, target_schema)
    ]
    path = join_path(source, file)
    raw_df = read_csv(
        spark, path, StructType(source_fields), dialect, check_header=True
    )
    return raw_df.toDF(*target_schema.names)


def _write_silver(
    spark: SparkSession, raw: dict[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    writers = {"ratings": silver.store_ratings, "films": silver.store_films}
    steps = {
        name: partial(writers[name], raw[name], join_path(folder, name))
        for name in writers
    }
    return run_concurrently(spark, steps)


def _write_reports(
    spark: SparkSession, ratings: DataFrame, films: DataFrame, folder: str
) -> dict[str, DataFrame]:
    with cached(reports.build_rated_films(ratings, films)) as rated_films_df:
        writers = {
            "top_films": partial(reports.write_top_films, rated_films_df),
            "genre_popularity": partial(reports.write_genre_popularity, rated_films_df),
            "top_films_by_genre": partial(
                reports.write_top_films_by_genre, rated_films_df
            ),
            "user_activity": partial(reports.write_user_activity, ratings),
            "ratings_by_year": partial(reports.write_ratings_by_year, ratings),
        }
        steps = {
            name: partial(write, join_path(folder, name))
            for name, write in writers.items()
        }
        return run_concurrently(spark, steps)


def _summarize_table(name: str, raw: DataFrame, stored: DataFrame) -> list[tuple]:
    n_raw, n_silver = silver.log_removed_rows(name, raw, stored)
    return [
        (f"raw_{name}", n_raw, None, None),
        (f"silver_{name}", n_silver, n_raw - n_silver, None),
    ]


def _summarize_report(name: str, report: DataFrame) -> list[tuple]:
    n_rows, n_ratings = report.agg(count("*"), F.sum("n_ratings")).first()
    return [(name, n_rows, None, n_ratings or 0)]
