"""Clean raw ratings and films, and write and read their silver tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from millrace.functions.clock import epoch_year
from millrace.functions.parsing import null_if_empty
from millrace.functions.text import split_on
from millrace.operators.cleaning import deduplicate_by_key
from millrace.sources.merge import MergedTable
from millrace.sources.tables import write_table

log = logging.getLogger(__name__)

RAW_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
RAW_FILMS_SCHEMA = "movie_id bigint, title string, genres string"
SILVER_RATINGS_SCHEMA = (
    "user_id bigint, movie_id bigint, rated_at bigint, rating double, rating_year int"
)
SILVER_FILMS_SCHEMA = f"{RAW_FILMS_SCHEMA}, genres_array array<string>"

RATING_KEY = ("user_id", "movie_id", "rated_at")

# Inclusive bounds of the rating scale, in stars.
MIN_RATING, MAX_RATING = 0.5, 5.0


def filter_valid_ratings(raw: DataFrame) -> DataFrame:
    """Keep rows with non-null key columns and an in-range rating. NaN is out of range."""
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in RATING_KEY)
    return raw.filter(
        expr(keys_not_null) & col("rating").between(MIN_RATING, MAX_RATING)
    )


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Deduplicate ratings by user, film and timestamp, keeping the highest valid rating.

    Validation runs first, so that an invalid row is never kept over a valid duplicate.
    """
    valid_ratings = filter_valid_ratings(raw).select(*RATING_KEY, "rating")
    return deduplicate_by_key(valid_ratings, RATING_KEY, by=["rating"])


def clean_films(raw: DataFrame) -> DataFrame:
    """Drop films missing an id or title, deduplicate by id and add ``genres_array``.

    Among duplicates, the row with the greatest title, then genres, is kept. Whitespace is not
    trimmed.
    """
    valid_films = raw.filter(col("movie_id").isNotNull() & (col("title") != "")).select(
        "movie_id", "title", null_if_empty("genres").alias("genres")
    )
    films = deduplicate_by_key(valid_films, ["movie_id"], by=["title", "genres"])
    return films.withColumn("genres_array", split_on("genres", "|"))


def with_year(ratings: DataFrame) -> DataFrame:
    """Add ``rating_year``, the UTC year in which the rating was given."""
    return ratings.withColumn("rating_year", epoch_year("rated_at"))


def store_ratings(raw: DataFrame, path: str) -> DataFrame:
    """Clean the ratings, write them partitioned by year and read them back."""
    ratings = with_year(clean_ratings(raw))
    return write_table(ratings, path, mode="overwrite", partition_by=["rating_year"])


def store_films(raw: DataFrame, path: str) -> DataFrame:
    """Clean the films, write them and read them back."""
    return write_table(clean_films(raw), path, mode="overwrite")


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the full silver ratings table, even after an interrupted merge."""
    return MergedTable(path, SILVER_RATINGS_SCHEMA, "rating_year").read(spark)


def read_year_partition(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Read one year's partition of the silver ratings without accessing other partitions."""
    return MergedTable(path, SILVER_RATINGS_SCHEMA, "rating_year").read_partition(
        spark, year
    )


def log_removed_rows(
    table_name: str, raw: DataFrame, silver: DataFrame
) -> tuple[int, int]:
    """Log how many rows cleaning removed, and return the raw and silver row counts.

    Rows are counted from the files, because accumulators double-count recomputed tasks.
    """
    n_raw, n_silver = raw.count(), silver.count()
    log.info(
        "%s: %d raw rows, %d kept, %d removed",
        table_name,
        n_raw,
        n_silver,
        n_raw - n_silver,
    )
    return n_raw, n_silver
