"""Queries over ``film_ratings``, ``films``, ``rating_changes`` and ``csv_lines``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import IntegerType

from millrace.operators.joins import MAX_BROADCAST_BYTES, join_dimension
from millrace.operators.user_functions import map_rows
from millrace.plans import catalog
from millrace.plans.ratings import changes, job, reports, silver
from millrace.sources.csv_files import parse_csv_lines
from millrace.sources.sorted_files import read_with_row_numbers, write_sorted
from millrace.sources.storage import join_path, new_work_dir

_RELEASE_YEAR_PATTERN = re.compile(r"\(([0-9]{4})\) *\Z")


def ratings_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of the raw ratings CSV files, flagging malformed lines."""
    return _parse_files(spark, data_dir, "ratings_", silver.RAW_RATINGS_SCHEMA)


def films_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of the raw film CSV files, flagging malformed lines."""
    return _parse_files(spark, data_dir, "movies_", silver.RAW_FILMS_SCHEMA)


def ratings_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the ratings, write them partitioned by year and read them back."""
    raw = catalog.FILM_RATINGS.load(spark, data_dir)
    silver_ratings = silver.store_ratings(raw, new_work_dir(spark, "ratings"))
    silver.log_removed_rows("ratings", raw, silver_ratings)
    return silver_ratings


def films_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the films, write them to a silver table and read them back."""
    raw = catalog.FILMS.load(spark, data_dir)
    silver_films = silver.store_films(raw, new_work_dir(spark, "films"))
    silver.log_removed_rows("films", raw, silver_films)
    return silver_films


def ratings_year_read(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Write the clean ratings partitioned by year, and read back one partition."""
    path = new_work_dir(spark, "ratings")
    silver.store_ratings(catalog.FILM_RATINGS.load(spark, data_dir), path)
    return silver.read_year_partition(spark, path, year)


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean ratings, merge all changes into them, and read the result back."""
    path = new_work_dir(spark, "ratings")
    silver.store_ratings(catalog.FILM_RATINGS.load(spark, data_dir), path)
    rating_changes = catalog.RATING_CHANGES.load(spark, data_dir)
    changes.merge_changes(rating_changes, changes.get_merge_target(path))
    return changes.read_merged_ratings(spark, path).drop("changed_at")


def ratings_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean ratings newest first, and read them back numbered in file order."""
    ratings = _load_clean_ratings(spark, data_dir)
    path = new_work_dir(spark, "sorted-ratings")
    write_sorted(ratings, path, [desc("rated_at"), "user_id", "movie_id"])
    return read_with_row_numbers(spark, path, ratings.schema, "row_no")


def top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the CSV report of films with at least 50 ratings, highest rated first."""
    return reports.write_top_films(
        _load_rated_films(spark, data_dir), new_work_dir(spark, "top-films")
    )


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the CSV report of rating and rated-film counts and mean rating per genre."""
    path = new_work_dir(spark, "genre-popularity")
    return reports.write_genre_popularity(_load_rated_films(spark, data_dir), path)


def top_films_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the CSV report of each genre's top three films with at least 50 ratings."""
    path = new_work_dir(spark, "top-films-by-genre")
    return reports.write_top_films_by_genre(_load_rated_films(spark, data_dir), path)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the CSV report of ratings per user, most active first."""
    path = new_work_dir(spark, "user-activity")
    return reports.write_user_activity(_load_clean_ratings(spark, data_dir), path)


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the CSV report of ratings, users and films per year."""
    ratings = silver.with_year(_load_clean_ratings(spark, data_dir))
    return reports.write_ratings_by_year(
        ratings, new_work_dir(spark, "ratings-by-year")
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver ratings and films tables, and build user profiles from them."""
    output_dir = new_work_dir(spark, "user-profiles")
    silver_dir = join_path(output_dir, "silver")
    silver.store_ratings(
        catalog.FILM_RATINGS.load(spark, data_dir), join_path(silver_dir, "ratings")
    )
    silver.store_films(
        catalog.FILMS.load(spark, data_dir), join_path(silver_dir, "films")
    )
    return job.run_user_profiles(spark, silver_dir, output_dir)


def ratings_with_films(
    spark: SparkSession, data_dir: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Inner join the clean ratings to the films table to add each film's title and genres."""
    raw = catalog.FILM_RATINGS.load(spark, data_dir)
    ratings = silver.clean_ratings(raw)
    films = _load_clean_films(spark, data_dir).drop("genres_array")
    joined = join_dimension(
        ratings,
        films,
        "movie_id",
        max_broadcast_bytes=max_broadcast_bytes,
        counted_on=raw,
    )
    return joined.select(*ratings.columns, "title", "genres")


def ratings_with_films_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `ratings_with_films` as a sort-merge join, for when films exceed executor memory."""
    return ratings_with_films(spark, data_dir, max_broadcast_bytes=0)


def film_rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each film as rated, unrated, or rated but missing from the films table."""
    return reports.compute_film_coverage(
        _load_clean_ratings(spark, data_dir), _load_clean_films(spark, data_dir)
    )


def user_next_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean rating with the same user's next rating."""
    raw = catalog.FILM_RATINGS.load(spark, data_dir)
    return reports.with_next_rating(silver.clean_ratings(raw), counted_on=raw)


def film_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract release years from raw film titles in Python, dropping rows without one."""
    return map_rows(
        catalog.FILMS.load(spark, data_dir).select("movie_id", "title"),
        release_year,
        inputs=["title"],
        output="release_year",
        output_type=IntegerType(),
        keep=lambda year: year is not None,
    )


def release_year(title: str | None) -> int | None:
    """Return the trailing year of a title such as 'Harbour Lights (1994)', or None if absent."""
    match = _RELEASE_YEAR_PATTERN.search(title or "")
    return int(match[1]) if match else None


def _load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_ratings(catalog.FILM_RATINGS.load(spark, data_dir))


def _load_clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_films(catalog.FILMS.load(spark, data_dir))


def _load_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.build_rated_films(
        _load_clean_ratings(spark, data_dir), _load_clean_films(spark, data_dir)
    )


def _parse_files(
    spark: SparkSession, data_dir: str, file_prefix: str, schema: str
) -> DataFrame:
    is_data_line = (col("line_no") != 1) & (col("line_text") != "")
    lines = catalog.CSV_LINES.load(spark, data_dir).filter(
        col("file_name").startswith(file_prefix)
    )
    return parse_csv_lines(lines.filter(is_data_line), "line_text", schema)
