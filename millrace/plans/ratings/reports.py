"""Reports over clean ratings and clean films.

Ratings are aggregated to one row per film before the join to the films table. This avoids skew
from popular films, and genres are exploded once per film rather than once per rating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    expr,
    when,
    zeroifnull,
)

from millrace.operators.joins import reconcile
from millrace.operators.large_groups import with_next
from millrace.operators.ranking import top_n_per_group
from millrace.sources.csv_files import write_report

# Minimum rating count for a film to be ranked, and the number of top films per genre.
MIN_RATINGS_PER_FILM = 50
FILMS_PER_GENRE = 3

# Placeholder that the films table uses for a film with no genres.
NO_GENRE = "(no genres listed)"

# SQL strings reach the JVM in one call; building the same Column expressions takes hundreds.
# Ratings are scaled by 1e12 and summed as integers, so the sum is exact.
_RATING_SUM = "sum(CAST(bigint(rint(rating * 1e12)) AS decimal(18,0))) AS rating_sum"
# Rounding the mean to two decimals only changes where the sum crosses a multiple of 0.001, so the
# sum can be truncated to three decimals. Adding half the divisor then rounds the mean half up.
_AVG_RATING = "((bigint(rating_sum * 0.000000001) + 5 * n_ratings) DIV (10 * n_ratings)) / 100 AS avg_rating"


def aggregate_film_ratings(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings``, the exact ``rating_sum`` and ``avg_rating`` for each rated film."""
    return _aggregate_ratings(ratings, "movie_id").selectExpr("*", _AVG_RATING)


def build_rated_films(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Inner join per-film rating aggregates to the films table. Three reports use the result."""
    return aggregate_film_ratings(ratings).join(films, "movie_id")


def top_films(rated: DataFrame, min_ratings: int = MIN_RATINGS_PER_FILM) -> DataFrame:
    """Return the films with at least ``min_ratings`` ratings, so that their mean is reliable."""
    eligible_films = rated.filter(col("n_ratings") >= min_ratings)
    return eligible_films.select("movie_id", "title", "n_ratings", "avg_rating")


def explode_genres(films: DataFrame) -> DataFrame:
    """Explode ``genres_array`` into ``genre`` and its index ``place``, excluding `NO_GENRE`."""
    exploded = films.selectExpr("*", "posexplode(genres_array) AS (place, genre)")
    return exploded.filter(f"genre != '{NO_GENRE}'")


def genre_popularity(rated: DataFrame) -> DataFrame:
    """Compute the rating count, rated-film count and mean rating per genre.

    A rating counts once for each time that its film lists the genre.
    """
    totals = (
        explode_genres(rated)
        .groupBy("genre")
        .agg(
            expr("sum(n_ratings) AS n_ratings"),
            expr("sum(rating_sum) AS rating_sum"),
            expr(
                "count_if(array_position(genres_array, genre) = place + 1) AS n_films"
            ),
        )
    )
    return totals.selectExpr("genre", "n_ratings", "n_films", _AVG_RATING)


def top_films_by_genre(
    rated: DataFrame,
    min_ratings: int = MIN_RATINGS_PER_FILM,
    films_per_genre: int = FILMS_PER_GENRE,
) -> DataFrame:
    """Return each genre's top films among those with at least ``min_ratings`` ratings.

    Films are ranked by highest rounded mean, then highest rating count, then lowest id.
    """
    candidates = explode_genres(rated.filter(col("n_ratings") >= min_ratings))
    top_films = top_n_per_group(
        candidates, ["genre"], _ranking_order(), films_per_genre
    )
    return top_films.select(
        "genre", "rank_no", "movie_id", "title", "n_ratings", "avg_rating"
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Compute the rating count and mean rating per user."""
    return _aggregate_ratings(ratings, "user_id").selectExpr(
        "user_id", "n_ratings", _AVG_RATING
    )


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    """Compute rating count, mean and exact distinct user and film counts per ``rating_year``."""
    totals = _aggregate_ratings(
        ratings,
        "rating_year",
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_films"),
    )
    return totals.selectExpr(
        "rating_year", "n_ratings", _AVG_RATING, "n_users", "n_films"
    )


def compute_film_coverage(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Classify every film id in either table as 'rated', 'unrated' or 'unlisted'."""
    rating_counts = ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    is_listed = col("in_left")
    is_rated = col("in_right")
    return reconcile(films, rating_counts, ["movie_id"]).select(
        "movie_id",
        when(~is_listed, "unlisted")
        .when(is_rated, "rated")
        .otherwise("unrated")
        .alias("coverage"),
        "title",
        zeroifnull("n_ratings").alias("n_ratings"),
    )


def with_next_rating(
    ratings: DataFrame, counted_on: DataFrame | None = None
) -> DataFrame:
    """Add the same user's next film and rating to each row, with the gap in seconds.

    ``counted_on`` may be the raw table, where skewed user keys are cheaper to detect.
    """
    ratings_with_next = with_next(
        ratings,
        "user_id",
        order=["rated_at", "movie_id"],
        columns=["movie_id", "rating", "rated_at"],
        counted_on=counted_on,
    )
    gap_seconds = col("next_rated_at") - col("rated_at")
    return ratings_with_next.withColumn("seconds_to_next", gap_seconds).drop(
        "next_rated_at"
    )


def write_top_films(rated: DataFrame, path: str) -> DataFrame:
    """Write the top films report, highest rated first, and read it back."""
    return write_report(top_films(rated), path, _ranking_order())


def write_genre_popularity(rated: DataFrame, path: str) -> DataFrame:
    """Write the genre popularity report, most rated first, and read it back."""
    return write_report(genre_popularity(rated), path, [desc("n_ratings"), "genre"])


def write_top_films_by_genre(rated: DataFrame, path: str) -> DataFrame:
    """Write the report of top films per genre, sorted by genre and rank, and read it back."""
    return write_report(top_films_by_genre(rated), path, ["genre", "rank_no"])


def write_user_activity(ratings: DataFrame, path: str) -> DataFrame:
    """Write the user activity report, most active first, and read it back."""
    return write_report(user_activity(ratings), path, [desc("n_ratings"), "user_id"])


def write_ratings_by_year(ratings: DataFrame, path: str) -> DataFrame:
    """Write the yearly ratings report, sorted by year, and read it back."""
    return write_report(ratings_by_year(ratings), path, ["rating_year"])


def _aggregate_ratings(
    ratings: DataFrame, group_key: str, *extra_aggs: Column
) -> DataFrame:
    return ratings.groupBy(group_key).agg(
        expr("count(*) AS n_ratings"), expr(_RATING_SUM), *extra_aggs
    )


def _ranking_order() -> list[Column]:
    return [desc("avg_rating"), desc("n_ratings"), asc("movie_id")]
