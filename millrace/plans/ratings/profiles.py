"""User profiles covering activity dates, rating bias and genre preference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, struct

from millrace.functions.clock import epoch_date
from millrace.operators.joins import broadcast_if_small, join_skew_adaptive
from millrace.plans.ratings.reports import explode_genres
from millrace.sources.tables import materialize


def build_user_profiles(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Build one profile row per user from the cleaned ratings.

    Dates are UTC. ``avg_film_rating`` averages the overall mean ratings of the films the user
    rated, so its difference from ``avg_rating`` measures the user's rating bias. ``top_genre`` is
    the user's most frequently rated genre, with ties broken in ascending code point order. It is
    null if none of their films has a genre.

    Per-user metrics use only aggregations, so they tolerate arbitrary skew on ``user_id``.
    """
    film_means_df = ratings.groupBy("movie_id").agg(avg("rating").alias("film_mean"))
    film_lookup_df = film_means_df.join(
        films.select("movie_id", "genres_array"), "movie_id", "left"
    )
    enriched_df = join_skew_adaptive(
        ratings, broadcast_if_small(materialize(film_lookup_df, "films")), ["movie_id"]
    )

    rating_date = epoch_date("rated_at")
    user_stats_df = enriched_df.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        F.min(rating_date).alias("first_date"),
        F.max(rating_date).alias("last_date"),
        count_distinct(rating_date).alias("n_active_days"),
        avg("rating").alias("avg_rating"),
        avg("film_mean").alias("avg_film_rating"),
    )
    genre_counts_df = explode_genres(enriched_df).groupBy("user_id", "genre").count()
    top_genre = F.min(struct(-col("count"), "genre", "count"))
    top_genres_df = genre_counts_df.groupBy("user_id").agg(
        top_genre["genre"].alias("top_genre"), top_genre["count"].alias("n_top_genre")
    )
    return user_stats_df.join(top_genres_df, "user_id", "left").fillna(0, "n_top_genre")
