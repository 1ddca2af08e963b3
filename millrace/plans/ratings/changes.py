"""Upsert new and corrected ratings into the silver table.

Each merged row records its last change time and whether it was inserted by a merge. Files that
have never been rewritten by a merge lack these two columns, so their values are read as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from millrace.operators.cleaning import deduplicate_by_key
from millrace.operators.joins import upsert
from millrace.operators.layout import cached
from millrace.plans.ratings.silver import (
    RATING_KEY,
    SILVER_RATINGS_SCHEMA,
    filter_valid_ratings,
    with_year,
)
from millrace.sources.merge import MergedTable

RAW_CHANGES_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint, changed_at timestamp_ntz"
MERGED_RATINGS_SCHEMA = (
    f"{SILVER_RATINGS_SCHEMA}, changed_at timestamp_ntz, added_by_change boolean"
)

# Versions of a rating are compared on these columns, in order; the greatest takes precedence.
_VERSION_COLUMNS = ("changed_at", "rating")


def get_merge_target(path: str) -> MergedTable:
    """Return the silver ratings table at ``path`` as a merge target."""
    return MergedTable(path, MERGED_RATINGS_SCHEMA, "rating_year")


def merge_changes(changes: DataFrame, target: MergedTable) -> None:
    """Upsert valid changes into the table from `get_merge_target`. Ratings are never deleted.

    The latest change to a rating takes precedence, with ties broken by the higher rating. This also
    applies against previously merged changes, so merges are idempotent and batches may arrive out
    of order. Only year partitions with changes are rewritten.
    """
    valid_df = filter_valid_ratings(changes).filter(col("changed_at").isNotNull())
    with_year_df = with_year(valid_df.select(*RATING_KEY, *_VERSION_COLUMNS))
    with cached(
        deduplicate_by_key(with_year_df, RATING_KEY, by=_VERSION_COLUMNS)
    ) as latest_df:
        target.merge(latest_df, _upsert_changes)


def read_merged_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the silver ratings with ``changed_at`` and each row's cumulative merge outcome.

    ``outcome`` is 'kept', 'updated' or 'inserted', relative to the initial load.
    """
    outcome = (
        when(isnull("changed_at"), "kept")
        .when(col("added_by_change"), "inserted")
        .otherwise("updated")
    )
    merged_df = get_merge_target(path).read(spark)
    return merged_df.withColumn("outcome", outcome).drop("added_by_change")


def _upsert_changes(stored: DataFrame, winners: DataFrame) -> DataFrame:
    merged_df = upsert(stored, winners, RATING_KEY, _VERSION_COLUMNS)
    return merged_df.withColumn(
        "added_by_change", coalesce("added_by_change", "inserted")
    )
