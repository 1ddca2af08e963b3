"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages but the last preserve the input columns, regardless of their names. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from millrace.llm import language_id, pseudonyms, queries, simhash
from millrace.llm.columns import wrap_rows, unwrap_rows
from millrace.sources.tables import materialize

# Minimum fraction of a text's n-grams that must match its language. Normal prose scores far higher.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that contain no letters or match none of the labelled languages.

    Null and empty texts are dropped. If no text has a label, all rows are dropped. Nulls in other
    columns, ties between languages and duplicates do not cause a row to be dropped.
    """
    queries.use_small_batches(spark)
    model = language_id.fit(docs.filter(~queries.is_held_out()))
    return language_id.filter_by_language_score(docs, model, MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one per near-duplicate cluster.

    The smallest id is kept (nulls last), with a hash as the tie-breaker. Duplicate rows belong to
    the same cluster, and all null and blank texts form a single cluster.
    """
    queries.use_small_batches(spark)
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` for modified texts.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    wrapped_df = wrap_rows(docs, text=col("text"), n_chars=col("n_chars"))
    pseudonymized_df = pseudonyms.pseudonymize(
        wrapped_df, queries.get_pseudonym_key(spark)
    )
    n_chars = when(col("n_pseudonyms") > 0, length("text")).otherwise(col("n_chars"))
    return unwrap_rows(pseudonymized_df, text=col("text"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources at their target weights. Upsampled documents keep their ids.

    Null is treated as its own source, duplicate rows count as separate documents, and a hash breaks
    ties. Null and blank texts have no words and are excluded.
    """
    return queries.plan_default_mixture(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into pieces packed into training windows.

    All rows are packed, including those with null or duplicate ids. A null or empty text yields
    only the end-of-document token. Ties between neighbours are broken by row order.
    """
    queries.use_small_batches(spark)
    return queries.build_packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``sf_dir``, materializing each result in the shared work directory."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
