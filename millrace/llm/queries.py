"""Queries that run each corpus operator with production settings on a data directory's full tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from millrace.llm import (
    embedding_dedup,
    language_id,
    mixing,
    neighbours,
    packing,
    pseudonyms,
    repeated_passages,
    simhash,
    token_files,
    url_filter,
)
from millrace.llm.columns import to_utf8_bytes
from millrace.schemas import from_rows
from millrace.sources.storage import new_work_dir
from millrace.sources.tables import RawTable

log = logging.getLogger(__name__)

DOCUMENTS = RawTable("documents")
EMBEDDINGS = RawTable("embeddings")
PAGES = RawTable("pages")

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS, MAX_REPEATS = (1, 2, 3), 3
WINDOW_TOKENS, WINDOW_END_ID = 1024, 0
STREAM_END_ID = 2
MIN_PASSAGE_BYTES = 400
NEIGHBOURS, QUERY_ID_STEP = 5, 50
MIN_DUPLICATE_COSINE = 0.93
URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)

PSEUDONYM_KEY_CONF = "spark.millrace.pseudonym.secret"
# This key is public and offers no protection. Set your own for real data.
_DEMO_KEY = "millrace demonstration key"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4MB"


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit, unless the session already sets it.

    Spark's default suits short rows. With documents, its buffers use about 200 MB per task.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session's Arrow batch size and load the documents table."""
    use_small_batches(spark)
    return DOCUMENTS.load(spark, data_dir)


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out to evaluate the language ID model."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if key is None:
        log.warning(
            "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or _DEMO_KEY


def plan_default_mixture(docs: DataFrame) -> mixing.Mixture:
    """Plan a corpus-sized mixture, with source weights cycling 1, 2, 3, 1, ... in name order."""
    return mixing.plan_mixture(
        docs, mixing.build_cyclic_weights(docs, SOURCE_WEIGHTS), max_repeats=MAX_REPEATS
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into training windows, returning each piece's token IDs and their checksum."""
    pieces = packing.pack_sequences(docs, window=WINDOW_TOKENS, end_id=WINDOW_END_ID)
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out third."""
    docs = documents(spark, data_dir)
    model = language_id.fit(docs.filter(~is_held_out()))
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words used per document by `plan_default_mixture`, with its source's size and target."""
    return plan_default_mixture(
        documents(spark, data_dir).select("doc_id", "text", "source")
    ).usage()


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, and the number of replacements."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, get_pseudonym_key(spark))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(documents(spark, data_dir), path, end_id=STREAM_END_ID)
    stored_docs = token_files.read_documents(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = documents(spark, data_dir)
    return simhash.near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeated-passage removal statistics per document, and a digest of the remaining bytes."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    n_bytes = octet_length(to_utf8_bytes("text")).cast("bigint")
    return repeated_passages.remove_repeated_passages(docs, MIN_PASSAGE_BYTES).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page. Pages matching no rule are allowed."""
    pages = PAGES.load(spark, data_dir).select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, from_rows(spark, URL_RULES, url_filter.RULE_SCHEMA)
    ).drop("url")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one whose ID is divisible by 50."""
    vectors = EMBEDDINGS.load(spark, data_dir)
    query_vectors = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.build_index(vectors, NEIGHBOURS).search(query_vectors)


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the packed windows."""
    return build_packed_pieces(documents(spark, data_dir)).drop("token_ids")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and near-duplicate group, among vectors with the same label."""
    vectors = EMBEDDINGS.load(spark, data_dir)
    return embedding_dedup.find_near_duplicates(
        vectors, MIN_DUPLICATE_COSINE, label="label"
    )
