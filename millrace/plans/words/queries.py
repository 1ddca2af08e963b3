"""Queries over the ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.layout import ensure_parallelism
from millrace.plans import catalog
from millrace.plans.words import counts
from millrace.sources.storage import new_work_dir


def most_frequent_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent words."""
    return counts.get_top_words(_load_word_counts(spark, data_dir), k)


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and distinct word counts."""
    return counts.compute_vocabulary_size(_load_word_counts(spark, data_dir))


def text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts as plain text, and read the lines back."""
    return counts.write_counts(
        _load_word_counts(spark, data_dir), new_work_dir(spark, "word-counts")
    )


def _load_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_words(
        ensure_parallelism(catalog.DOCUMENTS.load(spark, data_dir))
    )
