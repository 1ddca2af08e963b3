"""Word count transformations, sensitive to case, punctuation and Unicode normalization form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, explode, zeroifnull

from millrace.functions.text import split_on
from millrace.operators.ranking import top_k
from millrace.sources.text_files import write_lines

WORD_SEPARATORS = (" ", "\n", "\r")


def count_words(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Return each distinct ``word`` with its count in ``n_occurrences``.

    Map-side aggregation means that even a frequent word shuffles only one row per task.
    """
    words = documents.select(
        explode(split_on(text_col, *WORD_SEPARATORS)).alias("word")
    )
    return (
        words.filter(col("word") != "")
        .groupBy("word")
        .agg(count("*").alias("n_occurrences"))
    )


def get_top_words(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words from `count_words`, breaking ties by ascending code point."""
    return top_k(counts, [desc("n_occurrences"), "word"], k)


def compute_vocabulary_size(counts: DataFrame) -> DataFrame:
    """Aggregate `count_words` output into one row of ``n_words`` and exact ``n_distinct_words``."""
    return counts.agg(
        zeroifnull(F.sum("n_occurrences")).alias("n_words"),
        count("*").alias("n_distinct_words"),
    )


def write_counts(counts: DataFrame, path: str) -> DataFrame:
    """Write `count_words` output as lines such as 'river 12', and read the lines back."""
    return write_lines(counts, concat_ws(" ", "word", "n_occurrences"), path)
