"""Word count job that reads text files and writes the counts as text."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.words.counts import count_words, write_counts
from millrace.sources.storage import join_path
from millrace.sources.text_files import read_lines


def run(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count words in UTF-8 text files, overwrite the output, and return the written lines."""
    counts = count_words(read_lines(spark, source), "line_text")
    return write_counts(counts, join_path(output, "gold", "word_counts"))
