"""Read and write UTF-8 text files, one line per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, monotonically_increasing_id, when

from millrace.functions import ColumnOrName, as_column

_BOM = "\ufeff"
_IDS_PER_PARTITION = 2**33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line_text`` column, without line terminators."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def write_lines(df: DataFrame, line: ColumnOrName, path: str) -> DataFrame:
    """Overwrite ``path`` with one ``line`` per row and return a DataFrame that reads it back.

    Readers treat a leading U+FEFF as a byte order mark (BOM). If a file's first line starts with
    that character, an extra BOM is prepended to preserve it.
    """
    lines_df = df.select(
        as_column(line).alias("text"), monotonically_increasing_id().alias("number")
    )
    is_first_line = col("number") % _IDS_PER_PARTITION == 0
    bom_prefix = when(is_first_line & col("text").startswith(_BOM), _BOM).otherwise("")
    writer = lines_df.select(concat(bom_prefix, "text")).write.option(
        "maxRecordsPerFile", 0
    )
    writer.mode("overwrite").text(path)
    return read_lines(df.sparkSession, path)
