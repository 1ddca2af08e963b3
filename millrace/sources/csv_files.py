"""Read and write CSV files with a header and RFC 4180 quoting (embedded quotes are doubled).

After an unclosed quote, Spark silently consumes the rest of the line or file. Files with string
columns therefore have their quoting validated first, in parallel and without parsing their fields.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    from_csv,
    lead,
    left,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    repeat,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from millrace.functions import ColumnOrName
from millrace.functions.parsing import is_full_match, get_type_pattern
from millrace.operators.cleaning import MissingColumnError, cast_to_schema
from millrace.operators.layout import ensure_parallelism
from millrace.schemas import Schema, as_schema

# A Unicode noncharacter. Spark reads a quoted empty field as null unless nullValue is set to
# a different string.
_NULL_SENTINEL = "\uffff"

_TEXT_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_CORRUPT_RECORD_COLUMN = "_rejected"
_FILE_PATH_COLUMN = "_metadata.file_path"


class MalformedCsvError(ValueError):
    """Raised when quotes do not enclose whole fields, making record boundaries ambiguous."""


@dataclass(frozen=True)
class Dialect:
    """CSV format options.

    ``line_breaks`` allows multiline quoted fields. A file that contains them is not splittable and
    is read by a single task; all other files are still split across tasks.
    Compression is inferred from the file name on read.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    date_format: str = "yyyy-MM-dd"
    line_breaks: bool = False

    def options(self) -> dict[str, str | bool]:
        """Return the options shared by Spark's CSV reader and writer."""
        return {
            "header": True,
            "escape": '"',
            "sep": self.separator,
            "encoding": self.encoding,
            "dateFormat": self.date_format,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


DEFAULT_DIALECT = Dialect()
MULTILINE_DIALECT = Dialect(line_breaks=True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    dialect: Dialect = DEFAULT_DIALECT,
    *,
    check_header: bool = False,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read fields by position with an explicit schema. Values that fail to parse become null.

    With ``check_header``, the job fails if a file's header does not match the schema. With
    ``keep_empty_text``, quoted empty fields are read as empty strings instead of null. If the
    schema has string columns, invalid quoting raises `MalformedCsvError`; otherwise it only
    corrupts the affected line.
    """
    schema = as_schema(schema)
    reader = _build_reader(spark, dialect, keep_empty_text).option(
        "enforceSchema", not check_header
    )
    has_string_cols = any(isinstance(field.dataType, StringType) for field in schema)
    files = _inspect_files(spark.read.text(path), dialect) if has_string_cols else []
    scans = _scan_files(reader.schema(schema), path, files, are_all=True)
    return reduce(DataFrame.union, scans)


def read_csv_inferred(
    spark: SparkSession, path: str, dialect: Dialect = MULTILINE_DIALECT
) -> DataFrame:
    """Read a CSV file, taking column names from the header and inferring their types.

    Integers are widened to 64 bits so the schema stays stable as values grow. Schema inference
    takes an extra pass over the file, so this is best suited to lookup files.
    """
    is_multiline = any(
        file.has_breaks for file in _inspect_files(spark.read.text(path), dialect)
    )
    df = _build_reader(spark, dialect).csv(
        path, inferSchema=True, multiLine=is_multiline
    )
    int_cols = [name for name, type_name in df.dtypes if type_name == "int"]
    return df.withColumns({name: df[name].cast("bigint") for name in int_cols})


def read_csv_columns(
    spark: SparkSession,
    paths: str | list[str],
    schema: Schema,
    dialect: Dialect = DEFAULT_DIALECT,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read the schema's columns by case-insensitive name and cast them with `cast_to_schema`.

    Columns are resolved against each file's header, and extra columns are ignored. A missing column
    is filled with nulls if it is ``optional``, and raises `MissingColumnError` otherwise.
    """
    schema = as_schema(schema)

    def align_to_schema(scan: DataFrame) -> DataFrame:
        available_cols = {name.lower() for name in scan.columns}
        missing_cols = [
            name for name in schema.names if name.lower() not in available_cols
        ]
        if missing_required := [name for name in missing_cols if name not in optional]:
            raise MissingColumnError(
                f"some files lack {missing_required}; they have {scan.columns}"
            )
        null_cols = {name: lit(None).cast("string") for name in missing_cols}
        return scan.withColumns(null_cols).select(*schema.names)

    scans = read_csv_layouts(spark, paths, schema.names, dialect)
    return cast_to_schema(
        ensure_parallelism(reduce(DataFrame.union, map(align_to_schema, scans))), schema
    )


def read_csv_layouts(
    spark: SparkSession,
    paths: str | list[str],
    expected_cols: Sequence[str],
    dialect: Dialect = DEFAULT_DIALECT,
    file_pattern: str = "*",
) -> list[DataFrame]:
    """Group files by header and return string-typed DataFrames that cover each file exactly once.

    Every header must contain at least one of ``expected_cols``.
    """
    files_by_header = defaultdict(list)
    for file in _inspect_files(
        spark.read.text(paths, pathGlobFilter=file_pattern), dialect, expected_cols
    ):
        if file.header is None:
            raise MissingColumnError(
                f"the header of {file.path} has none of {list(expected_cols)}"
            )
        (header,) = csv.reader(
            [file.header.decode(dialect.encoding)], delimiter=dialect.separator
        )
        files_by_header[tuple(header)].append(file)

    scans = []
    for header, files in (files_by_header or {tuple(expected_cols): []}).items():
        lowercase_names = [name.lower() for name in header]
        schema = StructType()
        for index, name in enumerate(header):
            schema.add(
                (
                    name
                    if name and lowercase_names.count(name.lower()) == 1
                    else f"_c{index}"
                ),
                "string",
            )
        reader = (
            _build_reader(spark, dialect)
            .schema(schema)
            .option("pathGlobFilter", file_pattern)
        )
        scans += _scan_files(reader, paths, files, are_all=len(files_by_header) <= 1)
    return scans


def parse_csv_lines(lines: DataFrame, text_col: str, schema: Schema) -> DataFrame:
    """Replace a column of CSV lines with the schema's columns and a ``malformed`` flag.

    A line is malformed if it has the wrong field count, or a non-empty field that is not a plain
    literal of its type. All values of a malformed line are null. Empty fields also become null.
    """
    schema = as_schema(schema)
    line_pattern = ",".join(f"(?:{_field_pattern(field.dataType)})" for field in schema)
    # Only parse lines that match the pattern: Spark's parser is lenient about numbers and fails
    # on lines with thousands of fields. It still rejects out-of-range values.
    record = from_csv(
        when(is_full_match(text_col, line_pattern), col(text_col)),
        f"{schema.toDDL()}, {_CORRUPT_RECORD_COLUMN} string",
        {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    parsed = col(text_col)
    is_valid = parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()
    values = {name: when(is_valid, parsed[name]) for name in schema.names}
    return (
        lines.withColumn(text_col, record)
        .withColumns({**values, "malformed": ~is_valid})
        .drop(text_col)
    )


def write_csv(
    df: DataFrame,
    path: str,
    dialect: Dialect = DEFAULT_DIALECT,
    *,
    compression: str | None = None,
) -> None:
    """Overwrite ``path`` with one CSV file per partition, preserving whitespace and quotes."""
    df.write.options(**dialect.options()).csv(
        path, mode="overwrite", compression=compression
    )


def write_report(df: DataFrame, path: str, order: Sequence[ColumnOrName]) -> DataFrame:
    """Write a report of any size as a single sorted CSV file, and read it back.

    The report is computed in parallel; only the result rows are shuffled to the single write task.
    """
    write_csv(df.repartition(1).sortWithinPartitions(*order), path)
    has_string_cols = any(isinstance(field.dataType, StringType) for field in df.schema)
    reader = _build_reader(df.sparkSession, DEFAULT_DIALECT, keep_empty_text=True)
    return reader.csv(path, df.schema, multiLine=has_string_cols)


def _build_reader(
    spark: SparkSession, dialect: Dialect, keep_empty_text: bool = False
) -> DataFrameReader:
    reader = spark.read.options(**dialect.options())
    return reader.option("nullValue", _NULL_SENTINEL) if keep_empty_text else reader


def _scan_files(
    reader: DataFrameReader, paths: str | list[str], files: Sequence[Row], are_all: bool
) -> list[DataFrame]:
    """Return separate scans for files with and without multiline fields."""
    paths_by_multiline = defaultdict(list)
    for file in files:
        paths_by_multiline[file.has_breaks].append(file.path)
    if are_all and len(paths_by_multiline) <= 1:
        return [reader.csv(paths, multiLine=any(paths_by_multiline))]
    return [
        reader.csv(paths, multiLine=is_multiline).filter(
            col(_FILE_PATH_COLUMN).isin(file_paths)
        )
        for is_multiline, file_paths in paths_by_multiline.items()
    ]


def _inspect_files(
    raw_lines: DataFrame, dialect: Dialect, expected_cols: Sequence[str] = ()
) -> list[Row]:
    """Validate quoting and return each file's ``path``, ``header`` and ``has_breaks`` flag.

    The header is null unless the first line contains one of ``expected_cols``.
    """
    # Skip decoding, as Spark does to split lines: quote and separator bytes don't vary by encoding.
    lines = raw_lines.filter(col("value") != "").select(
        col(_FILE_PATH_COLUMN).alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
        "value",
    )
    line = col("value")
    first_block_line_id = when(col("block") == 0, col("number"))
    is_unbalanced = line.contains('"') & ~_has_balanced_quotes(line, dialect)
    has_expected_col = lit(False)
    for name in expected_cols:
        has_expected_col |= lower(line).contains(name.lower())
    # Only header candidates become grouping keys, which keeps the first aggregation small.
    header_candidate = when(
        first_block_line_id.isNotNull() & has_expected_col, line.cast("binary")
    )
    files = (
        lines.groupBy("path", header_candidate.alias("candidate"))
        .agg(
            F.min(first_block_line_id).alias("first"),
            bool_or(is_unbalanced).alias("is_open"),
        )
        .groupBy("path")
        .agg(
            min_by("candidate", "first").alias("header"),
            bool_or("is_open").alias("has_breaks"),
        )
        .collect()
    )
    if suspect_paths := [file.path for file in files if file.has_breaks]:
        quoted_lines = lines.filter(
            col("path").isin(suspect_paths) & line.contains('"')
        )
        malformed = (
            _find_malformed_lines(quoted_lines, dialect)
            if dialect.line_breaks
            else quoted_lines.filter(is_unbalanced)
        )
        if bad_row := malformed.select("path", left(line, lit(200))).first():
            hint = (
                ""
                if dialect.line_breaks
                else "; if text may hold line breaks, allow them"
            )
            raise MalformedCsvError(
                f"a quote in {bad_row[0]} is broken at or before {bad_row[1]!r}{hint}"
            )
    return sorted(files)


def _has_balanced_quotes(line: Column, dialect: Dialect) -> Column:
    """Check that every field that starts with a quote also ends with one."""
    separator = re.escape(dialect.separator)
    field_regex = f'(?:"(?:[^"]++|"")*+"|(?!")[^{separator}]*+)'
    return is_full_match(line, f"{field_regex}(?:{separator}{field_regex})*+")


def _find_malformed_lines(quoted_lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Return lines whose quoting is invalid even after accounting for multiline fields."""
    file_window = Window.partitionBy("path").orderBy("block", "number")
    quote_count = regexp_count("value", lit('"'))
    quote_parity = F.sum(quote_count).over(file_window) % 2
    prefix, suffix = (
        repeat(lit('"'), n) for n in ((quote_parity + quote_count) % 2, quote_parity)
    )
    is_unclosed_at_eof = (quote_parity == 1) & lead("number").over(file_window).isNull()
    is_malformed = is_unclosed_at_eof | ~_has_balanced_quotes(
        concat(prefix, "value", suffix), dialect
    )
    return quoted_lines.withColumn("is_broken", is_malformed).filter("is_broken")


def _field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return _TEXT_FIELD_PATTERN
    value_pattern = f"(?:{get_type_pattern(data_type)})?"
    return f'{value_pattern}|"{value_pattern}"'
