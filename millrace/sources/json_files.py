"""Read and write JSON Lines files, and parse nested JSON from string columns."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    from_json,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    when,
)

from millrace.schemas import Schema

# Disable two non-standard JSON extensions that Spark accepts by default.
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON Lines files with an explicit schema."""
    return spark.read.schema(schema).json(path)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with UTF-8 JSON Lines files, and read them back."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return read_json(df.sparkSession, path, df.schema)


def explode_json_array(
    documents: DataFrame, json_col: str, array_path: str, element_schema: str
) -> DataFrame:
    """Replace a JSON string column with one row per element of the array at dotted ``array_path``.

    Each row has the element's zero-based index in ``place`` and the fields of ``element_schema``,
    such as ``"id bigint, name variant"``. Missing or mistyped fields become null without dropping
    the element or document. Null input, invalid JSON and documents without the array produce no
    rows. Also supports streaming DataFrames.

    Documents that match the schema are parsed once. Only the others are parsed again.
    """
    # Spark's parser ignores content after the first value. To detect it, wrap the document in an
    # array between two sentinels, which contain its hash so it cannot forge them. The document is
    # exactly one JSON value if the array has three elements with a sentinel at each end.
    sentinel = concat(lit('{"_seal":"'), col("_seal"), lit('"}'))
    envelope = concat(
        lit('{"parts":['), concat_ws(",", sentinel, json_col, sentinel), lit("]}")
    )

    def parse_envelope(part_type: str) -> Column:
        schema = f"parts array<{part_type}>, irregular string"
        return from_json(
            envelope,
            schema,
            {**_STRICT_OPTIONS, "columnNameOfCorruptRecord": "irregular"},
        )

    def parse_document(element_type: str) -> Column:
        root_field, *nested_fields = array_path.split(".")
        nested_type = f"array<{element_type}>"
        for name in reversed(nested_fields):
            nested_type = f"struct<`{name}` {nested_type}>"
        return parse_envelope(f"struct<_seal string, `{root_field}` {nested_type}>")

    def extract_array(parsed: Column) -> Column:
        return reduce(Column.getField, array_path.split("."), get(parsed["parts"], 1))

    def has_sentinels(parts: Column, expected: Column) -> Column:
        return (
            (size(parts) == 3)
            & (get(parts, 0) == expected)
            & (get(parts, 2) == expected)
        )

    parsed = col("_parsed")
    is_valid_json = when(
        parsed["irregular"].isNull(),
        has_sentinels(parsed["parts"]["_seal"], col("_seal")),
    ).otherwise(
        exists(
            array(parse_envelope("string")["parts"]),
            lambda p: has_sentinels(p, sentinel),
        )
    )
    # A single non-object element makes the typed array null, so fall back to per-element parsing.
    fallback = transform(
        extract_array(parse_document("string")),
        lambda raw: from_json(raw, element_schema),
    )
    elements = when(is_valid_json, coalesce(extract_array(parsed), fallback))

    passthrough_cols = [name for name in documents.columns if name != json_col]
    return (
        documents.withColumn("_seal", sha2(json_col, 256))
        .withColumn("_parsed", parse_document(f"struct<{element_schema}>"))
        .select(*passthrough_cols, posexplode(elements).alias("place", "_entry"))
        .select(*passthrough_cols, "place", "_entry.*")
    )
