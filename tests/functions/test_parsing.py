from datetime import date

import pytest
from pyspark.sql.functions import col, parse_json, struct
from pyspark.sql.types import BinaryType, DateType, DoubleType, IntegerType, StringType

from millrace.functions import parsing, variants
from millrace.functions.bands import bucketize
from millrace.functions.text import split_on


@pytest.fixture
def convert(table):
    def evaluate(texts, expression) -> dict:
        df = table([(text,) for text in texts], "text string")
        return dict(df.select("text", expression).collect())

    return evaluate


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {"-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", "1.0", "٣"],
        ),
        (
            DoubleType(),
            {"1": 1.0, "-0.25": -0.25},
            ["1e3", "NaN", ".5", "5.", " 1", "1\n", "1d"],
        ),
        (
            DateType(),
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2020-02", "0000-01-01"],
        ),
        (StringType(), {" 01 ": " 01 "}, []),
    ],
)
def test_parse_accepts_only_strict_formats(convert, data_type, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert convert(expected, parsing.parse("text", data_type)) == expected


def test_parse_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="binary"):
        parsing.parse("text", BinaryType())


def test_parses_decimal_commas_and_hours(convert):
    degrees = {"-0,5": -0.5, "2.5": 2.5, "1,2,3": None}
    assert convert(degrees, parsing.parse_decimal_comma("text")) == degrees
    hours = {"00:00": 0, "23:59": 23, "24:00": None, "7:05": None, "12:60": None}
    assert convert(hours, parsing.parse_hour("text")) == hours


def test_split_on_uses_literal_separators_and_keeps_empty_strings(convert):
    expected = {"a|b.c||": ["a", "b", "c", "", ""], None: None}
    assert convert(expected, split_on("text", "|", ".")) == expected


def test_variant_extraction_returns_null_on_type_mismatch(convert):
    variant = parse_json("text")
    typed_values = struct(
        variants.as_bigint(variant),
        variants.text(variant),
        variants.as_boolean(variant),
    )
    expected = {
        "1": (1, None, True),
        "0": (0, None, False),
        "2": (2, None, None),
        '"1"': (None, "1", None),
        "false": (None, None, False),
        "1.5": (None, None, None),
        "[1]": (None, None, None),
    }
    assert convert(expected, typed_values) == expected


def test_bucketize_lower_bounds_are_inclusive(convert):
    expected = {"1.99": "low", "2": "mid", "7.99": "mid", "8": "high", None: "none"}
    labels = bucketize(
        col("text").cast("double"), [2, 8], ["low", "mid", "high"], "none"
    )
    assert convert(expected, labels) == expected


@pytest.mark.parametrize(("edges", "labels"), [([1], ["a"]), ([2, 1], ["a", "b", "c"])])
def test_bucketize_rejects_wrong_label_count_or_unsorted_edges(edges, labels):
    with pytest.raises(ValueError, match="edges"):
        bucketize("x", edges, labels)
