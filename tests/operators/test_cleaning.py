import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, isnotnull

from millrace.operators import cleaning
from millrace.operators.cleaning import CleaningPipeline, DeduplicateStep, FilterStep
from tests.helpers import rows


def test_cast_to_schema_selects_by_name_and_nulls_invalid_values(table):
    raw_df = table(
        [("x", "01", "many"), ("y", "", "3")], "other string, code string, n string"
    )
    assert rows(cleaning.cast_to_schema(raw_df, "n int, code string")) == [
        (None, "01"),
        (3, None),
    ]


def test_missing_column_error_includes_column_name(table):
    with pytest.raises(cleaning.MissingColumnError, match="price"):
        cleaning.cast_to_schema(table([], "area string"), "area double, price double")


def test_handle_missing_drops_rows_missing_required_and_fills_optional(table):
    values = [(None, 1.0, 1), (math.nan, 1.0, 1), (1.0, None, None), (2.0, -3.0, 4)]
    df = table(values, "needed double, optional double, other int")
    cleaned = cleaning.handle_missing(df, ["needed"], {"optional": 0})
    assert rows(cleaned) == [(1.0, 0.0, None), (2.0, -3.0, 4)]
    assert cleaning.handle_missing(df, [], {}).count() == 4


def test_adjacent_time_ranges_do_not_overlap(table):
    boundaries = [datetime(2024, 3, 10, hour) for hour in (1, 2, 3)]
    df = table([(boundary,) for boundary in [*boundaries, None]], "t timestamp_ntz")
    for start, end in zip(boundaries, boundaries[1:]):
        assert rows(cleaning.filter_time_range(df, "t", start, end)) == [(start,)]


def test_deduplicate_by_key_keeps_latest_row_including_nulls(table):
    values = [
        ("a", 1, "old"),
        ("a", 2, None),
        (None, None, "x"),
        (None, 0, "y"),
        (None, 0, "z"),
    ]
    df = table(values, "key string, version int, value string")
    deduped = cleaning.deduplicate_by_key(df, ["key"], by=["version"], count_as="n")
    assert rows(deduped) == [(None, 0, "z", 3), ("a", 2, None, 2)]


def test_audit_counts_each_step_against_previous_step_output(table):
    df = table([(n,) for n in (None, None, 1, 1, 1, 50, 50, 2)], "n int")
    pipeline = CleaningPipeline(
        FilterStep("missing", isnotnull("n")),
        DeduplicateStep("repeats"),
        FilterStep("large", col("n") < 10),
    )
    expected_audit = [
        (1, "missing", 8, 6, 2),
        (2, "repeats", 6, 3, 3),
        (3, "large", 3, 2, 1),
    ]
    assert rows(pipeline.audit(df)) == expected_audit
    assert rows(pipeline.apply(df)) == [(1,), (2,)]
    with pipeline.audited(df) as (cleaned, counts):
        assert (rows(cleaned), rows(counts)) == ([(1,), (2,)], expected_audit)
    assert [row[2:] for row in rows(pipeline.audit(df.limit(0)))] == [(0, 0, 0)] * 3
