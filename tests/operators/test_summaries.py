"""Tests for time series windows, rankings and summary statistics."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, unix_date

from millrace.operators import ranking, series, statistics
from tests.helpers import get_final_plan, rows


def test_row_windows_span_date_gaps_but_calendar_windows_do_not(table):
    daily_df = table(
        [(date(2024, 1, day), day * 10) for day in (1, 2, 10)], "day date, n int"
    )
    result = daily_df.select(
        "n",
        series.lag_row("n", "day"),
        series.lag_period("n", unix_date("day")),
        F.sum("n").over(series.trailing_rows_window(7, "day")),
        F.sum("n").over(series.trailing_days_window(7, "day")),
    )
    assert rows(result) == [
        (10, None, None, 10, 10),
        (20, 10, 10, 30, 30),
        (100, 20, None, 130, 100),
    ]


def test_ties_share_a_rank_and_nulls_come_last(table):
    df = table([(9,), (None,), (9,), (7,)], "total int")
    assert rows(ranking.with_rank(df, "rank", "total")) == [
        (None, 4),
        (7, 3),
        (9, 1),
        (9, 1),
    ]


def test_top_k_avoids_global_sort(spark):
    top_df = ranking.top_k(spark.range(100), [desc("id")], 2)
    assert rows(top_df) == [(1, 99), (2, 98)]
    assert "TakeOrderedAndProject" in get_final_plan(top_df)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") > 0)
    top_df = ranking.top_n_per_group(df, ["key"], [desc("id")], 2)
    assert rows(top_df) == [(0, False, 1), (98, True, 2), (99, True, 1)]
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


def test_summary_statistics_ignore_nulls_per_column(table):
    df = table([(1, 5.0, None), (3, None, None)], "a int, b double, c double")
    assert rows(statistics.describe(df, df.columns)) == [
        ("a", 2, 2.0, pytest.approx(2**0.5), 1.0, 3.0),
        ("b", 1, 5.0, None, 5.0, 5.0),
        ("c", 0, None, None, None, None),
    ]
    summary = statistics.summarize(df, ["b", "c"])
    assert rows(summary) == [("b", 1, *[5.0] * 5), ("c", 0, *[None] * 5)]


def test_exact_quantiles_match_numpy(table):
    rng = random.Random(3)
    probabilities = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.9, "e": 1.0}
    groups = {
        size: [rng.randrange(-40, 40) for _ in range(size)]
        for size in (1, 2, 3, 10, 500)
    }
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    result = statistics.exact_quantiles(
        table(pairs, "k int, v long"), ["k"], "v", probabilities, 8
    )
    assert result.count() == len(groups)
    for key, *quantiles in result.collect():
        assert quantiles == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


def test_category_counts_include_each_row_exactly_once(table):
    df = table([(1,), (1,), (7,), (None,)], "code int")
    counts = df.agg(*statistics.category_counts("code", {1: "one", 2: "two"}, "other"))
    assert counts.first().asDict() == {"one": 2, "two": 0, "other": 2}
