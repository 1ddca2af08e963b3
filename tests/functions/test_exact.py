import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.functions import exact
from millrace.schemas import from_rows


def round_half_away_from_zero(value: Fraction) -> int:
    magnitude = math.floor(abs(value) + Fraction(1, 2))
    return magnitude if value >= 0 else -magnitude


def values(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**62), 2**62), st.integers(-(2**62), 2**62)),
        max_size=200,
    ),
    st.sampled_from([1, 100, 10**7]),
)
def test_divide_half_up_matches_exact_fractions(spark, pairs, factor):
    pairs = [(n, d) for n, d in pairs if d and abs(Fraction(n * factor, d)) < 2**61]
    pairs += [(n, d) for n in range(-7, 8) for d in (-4, -2, 2, 3)]
    df = from_rows(spark, pairs, "n long, d long")
    actual = values(df, exact.divide_half_up("n", "d", factor))
    assert actual == [
        round_half_away_from_zero(Fraction(n * factor, d)) for n, d in pairs
    ]


def test_ratio_returns_null_for_zero_divisor_or_null_input(table):
    df = table([(1, 0), (None, 2), (1, None)], "n long, d long")
    assert values(df, exact.ratio("n", "d", 2)) == [None] * 3


def test_percent_avoids_intermediate_int64_overflow(table):
    df = table([(10**18, 16 * 10**17)], "part long, whole long")
    assert values(df, exact.percent("part", "whole", 3)) == [62.5]


@pytest.mark.parametrize("sign", [1, -1])
def test_mean_money_rounds_half_away_from_zero(table, sign):
    df = table([(sign * 1.0,), (sign * 1.01,), (None,)], "tip double")
    assert values(df, exact.mean_money("tip")) == [sign * 1.01]


def test_sum_money_has_no_floating_point_error(table):
    df = table([(0.1,)] * 10 + [(1e12,), (-1e12,)], "amount double")
    assert values(df, exact.sum_money("amount")) == [1.0]
    assert values(df.limit(0), exact.sum_money("amount")) == [None]


def test_divide_doubles_rounds_exact_halves_up(table):
    areas = [Fraction(tenths, 10) for tenths in range(90, 2_000)]
    sales = [(float(area * Fraction("999.5")), float(area)) for area in areas]
    df = table(sales, "p double, a double")
    assert min(values(df, df.p / df.a)) < 999.5
    assert set(values(df, exact.divide_doubles_half_up("p", "a"))) == {1000.0}


def test_divide_doubles_rounds_down_just_below_half(table):
    sales = [
        (99949.99999999, 100.0),
        (5000049.99999999, 100.0),
        (1e300, 0.5),
        (1.0, 0.0),
    ]
    df = table(sales, "p double, a double")
    assert values(df, exact.divide_doubles_half_up("p", "a")) == [
        999.0,
        50_000.0,
        2e300,
        None,
    ]


def test_sum_money_avoids_int64_overflow(table):
    df = table([(1e17,), (0.25,), (-1e17,)], "amount double")
    assert values(df, exact.sum_money("amount")) == [0.25]
    assert values(df.filter("amount > 1"), exact.sum_money("amount")) == [1e17]
