import math
import operator

import pytest
from pyspark.sql.functions import col, count_distinct, when
from pyspark.sql.types import LongType

from millrace.operators.user_functions import flat_map_rows, map_rows, reduce_by_key
from tests.helpers import rows

BIG_INT = 2**62 + 1


def test_map_rows_preserves_nulls_and_64_bit_integers(table):
    df = table([(BIG_INT, 1), (None, 1), (4, 2)], "a long, b int")
    args = lambda a, b: None if a is None else a + b, ["a", "b"], "sum", LongType()
    assert rows(map_rows(df, *args)) == [
        (None, 1, None),
        (4, 2, 6),
        (BIG_INT, 1, BIG_INT + 1),
    ]
    assert rows(map_rows(df, *args, keep=lambda total: total == 6)) == [(4, 2, 6)]


def test_flat_map_rows_emits_zero_or_more_rows_per_input(table):
    df = table([(0,), (1,), (25_000,)], "n int")
    result = flat_map_rows(
        df, lambda n: ((n, str(i)) for i in range(n)), "n int, i string"
    )
    assert rows(result.groupBy("n").agg(count_distinct("i"))) == [
        (1, 1),
        (25_000, 25_000),
    ]


@pytest.mark.parametrize("max_open_keys", [2, 1_000])
def test_reduce_by_key_matches_group_by_sum(spark, max_open_keys):
    row_id = col("id")
    df = spark.range(3_000, numPartitions=5).select(
        when(row_id % 7 > 0, row_id % 7 + BIG_INT).alias("key"),
        when(row_id % 11 > 0, row_id).alias("value"),
    )
    reduced = reduce_by_key(df, ["key"], "value", operator.add, max_open_keys)
    assert rows(reduced) == rows(df.groupBy("key").sum("value"))


def test_reduce_by_key_without_keys_aggregates_globally(spark):
    df = spark.range(12, 6_000, step=18, numPartitions=4)
    assert rows(reduce_by_key(df, [], "id", math.gcd)) == [(6,)]
    assert rows(reduce_by_key(df.filter("id < 0"), [], "id", math.gcd)) == []
