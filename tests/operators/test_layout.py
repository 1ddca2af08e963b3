import pytest
from pyspark import StorageLevel

from millrace.operators import layout
from tests.helpers import get_final_plan, max_partition_rows, rows


def test_cached_unpersists_on_exception(spark):
    df = spark.range(17)
    with pytest.raises(ZeroDivisionError), layout.cached(df):
        assert df.storageLevel != StorageLevel.NONE
        raise ZeroDivisionError
    assert df.storageLevel == StorageLevel.NONE


def test_nested_cached_does_not_unpersist_outer_cache(spark):
    with layout.cached(spark.range(18)) as df:
        with layout.cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE


def test_ensure_parallelism_repartitions_only_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    parallel_df = spark.range(100, numPartitions=parallelism)
    assert layout.ensure_parallelism(parallel_df) is parallel_df
    assert (
        layout.ensure_parallelism(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_compact_partitions_coalesces_without_shuffle(spark):
    compacted = layout.compact_partitions(spark.range(100, numPartitions=8), 2)
    assert compacted.rdd.getNumPartitions() == 2
    assert "Exchange" not in get_final_plan(compacted)
    assert (
        layout.compact_partitions(
            spark.range(100, numPartitions=1), 2
        ).rdd.getNumPartitions()
        == 2
    )


def test_repeat_rows_indexes_copies_and_distributes_them_across_partitions(table):
    counts = [0, 1, 9, 10, 11, 80, 81, 5_000]
    repeated = layout.repeat_rows(
        table([(n,) for n in counts], "n int"), "n", "copy", chunk=10
    )
    assert rows(repeated) == [
        (n, copy_index) for n in counts for copy_index in range(n)
    ]
    assert max_partition_rows(repeated) < 2_500


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_round_robin_to_few_partitions_balances_without_shuffle(spark, partitions):
    skewed = (
        spark.range(4_000, numPartitions=4)
        .filter("id < 1200")
        .selectExpr("id % 7 AS value")
    )
    balanced = layout.repartition_round_robin(skewed, partitions)
    assert rows(balanced) == rows(skewed)
    assert balanced.rdd.getNumPartitions() == partitions
    assert max_partition_rows(balanced) <= 1_200 / partitions + 2
    assert "Exchange" not in get_final_plan(balanced)
