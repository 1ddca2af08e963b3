import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, repeat, spark_partition_id, when

from millrace.operators import joins
from tests.helpers import get_final_plan, max_partition_rows, rows, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": False}
FACT_ROW_COUNT = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half the rows have key 0, and some keys are null or unmatched."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 101 != 0, row_id % 1_001)
    return spark.range(FACT_ROW_COUNT, numPartitions=8).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    """Return a dimension table aggregated on the join key, as it would be right after cleaning."""
    by_key = spark.range(2_000).groupBy((col("id") % 900).alias("key"))
    return by_key.agg(F.max("id").cast("string").alias("label"))


def test_lookup_handles_unmatched_keys_and_role_playing_dimensions(table):
    trips = table([(1, 2), (1, 9), (None, 1)], "origin int, goal int")
    zones = table([(1, "a"), (2, "b")], "id int, name string")
    joined = joins.lookup(trips, zones, "origin", "id", prefix="from_")
    joined = joins.lookup(joined, zones, "goal", "id", prefix="to_")
    assert rows(joined.select("from_name", "to_name")) == [
        (None, "a"),
        ("a", None),
        ("a", "b"),
    ]
    assert joins.lookup(trips, zones, "goal", "id", how="inner").count() == 2


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHash"), (1_000, "SortMerge")]
)
def test_dimension_is_broadcast_only_if_small(
    spark, facts, dimension, how, limit, strategy
):
    with settings(spark, NO_BROADCAST | NO_COALESCE):
        joined = joins.join_dimension(
            facts, dimension, "key", how, max_broadcast_bytes=limit, max_group_rows=100
        )
        assert f"{strategy}Join" in get_final_plan(joined)
        assert max_partition_rows(joined) < FACT_ROW_COUNT / 5
    assert rows(joined) == rows(facts.join(dimension, "key", how))


def test_adaptive_skew_join_splits_hot_key_unlike_plain_join(spark, facts, dimension):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST | NO_COALESCE | skew_conf):
        assert max_partition_rows(facts.join(dimension, "key")) >= FACT_ROW_COUNT / 2
        assert (
            max_partition_rows(joins.join_skew_adaptive(facts, dimension, ["key"]))
            < FACT_ROW_COUNT / 5
        )


def test_size_estimate_uses_uncompressed_values(spark):
    long_text = repeat(lit("é"), 1_000)
    df = spark.range(100).select(
        long_text.alias("text"), array(long_text).alias("texts")
    )
    assert joins.estimate_size_bytes(df.select("text")) > 200_000
    assert joins.estimate_size_bytes(df.select("texts")) > 200_000
    assert joins.estimate_size_bytes(df.limit(0)) == 0
    assert joins.broadcast_if_small(df, max_bytes=100_000) is df


def test_reconcile_flags_key_presence_on_each_side(table):
    result = joins.reconcile(
        table([(1,), (2,)], "k int"), table([(2,), (3,)], "k int"), ["k"]
    )
    assert rows(result) == [(1, True, False), (2, True, True), (3, False, True)]


def test_many_hot_keys_are_all_split_across_partitions(spark):
    facts = spark.range(1_200 * 60).withColumn("key", col("id") % 1_200)
    dimension = spark.range(1_200).toDF("key")
    with settings(spark, NO_BROADCAST | NO_COALESCE):
        joined = joins.join_dimension(
            facts, dimension, "key", max_broadcast_bytes=0, max_group_rows=5
        )
        key_partitions = joined.select(
            "key", spark_partition_id().alias("task")
        ).toArrow()
    partition_counts = key_partitions.group_by("key").aggregate(
        [("task", "count_distinct")]
    )["task_count_distinct"]
    assert len(partition_counts) == 1_200 and min(partition_counts.to_pylist()) > 1


def test_small_upsert_does_not_shuffle_target(spark, table):
    changes = table([(5, "new"), (-1, "new")], "id bigint, value string")
    with settings(spark, NO_BROADCAST):
        merged = joins.upsert(
            spark.range(100).withColumn("value", lit("old")), changes, ["id"]
        )
        assert "hashpartitioning" not in get_final_plan(merged)


@pytest.mark.parametrize("limit", [0, 10**6])
def test_upsert_updates_and_inserts_but_ignores_stale_versions(table, limit):
    target_rows = [(1, "kept", 5, "x"), (2, "newer", 5, "x"), (3, "undated", None, "x")]
    target = table(target_rows, "k int, value string, version int, extra string")
    change_rows = [(2, "late", 4), (3, None, 1), (4, "new", 1)]
    changes = table(change_rows, "k int, value string, version int")
    assert rows(joins.upsert(target, changes, ["k"], ["version"], limit)) == [
        (1, "kept", 5, "x", False),
        (2, "newer", 5, "x", False),
        (3, None, 1, "x", False),
        (4, "new", 1, None, True),
    ]
    assert rows(joins.upsert(target, changes, ["k"]))[1] == (2, "late", 4, "x", False)
