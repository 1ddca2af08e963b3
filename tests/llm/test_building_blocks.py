import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from millrace.llm.batches import rebatch_by_bytes, flatten_texts, rebatch_by_key
from millrace.llm.bloom import BloomFilter
from millrace.llm.columns import wrap_rows, unwrap_rows
from millrace.llm.components import find_local_roots, with_roots
from tests.helpers import rows
from tests.llm.corpus import reference_connected_components


def test_flatten_texts_handles_sliced_array_with_nulls():
    data, offsets = flatten_texts(pa.array(["skipped", "é", None, "", "ab"])[1:])
    assert (data.tobytes(), offsets.tolist()) == ("éab".encode(), [0, 2, 2, 2, 4])


def test_rebatch_by_bytes_is_independent_of_input_batch_size():
    table = pa.table(
        {"text": ["x" * size for size in (10, 900, 0, 300, 300, 5000, 1, 1)]}
    )
    batch_sizes = [
        [len(b) for b in rebatch_by_bytes(table.to_batches(n), "text", 1000)]
        for n in (1, 3, 100)
    ]
    assert batch_sizes == [[1, 1, 3, 1, 2]] * 3


def test_rebatch_by_key_does_not_split_groups():
    table = pa.table({"key": [1, 1, 1, 2, 3, 3, 3, 3, 4]})
    actual = [
        batch["key"].to_pylist() for batch in rebatch_by_key(table.to_batches(2), "key")
    ]
    assert actual == [[1, 1, 1], [2], [3, 3, 3, 3], [4]]


def test_wrap_rows_supports_arbitrary_column_names(table):
    df = table([(1, 2, 3, 4)], "row int, `a.b` int, Score int, work int")
    result_df = unwrap_rows(
        wrap_rows(df, work=col("row") + 10), score=col("work"), added=lit(0)
    )
    assert (result_df.columns, rows(result_df)) == (
        [*df.columns, "added"],
        [(1, 2, 11, 4, 0)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    predicate = BloomFilter.of(spark.range(5_000), "id").might_contain("id")
    matched_ids = spark.range(105_000).filter(predicate).toArrow()["id"].to_numpy()
    assert np.sum(matched_ids < 5_000) == 5_000
    assert np.sum(matched_ids >= 5_000) < 300


def test_bloom_filter_respects_max_bytes(spark):
    bloom = BloomFilter.of(spark.range(5_000), "id", max_bytes=256)
    assert bloom.blocks.value.nbytes == 256
    assert spark.range(5_000).filter(bloom.might_contain("id")).count() == 5_000


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_roots_are_the_smallest_reachable_nodes(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    expected = reference_connected_components(range(30), edges)
    assert find_local_roots(30, left, right).tolist() == [
        min(expected[node]) for node in range(30)
    ]


def test_connected_components_of_chain_star_and_isolated_nodes(table):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (100, 500),
    ]
    nodes = [*chain, *range(100, 200), 500, 900]
    result_df = with_roots(
        table([(node,) for node in nodes], "node bigint"),
        table(edges, "node bigint, other bigint"),
    )
    assert dict(rows(result_df)) == {
        node: min(component)
        for node, component in reference_connected_components(nodes, edges).items()
    }
