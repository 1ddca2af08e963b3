import math

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.neighbours import build_index
from tests.helpers import rows
from tests.llm.corpus import VECTORS_SCHEMA


def test_sharded_index_reaches_high_recall_on_clusters_with_small_leaf_budget(table):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((40, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.1, (4_000, 16)
    )
    vectors_df = table(
        [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)], VECTORS_SCHEMA
    )
    index = build_index(vectors_df, 5, trees=8, leaf_size=16, shard_components=2_000)
    result = index.search(vectors_df.filter("vec_id % 40 = 0"), block_rows=30).collect()

    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = {
        (q, n)
        for q in range(0, 4_000, 40)
        for n in np.argsort(-vectors @ vectors[q])[1:6]
    }
    assert (
        len(result) == 500
        and len(ground_truth & {(row.query_id, row.vec_id) for row in result}) >= 475
    )
    assert index.shards.count() == 32 and index.recall >= 0.97
    assert index.region_budget <= 12 and index.leaf_budget < 30


def test_handles_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    data = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300]),
        (None, [1.0, 0.0]),
    ]
    data += [
        (4, [3.0, 4.0]),
        (4, [0.0, 1.0]),
        (5, [-2.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = table(
        [(*row, None, "x") for row in data], f"{VECTORS_SCHEMA}, shard string"
    )
    queries_df = table([(0, [1.0, 0.0, 0.0], None), (10, None, None)], VECTORS_SCHEMA)
    expected = [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, 0.6), (0, 4, 5, -1.0)]
    assert rows(build_index(vectors_df, 5, leaf_size=1).search(queries_df)) == expected


def test_duplicate_vectors_break_ties_by_smallest_id(table):
    vectors_df = table([(n, [1.0, 2.0, 3.0], 0) for n in range(1_000)], VECTORS_SCHEMA)
    index = build_index(vectors_df, 3, shard_components=600)
    assert index.shards.count() == 5
    result_df = index.search(vectors_df.filter("vec_id IN (1, 700)"))
    assert [row[2] for row in rows(result_df)] == [0, 2, 3, 0, 1, 2]


def test_empty_tables(table):
    empty_df = table([], VECTORS_SCHEMA)
    single_row_df = table([(1, [1.0], 0)], VECTORS_SCHEMA)
    assert rows(build_index(empty_df, 5).search(single_row_df)) == []
    index = build_index(single_row_df, 5)
    assert rows(index.search(empty_df)) == rows(index.search(single_row_df)) == []
