import math
from dataclasses import replace

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.embedding_dedup import find_near_duplicates
from millrace.llm.multi_index import ProductGrid
from millrace.llm.vectors import l2_normalize
from tests.helpers import get_data_dir, rows
from tests.llm.corpus import (
    VECTORS_SCHEMA,
    reference_connected_components,
    read_generated_rows,
)


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    np.fill_diagonal(adjacency, False)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), min(component), n == min(component))
        for n, component in components.items()
    ]


def make_vectors_df(table, vectors: np.ndarray, labels: np.ndarray):
    return table(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        VECTORS_SCHEMA,
    )


def test_cells_are_probed_in_distance_order():
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((300, 9)))
    grid = replace(ProductGrid.fit(vectors, 6, 0.9, 0.99, seed=0), visits=20)
    centroids = np.array(
        [[*front, *back] for front in grid.front for back in grid.back]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(
        grid.nearest_cells(vectors), np.argsort(distances, axis=1)[:, :20]
    )


def test_grid_is_coarsened_when_too_fine_for_threshold():
    clustered_vectors = 1 + np.random.default_rng(0).normal(0, 0.05, (2_000, 16))
    grid = ProductGrid.fit(clustered_vectors, 64, 0.93, 0.99, seed=0)
    assert len(grid.front) < 64 and grid.visits <= 512


def test_matches_brute_force_on_generated_vectors(spark):
    embedding_rows = sorted(
        read_generated_rows("embeddings"), key=lambda row: row["vec_id"]
    )
    vectors, labels = (
        np.array([row[name] for row in embedding_rows])
        for name in ("embedding", "label")
    )
    result_df = queries.near_duplicate_vectors(spark, get_data_dir("sf0.01"))
    assert rows(result_df) == brute_force_dedup(vectors, labels)


def test_recall_of_pairs_at_the_threshold(table):
    rng = np.random.default_rng(1)
    base, orthogonal = l2_normalize(rng.standard_normal((2, 2_000, 64)))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    angles = np.arccos(np.repeat([0.9301, 0.9299], 1_000))[:, None]
    vectors = np.concatenate(
        [base, base * np.cos(angles) + orthogonal * np.sin(angles)]
    )
    result = rows(
        find_near_duplicates(
            make_vectors_df(table, vectors, np.zeros(4_000, int)), 0.93
        )
    )
    link_counts = np.array([row[1] for row in result]).reshape(4, 1_000)
    assert (
        link_counts.max() == 1
        and link_counts[0].mean() >= 0.99
        and not link_counts[[1, 3]].any()
    )


@pytest.mark.parametrize("moved_axes", [384, 6])
def test_recall_of_high_dimensional_vectors_perturbed_along_principal_axes(
    table, moved_axes
):
    rng = np.random.default_rng(4)
    base, orthogonal = l2_normalize(
        rng.standard_normal((2, 4_000, 384)) / np.sqrt(np.arange(1, 385))
    )
    axis_mask = np.arange(384) < moved_axes
    projected = l2_normalize(base * axis_mask)
    orthogonal = orthogonal * axis_mask
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * projected).sum(axis=1, keepdims=True) * projected
    )
    angles = np.arccos(rng.uniform(0.9301, 0.95, (4_000, 1)))
    vectors = np.concatenate(
        [base, base * np.cos(angles) + orthogonal * np.sin(angles)]
    )
    result = rows(
        find_near_duplicates(
            make_vectors_df(table, vectors, np.zeros(8_000, int)), 0.93
        )
    )
    base_roots, perturbed_roots = np.array([row[2] for row in result]).reshape(2, 4_000)
    recall = (base_roots == perturbed_roots).mean()
    assert recall >= 0.99


@pytest.mark.parametrize("block_rows", [2_048, 40])
def test_handles_dense_clusters_exact_duplicates_and_transitive_matches(
    table, block_rows
):
    rng = np.random.default_rng(2)
    background = rng.standard_normal((400, 32))
    clustered = background[:2].repeat(150, axis=0) + rng.normal(0, 0.17, (300, 32))
    angles = np.arange(8)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[20]
    vectors = np.concatenate(
        [background, clustered, clustered[:40], background[5:15], chain]
    )
    labels = np.append(rng.integers(2, size=len(vectors) - 8), [0] * 8)
    result_df = find_near_duplicates(
        make_vectors_df(table, vectors, labels),
        0.93,
        label="label",
        block_rows=block_rows,
    )
    assert rows(result_df) == brute_force_dedup(vectors, labels)


def test_counts_links_in_large_cluster(table):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([1 + rng.normal(0, 0.05, (60_000, 16)), -np.eye(16)])
    result_df = find_near_duplicates(
        make_vectors_df(table, vectors, np.zeros(len(vectors), int)), 0.93
    )
    summary_df = result_df.groupBy("n_links", "kept").count()
    assert rows(summary_df) == [
        (0, True, 16),
        (59_999, False, 59_999),
        (59_999, True, 1),
    ]


def test_handles_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    data = [(n, vector, 1) for n, vector in enumerate(invalid_vectors, 10)]
    data += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], 2),
        (6, [1e-300], 1),
    ]
    data += [
        (4, [1.0, -0.0], 1),
        (4, [1.0, 0.0], 1),
        (5, [1e300, 1e299], 1),
        (None, [1.0, 0.0], 1),
    ]
    vectors_df = table(
        [(*row, "x", 0) for row in data], f"{VECTORS_SCHEMA}, node string, copies int"
    )
    expected = [(None, 4, 4, False), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]
    expected += [(4, 4, 4, True), (4, 4, 4, True), (5, 4, 4, False), (6, 4, 4, False)]
    expected += [(n, 0, n, True) for n in range(10, 17)]
    assert rows(find_near_duplicates(vectors_df, 0.93, label="label")) == expected


def test_empty_table(table):
    assert (
        rows(find_near_duplicates(table([], VECTORS_SCHEMA), 0.93, label="label")) == []
    )
