"""Near-duplicate vector detection using an inverted multi-index and cosine verification.

Each vector is indexed in one cell of a `ProductGrid`. It also acts as a query, probing the nearest
cells for candidates. Neighbouring cells are grouped into tiles, and a query is replicated once per
tile. Tiles with many indexed vectors (``resident``) or queries (``visitor``) are split into blocks
to bound task memory. Identical vectors are deduplicated and counted up front, and each task emits
a degree and one edge per vector rather than all pairs. The number of cells to probe (nprobe) is
calibrated on true matches, found by brute force for a sample of queries.

A dense cluster of near duplicates (``crowd``) would still have quadratic cost. However, vectors
within half the threshold angle of a centre all match each other, so they are counted without being
compared.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from millrace.llm.batches import find_run_offsets
from millrace.llm.components import find_local_roots, with_component_ids
from millrace.llm.multi_index import ProductGrid
from millrace.llm.vectors import (
    COSINE_TOLERANCE,
    cosine_similarities,
    draw_sample,
    is_valid_vector,
    to_matrix,
    l2_normalize,
)
from millrace.operators.joins import broadcast_if_small, join_skew_adaptive
from millrace.schemas import from_rows
from millrace.sources.tables import materialize

_EDGE_SCHEMA = "node bigint, other bigint, links bigint"
_ROWS_PER_CELL = 8
_SAMPLE_ROWS_PER_CODE = 16
_PAIRS_PER_PRODUCT = 2**20
# Minimum number of near duplicates in a dense cluster, and the sample size used to detect one.
_MIN_CROWD, _CROWD_SAMPLE = 32, 4_096


def find_near_duplicates(
    vectors: DataFrame,
    min_cosine: float,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = None,
    target_recall: float = 0.995,
    probes: int = 4_096,
    sample_components: int = 2**21,
    block_rows: int = 8_192,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Two rows with the same ``label`` match if the search retrieves the pair and their cosine
    similarity is at least ``min_cosine``. The search is tuned to reach ``target_recall`` both for
    pairs at the threshold and for the true matches of ``probes`` sample vectors across all rows.
    Identical vectors are always found. Each connected component of matches is identified by its
    smallest id, and rows with that id are kept. The grid is fitted on a hash-based sample totalling
    ``sample_components`` vector elements, and every row is indexed.

    Rows with a null label match nothing, nor do vectors that are null, zero or contain a null or
    non-finite element. Shorter vectors are zero-padded. Duplicate rows match each other and each
    produce an output row. A row with a null id can match, but never supplies a component id and is
    not kept. Empty input returns no rows. Other columns are ignored.
    """
    rows = vectors.select(
        col(vec_id).cast("bigint").alias("vec_id"),
        col(vector).alias("vector"),
        (col(label) if label else lit(0)).alias("label"),
    )
    is_valid = col("label").isNotNull() & is_valid_vector("vector")
    points = rows.filter(is_valid).groupBy("label", "vector")
    points = points.agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    # Materialize to make the node ids stable. No result depends on their order.
    points = materialize(
        points.withColumn("node", monotonically_increasing_id()), "points"
    )

    label_stats = points.groupBy("label").agg(
        expr("count(*) AS n"), expr("max(size(vector)) AS d")
    )
    num_points, max_label_size, dim = label_stats.selectExpr(
        "sum(n)", "max(n)", "greatest(max(d), 2)"
    ).first()
    if num_points:
        sample_size = math.ceil(sample_components / dim)
        keyed = points.select(xxhash64("label").alias("label"), "vector")
        raw_sample = draw_sample(keyed, num_points, sample_size, seed)
        centres, sample = _collapse_dense_clusters(
            l2_normalize(to_matrix(raw_sample["vector"], dim)), min_cosine
        )
        num_codes = min(
            math.isqrt(max_label_size // _ROWS_PER_CELL),
            len(sample) // _SAMPLE_ROWS_PER_CODE,
        )
        nprobe_estimator = partial(
            _estimate_nprobe,
            keyed,
            raw_sample[:probes],
            centres,
            min_cosine,
            target_recall,
        )
        grid = ProductGrid.fit(
            sample, max(2, num_codes), min_cosine, target_recall, seed, nprobe_estimator
        )
        cells_per_tile = max(
            1, block_rows // math.ceil(max_label_size / len(grid.back) ** 2)
        )
        assigned = _assign_cells(points, grid, centres, min_cosine)
        verified_edges = _search_cells(
            assigned, cells_per_tile, block_rows, dim, min_cosine
        )
        edges = materialize(
            verified_edges.union(_build_dense_cluster_edges(assigned)), "vector-links"
        )
    else:
        edges = from_rows(vectors.sparkSession, [], _EDGE_SCHEMA)

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_ids(
        points.select("node", "first_id"), edges, "first_id"
    )
    point_results = points.join(components, "node").join(degrees, "node", "left")
    n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    valid_rows = join_skew_adaptive(
        rows.filter(is_valid), point_results, ["label", "vector"]
    )
    invalid_rows = rows.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    is_kept = coalesce(col("vec_id") == col("component_id"), lit(False))
    return (
        valid_rows.select("vec_id", n_links, "component_id")
        .union(invalid_rows)
        .withColumn("kept", is_kept)
    )


def _collapse_dense_clusters(
    sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense cluster centres and the sample with each cluster replaced by its centre.

    A dense cluster would otherwise take up most of the grid's centroids.
    """
    unit_vectors, centres = sample[:_CROWD_SAMPLE], []
    is_close = np.array(
        [unit_vectors @ vector >= min_cosine for vector in unit_vectors]
    )
    while (
        members := is_close[is_close.sum(axis=1).argmax()].copy()
    ).sum() >= _MIN_CROWD:
        centres.append(l2_normalize(unit_vectors[members].sum(axis=0)))
        is_close[members] = is_close[:, members] = False
    centres = np.reshape(centres, (-1, sample.shape[1]))
    return centres, np.concatenate(
        [centres, sample[_assign_dense_clusters(sample, centres, min_cosine) == 0]]
    )


def _assign_dense_clusters(
    unit_vectors: np.ndarray, centres: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return each vector's nearest centre (1-based) within half the threshold angle, or 0."""
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + COSINE_TOLERANCE
    return np.insert(unit_vectors @ centres.T, 0, half_angle_cosine, axis=1).argmax(
        axis=1
    )


def _estimate_nprobe(
    points: DataFrame,
    probes: pa.Table,
    centres: np.ndarray,
    min_cosine: float,
    target_recall: float,
    grid: ProductGrid,
) -> int:
    """Return the nprobe at which the queries in ``probes`` reach ``target_recall`` on all points.

    Both per-match and mean per-query recall must reach the target, so large groups cannot mask
    missed pairs. Matches within a dense cluster need no probing and are excluded. Returns
    ``grid.visits + 1`` if the grid's nprobe is too low.
    """
    dim = centres.shape[1]
    single_probe_grid = replace(grid, visits=1)
    queries = l2_normalize(to_matrix(probes["vector"], dim))
    query_clusters = _assign_dense_clusters(queries, centres, min_cosine)
    probed_cells = grid.nearest_cells(queries)
    broadcast_queries = points.sparkSession.sparkContext.broadcast(
        (queries, probes["label"].to_numpy(), query_clusters, probed_cells)
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, labels, query_clusters, probed_cells = broadcast_queries.value
        probe_keys = _encode_probe_keys(
            probed_cells, np.arange(len(probed_cells))[:, None]
        ).ravel()
        order = probe_keys.argsort()
        max_nprobe = probed_cells.shape[1]
        probe_keys = probe_keys[order]
        counts = np.zeros((len(queries), max_nprobe + 1), np.int64)
        step = math.ceil(_PAIRS_PER_PRODUCT / len(queries))
        for chunk in (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        ):
            candidates = l2_normalize(to_matrix(chunk["vector"], dim))
            scores = queries @ candidates.T
            query_idx, row_idx = np.nonzero(
                (scores >= min_cosine) & (scores < 1 - COSINE_TOLERANCE)
            )
            row_clusters = _assign_dense_clusters(candidates, centres, min_cosine)[
                row_idx
            ]
            is_eligible = labels[query_idx] == chunk["label"].to_numpy()[row_idx]
            is_eligible &= (row_clusters == 0) | (
                row_clusters != query_clusters[query_idx]
            )
            query_idx = query_idx[is_eligible]
            row_idx = row_idx[is_eligible]
            match_keys = _encode_probe_keys(
                single_probe_grid.nearest_cells(candidates)[row_idx, 0], query_idx
            )
            positions = probe_keys.searchsorted(match_keys).clip(
                max=len(probe_keys) - 1
            )
            cell_ranks = np.where(
                probe_keys[positions] == match_keys,
                order[positions] % max_nprobe,
                max_nprobe,
            )
            np.add.at(counts, (query_idx, cell_ranks), 1)
        query_idx, cell_ranks = np.nonzero(counts)
        yield pa.record_batch(
            {
                "probe": query_idx,
                "visits": cell_ranks + 1,
                "n": counts[query_idx, cell_ranks],
            }
        )

    partial_counts = points.mapInArrow(
        count_matches, "probe bigint, visits bigint, n bigint"
    )
    totals = partial_counts.groupBy("probe", "visits").agg(F.sum("n")).toArrow()
    if not len(totals):
        return 1
    query_idx, nprobes, match_counts = (column.to_numpy() for column in totals.columns)
    return max(
        int(
            np.quantile(
                nprobes, min(target_recall, 1), weights=weights, method="inverted_cdf"
            )
        )
        for weights in (
            match_counts,
            match_counts / np.bincount(query_idx, match_counts)[query_idx],
        )
    )


def _assign_cells(
    points: DataFrame, grid: ProductGrid, centres: np.ndarray, min_cosine: float
) -> DataFrame:
    """Add the ``cells`` to probe, the nearest as ``home``, and the cluster id or 0 as ``crowd``."""
    broadcast_grid = points.sparkSession.sparkContext.broadcast(vars(grid))
    dim = centres.shape[1]

    @arrow_udf("cells array<int>, crowd bigint")
    def assign_batch(vectors: pa.Array) -> pa.Array:
        unit_vectors = l2_normalize(to_matrix(vectors, dim))
        cells = ProductGrid(**broadcast_grid.value).nearest_cells(unit_vectors)
        cells = pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * cells.shape[1], cells.ravel()
        )
        cluster_ids = _assign_dense_clusters(unit_vectors, centres, min_cosine)
        return pa.StructArray.from_arrays([cells, cluster_ids], ["cells", "crowd"])

    assigned = points.withColumn("at", assign_batch("vector"))
    columns = ["node", "label", "copies", "vector", "at.*", "at.cells[0] AS home"]
    return materialize(assigned.selectExpr(*columns), "cells")


def _build_dense_cluster_edges(assigned: DataFrame) -> DataFrame:
    """Build star edges for each dense cluster and label, counting all other members as matches."""
    members = assigned.filter("crowd > 0")
    cluster_keys = ["label", "crowd"]
    clusters = members.groupBy(*cluster_keys).agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    return join_skew_adaptive(members, clusters, cluster_keys).selectExpr(
        "node", "other", "size - copies"
    )


def _search_cells(
    assigned: DataFrame,
    cells_per_tile: int,
    block_rows: int,
    dim: int,
    min_cosine: float,
) -> DataFrame:
    """Find matches in each tile by pairing every block of indexed vectors with every query block.

    Each dense cluster has its own blocks, which are never paired with each other.
    """

    def get_tile(cell: Column) -> Column:
        return floor(cell / cells_per_tile)

    indexed = assigned.withColumn("tile", get_tile(col("home")))
    tiles = array_distinct(transform("cells", get_tile))
    queries = assigned.withColumn("tile", explode(tiles))
    block_counts = queries.groupBy("label", "tile", "crowd").agg(
        ceil(count_if(get_tile(col("home")) == col("tile")) / block_rows).alias(
            "resident"
        ),
        ceil(count("*") / block_rows).alias("visitor"),
    )
    blocks_by_cluster = [
        map_from_entries(collect_list(struct("crowd", role))).alias(f"{role}_blocks")
        for role in ("resident", "visitor")
    ]
    tile_sizes = materialize(
        block_counts.groupBy("label", "tile").agg(*blocks_by_cluster), "tiles"
    )
    tile_sizes = broadcast_if_small(tile_sizes)

    def assign_block_pairs(df: DataFrame, role: str, other_role: str) -> DataFrame:
        block_id = pmod(xxhash64("node"), col(f"{role}_blocks")[col("crowd")])
        return (
            join_skew_adaptive(df, tile_sizes, ["label", "tile"])
            .withColumns({f"{role}_crowd": col("crowd"), f"{role}_block": block_id})
            .select(
                "*",
                explode(f"{other_role}_blocks").alias(f"{other_role}_crowd", "blocks"),
            )
            .filter(f"blocks > 0 AND (crowd = 0 OR crowd != {other_role}_crowd)")
            .withColumn(
                f"{other_role}_block", explode(sequence(lit(0), col("blocks") - 1))
            )
            .withColumn("is_resident", lit(role == "resident"))
            .drop("crowd", "blocks", "resident_blocks", "visitor_blocks")
        )

    def verify(block: pa.Table) -> pa.Table:
        return _verify_candidates(block.combine_chunks(), dim, min_cosine)

    cells_in_tile = F.filter("cells", lambda cell: get_tile(cell) == col("tile"))
    combined = assign_block_pairs(indexed, "resident", "visitor").unionByName(
        assign_block_pairs(
            queries.withColumn("cells", cells_in_tile), "visitor", "resident"
        )
    )
    block_pair_keys = [
        "label",
        "tile",
        "resident_crowd",
        "resident_block",
        "visitor_crowd",
        "visitor_block",
    ]
    return combined.groupBy(*block_pair_keys).applyInArrow(verify, _EDGE_SCHEMA)


def _verify_candidates(block: pa.Table, dim: int, min_cosine: float) -> pa.Table:
    """Score the candidate pairs in each cell and return each matched row's root and degree."""
    nodes, copies, home_cells = (
        block[name].to_numpy() for name in ("node", "copies", "home")
    )
    is_indexed = block["is_resident"].to_numpy()
    vectors = to_matrix(block["vector"], dim)
    cells = block["cells"].combine_chunks()
    unit_vectors = l2_normalize(vectors)
    probe_rows = np.repeat(np.arange(len(block)), cells.value_lengths().to_numpy())
    probe_keys = np.sort(_encode_probe_keys(cells.flatten().to_numpy(), probe_rows))

    roots = np.arange(len(block))
    degrees = np.zeros(len(block), np.int64)
    for query_rows, indexed_rows in _iter_candidate_blocks(
        probe_keys, home_cells, is_indexed
    ):
        scores = unit_vectors[query_rows] @ unit_vectors[indexed_rows].T
        rows, columns = np.nonzero(scores >= min_cosine - COSINE_TOLERANCE)
        src, dst = query_rows[rows], indexed_rows[columns]
        # Vectors that probe each other's cells pair up twice. Keep the smaller node's query.
        reverse_keys = _encode_probe_keys(home_cells[src], dst)
        is_mutual = (
            probe_keys.take(np.searchsorted(probe_keys, reverse_keys), mode="clip")
            == reverse_keys
        )
        keep_mask = (nodes[src] < nodes[dst]) | ~is_mutual
        borderline = np.flatnonzero(
            keep_mask & (scores[rows, columns] < min_cosine + COSINE_TOLERANCE)
        )
        for chunk in np.array_split(borderline, len(borderline) // len(block) + 1):
            keep_mask[chunk] = (
                cosine_similarities(vectors[src[chunk]], vectors[dst[chunk]])
                >= min_cosine
            )
        src, dst = src[keep_mask], dst[keep_mask]
        if len(src):
            np.add.at(degrees, src, copies[dst])
            np.add.at(degrees, dst, copies[src])
            roots = find_local_roots(len(block), roots[src], roots[dst])[roots]
    has_match = degrees > 0
    return pa.table(
        {
            "node": nodes[has_match],
            "other": nodes[roots[has_match]],
            "links": degrees[has_match],
        }
    )


def _encode_probe_keys(cells: np.ndarray, rows: np.ndarray | int) -> np.ndarray:
    """Pack each (cell, row) pair into an int64 key that sorts by cell."""
    return cells.astype(np.int64) << 32 | rows


def _iter_candidate_blocks(
    probe_keys: np.ndarray, home_cells: np.ndarray, is_indexed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query rows, indexed rows) for each cell, in chunks with a bounded number of pairs."""
    query_keys = probe_keys[~is_indexed[probe_keys & 2**32 - 1]]
    indexed_rows = np.flatnonzero(is_indexed)
    indexed_rows = indexed_rows[np.argsort(home_cells[indexed_rows])]
    for cell_rows in filter(
        len, np.split(indexed_rows, find_run_offsets(home_cells[indexed_rows]))
    ):
        first, end = np.searchsorted(
            query_keys, _encode_probe_keys(home_cells[cell_rows[0]] + np.arange(2), 0)
        )
        step = math.ceil(_PAIRS_PER_PRODUCT / len(cell_rows))
        for start in range(first, end, step):
            yield query_keys[start : min(start + step, end)] & 2**32 - 1, cell_rows
