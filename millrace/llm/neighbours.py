"""Approximate nearest neighbour search by cosine similarity, using random-projection forests.

A routing tree built on a sample partitions the vector space into regions. Each region is stored as
one or more shards of bounded size, each indexed by a `Forest`. A query is routed to its nearest
regions, searches all trees of each forest through one priority queue, and reranks the candidates in
the probed leaves by exact cosine similarity. A task processes one shard and one block of queries.

The number of regions and leaves to probe is tuned against a brute-force search, so clustered
vectors are searched quickly, and unstructured ones still reach the target recall.
"""

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from millrace.llm.projection_forest import FOREST_SCHEMA, Forest
from millrace.llm.vectors import (
    COSINE_TOLERANCE,
    cosine_similarities,
    draw_sample,
    is_valid_vector,
    to_matrix,
    l2_normalize,
)
from millrace.schemas import from_rows
from millrace.sources.tables import materialize

log = logging.getLogger(__name__)

_SHARD_SCHEMA = (
    f"region bigint, piece bigint, ids binary, vectors binary, {FOREST_SCHEMA}, "
    "efforts array<struct<trial: bigint, leaves: bigint>>"
)
_SEARCH_COSTS_TYPE = pa.list_(pa.struct({"trial": pa.int64(), "leaves": pa.int64()}))
_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MIN_SAMPLE_PER_REGION = 8


class _Candidates:
    """Candidate vectors and their ids, for ranking by exact cosine similarity."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.directions = l2_normalize(vectors)

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dim: int) -> "_Candidates":
        return cls(rows["id"].to_numpy(), to_matrix(rows["vector"], dim))

    def nearest(
        self, query_id: int, query: np.ndarray, mask: np.ndarray, k: int
    ) -> list[dict]:
        """Return results for the k nearest distinct ids selected by ``mask``, except the query's."""
        rows = np.flatnonzero(mask & (self.ids != query_id))
        approx_scores = self.directions[rows] @ l2_normalize(query)
        top_indices = np.argpartition(-approx_scores, k)[:k] if len(rows) > k else []
        if len(set(self.ids[rows[top_indices]])) == k:
            rows = rows[
                approx_scores >= approx_scores[top_indices].min() - COSINE_TOLERANCE
            ]
        ids = self.ids[rows]
        scores = cosine_similarities(self.vectors[rows], query)
        best_scores = {}
        for i in np.lexsort((ids, -scores)):
            best_scores.setdefault(ids[i], scores[i])
            if len(best_scores) == k:
                break
        return [
            dict(zip(_RESULT_ARROW_SCHEMA.names, (query_id, *entry)))
            for entry in best_scores.items()
        ]


@dataclass(frozen=True)
class ForestIndex:
    """A sharded vector index with its routing tree, search budgets and measured ``recall``."""

    shards: DataFrame
    k: int
    router: Forest | None = None
    region_rows: np.ndarray | None = None
    region_pieces: np.ndarray | None = None
    region_budget: int = 1
    leaf_budget: int = 1
    recall: float = 1.0

    def search(
        self,
        queries: DataFrame,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        *,
        block_rows: int = 2_048,
    ) -> DataFrame:
        """Return each query's approximate top k as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact cosine similarity, and ties go to the smaller id. A query never
        matches its own id, and matches all others if there are at most k. Queries are cleaned as in
        `build_index`, and results are merged for queries with the same id. Either table may be empty.
        """
        spark = queries.sparkSession
        k = self.k
        leaf_budget = self.leaf_budget
        if self.router is None:
            return _select_top_k(from_rows(spark, [], _RESULT_SCHEMA), k)
        routed_df = _select_distinct_vectors(queries, vec_id, vector).withColumn(
            "region", self._itinerary()
        )
        probes_df = materialize(routed_df, "queries").withColumn(
            "region", explode("region")
        )
        # Safe to collect: the number of regions is bounded by the sample size.
        region_sizes = [
            (region, int(self.region_pieces[region]), math.ceil(count / block_rows))
            for region, count in probes_df.groupBy("region").count().collect()
        ]
        region_sizes = broadcast(
            from_rows(
                spark, region_sizes, "region bigint, pieces bigint, blocks bigint"
            )
        )

        def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
            results = (
                _search_shard(shard, block, k, leaf_budget)
                if len(shard) and len(block)
                else ()
            )
            return pa.Table.from_pylist(list(results), _RESULT_ARROW_SCHEMA)

        group_keys = ("region", "piece", "block")
        shards_df = self.shards.join(region_sizes, "region").withColumn(
            "block", _explode_range("blocks")
        )
        probes_df = probes_df.join(region_sizes, "region").withColumn(
            "block", _hash_bucket(col("blocks"))
        )
        probes_df = probes_df.withColumn("piece", _explode_range("pieces")).select(
            *group_keys, "id", "vector"
        )
        cogrouped = shards_df.groupBy(*group_keys).cogroup(
            probes_df.groupBy(*group_keys)
        )
        return _select_top_k(cogrouped.applyInArrow(search_block, _RESULT_SCHEMA), k)

    def _itinerary(self) -> Column:
        """Return the regions each query probes, exceeding the budget if they hold too few rows."""
        router = self.router
        region_rows = self.region_rows
        budget = self.region_budget
        k = self.k

        def select_regions(unit_vector: np.ndarray) -> list[int]:
            selected = []
            for rank, (_, region) in enumerate(router.leaves(unit_vector)):
                if rank >= budget and region_rows[selected].sum() > k:
                    break
                selected += [region] * bool(region_rows[region])
            return selected

        @arrow_udf("array<bigint>")
        def route_queries(vectors: pa.Array) -> pa.Array:
            unit_vectors = l2_normalize(to_matrix(vectors, router.normals.shape[2]))
            return pa.array(map(select_regions, unit_vectors), pa.list_(pa.int64()))

        return route_queries("vector")


def build_index(
    vectors: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    *,
    target_recall: float = 0.97,
    trials: int = 256,
    trees: int = 16,
    leaf_size: int = 64,
    shard_components: int = 2**20,
    sample_components: int = 2**21,
    seed: int = 0,
) -> ForestIndex:
    """Build an index over ``vectors`` for k-nearest-neighbour search.

    Regions are fitted on a sample of about ``sample_components`` vector components in total, and a
    shard holds about ``shard_components``. Search budgets are tuned so that ``trials`` sampled
    queries reach ``target_recall`` against a brute-force search.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated, and an id with several vectors is scored by its nearest one.
    Shorter vectors are zero-padded. Other columns are ignored.
    """
    spark = vectors.sparkSession
    valid_df = materialize(_select_distinct_vectors(vectors, vec_id, vector), "vectors")
    num_rows, dim = valid_df.select(F.count("*"), F.max(F.size("vector"))).first()
    if not num_rows:
        return ForestIndex(from_rows(spark, [], _SHARD_SCHEMA), k)
    sample_table = draw_sample(
        valid_df, num_rows, math.ceil(sample_components / dim), seed
    )
    shard_rows = math.ceil(shard_components / dim)
    samples_per_region = max(
        _MIN_SAMPLE_PER_REGION, math.ceil(len(sample_table) * shard_rows / num_rows)
    )
    sample = _Candidates.of(sample_table, dim)
    trial_queries = _Candidates.of(sample_table[:trials], dim)
    router = Forest.grow(
        sample.directions, 1, samples_per_region, np.random.default_rng(seed)
    )
    ground_truth = _brute_force_knn(valid_df, trial_queries, k)

    @arrow_udf("bigint")
    def assign_region(vectors: pa.Array) -> pa.Array:
        return pa.array(router.own_leaves(l2_normalize(to_matrix(vectors, dim))))

    def build_shard(group: pa.Table) -> pa.Table:
        key = {name: group[name][0].as_py() for name in ("region", "piece")}
        candidates = _Candidates.of(
            group.sort_by([("id", "ascending"), ("hash", "ascending")]), dim
        )
        rng = np.random.default_rng([seed, *key.values()])
        forest = Forest.grow(candidates.directions, trees, leaf_size, rng)
        row = (
            key
            | {"ids": candidates.ids.tobytes(), "vectors": candidates.vectors.tobytes()}
            | forest.to_row()
        )
        costs = pa.array(
            [
                list(
                    _measure_search_costs(
                        forest, candidates.ids, trial_queries, ground_truth
                    )
                )
            ],
            _SEARCH_COSTS_TYPE,
        )
        return pa.Table.from_pylist([row]).append_column("efforts", costs)

    routed_df = valid_df.withColumns(
        {"region": assign_region("vector"), "hash": xxhash64("vector")}
    )
    region_rows = np.zeros(router.medians.shape[1], np.int64)
    for region, size in routed_df.groupBy("region").count().collect():
        region_rows[region] = size
    shard_counts = np.rint(region_rows / shard_rows).clip(1).astype(np.int64)
    shard_counts_df = broadcast(
        from_rows(spark, enumerate(shard_counts), "region bigint, pieces bigint")
    )
    bucketed_df = routed_df.join(shard_counts_df, "region").withColumn(
        "piece", _hash_bucket(col("pieces"))
    )
    shards_df = materialize(
        bucketed_df.groupBy("region", "piece").applyInArrow(build_shard, _SHARD_SCHEMA),
        "forests",
    )

    budgets = _tune_search_budgets(
        shards_df, router, trial_queries, target_recall, min_leaves=trees
    )
    log.info(
        "a query visits %d regions and %d leaves a shard, for a recall of %.3f",
        *budgets,
    )
    return ForestIndex(
        shards_df.drop("efforts"), k, router, region_rows, shard_counts, *budgets
    )


def _select_distinct_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        col(vec_id).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    return vectors_df.filter(
        col("id").isNotNull() & is_valid_vector("vector")
    ).distinct()


def _hash_bucket(num_buckets: Column) -> Column:
    return pmod(F.hash("id", "vector"), num_buckets)


def _explode_range(end_col: str) -> Column:
    return explode(sequence(lit(0), col(end_col) - 1))


def _select_top_k(results_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        results_df.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _brute_force_knn(
    vectors_df: DataFrame, queries: _Candidates, k: int
) -> list[list[int]]:
    """Return the ids of each query's exact k nearest neighbours, using a single full scan."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = _Candidates.of(batch, queries.vectors.shape[1])
            mask = np.ones(len(batch), bool)
            results = (
                candidates.nearest(*query, mask, k)
                for query in zip(queries.ids, queries.vectors)
            )
            yield pa.RecordBatch.from_pylist(
                list(itertools.chain(*results)), _RESULT_ARROW_SCHEMA
            )

    top_k_df = _select_top_k(vectors_df.mapInArrow(search_partition, _RESULT_SCHEMA), k)
    neighbours_by_query = dict(
        top_k_df.groupBy("query_id").agg(collect_list("vec_id")).collect()
    )
    return [neighbours_by_query.get(query_id, []) for query_id in queries.ids.tolist()]


def _measure_search_costs(
    forest: Forest,
    ids: np.ndarray,
    trial_queries: _Candidates,
    ground_truth: list[list[int]],
) -> Iterator[tuple[int, int]]:
    """Yield (trial index, leaves probed to find it) for each true neighbour in a shard."""
    ids_in_shard = set(ids.tolist())
    for trial, neighbours in enumerate(ground_truth):
        missing = ids_in_shard.intersection(neighbours)
        leaves = enumerate(forest.leaves(trial_queries.directions[trial]), 1)
        while missing:
            num_probed, leaf = next(leaves)
            found = missing.intersection(ids[forest.members_of(*leaf)].tolist())
            yield from [(trial, num_probed)] * len(found)
            missing -= found


def _tune_search_budgets(
    shards_df: DataFrame,
    router: Forest,
    trial_queries: _Candidates,
    target_recall: float,
    min_leaves: int,
) -> tuple[int, int, float]:
    """Return (region budget, leaf budget, recall), allowing each budget half of the recall loss."""
    costs = []
    for region, trial, num_leaves in shards_df.select(
        "region", inline("efforts")
    ).collect():
        ranked_regions = enumerate(router.leaves(trial_queries.directions[trial]), 1)
        costs.append(
            (
                next(rank for rank, leaf in ranked_regions if leaf == (0, region)),
                num_leaves,
            )
        )
    costs = np.array(costs or [(1, 1)])
    budgets = np.quantile(costs, (1 + target_recall) / 2, axis=0, method="higher")
    budgets = budgets.clip([1, min_leaves])
    return *budgets.tolist(), float((costs <= budgets).all(axis=1).mean())


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, leaf_budget: int
) -> Iterator[dict]:
    """Probe ``leaf_budget`` leaves at a time until each query has k results or no leaves remain."""
    forest = Forest.from_row(shard)
    ids = np.frombuffer(shard["ids"][0].as_py(), np.int64)
    vectors = np.frombuffer(shard["vectors"][0].as_py()).reshape(len(ids), -1)
    queries = to_matrix(block["vector"], vectors.shape[1])
    candidates = _Candidates(
        ids, np.pad(vectors, [(0, 0), (0, queries.shape[1] - vectors.shape[1])])
    )
    for query_id, query in zip(block["id"].to_pylist(), queries):
        leaves = forest.leaves(l2_normalize(query))
        seen = np.zeros(len(ids), bool)
        top_k = []
        while len(top_k) < k and (
            leaf_batch := list(itertools.islice(leaves, leaf_budget))
        ):
            seen[np.concatenate([forest.members_of(*leaf) for leaf in leaf_batch])] = (
                True
            )
            top_k = candidates.nearest(query_id, query, seen, k)
        yield from top_k
