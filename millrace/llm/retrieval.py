"""Exact top-k BM25 neighbour search over all documents in a table.

The table is indexed in size-bounded shards. Each task holds one bounded block of queries and scans
its subset of the shards while maintaining the top-k hits; the per-task hits are then merged. The
result is exact and independent of the sharding. The cost is O(queries * documents).

If a query's frequent terms together score well below its top-k threshold, their posting lists are
not scanned. Their weights are only looked up for documents that the other terms bring close enough
to the threshold (see Turtle and Flood, "Query evaluation: strategies and optimizations", 1995).
Otherwise, their weights are quantized upwards to small integers, giving an upper bound that selects
the documents to score exactly. A seed's lower-weight terms are skipped once higher-weight terms
have filled its neighbour list.
"""

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame

from millrace.llm.batches import (
    ROW_OVERHEAD_BYTES,
    to_binary_array,
    lengths_to_offsets,
    to_single_list_array,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
    flatten_texts,
)
from millrace.llm.bm25 import (
    CELLS_PER_HIT,
    FREQUENT_TERM_DIVISOR,
    CorpusStatistics,
    Postings,
)
from millrace.llm.worker_memory import releasing
from millrace.sources.storage import temporary_work, new_work_dir

SHARD_SCHEMA = (
    "doc_no array<bigint>, terms binary, sizes binary, docs binary, weights binary"
)
_QUERY_SCHEMA = (
    "number bigint, name bigint, depth bigint, terms binary, is_whole boolean"
)
_HIT_SCHEMA = "queries binary, hits binary"
_NEIGHBOUR_LIST_SCHEMA = "number bigint, neighbours binary, is_all boolean"
# Parquet writers and readers buffer a whole row group, and each shard row is megabytes in size.
# Shards compress poorly, and every search would have to decompress them.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "compression": "uncompressed",
}

# A query block costs one cell per hit it can retain and two cells per term.
_BLOCK_CELLS = 2**21
_WAVE_CELLS = 2**24
_CELLS_PER_TERM = 2
_MIN_BLOCK_SEEDS = 512
# Above this many blocks, it is cheaper to filter the index to the candidates once up front.
_FEW_BLOCKS = 8
# Merging this many hits takes about as long as reading the postings of one document.
_HITS_PER_DOCUMENT = 32
_POSTING_BYTES = 12
# Every term of a block is looked up in every shard, so filtered shards are merged up to this size.
_SCORED_BYTES = 2**23
_TABLE_CELLS = 2**17
# Limit the queries scored at once so that cell indices for the largest shard fit in 32 bits.
_MAX_QUERIES = 2**10
# Maximum total weight of the deferred terms, as a fraction of the query's score threshold.
_DEFERRED_FRACTION = 0.5
# Frequent-term weights are quantized to about this many levels, so a sum of 32 fits in 16 bits.
_WEIGHT_STEPS = 2_000
# One weight lookup takes about as long as adding this many cells of a dense row.
_CELLS_PER_LOOKUP = 16
# A hit is packed into one integer that sorts by rank: score bits, then inverted document number.
_MAX_DOC_NO = 2**32 - 1


def build_shard_row(doc_nos: np.ndarray, postings: Postings) -> dict[str, pa.Array]:
    """Serialize the documents' postings as the columns of one `SHARD_SCHEMA` row."""
    index_dtype = np.min_scalar_type(len(doc_nos))
    arrays = {
        "terms": postings.terms,
        "sizes": np.diff(postings.bounds).astype(index_dtype),
        "docs": postings.docs.astype(index_dtype),
        "weights": postings.weights,
    }
    return {"doc_no": to_single_list_array(doc_nos)} | {
        name: _to_single_binary_array(data) for name, data in arrays.items()
    }


def store_shards(shards: DataFrame) -> DataFrame:
    """Write a DataFrame with one row per shard to the shared work directory and read it back."""
    path = new_work_dir(shards.sparkSession, "shards")
    shards.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
    return shards.sparkSession.read.schema(shards.schema).parquet(path)


@dataclass(frozen=True)
class Index:
    """A sharded index of ``size`` documents, stored as `SHARD_SCHEMA` rows.

    ``members`` holds the sorted ``doc_no`` and the name of every document in the corpus. A
    document's position in those arrays is its 32-bit document number.
    """

    shards: DataFrame
    size: int
    statistics: Broadcast
    members: Broadcast

    def among(self, is_kept: np.ndarray, shard_bytes: int) -> "Index":
        """Return a new index filtered by ``is_kept`` and compacted into fewer shards."""
        with self._shared(is_kept) as mask_bc:
            compact = releasing(
                partial(_compact_shards, self.members, mask_bc, shard_bytes)
            )
            shards = store_shards(self._spread().mapInArrow(compact, SHARD_SCHEMA))
        return replace(self, shards=shards, size=int(is_kept.sum()))

    def ranked_neighbours(
        self, seeds: pa.RecordBatch, is_candidate: np.ndarray, query_terms: int
    ) -> Iterator[pa.Table]:
        """Yield each seed's ``number``, top ``depth`` ``neighbours`` and ``is_all`` flag.

        Seeds must be documents in the index. Only candidates with a different name are returned,
        and ties go to the lower document number. The first query uses the seed's ``query_terms``
        highest-weight terms. Its hits are followed by those of the next ``query_terms`` terms, and
        so on. ``is_all`` marks exhaustive lists. A list is truncated, with ``is_all`` false, after
        a query containing a term whose document frequency exceeds the seed's ``reach``.
        """
        seeds = seeds.sort_by("number")
        cells = seeds["depth"].to_numpy() + _CELLS_PER_TERM * query_terms
        with self._shared(is_candidate) as candidates_bc:
            for seed_slice in slice_by_size(cells, _WAVE_CELLS):
                with self._shared(
                    seeds.take(np.arange(seed_slice.start, seed_slice.stop))
                ) as seeds_bc:
                    build_queries = partial(
                        _build_queries,
                        self.members,
                        self.statistics,
                        seeds_bc,
                        query_terms,
                    )
                    queries = (
                        self._spread()
                        .mapInArrow(releasing(build_queries), _QUERY_SCHEMA)
                        .toArrow()
                    )
                yield self._answers(queries, candidates_bc, query_terms)

    def _answers(
        self, queries: pa.Table, candidates_bc: Broadcast, query_terms: int
    ) -> pa.Table:
        spark = self.shards.sparkSession
        cores = spark.sparkContext.defaultParallelism
        blocks, tasks_per_block = _partition_queries(
            queries, query_terms, self.size, cores
        )

        @inheritable_thread_target(spark)
        def search_block(index: Index, rows: np.ndarray) -> pa.Table:
            with self._shared(queries.take(rows)) as block_bc:
                scan = releasing(
                    partial(
                        _scan_shards, self.members, candidates_bc, block_bc, query_terms
                    )
                )
                rank = releasing(partial(_rank_neighbours, block_bc, query_terms))
                shards = index.shards.coalesce(tasks_per_block)
                if tasks_per_block == 1:
                    return shards.mapInArrow(
                        lambda batches: rank(scan(batches)), _NEIGHBOUR_LIST_SCHEMA
                    ).toArrow()
                hits = shards.mapInArrow(scan, _HIT_SCHEMA)
                return (
                    hits.repartition(1)
                    .mapInArrow(rank, _NEIGHBOUR_LIST_SCHEMA)
                    .toArrow()
                )

        # Never copy the full-corpus index, since that could double its disk usage.
        should_prefilter = len(blocks) > _FEW_BLOCKS and self.size < len(
            candidates_bc.value
        )
        # Run each block as its own job, since Spark runs a union of single partitions in one task.
        with temporary_work(spark), ThreadPoolExecutor(cores) as pool:
            index = (
                self.among(candidates_bc.value, _SCORED_BYTES)
                if should_prefilter
                else self
            )
            return pa.concat_tables(pool.map(partial(search_block, index), blocks))

    def _spread(self) -> DataFrame:
        """Coalesce to at most one partition per core, as task startup costs more than a shard."""
        cores = self.shards.sparkSession.sparkContext.defaultParallelism
        return self.shards.coalesce(min(cores, math.ceil(self.size / _MIN_BLOCK_SEEDS)))

    @contextmanager
    def _shared(self, value: object) -> Iterator[Broadcast]:
        value_bc = self.shards.sparkSession.sparkContext.broadcast(value)
        try:
            yield value_bc
        finally:
            value_bc.destroy()


def _to_single_binary_array(data: np.ndarray) -> pa.Array:
    return to_binary_array(data, np.array([0, len(data)]))


def _iter_shards(
    members: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, Postings]]:
    """Yield the document numbers and postings of each row serialized by `build_shard_row`."""
    for batch in batches:
        for doc_nos, *binary_fields in zip(*batch.columns):
            numbers = members.value[0].searchsorted(doc_nos.values.to_numpy())
            index_dtype = np.min_scalar_type(len(numbers))
            terms, sizes, docs, weights = (
                np.frombuffer(value.as_buffer(), dtype)
                for value, dtype in zip(
                    binary_fields, (np.uint64, index_dtype, index_dtype, np.float32)
                )
            )
            yield numbers, Postings(terms, lengths_to_offsets(sizes), docs, weights)


def _filter_and_merge_shards(
    members: Broadcast,
    is_kept: Broadcast,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Postings]]:
    """Filter shards by ``is_kept`` and merge them into shards of up to ``shard_bytes``."""

    def flush_buffer() -> tuple[np.ndarray, Postings]:
        if len(buffer) == 1:
            return buffer.pop()
        numbers, buffered_postings = zip(*buffer)
        buffer.clear()
        merged = np.sort(np.concatenate(numbers))
        positions = [
            merged.searchsorted(shard_docs).astype(np.min_scalar_type(len(merged)))
            for shard_docs in numbers
        ]
        return merged, Postings.joined(buffered_postings, positions)

    buffer, remaining_bytes = [], shard_bytes
    for numbers, postings in _iter_shards(members, batches):
        is_selected = is_kept.value[numbers]
        if not is_selected.any():
            continue
        filtered = postings.among(is_selected)
        size_bytes = (
            len(filtered.docs) * _POSTING_BYTES + is_selected.sum() * ROW_OVERHEAD_BYTES
        )
        if buffer and size_bytes > remaining_bytes:
            yield flush_buffer()
            remaining_bytes = shard_bytes
        buffer.append((numbers[is_selected], filtered))
        remaining_bytes -= size_bytes
    if buffer:
        yield flush_buffer()


def _compact_shards(
    members: Broadcast,
    is_kept: Broadcast,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a serialized row for each shard from `_filter_and_merge_shards`."""
    for numbers, postings in _filter_and_merge_shards(
        members, is_kept, shard_bytes, batches
    ):
        yield pa.record_batch(build_shard_row(members.value[0][numbers], postings))


def _build_queries(
    members: Broadcast,
    statistics: Broadcast,
    seeds: Broadcast,
    query_terms: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Select the query terms for each seed in the given shards."""
    corpus_stats = CorpusStatistics(**statistics.value)
    seed_numbers = seeds.value["number"].to_numpy()
    for numbers, postings in _iter_shards(members, batches):
        positions = seed_numbers.searchsorted(numbers).clip(max=len(seed_numbers) - 1)
        is_seed = seed_numbers[positions] == numbers
        if not is_seed.any():
            continue
        shard_seeds, terms = seeds.value.take(positions[is_seed]), postings.terms_of(
            is_seed
        )
        selected_terms = [
            corpus_stats.leading_terms(doc_terms, query_terms, max_doc_freq)
            for doc_terms, max_doc_freq in zip(terms, shard_seeds["reach"].to_pylist())
        ]
        columns = {
            "number": shard_seeds["number"],
            "name": members.value[1][numbers[is_seed]],
            "depth": shard_seeds["depth"],
            "terms": [selected.tobytes() for selected in selected_terms],
            "is_whole": [
                len(selected) == len(doc_terms)
                for selected, doc_terms in zip(selected_terms, terms)
            ],
        }
        yield pa.record_batch(columns)


def _partition_queries(
    queries: pa.Table, query_terms: int, documents: int, cores: int
) -> tuple[list[np.ndarray], int]:
    """Return the row indices of each block of seeds and the number of scan tasks per block."""
    n_terms = pc.binary_length(queries["terms"]).to_numpy().astype(np.int64) // 8
    max_hits = _count_queries(n_terms, query_terms) * queries["depth"].to_numpy()
    cells = max_hits + _CELLS_PER_TERM * n_terms
    min_blocks = math.ceil(cells.sum() / _BLOCK_CELLS)
    tasks_per_block = max(
        min(cores // min_blocks, documents * _HITS_PER_DOCUMENT // int(max_hits.sum())),
        1,
    )
    concurrency = min(
        cores // tasks_per_block, math.ceil(len(queries) / _MIN_BLOCK_SEEDS)
    )
    n_blocks = min(math.ceil(min_blocks / concurrency) * concurrency, len(queries))
    cost_order = cells.argsort()
    return [cost_order[block::n_blocks] for block in range(n_blocks)], tasks_per_block


def _count_queries(terms: np.ndarray, query_terms: int) -> np.ndarray:
    """Return the number of queries for each seed, given its term count."""
    return (-(-terms // query_terms)).clip(1)


def _allocate_hit_buffers(
    seeds: pa.Table, query_terms: int
) -> tuple["_BestHits", np.ndarray]:
    """Return empty top-k buffers for the seeds' queries and the number of queries per seed."""
    data, offsets = flatten_texts(seeds["terms"].combine_chunks())
    n_terms = np.diff(offsets) // 8
    n_queries = _count_queries(n_terms, query_terms)
    n_preceding = concat_ranges(np.zeros_like(n_queries), n_queries)
    sizes = (np.repeat(n_terms, n_queries) - n_preceding * query_terms).clip(
        max=query_terms
    )
    names, depths = (
        np.repeat(seeds[name].to_numpy(), n_queries) for name in ("name", "depth")
    )
    return _BestHits(data.view(np.uint64), sizes, names, depths, n_preceding), n_queries


def _scan_shards(
    members: Broadcast,
    is_candidate: Broadcast,
    block: Broadcast,
    query_terms: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan the given shards and yield the top-k hits for one block of seeds."""
    top_hits, _ = _allocate_hit_buffers(block.value, query_terms)
    for numbers, postings in _filter_and_merge_shards(
        members, is_candidate, _SCORED_BYTES, batches
    ):
        top_hits.add(postings, numbers, members.value[1][numbers])
    for queries, hits in top_hits.found():
        yield pa.record_batch(
            {
                "queries": _to_single_binary_array(queries),
                "hits": _to_single_binary_array(hits),
            }
        )


def _rank_neighbours(
    block: Broadcast, query_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a block's hits from all `_scan_shards` tasks into a ranked neighbour list per seed."""
    seeds = block.value
    top_hits, n_queries = _allocate_hit_buffers(seeds, query_terms)
    for batch in batches:
        for row in zip(*batch.columns):
            top_hits.merge(
                *(np.frombuffer(value.as_buffer(), np.int64) for value in row)
            )
    neighbours = [
        top_hits.docs(first, count)
        for first, count in zip(lengths_to_offsets(n_queries), n_queries)
    ]
    lengths = np.array(list(map(len, neighbours)))
    columns = {
        "number": seeds["number"].to_numpy(),
        "neighbours": to_binary_array(
            np.concatenate(neighbours), lengths_to_offsets(lengths)
        ),
        "is_all": seeds["is_whole"].to_numpy() & (lengths < seeds["depth"].to_numpy()),
    }
    yield pa.record_batch(columns)


class _BestHits:
    """Tracks the top ``depth`` hits per query, for queries whose terms are concatenated.

    ``n_preceding`` counts the immediately preceding queries from the same seed, whose hits rank
    first.
    """

    def __init__(
        self,
        terms: np.ndarray,
        sizes: np.ndarray,
        names: np.ndarray,
        depth: int | np.ndarray,
        n_preceding: int | np.ndarray = 0,
    ) -> None:
        self._terms = terms
        self._sizes = sizes
        self._names = names
        self._depths = np.full(len(sizes), depth)
        self._earlier = np.full(len(sizes), n_preceding)
        # Each query's hits are stored contiguously in ascending score order.
        self._bounds = lengths_to_offsets(self._depths)
        self._hits = np.zeros(self._bounds[-1], np.int64)

    def add(self, postings: Postings, numbers: np.ndarray, names: np.ndarray) -> None:
        """Score one shard and retain the documents that outrank a query's lowest-ranked hit."""
        terms, passes = self._passes
        starts, sizes = postings.find(terms)
        is_present = sizes > 0
        scorer = _ShardScorer(postings, len(numbers))
        # Over-fetch, since documents sharing the query's name may rank highly but are excluded.
        depths = self._depths + np.diff(find_run_offsets(np.sort(names))).max()
        for term_indices, query_ids in passes:
            lowest_hits = self._hits[self._bounds[:-1]]
            n_full_before = lengths_to_offsets(lowest_hits > 0)[:-1]
            is_active = (
                n_full_before
                == n_full_before[np.arange(len(n_full_before)) - self._earlier]
            )
            selected = np.flatnonzero(is_present.take(term_indices))
            if self._earlier[query_ids[0]]:
                selected = selected[is_active.take(query_ids.take(selected))]
            term_indices = term_indices.take(selected)
            query_ids = query_ids.take(selected)
            # Use one ULP below the lowest score, since a lower document number can win a tie.
            thresholds = (
                ((lowest_hits >> 32) - 1)
                .clip(0)
                .astype(np.int32)
                .view(np.float32)
                .astype(float)
            )
            matches = scorer.above(
                starts.take(term_indices),
                sizes.take(term_indices),
                query_ids,
                thresholds,
                depths,
            )
            for query, doc, scores in matches:
                eligible = np.flatnonzero(names[doc] != self._names[query])
                score_bits = (
                    scores[eligible].astype(np.float32).view(np.int32).astype(np.int64)
                )
                self.merge(
                    query[eligible],
                    score_bits << 32 | _MAX_DOC_NO - numbers[doc[eligible]],
                )

    def found(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all hits as (query ids, packed hits) chunks for `merge`."""
        for start in range(0, len(self._hits), _TABLE_CELLS):
            positions = start + np.flatnonzero(self._hits[start : start + _TABLE_CELLS])
            yield self._bounds.searchsorted(positions, "right") - 1, self._hits[
                positions
            ]

    def merge(self, queries: np.ndarray, hits: np.ndarray) -> None:
        """Merge in hits for new documents. The input must be sorted by query."""
        depths = self._depths[queries]
        for depth in np.unique(depths):
            self._merge(queries[depths == depth], hits[depths == depth], depth)

    def docs(self, first: int, count: int) -> np.ndarray:
        """Return the deduplicated top documents of consecutive equal-depth queries, in order."""
        hits = self._hits[self._bounds[first] : self._bounds[first + count]]
        hits = hits.reshape(count, -1)[:, ::-1].ravel()
        docs = ~hits[hits > 0].astype(np.uint32)
        if count > 1:
            docs = docs[np.sort(np.unique(docs, return_index=True)[1])]
        return docs[: self._depths[first]]

    @cached_property
    def _passes(self) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """The distinct terms and, for each scoring pass, its term indices and their query ids.

        Passes cover each seed's first query, its second, the next two, the next four and so on.
        """
        terms, term_indices = np.unique(self._terms, return_inverse=True)
        query_ids = np.repeat(np.arange(len(self._sizes)), self._sizes)
        pass_ids = np.frexp(self._earlier)[1][query_ids]
        return terms, [
            (term_indices[pass_ids == n], query_ids[pass_ids == n])
            for n in np.unique(pass_ids)
        ]

    def _merge(self, queries: np.ndarray, hits: np.ndarray, depth: int) -> None:
        query_offsets = find_run_offsets(queries)
        windows = sliding_window_view(self._hits, depth, writeable=True)
        width = np.diff(query_offsets).max() + depth
        chunk_size = math.ceil(_TABLE_CELLS / width)
        for first in range(0, len(query_offsets) - 1, chunk_size):
            offsets = query_offsets[first : first + chunk_size + 1]
            starts = self._bounds[queries[offsets[:-1]]]
            merged = np.zeros((len(offsets) - 1, width), np.int64)
            merged.put(
                concat_ranges(np.arange(len(starts)) * width, np.diff(offsets)),
                hits[offsets[0] : offsets[-1]],
            )
            merged[:, -depth:] = windows[starts]
            merged.sort()
            windows[starts] = merged[:, -depth:]


class _ShardScorer:
    """Scores the ``n_docs`` documents of one shard using the cheapest strategy for each query."""

    def __init__(self, postings: Postings, n_docs: int) -> None:
        self._postings, self._width = postings, n_docs
        self._starts, self._rows = postings.frequent(n_docs)
        self._peaks = self._rows.max(axis=1)
        self._step = self._peaks.max(initial=0) / _WEIGHT_STEPS
        self._steps = np.empty(self._rows.shape, np.uint16)
        np.divide(self._rows, self._step, out=self._steps, casting="unsafe")
        self._steps += self._rows > 0

    def above(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        query_ids: np.ndarray,
        thresholds: np.ndarray,
        depths: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query, document, score) chunks for scores above each query's threshold.

        Documents outside a query's top ``depths`` within the shard may be omitted.
        """
        is_frequent = sizes > self._width // FREQUENT_TERM_DIVISOR
        rows = self._starts.searchsorted(starts[is_frequent])
        row_query_ids = query_ids[is_frequent]
        upper_bounds = np.bincount(row_query_ids, self._peaks[rows], len(thresholds))
        can_defer = upper_bounds <= _DEFERRED_FRACTION * thresholds
        is_deferred = can_defer[row_query_ids]
        partial_thresholds = thresholds - upper_bounds * can_defer
        deferred_rows = rows[is_deferred]
        offsets = lengths_to_offsets(
            np.bincount(row_query_ids[is_deferred], minlength=len(thresholds))
        )

        sizes = np.where(is_frequent, 0, sizes)
        rows = rows[~is_deferred]
        row_query_ids = row_query_ids[~is_deferred]
        candidates = self._candidates(
            starts, sizes, query_ids, rows, row_query_ids, partial_thresholds, depths
        )
        for query, doc, scores in candidates:
            scores += self._looked_up(deferred_rows, offsets, query, doc)
            selected = np.flatnonzero(scores > thresholds[query])
            yield query[selected], doc[selected], scores[selected]

    def _candidates(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        query_ids: np.ndarray,
        rows: np.ndarray,
        row_query_ids: np.ndarray,
        thresholds: np.ndarray,
        depths: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidates that these posting lists and dense rows may score above the thresholds.

        Only queries with many hits use a dense score table.
        """
        term_offsets = query_ids.searchsorted(np.arange(len(thresholds) + 1))
        row_offsets = row_query_ids.searchsorted(np.arange(len(thresholds) + 1))
        n_terms = np.diff(term_offsets)
        n_rows = np.diff(row_offsets)
        n_hits = np.diff(lengths_to_offsets(sizes)[term_offsets])
        is_dense = (n_rows > 0) | (n_hits * CELLS_PER_HIT >= self._width)
        costs = np.maximum(n_hits, is_dense * self._width).clip(
            _TABLE_CELLS // _MAX_QUERIES
        )

        def iter_query_chunks(
            is_selected: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            selected = np.flatnonzero(is_selected)
            for chunk in slice_by_size(costs[selected], _TABLE_CELLS):
                yield selected[chunk], concat_ranges(
                    term_offsets[selected[chunk]], n_terms[selected[chunk]]
                )

        for queries, terms in iter_query_chunks(~is_dense & (n_hits > 0)):
            matches = self._postings.above(
                starts[terms], sizes[terms], n_hits[queries], thresholds[queries]
            )
            yield queries[matches[0]], *matches[1:]
        for queries, terms in iter_query_chunks(is_dense):
            local_query_ids = np.repeat(np.arange(len(queries)), n_terms[queries])
            shape = (len(queries), self._width)
            table = self._postings.score_table(
                starts[terms], sizes[terms], local_query_ids, shape
            )
            table = table.astype(float, copy=False)
            chunk_rows = rows[concat_ranges(row_offsets[queries], n_rows[queries])]
            offsets = lengths_to_offsets(n_rows[queries])
            cells, scores = self._with_rows(
                table, chunk_rows, offsets, thresholds[queries], depths[queries].max()
            )
            yield queries[cells // self._width], cells % self._width, scores

    def _with_rows(
        self,
        table: np.ndarray,
        rows: np.ndarray,
        offsets: np.ndarray,
        thresholds: np.ndarray,
        depth: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate cells and their exact scores, including frequent-term weights."""
        if depth * _CELLS_PER_LOOKUP <= self._width:
            cells = self._promising(table, rows, offsets, thresholds, depth)
            if len(cells) * _CELLS_PER_LOOKUP <= table.size:
                queries, docs = np.divmod(cells, self._width)
                return cells, table.take(cells) + self._looked_up(
                    rows, offsets, queries, docs
                )
        query_scores = list(table)
        queries = np.repeat(np.arange(len(table)), np.diff(offsets))
        for query, row in zip(queries.tolist(), rows.tolist()):
            query_scores[query] += self._rows[row]
        cells = np.flatnonzero(table > thresholds[:, None])
        return cells, table.take(cells)

    def _promising(
        self,
        table: np.ndarray,
        rows: np.ndarray,
        offsets: np.ndarray,
        thresholds: np.ndarray,
        depth: int,
    ) -> np.ndarray:
        """Return the cells whose quantized score upper bound exceeds their query's threshold."""
        counts = np.diff(offsets)
        quantized_sums = np.zeros(
            table.shape, np.min_scalar_type(counts.max() * (_WEIGHT_STEPS + 1))
        )
        for query in np.flatnonzero(counts).tolist():
            quantized_rows = self._steps.take(
                rows[offsets[query] : offsets[query + 1]], axis=0
            )
            np.add.reduce(
                quantized_rows, dtype=quantized_sums.dtype, out=quantized_sums[query]
            )
        upper_bounds = quantized_sums * self._step
        upper_bounds += table
        # Default a missing threshold to a score that `depth` documents here are certain to exceed.
        thresholds, is_unset = thresholds.copy(), thresholds == 0
        kth_lower_bounds = (
            np.partition(upper_bounds[is_unset], -depth)[:, -depth]
            - counts[is_unset] * self._step
        )
        thresholds[is_unset] = kth_lower_bounds.clip(0) * (
            1 - 2 * np.finfo(np.float32).eps
        )
        return np.flatnonzero(upper_bounds > thresholds[:, None])

    def _looked_up(
        self,
        rows: np.ndarray,
        offsets: np.ndarray,
        queries: np.ndarray,
        docs: np.ndarray,
    ) -> np.ndarray:
        """For each (query, document) pair, sum the weights in the query's slice of ``rows``."""
        starts = offsets[queries]
        sums = np.zeros(len(queries))
        counts = offsets[queries + 1] - starts
        for chunk in slice_by_size(counts, _TABLE_CELLS):
            chunk_rows = rows[concat_ranges(starts[chunk], counts[chunk])]
            n_pairs = chunk.stop - chunk.start
            pair_ids = np.repeat(np.arange(n_pairs), counts[chunk])
            weights = self._rows.take(chunk_rows * self._width + docs[chunk][pair_ids])
            sums[chunk] = np.bincount(pair_ids, weights, n_pairs)
        return sums
