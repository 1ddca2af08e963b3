"""Pack documents into training windows together with their lexical neighbours.

A model learns more from a window of related documents. Each window starts with a seed document and
is filled with the seed's top unused BM25 neighbours from the whole corpus. A document that
overflows is split at the window boundary and seeds the next window in the chain.

Spark computes the seeds' neighbour lists. Which neighbours are still unused depends on all earlier
windows, so the driver assigns them sequentially, holding a few numbers per document and no text. A
chain whose seed has a missing or exhausted list waits for a search over the remaining documents.

A small corpus has one chain per input partition, and neighbours are prefetched for all documents.
Only the last window of a chain can be partial. In a large corpus most prefetched lists would be
wasted, so it uses many short chains, and each search covers only their current seeds. As documents
run out, these chains end on a full window. The overflow stays unused and can be retrieved by another
seed like any other document, so at most one window overall is partial.

No text is shuffled: each piece stays in its document's partition. Sort the pieces by
``sequence_id`` and ``offset`` to read them in window order.
"""

import itertools
import logging
import os
import sys
import tempfile
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline, monotonically_increasing_id

from millrace.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_single_list_array,
    concat_ranges,
    rebatch_by_bytes,
)
from millrace.llm.bm25 import MAX_SHARD_BYTES, CorpusStatistics, ShardIndex
from millrace.llm.retrieval import SHARD_SCHEMA, Index, build_shard_row, store_shards
from millrace.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    encode_batches,
    select_id_and_text,
    broadcast_tokenizer,
)
from millrace.llm.worker_memory import releasing
from millrace.sources.storage import temporary_work

log = logging.getLogger(__name__)

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, doc_no bigint, token_ids binary"
)
_TOKEN_SCHEMA = "doc_id array<bigint>, length array<bigint>, token_ids binary"

# The high bits hold the chain number in a sequence id, and the input partition id in a doc_no.
_PARTITION_ID_SHIFT = 33
# Neighbours are prefetched for a small corpus, and for the last remaining documents of any corpus.
_FEW_DOCUMENTS, _LAST_DOCUMENTS = 2**14, 2**9
# Target number of seeds per chain in a large corpus. Each seed requires a search.
_SEEDS_PER_CHAIN = 10
# Neighbour list length affects the number of searches, never which neighbour ranks first.
_MIN_DEPTH, _MAX_DEPTH = 16, 4_096
_HITS_IN_ADVANCE, _MIN_SEARCH_HITS = 2**21, 2**16
# A seed's query uses enough terms to expect this many unused candidates per requested hit, and more
# for a prefetched list, which has to last longer. If too few match, the next search adds terms.
_REACH_PER_HIT, _REACH_IN_ADVANCE = 2, 128
# A neighbour list with fewer unused documents than this is refreshed by the next search.
_REFILL_THRESHOLD = 24
# Compact the index once doing so would shrink it by this factor.
_SHRINK_FACTOR = 5
_SCAN_ROWS = 4_096
_CHUNK_BYTES = 2**20


def pack_sequences(
    docs: DataFrame,
    *,
    window: int,
    end_id: int,
    tokenizer: str | None = None,
    shard_bytes: int = 8 * 2**20,
    query_terms: int = 32,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into `window`-token sequences.

    Each output row is a piece: ``length`` tokens from ``start`` in its document, placed at
    ``offset`` in its sequence. ``token_ids`` holds them as little-endian unsigned 32-bit integers.
    ``sequence_id`` and ``doc_no``, which disambiguates duplicate ids, are unique but not consecutive.

    Null or empty text produces only the end id, and long text spans as many windows as needed.
    Invalid UTF-8 bytes are treated as U+FFFD. Ids may be null or duplicated: every row is packed,
    and a seed's neighbours exclude rows with its own id. Row order breaks score ties and is the
    fallback when there is no neighbour. Empty input produces no pieces. Other columns are ignored.
    """
    if shard_bytes > MAX_SHARD_BYTES:
        raise ValueError(f"a shard may have at most {MAX_SHARD_BYTES} bytes")
    sc = docs.sparkSession.sparkContext
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    numbered_df = select_id_and_text(docs, doc_id, text).withColumn(
        "doc_no", monotonically_increasing_id()
    )
    stats_bc = sc.broadcast(vars(CorpusStatistics.of(numbered_df, "text")))

    def build_shard(
        batch: pa.RecordBatch, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> pa.RecordBatch:
        token_columns = {
            "doc_id": to_single_list_array(batch["doc_id"]),
            "length": to_single_list_array(np.diff(doc_offsets)),
            "token_ids": pa.array([_compress_token_ids(ids)]),
        }
        postings = ShardIndex(
            batch["text"], CorpusStatistics(**stats_bc.value)
        ).postings
        return pa.record_batch(
            build_shard_row(batch["doc_no"].to_numpy(), postings) | token_columns
        )

    @releasing
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use starmap: loop variables would keep the previous shard in memory while building the next.
        text_batches = rebatch_by_bytes(batches, "text", shard_bytes)
        return itertools.starmap(
            build_shard, encode_batches(text_batches, tokenizer_bc, end_id)
        )

    # Materialize the shards so that the generated doc_no values stay stable.
    shards_df = store_shards(
        numbered_df.mapInArrow(index_partition, f"{SHARD_SCHEMA}, {_TOKEN_SCHEMA}")
    )
    sizes_df = shards_df.select(inline(arrays_zip("doc_no", "doc_id", "length")))
    layout = _SequenceLayout(sizes_df.toArrow().sort_by("doc_no"), window)
    num_docs = len(layout.names)
    doc_keys_bc = sc.broadcast((layout.doc_nos, layout.names))
    index = Index(
        shards_df.drop("doc_id", "length", "token_ids"), num_docs, stats_bc, doc_keys_bc
    )
    with tempfile.TemporaryFile() as file, temporary_work(docs.sparkSession):
        _arrange(
            index, layout, _NeighbourCache(file, num_docs), query_terms, shard_bytes
        )
    spans_bc = sc.broadcast(layout.stretches())

    @releasing
    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_rows = (row for batch in batches for row in zip(*batch.columns))
        pieces = (_pieces(*row, spans_bc.value, window) for row in shard_rows)
        return rebatch_by_bytes(pieces, "token_ids", _CHUNK_BYTES)

    return shards_df.select("doc_no", "doc_id", "length", "token_ids").mapInArrow(
        split_documents, PIECE_SCHEMA
    )


class _NeighbourCache:
    """A file-backed cache of each document's top neighbours from its latest search."""

    def __init__(self, file: BinaryIO, num_docs: int) -> None:
        self._file = file
        self._is_all = np.zeros(num_docs, bool)
        self._starts, self._sizes = np.zeros((2, num_docs), np.int64)

    def renew(self, results: pa.Table) -> None:
        """Update the cache with results from `Index.ranked_neighbours`."""
        doc_indices = results["number"].to_numpy()
        self._is_all[doc_indices] = results["is_all"].to_numpy()
        self._file.seek(0, os.SEEK_END)
        for doc_idx, neighbours in zip(doc_indices, results["neighbours"]):
            self._starts[doc_idx] = self._file.tell()
            self._sizes[doc_idx] = self._file.write(neighbours.as_py())

    def unused(self, seed: int, is_unused: np.ndarray) -> tuple[np.ndarray, bool]:
        """Return the seed's unused neighbours in rank order, and whether the list is exhaustive."""
        self._file.seek(self._starts[seed])
        neighbours = np.frombuffer(self._file.read(self._sizes[seed]), np.uint32)
        return neighbours[is_unused[neighbours]], self._is_all[seed]


@dataclass
class _PackingChain:
    """The state of a chain's current window: its sequence id, seed document and token count.

    ``depth`` is the number of neighbours to request in the next search.
    """

    sequence: int
    seed: int = 0
    filled: int = 0
    depth: int = _MIN_DEPTH
    has_ended: bool = False


class _SequenceLayout:
    """The assignment of documents to sequences and offsets. Documents are identified by row index."""

    def __init__(self, sizes: pa.Table, window: int) -> None:
        self.doc_nos = sizes["doc_no"].to_numpy()
        self.left = len(sizes)
        ids = (
            sizes["doc_id"]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )
        self.names = np.where(ids < 0, ~np.arange(self.left), ids)
        self.is_unused = np.ones(self.left, bool)
        self.lengths = sizes["length"].to_numpy()
        self._placed = np.zeros(self.left, np.int64)
        self._stretches = array("q")
        self._window, self._first, self._is_small = (
            window,
            0,
            self.left <= _FEW_DOCUMENTS,
        )
        # Unused token count, capped at one window per document. Each window's worth yields one seed.
        self._stock = int(self.lengths.clip(max=window).sum())
        if self._is_small:
            num_chains, self._spare_chains = (
                len(np.unique(self.doc_nos >> _PARTITION_ID_SHIFT)),
                0,
            )
        else:
            self._spare_chains = self._stock // (window * _SEEDS_PER_CHAIN)
            num_chains = self._spare_chains + 1
        self._chains = [
            _PackingChain(i << _PARTITION_ID_SHIFT) for i in range(num_chains)
        ]
        if not self._is_small:
            for i, chain in enumerate(self._chains):
                self._place(chain, i * len(sizes) // num_chains)

    def waiting_seeds(self) -> list[int]:
        """Return the seeds of partially filled windows."""
        return [chain.seed for chain in self._chains if chain.filled]

    def next_search(self, lists: _NeighbourCache) -> pa.RecordBatch:
        """Return the ``number``, ``depth`` and ``reach`` of each document that needs neighbours."""

        def estimate_reach(num_unused: int) -> int:
            return min(num_unused * len(self.names) // self.left, sys.maxsize)

        seeds = waiting = self.waiting_seeds()
        if self._is_small or self.left <= _LAST_DOCUMENTS:
            seeds = self._short_of_neighbours(lists)
            depths = np.full(len(seeds), _HITS_IN_ADVANCE // len(seeds))
            # Waiting seeds query with all their terms, so every chain makes progress after each search.
            reaches = np.where(
                np.isin(seeds, waiting), sys.maxsize, estimate_reach(_REACH_IN_ADVANCE)
            )
        else:
            requested_depths = [chain.depth for chain in self._chains if chain.filled]
            depths = [
                max(depth, _MIN_SEARCH_HITS // len(seeds)) for depth in requested_depths
            ]
            reaches = [
                estimate_reach(_REACH_PER_HIT * depth) for depth in requested_depths
            ]
        seeds, depths, reaches = np.array([seeds, depths, reaches], np.int64)
        depths = depths.clip(max=min(_MAX_DEPTH, self.left + 1))
        return pa.record_batch({"number": seeds, "depth": depths, "reach": reaches})

    def extend(self, lists: _NeighbourCache) -> None:
        """Extend each chain from the cached neighbours until it ends or needs another search."""
        for chain in self._chains:
            initial_sequence = chain.sequence
            while self.left and not chain.has_ended:
                if (doc_idx := self._next(chain, lists)) is None:
                    break
                self._place(chain, doc_idx)
            # A stalled chain's depth grows exponentially, so it eventually uses all its seed's terms.
            depth = (
                chain.depth * 4
                if chain.sequence == initial_sequence
                else chain.depth // 2
            )
            chain.depth = min(max(depth, _MIN_DEPTH), sys.maxsize)
        self._chains = [chain for chain in self._chains if not chain.has_ended]

    def stretches(self) -> tuple[np.ndarray, ...]:
        """Return the ``doc_no``, start, sequence and offset of each document's span in each chain."""
        spans = np.frombuffer(self._stretches, np.int64).reshape(-1, 4)
        order = spans[:, 0].argsort(kind="stable")
        doc_indices, *position_columns = (column[order] for column in spans.T)
        return self.doc_nos[doc_indices], *position_columns

    def _short_of_neighbours(self, lists: _NeighbourCache) -> np.ndarray:
        """Return current and potential seeds whose cached neighbours are exhausted or running low."""

        def needs_refill(seed: int) -> bool:
            unused, is_exhaustive = lists.unused(seed, self.is_unused)
            return not is_exhaustive and len(unused) < _REFILL_THRESHOLD

        seeds = itertools.chain(self.waiting_seeds(), np.flatnonzero(self.is_unused))
        return np.fromiter(filter(needs_refill, seeds), np.int64)

    def _place(self, chain: _PackingChain, doc_idx: int) -> None:
        start = int(self._placed[doc_idx])
        length = int(self.lengths[doc_idx]) - start
        free_slots = self._window - chain.filled
        self._stretches.extend((doc_idx, start, chain.sequence, chain.filled))
        self._stock -= min(length, self._window)
        # Start another window only if enough unused tokens remain to fill all open windows.
        is_low_on_tokens = self._stock < (self._spare_chains + 1) * self._window
        if length >= free_slots and self._spare_chains and is_low_on_tokens:
            self._spare_chains, chain.has_ended = self._spare_chains - 1, True
            if length > free_slots:
                self._placed[doc_idx] += free_slots
                self._stock += min(length - free_slots, self._window)
                return
        self.is_unused[doc_idx] = False
        self.left -= 1
        full_windows, remainder = divmod(chain.filled + length, self._window)
        if full_windows or not chain.filled:
            chain.seed = doc_idx
        chain.sequence, chain.filled = chain.sequence + full_windows, remainder

    def _next(self, chain: _PackingChain, lists: _NeighbourCache) -> int | None:
        while not self.is_unused[self._first]:
            self._first += 1
        if not chain.filled:
            return self._first
        unused, is_exhaustive = lists.unused(chain.seed, self.is_unused)
        if len(unused):
            return int(unused[0])
        return self._first_stranger(chain.seed) if is_exhaustive else None

    def _first_stranger(self, seed: int) -> int:
        """Return the first unused document, preferring one whose id differs from the seed's."""
        for start in range(self._first, len(self.names), _SCAN_ROWS):
            chunk = slice(start, start + _SCAN_ROWS)
            is_eligible = self.is_unused[chunk] & (
                self.names[chunk] != self.names[seed]
            )
            if is_eligible.any():
                return start + int(is_eligible.argmax())
        return self._first


def _arrange(
    index: Index,
    layout: _SequenceLayout,
    lists: _NeighbourCache,
    query_terms: int,
    shard_bytes: int,
) -> None:
    """Alternate neighbour search and placement, compacting the index as documents are used."""
    indexed_tokens = layout.lengths.sum()
    while layout.left:
        is_needed = layout.is_unused.copy()
        is_needed[layout.waiting_seeds()] = True
        if (
            needed_tokens := layout.lengths[is_needed].sum()
        ) * _SHRINK_FACTOR <= indexed_tokens:
            index = index.among(is_needed, shard_bytes)
            indexed_tokens = needed_tokens
        seeds = layout.next_search(lists)
        log.info("%d seeds search %d unused documents", len(seeds), layout.left)
        for results in index.ranked_neighbours(seeds, layout.is_unused, query_terms):
            lists.renew(results)
        layout.extend(lists)


def _compress_token_ids(ids: np.ndarray) -> bytes:
    """Compress token ids with zstd, byte-shuffling them first since the high bytes rarely vary."""
    byte_planes = ids.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
    return pa.compress(byte_planes.ravel(), "zstd", asbytes=True)


def _decompress_token_ids(compressed: pa.Buffer, num_tokens: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, num_tokens * TOKEN_ID_DTYPE.itemsize, "zstd"),
        np.uint8,
    )
    return (
        np.column_stack(byte_planes.reshape(-1, num_tokens))
        .view(TOKEN_ID_DTYPE)
        .ravel()
    )


def _pieces(
    doc_nos: pa.ListScalar,
    doc_ids: pa.ListScalar,
    lengths: pa.ListScalar,
    token_ids: pa.BinaryScalar,
    spans: tuple[np.ndarray, ...],
    window: int,
) -> pa.RecordBatch:
    """Split a shard's document spans, from `_SequenceLayout.stretches`, at window boundaries."""
    doc_nos = doc_nos.values.to_numpy()
    lengths = lengths.values.to_numpy()
    shard_slice = slice(*spans[0].searchsorted([doc_nos[0], doc_nos[-1] + 1]))
    span_docs, span_starts, sequence_ids, offsets = (
        column[shard_slice] for column in spans
    )
    span_docs = doc_nos.searchsorted(span_docs)
    doc_offsets = lengths_to_offsets(lengths)
    piece_counts = (
        offsets
        + np.diff(doc_offsets[span_docs] + span_starts, append=doc_offsets[-1])
        - 1
    ) // window + 1
    span_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    window_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    doc_indices = span_docs[span_indices]
    offsets_in_span = (window_indices * window - offsets[span_indices]).clip(0)
    starts = span_starts[span_indices] + offsets_in_span
    piece_bounds = np.append(doc_offsets[doc_indices] + starts, doc_offsets[-1])
    columns = {
        "doc_id": doc_ids.values.take(doc_indices),
        "start": starts,
        "length": np.diff(piece_bounds),
        "doc_tokens": lengths[doc_indices],
        "sequence_id": sequence_ids[span_indices] + window_indices,
        "offset": (offsets[span_indices] + offsets_in_span) % window,
        "doc_no": doc_nos[doc_indices],
        "token_ids": to_binary_array(
            _decompress_token_ids(token_ids.as_buffer(), doc_offsets[-1]), piece_bounds
        ),
    }
    return pa.record_batch(columns)
