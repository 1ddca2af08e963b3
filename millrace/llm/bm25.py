"""BM25 retrieval using corpus-wide statistics and a per-shard inverted index.

Text is tokenized on ASCII whitespace and punctuation, with A to Z lowercased, and terms are
identified by their hashes. Document frequencies are counted in a fixed-size hash table regardless
of vocabulary size, so slot collisions slightly overestimate them.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    ROW_OVERHEAD_BYTES,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
    find_run_offsets,
    flatten_texts,
    slice_by_text_bytes,
)
from millrace.llm.columns import to_utf8_bytes
from millrace.llm.worker_memory import releasing

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_K1, _B = 1.2, 0.75

# A posting packs a term hash (high bits) and a document id (low bits) into one integer. The top
# bits of the hash are the term's slot.
_SLOT_BITS, _DOC_BITS = 20, 20
_NUM_SLOTS = 2**_SLOT_BITS
MAX_SHARD_BYTES = ROW_OVERHEAD_BYTES * 2**_DOC_BITS

# Sorting one hit costs about as much as zeroing and scanning this many cells of a score matrix.
CELLS_PER_HIT = 4
FREQUENT_TERM_DIVISOR = 16

_CHUNK_BYTES = 2**19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEPARATORS = (string.whitespace + string.punctuation).encode()
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + bytes(len(_SEPARATORS)),
)


@dataclass(frozen=True)
class CorpusStatistics:
    """Per-slot document frequency (``holders``) and IDF (``rarity``), and mean document length."""

    holders: np.ndarray
    rarity: np.ndarray
    mean_length: float

    @classmethod
    def of(cls, docs: DataFrame, text_col: str) -> "CorpusStatistics":
        """Compute statistics over the full text of all documents, pre-aggregating in each task."""
        texts_df = docs.select(to_utf8_bytes(text_col).alias("text"))
        partial_counts_df = texts_df.mapInArrow(
            releasing(_count_terms), "slot bigint, n bigint"
        )
        totals = partial_counts_df.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(_NUM_SLOTS + 2)
        counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
        doc_freqs, (docs, num_tokens) = counts[:_NUM_SLOTS], counts[_NUM_SLOTS:]
        idf = np.log1p(((docs - doc_freqs).clip(0) + 0.5) / (doc_freqs + 0.5))
        mean_length = num_tokens / docs if num_tokens else 1.0
        return cls(doc_freqs.astype(np.int64), idf.astype(np.float32), mean_length)

    def leading_terms(
        self, terms: np.ndarray, query_terms: int, target_hits: int
    ) -> np.ndarray:
        """Return enough leading terms, in whole queries, to expect ``target_hits`` documents."""
        max_doc_freqs = np.maximum.accumulate(self.holders[_extract_slots(terms)])
        return terms[
            : (max_doc_freqs.searchsorted(target_hits, "right") // query_terms + 1)
            * query_terms
        ]


@dataclass(frozen=True)
class Postings:
    """Posting lists for sorted ``terms``; ``bounds`` are offsets into ``docs`` and ``weights``."""

    terms: np.ndarray
    bounds: np.ndarray
    docs: np.ndarray
    weights: np.ndarray

    @classmethod
    def joined(
        cls, shards: Sequence["Postings"], doc_id_maps: Sequence[np.ndarray]
    ) -> "Postings":
        """Merge shards. ``doc_id_maps`` maps each shard's document ids to their merged ids."""
        terms = np.concatenate([shard.terms for shard in shards])
        sizes = np.concatenate([np.diff(shard.bounds) for shard in shards])
        order = terms.argsort(kind="stable")
        terms = terms.take(order)
        starts = lengths_to_offsets(sizes).take(order)
        sizes = sizes.take(order)
        indices = concat_ranges(starts, sizes)
        run_offsets = find_run_offsets(terms)
        doc_ids = np.concatenate(
            [id_map.take(shard.docs) for shard, id_map in zip(shards, doc_id_maps)]
        )
        weights = np.concatenate([shard.weights for shard in shards]).take(indices)
        return cls(
            terms[run_offsets[:-1]],
            lengths_to_offsets(sizes)[run_offsets],
            doc_ids.take(indices),
            weights,
        )

    def among(self, doc_mask: np.ndarray) -> "Postings":
        """Filter the postings to the selected documents, renumbering the documents from 0."""
        if doc_mask.all():
            return self
        posting_mask = doc_mask.take(self.docs)
        offsets = np.append(
            0, posting_mask.cumsum(dtype=np.uint32).take(self.bounds[1:] - 1)
        )
        term_indices = np.flatnonzero(offsets[1:] > offsets[:-1])
        indices = np.flatnonzero(posting_mask)
        doc_id_map = (doc_mask.cumsum() - 1).astype(self.docs.dtype)
        doc_ids = doc_id_map.take(self.docs.take(indices))
        weights = self.weights.take(indices)
        return Postings(
            self.terms[term_indices],
            np.append(offsets[term_indices], len(indices)),
            doc_ids,
            weights,
        )

    def terms_of(self, doc_mask: np.ndarray) -> list[np.ndarray]:
        """Return the terms of each selected document, sorted by descending weight."""
        indices = np.flatnonzero(doc_mask.take(self.docs))
        doc_ids = self.docs[indices].astype(np.int64)
        sort_keys = doc_ids << 32 | ~self.weights[indices].view(np.uint32)
        terms = self.terms[self.bounds.searchsorted(indices, "right") - 1]
        ends = np.bincount(doc_ids, minlength=len(doc_mask))[doc_mask].cumsum()
        return np.split(terms[sort_keys.argsort(kind="stable")], ends)[:-1]

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each term's posting list. Missing terms have size 0."""
        starts, sizes = np.zeros((2, len(terms)), np.int32)
        # Most terms in a large lookup are missing, so skip the binary search if the slot is empty.
        is_occupied = np.zeros(_NUM_SLOTS, bool)
        is_occupied[_extract_slots(self.terms)] = True
        candidates = np.flatnonzero(is_occupied.take(_extract_slots(terms)))
        terms = terms.take(candidates)
        term_indices = self.terms.searchsorted(terms)
        is_found = self.terms.take(term_indices, mode="clip") == terms
        starts[candidates] = candidate_starts = self.bounds.take(term_indices)
        sizes[candidates] = self.bounds.take(term_indices + is_found) - candidate_starts
        return starts, sizes

    def score_table(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        query_ids: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Build a dense query-by-document score matrix from posting lists and their query ids."""
        hits = concat_ranges(starts, sizes)
        cells = np.repeat(query_ids * shape[1], sizes)
        cells += self.docs.take(hits)
        return np.bincount(cells, self.weights.take(hits), shape[0] * shape[1]).reshape(
            shape
        )

    def above(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        hit_counts: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, document and score of `score_table` cells above the query's threshold.

        Sorts the hits by cell to avoid building the dense matrix. ``hit_counts`` is the number of
        hits per query.
        """
        hits = self._entries.take(concat_ranges(starts, sizes))
        hits += np.repeat(np.arange(len(hit_counts)) << 32 + _DOC_BITS, hit_counts)
        hits.sort()
        cells = (hits >> 32).astype(np.int32)
        weights = hits.astype(np.int32).view(np.float32)
        scores = weights.astype(float)
        duplicates = np.flatnonzero(cells[1:] == cells[:-1]) + 1
        run_starts = np.maximum.accumulate(
            np.where(np.diff(duplicates, prepend=-1) > 1, duplicates - 1, 0)
        )
        np.add.at(scores, run_starts, scores[duplicates])
        scores[duplicates] = 0
        selected = np.flatnonzero(scores > np.repeat(thresholds, hit_counts))
        cells = cells[selected]
        return cells >> _DOC_BITS, cells & 2**_DOC_BITS - 1, scores[selected]

    def frequent(self, num_docs: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the frequent terms' posting list starts and term-by-document weight matrix."""
        sizes = np.diff(self.bounds)
        term_indices = np.flatnonzero(sizes * FREQUENT_TERM_DIVISOR > num_docs)
        starts = self.bounds[term_indices]
        weight_matrix = np.zeros((len(term_indices), num_docs))
        hits = concat_ranges(starts, sizes[term_indices])
        cells = np.repeat(
            np.arange(len(term_indices)) * num_docs, sizes[term_indices]
        ) + self.docs.take(hits)
        weight_matrix.ravel()[cells] = self.weights.take(hits)
        return starts, weight_matrix

    @cached_property
    def _entries(self) -> np.ndarray:
        """Postings packed as int64: the document id in the high 32 bits, the weight in the low."""
        entries = self.docs.astype(np.int64)
        entries <<= 32
        entries |= self.weights.view(np.uint32)
        return entries


class ShardIndex:
    """Inverted index of one shard, with BM25-weighted `Postings` and per-document term lookup."""

    def __init__(self, texts: pa.Array, stats: CorpusStatistics) -> None:
        self._size = len(texts)
        postings, term_freqs = _count_postings(texts)
        doc_ids = (postings & 2**_DOC_BITS - 1).astype(np.int32)
        length_norms = _K1 * (
            1
            - _B
            + _B * np.bincount(doc_ids, term_freqs, self._size) / stats.mean_length
        )

        # Drop terms that occur in only one document of the corpus, as they cannot match another.
        is_shared = stats.holders[_extract_slots(postings)] > 1
        postings = postings[is_shared]
        doc_ids = doc_ids[is_shared]
        term_freqs = term_freqs[is_shared]
        weights = (
            stats.rarity[_extract_slots(postings)]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norms[doc_ids])
        )
        terms = postings >> _DOC_BITS << _DOC_BITS
        weights = weights.astype(np.float32)
        offsets = find_run_offsets(terms)
        self.postings = Postings(terms[offsets[:-1]], offsets, doc_ids, weights)

    def terms_of(self, doc_id: int) -> np.ndarray:
        """Return the terms a document may share with others, sorted by descending weight."""
        return self.postings.terms_of(np.arange(self._size) == doc_id)[0]

    def scores(self, seed_doc_id: int, query_terms: int) -> np.ndarray:
        """Score all documents against the highest-weighted terms of the full seed document."""
        starts, sizes = self.postings.find(self.terms_of(seed_doc_id)[:query_terms])
        return self.postings.score_table(
            starts, sizes, np.zeros_like(sizes), (1, self._size)
        )[0]


def _count_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct postings of the texts and their term frequencies."""
    chunks = slice_by_text_bytes(texts, _CHUNK_BYTES)
    postings = np.concatenate([_words(texts[chunk]) + chunk.start for chunk in chunks])
    postings.sort()
    offsets = find_run_offsets(postings)
    return postings[offsets[:-1]], np.diff(offsets)


def _words(texts: pa.Array) -> np.ndarray:
    """Tokenize the texts and return one posting per token."""
    data, offsets = flatten_texts(texts)
    normalized = np.insert(data, offsets, 0).tobytes().translate(
        _NORMALIZATION_TABLE
    ) + bytes(8)
    in_token = np.frombuffer(normalized, np.uint8) != 0
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))

    def update_hash(
        state: np.ndarray | int, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        token_bytes = uint64_view[positions] << (
            64 - 8 * remaining_bytes.clip(max=8)
        ).astype(np.uint64)
        mixed = (state + token_bytes.byteswap()) * _HASH_MULTIPLIER
        return (mixed ^ mixed >> 32) * _HASH_MULTIPLIER

    hashes = update_hash(0, starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    cursor = 8
    while len(pending):
        hashes[pending] = update_hash(
            hashes[pending], starts[pending] + cursor, lengths[pending] - cursor
        )
        # Past 64 bytes the stride doubles each time, so very long tokens need few iterations.
        cursor += 8 if cursor < 64 else cursor
        pending = pending[lengths[pending] > cursor]
    token_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    doc_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), token_counts)
    return hashes >> _DOC_BITS << _DOC_BITS | doc_ids


def _extract_slots(postings: np.ndarray) -> np.ndarray:
    return (postings >> 64 - _SLOT_BITS).view(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count document frequency per slot. Two extra slots hold the document and token totals."""
    counts = np.zeros(_NUM_SLOTS + 2, np.int64)
    for batch in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
        postings = np.sort(_words(batch["text"]))
        np.add.at(counts, _extract_slots(postings[find_run_offsets(postings)[:-1]]), 1)
        counts[_NUM_SLOTS:] += len(batch), len(postings)
    used_slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": used_slots, "n": counts[used_slots]})
