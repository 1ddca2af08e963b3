"""SimHash near-duplicate detection using an inverted index of fingerprint bytes.

Two fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index maps
each (position, byte) to a posting list of fingerprints. The exact distance is only computed for
pairs that share at least that many posting lists.

In a single index, each posting list would hold 1/256 of the corpus, so the index is sharded without
losing recall. A near-duplicate pair also matches in 4 - d of its four 16-bit bands, so each
fingerprint goes to one shard per combination of bands. Oversized shards are split on additional
bytes until all but d are fixed; for d = 2, that leaves at most 65,536 fingerprints. Fingerprints
are deduplicated before indexing, and each task emits one edge per fingerprint instead of every
matching pair.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat_ws,
    count,
    create_map,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    sha2,
    struct,
    when,
)

from millrace.llm.batches import (
    slice_by_size,
    concat_ranges,
    find_run_offsets,
    rebatch_by_key,
)
from millrace.llm.bloom import BloomFilter
from millrace.llm.columns import wrap_rows, digest, unwrap_rows, to_utf8_bytes
from millrace.llm.components import find_local_roots, with_component_ids, with_roots
from millrace.operators.joins import join_skew_adaptive
from millrace.sources.tables import materialize

MAX_SHARD_ROWS = 10_000

_SEED = 42
_FINGERPRINT_BYTES = 8
_PAIRS_PER_CHUNK = 2**20


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed integer.

    A bit is set if it is set in the XXH64 hash of more than half of the text's word shingles,
    including repeats. Words are split on ASCII whitespace, and A to Z are lowercased. A text with
    too few words forms a single shingle; null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(to_utf8_bytes(text))


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, hexadecimal `fingerprint` and ``component_id`` of each row.

    Two texts share an edge if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest document id.

    Texts are hashed in full, regardless of length. Null and blank texts get no special handling,
    so they fall into one component. Duplicate rows each produce an output row. Null ids are ignored
    when choosing the ``component_id``, which is null only if every id in the component is null.
    Empty input returns no rows. Other columns are ignored.
    """
    nodes = docs.select(
        F.col(doc_id).alias("doc_id"), fingerprint(text, shingle_words).alias("node")
    )
    nodes = materialize(nodes, "fingerprints")
    components = with_component_ids(
        nodes, find_near_duplicate_edges(nodes, max_distance), "doc_id"
    )
    hex_fingerprint = lower(lpad(F.hex("node"), 16, "0"))
    return components.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicates` component, keeping the smallest id.

    Null ids sort last, and ties are broken by a hash. Among rows with the same id and text, an
    arbitrary one is kept. All columns are preserved, whatever their names. Most rows without a
    duplicate avoid the shuffle.
    """
    key = digest(
        concat_ws(":", F.col(doc_id).cast("string"), sha2(to_utf8_bytes(text), 256))
    )
    nodes = docs.select(
        F.col(doc_id).alias("doc_id"),
        key.alias("key"),
        fingerprint(text, shingle_words).alias("node"),
    )
    nodes = materialize(nodes, "fingerprints")
    components = materialize(
        with_roots(nodes, find_near_duplicate_edges(nodes, max_distance)), "components"
    )
    survivor_key = F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"]
    groups = components.groupBy("root").agg(
        survivor_key.alias("survivor"), count("*").alias("members")
    )
    duplicates = join_skew_adaptive(components, groups.filter("members > 1"), ["root"])
    duplicates = materialize(
        duplicates.select("key", "survivor").distinct(), "duplicates"
    )

    keyed_docs = wrap_rows(docs, key=key)
    is_candidate = BloomFilter.of(duplicates, "key").might_contain("key")
    candidates = keyed_docs.filter(is_candidate).dropDuplicates(["key"])
    survivors = candidates.join(
        duplicates.filter("key != survivor"), "key", "left_anti"
    )
    return unwrap_rows(keyed_docs.filter(~is_candidate).unionByName(survivors))


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, max_shard_rows: int = MAX_SHARD_ROWS
) -> DataFrame:
    """Return (node, other) edges between the fingerprints in ``node``.

    The edges give the same connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    bands = [(0, 1), (2, 3), (4, 5), (6, 7)]
    key_positions = [
        sum(selected, ()) for selected in combinations(bands, 4 - max_distance)
    ]
    split_masks = create_map(
        *(
            col
            for fixed in key_positions
            for col in _build_split_masks(fixed, max_distance)
        )
    )

    def assign_shards(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("node", explode(masks).alias("mask"))
        return exploded.withColumn("shard", F.col("node").bitwiseAND(F.col("mask")))

    shard_cols = ["shard", "mask"]
    entries = assign_shards(
        nodes.select("node").distinct(), array(*map(_build_mask, key_positions))
    )
    oversized_shards = (
        entries.groupBy(*shard_cols).count().filter(F.col("count") > max_shard_rows)
    )
    oversized_shards = materialize(oversized_shards, "crowded-shards")
    if not oversized_shards.isEmpty():
        masks = when(isnull("count"), array("mask")).otherwise(
            split_masks[F.col("mask")]
        )
        entries = assign_shards(
            join_skew_adaptive(entries, oversized_shards, shard_cols, "left"), masks
        )
    return (
        entries.repartition(*shard_cols)
        .sortWithinPartitions(*shard_cols)
        .mapInArrow(
            partial(_find_shard_edges, max_distance), "node bigint, other bigint"
        )
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _build_mask(positions: Sequence[int]) -> Column:
    mask_bytes = bytes(
        255 * (position in positions) for position in range(_FINGERPRINT_BYTES)
    )
    return lit(int.from_bytes(mask_bytes, "little", signed=True)).cast("bigint")


def _build_split_masks(
    fixed: tuple[int, ...], max_distance: int
) -> tuple[Column, Column]:
    """Return a shard's mask and the masks that split it into sub-shards.

    Every near-duplicate pair in the shard matches under at least one of the split masks.
    """
    free = [position for position in range(_FINGERPRINT_BYTES) if position not in fixed]
    split_masks = [
        _build_mask(fixed + extra)
        for extra in combinations(free, len(free) - max_distance)
    ]
    return _build_mask(fixed), array(*split_masks)


def _find_shard_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "shard", "mask"):
        nodes = batch["node"].to_numpy()
        masks = batch["mask"].to_numpy()
        roots = np.arange(len(nodes))
        shard_offsets = find_run_offsets(batch["shard"].to_numpy(), masks)
        for left, right in _find_candidate_pairs(
            nodes, masks, shard_offsets, _FINGERPRINT_BYTES - max_distance
        ):
            is_match = (
                np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                <= max_distance
            )
            roots = find_local_roots(
                len(nodes), roots[left[is_match]], roots[right[is_match]]
            )[roots]
        has_edge = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[has_edge], "other": nodes[roots[has_edge]]}
        )


def _find_candidate_pairs(
    nodes: np.ndarray,
    masks: np.ndarray,
    shard_offsets: np.ndarray,
    min_shared_bytes: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of same-shard row pairs that match at enough byte positions."""
    n_nodes = len(nodes)
    shard_ids = np.repeat(np.arange(len(shard_offsets) - 1), np.diff(shard_offsets))
    node_bytes = nodes.astype("<i8").view(np.uint8).reshape(n_nodes, _FINGERPRINT_BYTES)
    is_free = (
        masks.astype("<i8").view(np.uint8).reshape(n_nodes, _FINGERPRINT_BYTES) == 0
    )
    required_matches = min_shared_bytes - (~is_free).sum(axis=1)
    # If a shard's fixed bytes already meet the minimum, index one of them to pair all its rows.
    is_first_fixed = np.arange(_FINGERPRINT_BYTES) == is_free.argmin(axis=1)[:, None]
    rows, positions = np.nonzero(
        np.where(required_matches[:, None] > 0, is_free, is_first_fixed)
    )

    terms = (shard_ids[rows] * _FINGERPRINT_BYTES + positions) * 256 + node_bytes[
        rows, positions
    ]
    order = np.argsort(terms, kind="stable")
    postings = rows[order]
    posting_offsets = find_run_offsets(terms[order])
    posting_indices = np.argsort(order)
    n_following = (
        np.repeat(posting_offsets[1:], np.diff(posting_offsets))[posting_indices]
        - posting_indices
        - 1
    )

    for chunk in slice_by_size(
        np.bincount(rows, n_following, n_nodes).astype(np.int64), _PAIRS_PER_CHUNK
    ):
        entry_slice = slice(*np.searchsorted(rows, [chunk.start, chunk.stop]))
        right_rows = postings[
            concat_ranges(posting_indices[entry_slice] + 1, n_following[entry_slice])
        ]
        pair_keys = (
            np.repeat(rows[entry_slice], n_following[entry_slice]) * n_nodes
            + right_rows
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(pairs, n_nodes)
        is_candidate = match_counts >= required_matches[left]
        yield left[is_candidate], right[is_candidate]
