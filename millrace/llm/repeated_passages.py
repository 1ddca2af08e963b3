"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A passage is repeated where its matching statistic in a `run_length_index` reaches the minimum
length. A large corpus does not fit in a single index, so it is sharded by content:

1. Every window of the minimum length has an anchor (minimizer): its substring with the lowest hash.
   Equal windows have equal anchors. Consecutive windows with the same anchor form a segment.
2. A segment with a unique anchor has no repeated window. The remaining segments are deduplicated
   and partitioned into shards by anchor.
3. Each shard is indexed, and long matches are joined back to every occurrence of their segment.

A skewed anchor with too many distinct segments, as at the boundary of a boilerplate passage, is
split: its segments are processed recursively with longer anchors, up to the full window length.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from millrace.llm import batches as arrays
from millrace.llm.bloom import BloomFilter
from millrace.llm.columns import wrap_rows, digest, unwrap_rows, to_utf8_bytes
from millrace.llm.run_length_index import compute_matching_statistics
from millrace.operators.joins import join_skew_adaptive
from millrace.operators.layout import get_shuffle_partitions
from millrace.sources.tables import materialize, materialize_with_cleanup

MAX_ANCHOR_SEGMENTS = 2_000

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_SEGMENT_SCHEMA = "text_key binary, start int, end int, anchor bigint, occurrences int, segment binary"
_SCAN_BYTES = 2**16
_SHARD_BYTES = 2**17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int,
    text_col: str = "text",
    *,
    max_anchor_segments: int = MAX_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within the same text. Matches
    are computed on the original input and never cross text boundaries. Adds ``removed_spans``, the
    merged [``start``, ``end``) ranges in UTF-8 bytes; ``kept_bytes``, the remaining bytes; and
    ``kept_text``, those bytes decoded, with U+FFFD where a removal split a character.

    Texts may be of any length. Null texts are treated as empty, and texts shorter than ``min_bytes``
    are unchanged. Duplicate rows count as repeats of each other. Empty input returns no rows. Other
    columns are preserved, except that the three output columns are overwritten if present.
    """
    keyed_docs = wrap_rows(docs, text_key=digest(to_utf8_bytes(text_col)))
    text_bytes = coalesce(col("row")[text_col].cast("binary"), lit(b""))
    anchor_sizes = sorted(
        {max(1, min_bytes // 4), max(1, min_bytes * 24 // 25), min_bytes}
    )
    texts = keyed_docs.select("text_key", text_bytes.alias("data"))
    find_spans = partial(
        _find_repeated_spans, texts, min_bytes, anchor_sizes, max_anchor_segments
    )
    repeated_spans = materialize_with_cleanup(
        docs.sparkSession, "repeated-spans", find_spans
    )

    is_candidate = BloomFilter.of(repeated_spans, "text_key").might_contain("text_key")
    empty_spans = array().cast(_SPANS_TYPE)
    remove_spans_udf = arrow_udf(_remove_spans, "binary")
    candidates = join_skew_adaptive(
        keyed_docs.filter(is_candidate), repeated_spans, ["text_key"], "left"
    )
    spans = coalesce("spans", empty_spans)
    deduplicated_docs = candidates.select(
        "row", remove_spans_udf(text_bytes, spans).alias("kept"), spans.alias("spans")
    )
    unchanged_docs = keyed_docs.filter(~is_candidate).select(
        "row", text_bytes, empty_spans
    )
    return unwrap_rows(
        deduplicated_docs.union(unchanged_docs),
        removed_spans=col("spans"),
        kept_bytes=col("kept"),
        kept_text=make_valid_utf8(col("kept").cast("string")),
    )


def _find_repeated_spans(
    texts: DataFrame, width: int, anchor_sizes: Sequence[int], max_segments: int
) -> DataFrame:
    """Find the texts (text_key, data) with repeated windows and return the ``spans`` they cover."""
    anchor_size, *larger_anchor_sizes = anchor_sizes
    segments = texts.mapInArrow(
        partial(_emit_segment_batches, width, anchor_size), _SEGMENT_SCHEMA
    )
    segments = materialize(segments, "segments")
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences")
    )
    repeated_anchors = anchor_counts.filter("occurrences > 1").select("anchor")
    candidates = materialize(
        join_skew_adaptive(segments, repeated_anchors, ["anchor"]), "shared-segments"
    )
    distinct_segments = materialize(
        _deduplicate_segments(candidates, texts), "segment-texts"
    )

    is_skewed = col("siblings") > max_segments if larger_anchor_sizes else lit(False)
    # Compute cost per shuffled byte is high, so AQE must not coalesce these partitions by size.
    matches = (
        distinct_segments.filter(~is_skewed)
        .repartition(get_shuffle_partitions(texts.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_match_shards, width), "segment binary, first bigint, last bigint"
        )
    )
    skewed_segments = distinct_segments.filter(is_skewed)
    if not skewed_segments.isEmpty():
        replicated_data = explode(array_repeat("data", 1 + col("has_copy").cast("int")))
        skewed_segments = skewed_segments.select(
            col("segment").alias("text_key"), replicated_data.alias("data")
        )
        skewed_matches = _find_repeated_spans(
            skewed_segments, width, larger_anchor_sizes, max_segments
        )
        matches = matches.union(skewed_matches.select("text_key", inline("spans")))
    absolute_spans = join_skew_adaptive(candidates, matches, ["segment"]).selectExpr(
        "text_key", "struct(start + first AS start, start + last AS end) AS span"
    )
    # Duplicate texts have identical spans, so the set size is bounded by the text length.
    spans_by_text = absolute_spans.groupBy("text_key").agg(
        sort_array(collect_set("span")).alias("spans")
    )
    return spans_by_text.withColumn(
        "spans", _merge_spans(col("spans")).cast(_SPANS_TYPE)
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap_before(i: Column) -> Column:
        has_gap = get(spans, i)["start"] > get(spans, i - 1)["end"]
        return coalesce(has_gap, lit(True))

    first_spans = F.filter(spans, lambda _, i: has_gap_before(i))
    last_spans = F.filter(spans, lambda _, i: has_gap_before(i + 1))
    return arrays_zip(first_spans["start"], last_spans["end"])


def _deduplicate_segments(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its bytes and its anchor's segment count (``siblings``)."""
    distinct_segments = candidates.groupBy("anchor", "segment").agg(
        (count("*") > 1).alias("has_copy"),
        F.min(struct("text_key", "start", "end")).alias("at"),
    )
    segment_counts = distinct_segments.groupBy("anchor").agg(
        count("*").alias("siblings")
    )
    segment_struct = struct(
        "anchor", "segment", "has_copy", "siblings", "at.start", "at.end"
    )
    segments_by_text = (
        join_skew_adaptive(distinct_segments, segment_counts, ["anchor"])
        .groupBy("at.text_key")
        .agg(collect_list(segment_struct).alias("wanted"))
    )
    segments_by_text = materialize(segments_by_text, "wanted-segments")
    source_texts = texts.filter(
        BloomFilter.of(segments_by_text, "text_key").might_contain("text_key")
    )
    schema = (
        "anchor bigint, segment binary, has_copy boolean, siblings bigint, data binary"
    )
    texts_with_segments = source_texts.dropDuplicates(["text_key"]).join(
        segments_by_text, "text_key"
    )
    return texts_with_segments.mapInArrow(_extract_segment_bytes, schema)


def _emit_segment_batches(
    width: int, anchor_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segment_batches = []
        for rows, offsets, data, bounds in _stretches(batch["data"], width):
            chunk_indices, starts, ends, anchors, occurrences = _find_segments(
                data, bounds, width, anchor_size
            )
            view, spans = memoryview(data), zip(starts.tolist(), ends.tolist())
            shift = offsets[chunk_indices] - bounds[chunk_indices]
            columns = {
                "text_key": batch["text_key"].take(rows[chunk_indices]),
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "occurrences": occurrences.astype(np.int32),
                "segment": [
                    hashlib.sha256(view[start:end]).digest()[:16]
                    for start, end in spans
                ],
            }
            segment_batches.append(pa.record_batch(columns))
        if segment_batches:
            yield pa.concat_batches(segment_batches)


def _stretches(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Split texts into overlapping chunks so that each window falls in exactly one chunk.

    Yields size-bounded batches of chunks as (row indices, offsets within their texts, concatenated
    bytes, chunk boundaries).
    """
    data, bounds = arrays.flatten_texts(texts)
    chunk_counts = ((np.diff(bounds) - width) // _SCAN_BYTES + 1).clip(0)
    rows = np.repeat(np.arange(len(texts)), chunk_counts)
    offsets = (
        arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _SCAN_BYTES
    )
    starts = bounds[rows] + offsets
    ends = np.minimum(starts + _SCAN_BYTES + width - 1, bounds[rows + 1])
    for batch_slice in arrays.slice_by_size(ends - starts, _SCAN_BYTES):
        batch_data = np.concatenate(
            [
                data[start:end]
                for start, end in zip(starts[batch_slice], ends[batch_slice])
            ]
        )
        yield rows[batch_slice], offsets[
            batch_slice
        ], batch_data, arrays.lengths_to_offsets(
            ends[batch_slice] - starts[batch_slice]
        )


def _find_segments(
    data: np.ndarray, bounds: np.ndarray, width: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start, end, anchor and anchor occurrence count."""
    hashes = (
        _reduce_sliding_windows(
            data.astype(np.uint64) + np.uint64(1), anchor_size, _hash_pair
        )
        * _HASH_MULTIPLIER
    )
    position_mask = np.uint64(2**32 - 1)
    packed_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _reduce_sliding_windows(
        packed_hashes, width - anchor_size + 1, np.minimum
    )

    split_points = np.union1d(arrays.find_run_offsets(minimizers), bounds)
    text_indices = np.searchsorted(bounds, split_points[:-1], "right") - 1
    ends = np.minimum(split_points[1:] - 1 + width, bounds[text_indices + 1])
    has_full_window = ends - split_points[:-1] >= width
    text_indices = text_indices[has_full_window]
    starts = split_points[:-1][has_full_window]
    ends = ends[has_full_window]
    anchors = hashes[minimizers[starts] & position_mask]

    # Periodic text repeats the same anchor many times. Merge those segments, up to a size limit.
    buckets = (starts - bounds[text_indices]) // (width - anchor_size + 1)
    run_offsets = arrays.find_run_offsets(text_indices, anchors, buckets)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    return (
        text_indices[first],
        starts[first],
        ends[last],
        anchors[first],
        np.diff(run_offsets),
    )


def _reduce_sliding_windows(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each window of ``window_size`` values by doubling. Combined ranges may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, "data", 16 * _SCAN_BYTES):
        data, bounds = arrays.flatten_texts(batch["data"])
        segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        text_offsets = np.repeat(
            bounds[:-1], batch["wanted"].value_lengths().to_numpy()
        )
        starts, ends = (
            text_offsets + segments[field].to_numpy() for field in ("start", "end")
        )
        segment_bytes = [
            data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield segments.drop_columns(["start", "end"]).append_column(
            "data", pa.array(segment_bytes)
        )


def _match_shards(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index segments a few anchors at a time and yield match spans of at least ``width`` bytes."""
    for batch in arrays.rebatch_by_key(batches, "anchor"):
        group_offsets = arrays.find_run_offsets(batch["anchor"].to_numpy())
        group_sizes = np.diff(arrays.flatten_texts(batch["data"])[1][group_offsets])
        for shard_slice in arrays.slice_by_size(group_sizes, _SHARD_BYTES):
            shard = batch[
                group_offsets[shard_slice.start] : group_offsets[shard_slice.stop]
            ]
            data, bounds = arrays.flatten_texts(shard["data"])
            is_repeated = compute_matching_statistics(data, bounds) >= width
            # A segment with duplicates is indexed only once, so mark all its windows as repeated.
            duplicate_indices = np.flatnonzero(
                shard["has_copy"].to_numpy(zero_copy_only=False)
            )
            is_repeated[
                arrays.concat_ranges(
                    bounds[duplicate_indices],
                    np.diff(bounds)[duplicate_indices] - width + 1,
                )
            ] = True
            split_points = np.union1d(arrays.find_run_offsets(is_repeated), bounds)
            is_repeated_run = is_repeated[split_points[:-1]]
            starts = split_points[:-1][is_repeated_run]
            ends = split_points[1:][is_repeated_run] - 1 + width
            segment_indices = np.searchsorted(bounds, starts, "right") - 1
            spans = {
                "first": starts - bounds[segment_indices],
                "last": ends - bounds[segment_indices],
            }
            yield pa.record_batch(
                {"segment": shard["segment"].take(segment_indices)} | spans
            )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's bytes with its spans removed."""
    remaining_bytes = []
    for data, text_spans in zip(texts.to_pylist(), spans):
        starts, ends = (field.to_pylist() for field in text_spans.values.flatten())
        remaining_bytes.append(
            b"".join(data[start:end] for start, end in zip([0, *ends], [*starts, None]))
        )
    return pa.array(remaining_bytes, pa.binary())
