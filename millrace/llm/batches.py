"""Utilities for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Added to each row's text size so that empty texts also count towards the chunk size limit.
ROW_OVERHEAD_BYTES = 64


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between offsets, without copying them."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    """Wrap all values in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; a larger item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_by_text_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Apply `slice_by_size` to the estimated byte sizes of the texts."""
    return slice_by_size(_estimate_row_bytes(texts), max_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of up to ``max_bytes`` of text, regardless of input batch sizes.

    Rows are copied so that output batches do not keep large input batches in memory.
    """
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        while len(batch):
            offsets = lengths_to_offsets(_estimate_row_bytes(batch[text_col]))
            num_rows = max(
                int(np.searchsorted(offsets, remaining_bytes, "right")) - 1,
                0 if pending else 1,
            )
            pending.append(batch.take(np.arange(num_rows)))
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - offsets[num_rows]
            if len(batch):
                pending = [pa.concat_batches(pending)]
                remaining_bytes = max_bytes
                yield pending.pop()
    if pending:
        pending = [pa.concat_batches(pending)]
        yield pending.pop()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Regroup rows so that no key spans two batches. The input must be sorted by numeric keys."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = find_run_offsets(*(pending[key].to_numpy() for key in keys))[
            -2
        ]
        if last_group_start:
            yield pending[:last_group_start]
        pending = pending[last_group_start:]
    if pending is not None:
        yield pending


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return (
        pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
