"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Each block is little-endian and contains, in order:

- a header: the minimum (4 bytes), then bit width, exception count and exception size (1 byte each);
- each value's delta from the minimum, truncated to that width: 16-byte bit planes, lowest first;
- for each delta that overflows the width, its index (1 byte) and the truncated high bits.

By default the width fits 90% of the deltas, so a few outliers do not widen a block. Given the
block offsets, any block can be decoded independently.
"""

import math

import numpy as np

from millrace.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("patches", "u1"), ("patch_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array, returning the bytes and the start offset of each block."""
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minimum, cutoff, maximum = sorted_blocks[
        :, [0, math.ceil((BLOCK_SIZE - 1) * percentile / 100), -1]
    ].T
    deltas = blocks - minimum[:, None]
    width = _bit_length(cutoff - minimum)
    high_bits = deltas >> width[:, None]
    outliers = np.flatnonzero(high_bits)

    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"], headers["width"] = minimum, width
    headers["patches"] = np.bincount(outliers // BLOCK_SIZE, minlength=len(blocks))
    headers["patch_bytes"] = 1 + (_bit_length((maximum - minimum) >> width) + 7) // 8
    offsets = lengths_to_offsets(
        _patch_offsets(headers) + headers["patches"] * _patch_sizes(headers)
    )
    data = np.empty(offsets[-1], np.uint8)
    starts = offsets[:-1]

    _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for bit in range(width.max()):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        plane = np.packbits(delta_bytes & 1 << bit % 8, bitorder="little").reshape(
            -1, _PLANE_BYTES
        )
        has_bit = width > bit
        _sliding_windows(data, _PLANE_BYTES)[_plane_starts(starts[has_bit], bit)] = (
            plane[has_bit]
        )

    patches = (
        high_bits.reshape(-1)[outliers].astype(np.int64) << 8 | outliers % BLOCK_SIZE
    )
    addresses, sizes = _patch_addresses(headers, starts)
    for byte in range(sizes.max(initial=0)):
        has_byte = sizes > byte
        data[addresses[has_byte] + byte] = patches[has_byte] >> 8 * byte & 255
    return data, starts


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given offsets. The final block is padded with its last value."""
    headers = (
        _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts]
        .view(_HEADER_DTYPE)
        .reshape(-1)
    )
    width = headers["width"]
    delta_bytes = np.zeros((4, len(starts) * BLOCK_SIZE), np.uint8)
    for bit in range(width.max()):
        plane = np.zeros((len(starts), _PLANE_BYTES), np.uint8)
        has_bit = width > bit
        plane[has_bit] = _sliding_windows(data, _PLANE_BYTES)[
            _plane_starts(starts[has_bit], bit)
        ]
        delta_bytes[bit // 8] += np.unpackbits(plane, bitorder="little") * np.uint8(
            1 << bit % 8
        )
    values = np.repeat(headers["minimum"], BLOCK_SIZE)
    for byte in range(math.ceil(width.max() / 8)):
        values += delta_bytes[byte].astype(np.uint32) << 8 * byte

    addresses, sizes = _patch_addresses(headers, starts)
    patches = np.zeros(len(addresses), np.int64)
    for byte in range(sizes.max(initial=0)):
        has_byte = sizes > byte
        patches[has_byte] |= (
            data[addresses[has_byte] + byte].astype(np.int64) << 8 * byte
        )
    block_idx = np.repeat(np.arange(len(starts)), headers["patches"])
    values[block_idx * BLOCK_SIZE + (patches & 255)] += (
        patches >> 8 << width[block_idx]
    ).astype(np.uint32)
    return values


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint32)


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row i holds the ``size`` bytes starting at offset i."""
    return np.lib.stride_tricks.sliding_window_view(
        data, size, writeable=data.flags.writeable
    )


def _plane_starts(starts: np.ndarray, bit: int) -> np.ndarray:
    return starts + _HEADER_DTYPE.itemsize + bit * _PLANE_BYTES


def _patch_offsets(headers: np.ndarray) -> np.ndarray:
    return _HEADER_DTYPE.itemsize + headers["width"].astype(np.int64) * _PLANE_BYTES


def _patch_sizes(headers: np.ndarray) -> np.ndarray:
    return headers["patch_bytes"].astype(np.int64)


def _patch_addresses(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the absolute offset and size, in bytes, of each exception in the given blocks."""
    counts = headers["patches"].astype(np.int64)
    sizes = np.repeat(_patch_sizes(headers), counts)
    patch_list_starts = np.repeat(starts + _patch_offsets(headers), counts)
    return (
        patch_list_starts + concat_ranges(np.zeros_like(counts), counts) * sizes,
        sizes,
    )
