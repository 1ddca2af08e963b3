"""A blocked Bloom filter that Spark builds in parallel and every task can probe.

Each key sets one bit in each word of a single 64-byte block, so a probe touches one cache line.
The filter is only an optimization: keys that pass it still go through an exact join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    bit_or,
    transform,
    when,
    xxhash64,
    zip_with,
)

from millrace.llm.batches import lengths_to_offsets

MAX_FILTER_BYTES = 32 * 2**20

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter. Probe keys must have the same type as the build keys."""

    blocks: Broadcast

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_col: str,
        bits_per_key: float = 16,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> "BloomFilter":
        """Build a filter from a column. Hitting the ``max_bytes`` cap increases false positives."""
        required_blocks = math.ceil(df.count() * bits_per_key / _BLOCK_BITS)
        num_blocks = max(1, min(required_blocks, max_bytes * 8 // _BLOCK_BITS))

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_ids, masks = _get_blocks_and_masks(
                    batch[0].to_numpy(), num_blocks
                )
                yield pa.record_batch(
                    [block_ids, *masks.view(np.int64).T], ["block", *_WORD_COLUMNS]
                )

        schema = ", ".join(f"{name} bigint" for name in ["block", *_WORD_COLUMNS])
        masks_df = df.select(xxhash64(key_col).alias("hash")).mapInArrow(
            compute_masks, schema
        )
        merged = (
            masks_df.groupBy("block")
            .agg(*(bit_or(w).alias(w) for w in _WORD_COLUMNS))
            .toArrow()
        )
        blocks = np.zeros((num_blocks, len(_WORD_COLUMNS)), np.int64)
        blocks[merged["block"].to_numpy()] = np.column_stack(
            [merged[w].to_numpy() for w in _WORD_COLUMNS]
        )
        return cls(df.sparkSession.sparkContext.broadcast(blocks.view(np.uint64)))

    def might_contain(self, key_col: str) -> Column:
        """Test keys for membership. False positives are possible, but false negatives are not."""
        blocks = self.blocks

        @arrow_udf("boolean")
        def probe(hashes: pa.Array) -> pa.Array:
            return pa.array(_passes(blocks.value, hashes.to_numpy()))

        return probe(xxhash64(key_col))

    def possible_hits(self, keys_col: str) -> Column:
        """Return the elements of a non-null key array that the filter might contain."""
        blocks = self.blocks

        @arrow_udf("array<boolean>")
        def probe_each(hashes: pa.Array) -> pa.Array:
            hit_mask = _passes(blocks.value, hashes.flatten().to_numpy())
            return pa.ListArray.from_arrays(
                lengths_to_offsets(hashes.value_lengths().to_numpy()), hit_mask
            )

        hit_mask = probe_each(transform(keys_col, lambda key: xxhash64(key)))
        return array_compact(
            zip_with(hit_mask, keys_col, lambda hit, key: when(hit, key))
        )


def _get_blocks_and_masks(
    hashes: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and a single-bit mask for each word in that block."""
    hashes = hashes.view(np.uint64)
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    bit_positions = mixed[:, None] >> np.arange(16, 64, 6, dtype=np.uint64) & np.uint64(
        63
    )
    return (hashes % np.uint64(num_blocks)).astype(np.int64), np.uint64(
        1
    ) << bit_positions


def _passes(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    block_ids, masks = _get_blocks_and_masks(hashes, len(blocks))
    return (blocks[block_ids] & masks).all(axis=1)
