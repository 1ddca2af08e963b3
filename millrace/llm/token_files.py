"""Read and write a corpus as one compressed stream of token ids, ordered by document id.

The stream is stored in chunks of whole documents. Each chunk is a sequence of `frame_of_reference`
blocks with two indexes: the block offsets and the documents in the chunk. Chunks are stored as rows
of uncompressed Parquet files, so Spark handles commits, retries and splits on any file system.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from millrace.llm import frame_of_reference
from millrace.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    slice_by_size,
    rebatch_by_bytes,
)
from millrace.llm.tokenizing import (
    encode_batches,
    select_id_and_text,
    broadcast_tokenizer,
)
from millrace.llm.worker_memory import releasing
from millrace.schemas import from_rows

# ``part`` is the writer's ordered partition id; ``offset`` is the chunk's token offset within it.
CHUNK_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "block_starts array<bigint>, blocks binary"
)

_ENCODING_BYTES = 8 * 2**20
_CHUNK_TOKENS = 2**16
_ROW_GROUP_CHUNKS = 64


def write_tokens(
    docs: DataFrame,
    path: str,
    *,
    end_id: int,
    tokenizer: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a new directory.

    Null or empty text produces only ``end_id``, and a very long text gets its own chunk. Invalid
    UTF-8 bytes are treated as U+FFFD. Every row is written, including duplicates. Null ids sort
    last, and ties are broken by a hash of the text. Empty input produces a readable directory with
    no chunks. Other columns are ignored.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    @releasing
    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_bytes(batches, "text", _ENCODING_BYTES)
        batch_offset = 0
        for batch, token_ids, doc_offsets in encode_batches(
            rebatched, tokenizer_bc, end_id
        ):
            lengths = np.diff(doc_offsets)
            for doc_slice in slice_by_size(lengths, _CHUNK_TOKENS):
                start = doc_offsets[doc_slice.start]
                end = doc_offsets[doc_slice.stop]
                yield _build_chunk(
                    batch[doc_slice],
                    batch_offset + start,
                    lengths[doc_slice],
                    token_ids[start:end],
                )
            batch_offset += len(token_ids)

    # Sorting on the input partition id lets even duplicate rows spread across range partitions.
    input_df = select_id_and_text(docs, doc_id, text).withColumn(
        "origin", spark_partition_id()
    )
    (
        input_df.orderBy(asc_nulls_last("doc_id"), xxhash64("text"), "origin")
        .select("doc_id", "text", spark_partition_id().alias("part"))
        .mapInArrow(encode_chunks, CHUNK_SCHEMA)
        .write.option("parquet.block.row.count.limit", _ROW_GROUP_CHUNKS)
        .option("parquet.enable.dictionary", False)
        .parquet(path, compression="none")
    )


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored chunks, adding each chunk's global token offset as ``start``.

    Only per-partition token counts are collected to the driver: one value per write task.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    token_counts = dict(sorted(chunks.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = zip(
        token_counts, itertools.accumulate(token_counts.values(), initial=0)
    )
    partition_offsets = broadcast(
        from_rows(spark, partition_offsets, "part int, before bigint")
    )
    start = col("before") + col("offset")
    return (
        chunks.join(partition_offsets, "part")
        .withColumn("start", start)
        .drop("part", "before", "offset")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    Token ids are packed into a binary value as little-endian uint32. No token data is shuffled.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_rows(batches):
            lengths = chunk["doc_tokens"].values.to_numpy()
            doc_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_ids"].values,
                    "start": chunk["start"].as_py() + doc_offsets[:-1],
                    "n_tokens": lengths,
                    "token_ids": to_binary_array(
                        _decode_chunk_range(chunk, 0, doc_offsets[-1]), doc_offsets
                    ),
                }
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return read_chunks(spark, path).mapInArrow(decode_documents, schema)


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token range ``[start, end)`` as rows of ``start`` and ``token_ids``.

    Each overlapping chunk produces one row, and only the blocks covering the range are decoded.
    """

    def decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_rows(batches):
            chunk_start = chunk["start"].as_py()
            n_tokens = chunk["n_tokens"].as_py()
            token_ids = _decode_chunk_range(
                chunk, max(start - chunk_start, 0), min(end - chunk_start, n_tokens)
            )
            yield pa.record_batch(
                {"start": [max(start, chunk_start)], "token_ids": [token_ids.tobytes()]}
            )

    chunk_end = col("start") + col("n_tokens")
    overlaps = greatest("start", lit(start)) < least(chunk_end, lit(end))
    overlapping_chunks = read_chunks(spark, path).filter(overlaps)
    return overlapping_chunks.mapInArrow(
        decode_ranges, "start bigint, token_ids binary"
    )


def _build_chunk(
    docs: pa.RecordBatch, offset: int, lengths: np.ndarray, token_ids: np.ndarray
) -> pa.RecordBatch:
    data, block_starts = frame_of_reference.encode(token_ids)
    indexes = {
        "doc_ids": docs["doc_id"],
        "doc_tokens": lengths,
        "block_starts": block_starts,
    }
    return pa.record_batch(
        {"part": docs["part"][:1], "offset": [offset], "n_tokens": [len(token_ids)]}
        | {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in indexes.items()
        }
        | {"blocks": [data.tobytes()]}
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return itertools.chain.from_iterable(batch.to_struct_array() for batch in batches)


def _decode_chunk_range(chunk: pa.StructScalar, start: int, end: int) -> np.ndarray:
    """Decode a chunk's token ids in ``[start, end)``, locating blocks via the offset index."""
    block_size = frame_of_reference.BLOCK_SIZE
    block_starts = chunk["block_starts"].values.to_numpy()[
        start // block_size : (end - 1) // block_size + 1
    ]
    data = np.frombuffer(chunk["blocks"].as_buffer(), np.uint8)
    return frame_of_reference.decode(data, block_starts)[start % block_size :][
        : end - start
    ]
