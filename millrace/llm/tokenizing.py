"""Tokenize full texts using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from millrace.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_texts,
    slice_by_text_bytes,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_WORDS = 750_000
_CHUNK_BYTES = 2**18
_JOINED_WORDS = 100


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors for use by `encode_batches`.

    Defaults to `DEFAULT_TOKENIZER` in the directory set by the ``TOKENIZER_DIR`` environment
    variable.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_json = file.read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(
        (tokenizer_json, _token_sizes(json.loads(tokenizer_json)))
    )


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the given columns as ``doc_id`` and ``text``, replacing invalid UTF-8 with U+FFFD."""
    valid_text = make_valid_utf8(col(text_col).cast("string"))
    return docs.select(
        col(id_col).cast("bigint").alias("doc_id"), valid_text.alias("text")
    )


def encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch with the token ids and offsets of its ``text``; see `TextEncoder.encode`."""
    encoder = None
    for batch in batches:
        encoder = encoder or TextEncoder(*tokenizer.value)
        yield batch, *encoder.encode(batch["text"], end_id)


class TextEncoder:
    """Encodes texts without adding special tokens, caching the token ids of each distinct word.

    A byte-level tokenizer never merges across certain boundaries, such as the space before a word.
    Texts are split at those boundaries and only uncached words are encoded. For other kinds of
    tokenizer, ``token_sizes`` is None and texts are encoded in full.
    """

    def __init__(self, tokenizer_json: str, token_sizes: np.ndarray | None):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_sizes = token_sizes
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        ids, offsets = (
            self._whole(texts) if self._token_sizes is None else self._by_word(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = (
            texts.cast(pa.string())
            .fill_null("")
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        ), lengths_to_offsets(list(map(len, id_lists)))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = [
            _split_into_words(texts[chunk])
            for chunk in slice_by_text_bytes(texts, _CHUNK_BYTES)
        ]
        dict_encoded = pa.chunked_array(
            [words for words, _ in chunks]
        ).dictionary_encode()
        dict_encoded = dict_encoded.combine_chunks()
        word_ids = self._look_up(dict_encoded.dictionary)
        ids = []
        lengths = []
        start = 0
        for words, text_offsets in chunks:
            data, offsets = flatten_texts(
                word_ids.take(dict_encoded.indices[start : start + len(words)])
            )
            ids.append(data.view(TOKEN_ID_DTYPE))
            lengths.append(np.diff(offsets[text_offsets]) // TOKEN_ID_DTYPE.itemsize)
            start += len(words)
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes, encoding and caching any misses."""
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        # Build the hash table on the requested words, the smaller side, and probe with the cache.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, *self._learn(new_words)])
        return self._word_ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode uncached words, recovering word boundaries from cumulative token byte lengths.

        The tokenizer is faster on longer strings, so words stay concatenated wherever it would
        split them anyway.
        """
        for chunk in slice_by_text_bytes(words, _CHUNK_BYTES):
            data, offsets = flatten_texts(words[chunk])
            needs_split = ~_find_safe_split_points(data, offsets)[offsets]
            needs_split[::_JOINED_WORDS] = True
            ids, _ = self._whole(to_binary_array(data, offsets[needs_split]))
            yield to_binary_array(
                ids,
                np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets),
            )

    def _forget(self) -> None:
        self._words = self._word_ids = pa.array([], pa.binary())


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as one array, and the offsets of the texts within it."""
    data, text_offsets = flatten_texts(texts)
    is_split = _find_safe_split_points(data, text_offsets)
    is_split[text_offsets] = True
    split_points = np.flatnonzero(is_split)
    return to_binary_array(data, split_points), np.searchsorted(
        split_points, text_offsets
    )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_ALPHANUMERIC = _build_byte_mask(
    bytes(byte for byte in range(128) if chr(byte).isalnum())
)
# Bytes that cannot start a whitespace character (ASCII or Unicode) or a special token.
_IS_WORD_START = ~_build_byte_mask(bytes(range(33)) + b"\xc2\xe1\xe2\xe3<")


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where splitting does not change the tokenization.

    The byte-level pre-tokenizer always splits at these positions: before the last space or line
    feed preceding a word, and between a letter or digit and a period or comma.
    """
    is_split = np.zeros(len(data) + 1, bool)
    left, right = data[:-1], data[1:]
    is_split[: len(left)] = ((left == ord(" ")) | (left == ord("\n"))) & _IS_WORD_START[
        right
    ]
    is_split[text_offsets - 1] = False  # The following word belongs to the next text.
    punct_indices = np.flatnonzero((right == ord(".")) | (right == ord(",")))
    is_split[punct_indices[_IS_ALPHANUMERIC[left[punct_indices]]] + 1] = True
    return is_split


def _token_sizes(config: dict) -> np.ndarray | None:
    """Return each token id's length in bytes, or None if `_find_safe_split_points` cannot apply."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["content"].startswith("<") for token in added_tokens)
        and not any(
            t["lstrip"] or t["rstrip"] or set(t["content"]) & set(" \n.,")
            for t in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )
