import itertools
import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from millrace.llm import frame_of_reference, queries, token_files
from millrace.llm.tokenizing import TextEncoder, broadcast_tokenizer
from tests.helpers import get_data_dir, rows, settings
from tests.llm.corpus import (
    DOCS_SCHEMA,
    reference_token_ids,
    make_random_text,
    read_generated_rows,
    get_tokenizer_path,
    unpack_token_ids,
)

FRAGMENTS = [
    *" \n\t\r.,'<!1aé日\0\x1c\x85\xa0\u2003\u3000\ufeff😀",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark):
    definition, token_sizes = broadcast_tokenizer(spark).value
    assert token_sizes is not None
    return TextEncoder(definition, token_sizes)


@trials(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(t, 2) for t in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding(spark, tmp_path):
    word_bpe_encoder = TextEncoder(
        *broadcast_tokenizer(spark, get_tokenizer_path("word_bpe_49k.json")).value
    )
    ids, _ = word_bpe_encoder.encode(pa.array(["Two  Words.", None]), end_id=7)
    assert ids.tolist() == [
        *reference_token_ids("Two  Words.", 7, "word_bpe_49k.json"),
        7,
    ]

    config = json.loads(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    assert broadcast_tokenizer(spark, str(tmp_path / "spaced.json")).value[1] is None


@trials(deadline=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.integers(1000, 1007), min_size=1, max_size=50
    ),
    st.integers(1, 12),
    st.sampled_from([0, 50, 90, 100]),
)
def test_blocks_round_trip(values, repeats, percentile):
    values = np.array(values * repeats, np.uint32)
    data, offsets = frame_of_reference.encode(values, percentile)
    assert np.array_equal(
        frame_of_reference.decode(data, offsets)[: len(values)], values
    )
    last_block = values[(len(offsets) - 1) * 128 :]
    assert np.array_equal(
        frame_of_reference.decode(data, offsets[-1:])[: len(last_block)], last_block
    )


def test_outliers_do_not_increase_block_bit_width():
    values = (40_000 + np.arange(128) % 8).astype(np.uint32)
    values[[5, 77]] = 50_000
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    exception_bytes = 2 * 3
    assert (
        len(frame_of_reference.encode(values)[0])
        == header_bytes + bit_plane_bytes + exception_bytes
    )


def test_generated_documents_match_reference(spark):
    expected, start = [], 0
    for row in sorted(read_generated_rows("documents"), key=lambda row: row["doc_id"]):
        ids = np.array(reference_token_ids(row["text"], 2), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert rows(queries.stored_tokens(spark, get_data_dir("sf0.01"))) == expected


def test_edge_case_rows_round_trip_across_multiple_files(spark, table, path):
    tied_texts = sorted(
        "abb", key=lambda text: xxhash.xxh64_intdigest(text.encode(), 42) ^ 2**63
    )
    sorted_docs = [
        (-3, None),
        (1, ""),
        *((2, text) for text in tied_texts),
        (3, make_random_text(0, 90_000)),
    ]
    sorted_docs += [(n, make_random_text(n, 30)) for n in range(10, 60)] + [
        (None, "no id")
    ]
    docs = table(
        [(*row, "x", 1) for row in reversed(sorted_docs)],
        f"{DOCS_SCHEMA}, part string, origin int",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        token_files.write_tokens(docs, path, end_id=2)
    files = sorted(Path(path).glob("*.parquet"))
    stored_doc_ids = [
        ids for file in files for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(files) > 3 and sum(stored_doc_ids, []) == [
        doc_id for doc_id, _ in sorted_docs
    ]

    token_ids = [reference_token_ids(text, 2) for _, text in sorted_docs]
    actual = sorted(
        token_files.read_documents(spark, path).collect(), key=lambda row: row.start
    )
    assert [unpack_token_ids(row.token_ids) for row in actual] == token_ids
    assert [row.start for row in actual] == list(
        itertools.accumulate(map(len, token_ids[:-1]), initial=0)
    )

    token_stream = list(itertools.chain(*token_ids))
    chunks = rows(token_files.read_range(spark, path, 1_000, len(token_stream) - 300))
    assert (
        unpack_token_ids(b"".join(data for _, data in chunks))
        == token_stream[1_000:-300]
    )


def test_empty_table(spark, table, path):
    token_files.write_tokens(table([], DOCS_SCHEMA), path, end_id=2)
    assert rows(token_files.read_documents(spark, path)) == []
