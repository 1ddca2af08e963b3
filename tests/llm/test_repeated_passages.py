import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.batches import flatten_texts
from millrace.llm.repeated_passages import remove_repeated_passages
from millrace.llm.run_length_index import RunLengthIndex, compute_matching_statistics
from tests.helpers import get_data_dir, rows, sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, make_random_text, read_generated_rows


def brute_force_dedup(texts: list[str | None], width: int) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and kept bytes by counting all `width`-byte windows."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[n : n + width] for data in encoded for n in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                removal_mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


def assert_matches_brute_force(result, texts: list[str | None], width: int) -> None:
    actual = [
        (r.text, [tuple(s) for s in r.removed_spans], r.kept_bytes)
        for r in result.collect()
    ]
    expected = [
        (text, *deduped)
        for text, deduped in zip(texts, brute_force_dedup(texts, width))
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_index_stores_burrows_wheeler_runs():
    index = RunLengthIndex.of(np.frombuffer(b"banana", np.uint8))
    assert bytes(np.repeat(index.symbols, index.lengths).tolist()) == b"annb\0aa"
    assert index.first_samples.tolist() == [6, 5, 1, 0, 4]
    assert index.last_samples.tolist() == [6, 3, 1, 0, 2]


def test_repeated_text_adds_few_runs():
    data = np.frombuffer(make_random_text(1, 200).encode(), np.uint8)
    run_counts = [
        len(RunLengthIndex.of(np.tile(data, copies)).symbols) for copies in (1, 50)
    ]
    assert run_counts[1] <= run_counts[0] + 5


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"\0", b"\xff", b"abcabcab"])).map(b"".join),
        min_size=1,
    )
)
def test_matching_statistics(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other in suffixes[:n] + suffixes[n + 1 :]
            ),
            default=0,
        )
        for n, suffix in enumerate(suffixes)
    ]
    assert (
        compute_matching_statistics(
            *flatten_texts(pa.array(texts, pa.binary()))
        ).tolist()
        == expected
    )


def test_generated_documents_match_reference(spark):
    docs = read_generated_rows("documents", "sf0.001")
    expected = []
    for row, (spans, kept_bytes) in zip(
        docs, brute_force_dedup([row["text"] for row in docs], 400)
    ):
        size = len(row["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (row["doc_id"], size, size - len(kept_bytes), len(spans), digest)
        )
    assert rows(queries.removed_passages(spark, get_data_dir("sf0.001"))) == sorted(
        expected
    )


def test_edge_case_rows(table):
    shared = make_random_text(1, 30, "abc")[:40]
    too_short = make_random_text(2, 30, "abc")[:39]
    repeated = make_random_text(3, 12)
    texts = [
        None,
        "",
        "short",
        "short",
        "x" * 40,
        "y" * 41,
        "ab" * 3_000,
        f"{repeated}|{repeated}",
    ]
    texts += [
        f"é{shared}é",
        f"©{shared}è",
        f"1{too_short}2",
        f"3{too_short}4",
        shared[:20],
        shared[20:],
    ]
    texts += [make_random_text(4, 50)] * 3 + [f"{make_random_text(5, 30_000)} {shared}"]
    texts += [texts[-1].encode()[2**16 - 25 : 2**16 + 25].decode(errors="ignore")]
    docs = table(
        [(None, text, 1, "x") for text in texts],
        f"{DOCS_SCHEMA}, data int, kept_bytes string",
    )
    result = remove_repeated_passages(docs, 40)
    assert result.columns == [*docs.columns, "removed_spans", "kept_text"]
    assert_matches_brute_force(result, texts, 40)


@pytest.mark.parametrize("width, max_anchor_segments", [(50, 3), (12, 1_000)])
def test_removes_boilerplate_in_varied_contexts(table, width, max_anchor_segments):
    rng = random.Random(width)
    passages = [make_random_text(n, 5 * n) for n in range(1, 6)]
    texts = [
        "".join(
            make_random_text(rng.random(), rng.randint(0, 9), "ab")
            + rng.choice(passages)
            for _ in "12"
        )
        for _ in range(80)
    ]
    texts += texts[:5]
    docs = table(list(enumerate(texts)), DOCS_SCHEMA)
    result = remove_repeated_passages(
        docs, width, max_anchor_segments=max_anchor_segments
    )
    assert_matches_brute_force(result, texts, width)


def test_empty_table(table):
    assert rows(remove_repeated_passages(table([], DOCS_SCHEMA), 400)) == []
