import itertools
import random
import re

import pytest
import xxhash

from millrace.llm import queries, simhash
from tests.helpers import get_data_dir, rows, sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    reference_connected_components,
    make_random_text,
    read_generated_rows,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_by_hamming_distance(fingerprints, max_distance: int) -> dict:
    pairs = itertools.combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def brute_force_dedup(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    components = group_by_hamming_distance([value for _, value in fingerprints], 2)
    with_ids = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    return sorted_rows(
        (
            doc_id,
            f"{value:016x}",
            min((i for i, v in with_ids if v in components[value]), default=None),
        )
        for doc_id, value in fingerprints
    )


LONG_TEXT = make_random_text(0, 20_000)
EDGE_CASE_DOCS = [
    *[
        (1, None),
        (2, ""),
        (3, " \t\x0b"),
        (4, "One"),
        (5, "one\n"),
        (6, "É two"),
        (7, "é two"),
    ],
    *[
        (8, "a\u00a0b c d"),
        (9, "a b c d"),
        (11, LONG_TEXT),
        (10, LONG_TEXT + " end"),
        (None, LONG_TEXT),
    ],
    *[
        (12, "same row"),
        (12, "same row"),
        (12, "same id, another text"),
        (None, "no id at all"),
    ],
]


def test_generated_documents_match_reference(spark):
    docs = [(row["doc_id"], row["text"]) for row in read_generated_rows("documents")]
    assert rows(
        queries.near_duplicate_texts(spark, get_data_dir("sf0.01"))
    ) == brute_force_dedup(docs)


def test_edge_case_rows(table):
    docs = table(
        [(*row, 0, "x") for row in EDGE_CASE_DOCS],
        f"{DOCS_SCHEMA}, node int, fingerprint string",
    )
    assert rows(simhash.near_duplicates(docs)) == brute_force_dedup(EDGE_CASE_DOCS)


def test_drop_near_duplicates_keeps_one_row_per_group(table):
    docs = table(
        [(*row, 0, "x") for row in EDGE_CASE_DOCS],
        f"{DOCS_SCHEMA}, key int, row string",
    )
    expected = [EDGE_CASE_DOCS[i] for i in (0, 3, 5, 6, 7, 8, 10, 12, 14, 15)]
    assert rows(simhash.drop_near_duplicates(docs)) == sorted_rows(
        (*row, 0, "x") for row in expected
    )


@pytest.mark.parametrize(
    "distance, max_shard_rows", [(2, 10_000), (2, 5), (3, 5), (1, 5), (0, 5)]
)
def test_edges_yield_same_components_as_brute_force(table, distance, max_shard_rows):
    rng, fingerprints = random.Random(distance), []
    for _ in range(150):
        base = rng.getrandbits(64)
        fingerprints += [
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))),
        ]
    variable_bits = rng.sample(range(64), 20)
    fingerprints += [
        base ^ sum(1 << bit for bit in rng.sample(variable_bits, 5)) for _ in range(400)
    ]
    fingerprints = [value - 2**63 for value in fingerprints]
    nodes = table([(value,) for value in fingerprints], "node bigint")
    edges = rows(simhash.find_near_duplicate_edges(nodes, distance, max_shard_rows))
    assert reference_connected_components(
        fingerprints, edges
    ) == group_by_hamming_distance(fingerprints, distance)


def test_empty_table(table):
    assert rows(simhash.near_duplicates(table([], DOCS_SCHEMA))) == []
    assert rows(simhash.drop_near_duplicates(table([], DOCS_SCHEMA))) == []
