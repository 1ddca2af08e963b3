import ctypes
import itertools
import math
import platform
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import packing, queries, retrieval
from millrace.llm.bm25 import CorpusStatistics, Postings, ShardIndex
from millrace.llm.packing import pack_sequences
from millrace.llm.retrieval import _BestHits
from tests.helpers import get_data_dir, get_final_plan, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    reference_token_ids,
    make_random_text,
    read_generated_rows,
    unpack_token_ids,
)


def group_pieces(chunks: list, key_col: str, offset_col: str) -> list[list]:
    """Group chunks by document or sequence in offset order, asserting they are contiguous from 0."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        groups[chunk[key_col]].append(chunk)
    for group in groups.values():
        expected_offsets = itertools.accumulate(
            (chunk.length for chunk in group[:-1]), initial=0
        )
        assert [chunk[offset_col] for chunk in group] == list(expected_offsets)
    return list(groups.values())


def count_sequence_lengths(chunks: list) -> Counter:
    return Counter(
        sum(chunk.length for chunk in group)
        for group in group_pieces(chunks, "sequence_id", "offset")
    )


def test_bm25_scores_use_global_corpus_statistics(table):
    texts = [
        "The cat, the chesterfield.",
        "a cat",
        "THE dog\nand the chesterfields",
        None,
        "...",
    ]
    texts += ["Chesterfield!", "the cat of another shard"]
    doc_terms = [re.findall("[a-z]+", (text or "").lower()) for text in texts]

    def bm25_score(term: str, doc: list[str]) -> float:
        doc_freq = sum(term in terms for terms in doc_terms)
        term_freq = doc.count(term)
        idf = math.log(1 + (7 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(doc) / (17 / 7)))
        )

    corpus_stats = CorpusStatistics.of(
        table(list(enumerate(texts)), DOCS_SCHEMA), "text"
    )
    actual = ShardIndex(pa.array(texts[:6]), corpus_stats).scores(0, query_terms=8)
    expected = [
        sum(bm25_score(term, doc) for term in set(doc_terms[0]))
        for doc in doc_terms[:6]
    ]
    assert actual.tolist() == pytest.approx(expected)


def test_packs_generated_documents_without_losing_tokens(spark):
    tokens_by_doc = {
        row["doc_id"]: np.array(reference_token_ids(row["text"], 0), "<u4")
        for row in read_generated_rows("documents")
    }
    result_df = queries.training_windows(spark, get_data_dir("sf0.01"))
    chunks = result_df.collect()
    doc_lengths = {
        group[0].doc_id: sum(chunk.length for chunk in group)
        for group in group_pieces(chunks, "doc_id", "start")
    }
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for chunk in chunks:
        expected_tokens = tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(expected_tokens.tobytes()),
            doc_lengths[chunk.doc_id],
        )
    num_full_windows, remainder = divmod(sum(doc_lengths.values()), 1024)
    assert count_sequence_lengths(chunks) == {1024: num_full_windows, remainder: 1}
    assert "Exchange" not in get_final_plan(result_df)


def test_windows_contain_related_documents(table):
    topics = [make_random_text(topic, 30).split() for topic in range(6)]
    docs = [
        (n, " ".join(random.Random(n).choices(topics[n % 6], k=12))) for n in range(240)
    ]
    chunks = pack_sequences(
        table(docs, DOCS_SCHEMA).coalesce(1), window=200, end_id=0
    ).collect()
    windows = group_pieces(chunks, "sequence_id", "offset")
    mixed_topic_windows = [
        window for window in windows if len({chunk.doc_id % 6 for chunk in window}) > 1
    ]
    assert len(windows) > 35 and len(mixed_topic_windows) <= 8


def test_always_selects_highest_scoring_unused_document_in_corpus(table, monkeypatch):
    # Limit the depth so neighbour lists are exhausted, as they are in a large corpus.
    monkeypatch.setattr("millrace.llm.packing._MAX_DEPTH", 32, raising=False)
    vocab = [f"w{n}" for n in range(150)]
    term_counts = [
        Counter(random.Random(n).choices(vocab, k=5 + n % 20)) for n in range(400)
    ]
    doc_freqs = Counter(term for doc in term_counts for term in doc)
    mean_length = sum(doc.total() for doc in term_counts) / 400

    def bm25_score(seed: int, doc_id: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_counts[doc_id].total() / mean_length)
        return sum(
            math.log(401 / (doc_freqs[term] + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
            for term, term_freq in term_counts[doc_id].items()
            if term in term_counts[seed]
        )

    docs_df = table(
        [(n, " ".join(doc.elements())) for n, doc in enumerate(term_counts)],
        DOCS_SCHEMA,
    ).coalesce(1)
    chunks = pack_sequences(docs_df, window=100, end_id=0, shard_bytes=4_000).collect()
    unused_ids = set(range(400))
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        if chunk.offset == 0:
            seed = chunk.doc_id
        else:
            best_score = max(bm25_score(seed, doc_id) for doc_id in unused_ids)
            assert bm25_score(seed, chunk.doc_id) == pytest.approx(best_score)
        unused_ids.discard(chunk.doc_id)
    assert not unused_ids


def test_large_corpus_retrieves_neighbours_only_for_seeds(spark, monkeypatch):
    for name, value in {
        "_FEW_DOCUMENTS": 0,
        "_LAST_DOCUMENTS": 40,
        "_MIN_SEARCH_HITS": 1,
    }.items():
        monkeypatch.setattr(packing, name, value, raising=False)
    vocab = [f"w{n}" for n in range(150)]
    texts = [
        " ".join(random.Random(n).choices(vocab, k=5 + n % 20)) for n in range(560)
    ]
    texts += [texts[7]] * 38 + ["w1 w2 " * 200, ""]
    term_counts = [Counter(text.split()) for text in texts]
    term_freqs = np.array([[doc[term] for term in vocab] for doc in term_counts])
    doc_lengths = term_freqs.sum(axis=1, keepdims=True)
    has_term = term_freqs > 0
    length_norm = 1.2 * (0.25 + 0.75 * doc_lengths / doc_lengths.mean())
    scores = (
        has_term
        @ (
            np.log(601 / (has_term.sum(axis=0) + 0.5))
            * term_freqs
            * 2.2
            / (term_freqs + length_norm)
        ).T
    )

    refresh_sizes = []
    original_renew = packing._NeighbourCache.renew
    original_next = packing._SequenceLayout._next

    def spy_renew(cache, neighbour_lists):
        refresh_sizes.append(len(neighbour_lists))
        original_renew(cache, neighbour_lists)

    def checked_next(layout, chain, cache):
        doc = original_next(layout, chain, cache)
        if doc is not None and chain.filled:
            seed_scores = scores[chain.seed]
            assert layout.is_unused[doc] and seed_scores[doc] == pytest.approx(
                seed_scores[layout.is_unused].max()
            )
        return doc

    monkeypatch.setattr(packing._NeighbourCache, "renew", spy_renew)
    monkeypatch.setattr(packing._SequenceLayout, "_next", checked_next)
    docs_df = spark.createDataFrame(
        spark.sparkContext.parallelize(enumerate(texts), 3), DOCS_SCHEMA
    )
    chunks = pack_sequences(docs_df, window=100, end_id=0, shard_bytes=8_000).collect()
    reconstructed = {
        group[0].doc_id: unpack_token_ids(b"".join(chunk.token_ids for chunk in group))
        for group in group_pieces(chunks, "doc_id", "start")
    }
    assert reconstructed == {
        n: reference_token_ids(text, 0) for n, text in enumerate(texts)
    }
    assert sum(refresh_sizes) < len(texts) * 2 / 3
    length_counts = count_sequence_lengths(chunks)
    assert max(length_counts) == 100 and length_counts.total() - length_counts[100] <= 1


def test_finds_neighbours_across_partitions(spark):
    docs = [(n, f"topic{n % 4} own{n}") for n in range(16)]
    docs_df = spark.createDataFrame(
        spark.sparkContext.parallelize(docs, 4), DOCS_SCHEMA
    )
    chunks = (
        pack_sequences(docs_df, window=1_000, end_id=0)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert [chunk.doc_id for chunk in chunks[:4]] == [0, 4, 8, 12]


def test_seed_query_falls_back_to_lower_weight_terms(table):
    seed_text = " ".join([*(f"rare{n} rare{n}" for n in range(70)), "common"])
    docs = [
        (0, seed_text),
        (0, seed_text),
        (1, "unrelated"),
        (2, "common ground"),
        (3, "common"),
    ]
    chunks = (
        pack_sequences(table(docs, DOCS_SCHEMA).coalesce(1), window=2_000, end_id=0)
        .orderBy("offset")
        .collect()
    )
    assert [chunk.doc_id for chunk in chunks] == [0, 3, 2, 1, 0]


def test_handles_edge_case_rows_across_shards(table):
    docs = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (None, "none"),
        (3, make_random_text(3, 20_000)),
        (4, "?!"),
    ]
    docs += [(5, "the same row")] * 3 + [
        (n, make_random_text(n, n)) for n in range(6, 60)
    ]
    docs_df = table(
        [(*row, "x") for row in docs], f"{DOCS_SCHEMA}, offset string"
    ).coalesce(1)
    chunks = pack_sequences(docs_df, window=64, end_id=0, shard_bytes=1_000).collect()
    reconstructed = Counter(
        (
            group[0].doc_id,
            tuple(unpack_token_ids(b"".join(chunk.token_ids for chunk in group))),
        )
        for group in group_pieces(chunks, "doc_no", "start")
    )
    assert reconstructed == Counter(
        (doc_id, tuple(reference_token_ids(text, 0))) for doc_id, text in docs
    )
    length_counts = count_sequence_lengths(chunks)
    assert max(length_counts) == 64 and length_counts.total() - length_counts[64] <= 1


def test_handles_empty_table_and_null_text(table):
    assert rows(pack_sequences(table([], DOCS_SCHEMA), window=8, end_id=0)) == []
    chunks_df = pack_sequences(
        table([(n, None) for n in range(9)], DOCS_SCHEMA).coalesce(1),
        window=8,
        end_id=0,
    )
    assert count_sequence_lengths(chunks_df.collect()) == {8: 1, 1: 1}


def test_search_is_exact_without_scoring_every_pair(table, monkeypatch):
    rng = np.random.default_rng(0)
    num_docs = 3_000
    top_k = 4
    texts = [
        " ".join(f"w{n}" for n in rng.zipf(1.2, 4 + n % 40) % 3_000)
        for n in range(num_docs)
    ]
    corpus_stats = CorpusStatistics.of(
        table(list(enumerate(texts)), DOCS_SCHEMA), "text"
    )
    full_index = ShardIndex(pa.array(texts), corpus_stats)
    seeds = np.arange(0, num_docs, 7)
    scores = np.array([full_index.scores(seed, 8) for seed in seeds], np.float32)
    scores[np.arange(len(seeds)), seeds] = 0

    scored_pair_counts = []
    original_score_table = Postings.score_table

    def spy_score_table(*args):
        scored_pair_counts.append(math.prod(args[-1]))
        return original_score_table(*args)

    monkeypatch.setattr(Postings, "score_table", spy_score_table)
    seed_terms = [full_index.terms_of(seed)[:8] for seed in seeds]
    top_hits = _BestHits(
        np.concatenate(seed_terms), np.array(list(map(len, seed_terms))), seeds, top_k
    )
    for doc_indices in reversed(np.split(np.arange(num_docs), 6)):
        top_hits.add(
            ShardIndex(pa.array(texts).take(doc_indices), corpus_stats).postings,
            doc_indices,
            doc_indices,
        )
    for query_idx, query_scores in enumerate(scores):
        ranked = np.argsort(-query_scores, kind="stable")[:top_k]
        assert (
            top_hits.docs(query_idx, 1).tolist()
            == ranked[query_scores[ranked] > 0].tolist()
        )
    assert sum(scored_pair_counts) < scores.size / 2


def test_block_size_is_bounded_for_long_queries():
    seeds = pa.table({"terms": [bytes(8 * 320)] * 600, "depth": [4_096] * 600})
    blocks, _ = retrieval._partition_queries(
        seeds, query_terms=32, documents=10_000, cores=2
    )
    assert sorted(np.concatenate(blocks)) == list(range(600))
    assert max(map(len, blocks)) * 10 * 4_096 <= 2**21


def test_workers_release_freed_memory_to_os(table, monkeypatch):
    docs_df = table(
        [(n, make_random_text(n % 50, 1_000)) for n in range(1_000)], DOCS_SCHEMA
    ).coalesce(1)
    original_map_in_arrow = type(docs_df).mapInArrow

    def get_rss_mb() -> float:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    def checked_map_in_arrow(df, func, schema):
        def run_and_check_memory(batches):
            yield from func(batches)
            if platform.libc_ver()[0] == "glibc":
                rss_before_trim = get_rss_mb()
                ctypes.CDLL(None).malloc_trim(0)
                if (retained_mb := rss_before_trim - get_rss_mb()) > 8:
                    raise AssertionError(f"the worker kept {retained_mb:.0f} MB")

        return original_map_in_arrow(df, run_and_check_memory, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", checked_map_in_arrow)
    assert (
        pack_sequences(docs_df, window=1_024, end_id=0)
        .select("doc_id")
        .distinct()
        .count()
        == 1_000
    )


def test_skips_lower_weight_terms_once_top_k_is_full(table, monkeypatch):
    texts = ["rare common", *["rare"] * 3, "scarce common", "scarce", *["common"] * 200]
    corpus_stats = CorpusStatistics.of(
        table(list(enumerate(texts)), DOCS_SCHEMA), "text"
    )
    index = ShardIndex(pa.array(texts), corpus_stats)
    doc_indices = np.arange(len(texts))
    seed_terms = [index.terms_of(seed).tobytes() for seed in (0, 4)]
    seeds = pa.table({"terms": seed_terms, "name": [0, 4], "depth": [3, 3]})

    hit_counts = Counter()
    original_merge = _BestHits.merge

    def spy_merge(top_hits, query_indices, hits):
        hit_counts.update(query_indices.tolist())
        original_merge(top_hits, query_indices, hits)

    monkeypatch.setattr(_BestHits, "merge", spy_merge)
    top_hits, _ = retrieval._allocate_hit_buffers(seeds, query_terms=1)
    top_hits.add(index.postings, doc_indices, doc_indices)
    assert [top_hits.docs(first_query, 2).tolist() for first_query in (0, 2)] == [
        [1, 2, 3],
        [5, 6, 7],
    ]
    assert hit_counts == {0: 3, 2: 1, 3: 201}


def test_frequent_term_search_is_exact_with_few_candidates(table, monkeypatch):
    vocab = [f"w{n}" for n in range(60)]
    num_docs = 2_000
    top_k = 5
    texts = [
        " ".join(random.Random(n // 2).choices(vocab, k=5 + n // 40))
        for n in range(num_docs)
    ]
    corpus_stats = CorpusStatistics.of(
        table(list(enumerate(texts)), DOCS_SCHEMA), "text"
    )
    full_index = ShardIndex(pa.array(texts), corpus_stats)
    doc_keys = np.arange(num_docs) // 3
    seeds = np.arange(0, num_docs, 41)

    hit_counts, original_merge = [], _BestHits.merge

    def spy_merge(top_hits, query_indices, hits):
        hit_counts.append(len(hits))
        original_merge(top_hits, query_indices, hits)

    monkeypatch.setattr(_BestHits, "merge", spy_merge)
    seed_terms = [full_index.terms_of(seed) for seed in seeds]
    top_hits = _BestHits(
        np.concatenate(seed_terms),
        np.array(list(map(len, seed_terms))),
        doc_keys[seeds],
        top_k,
    )
    for doc_indices in reversed(np.split(np.arange(num_docs), [999])):
        top_hits.add(
            ShardIndex(pa.array(texts).take(doc_indices), corpus_stats).postings,
            doc_indices,
            doc_keys[doc_indices],
        )
    for query_idx, seed in enumerate(seeds):
        scores = full_index.scores(seed, len(vocab)).astype(np.float32) * (
            doc_keys != doc_keys[seed]
        )
        assert (
            top_hits.docs(query_idx, 1).tolist()
            == np.argsort(-scores, kind="stable")[:top_k].tolist()
        )
    assert sum(hit_counts) < len(seeds) * num_docs / 50


def test_query_blocks_share_one_index_of_unused_documents(table, monkeypatch):
    vocab = [f"w{n}" for n in range(150)]
    texts = [" ".join(random.Random(n).choices(vocab, k=5 + n % 20)) for n in range(80)]
    docs_df = table(list(enumerate(texts)), DOCS_SCHEMA).coalesce(1)
    is_indexed = np.arange(80) < 60
    is_unused = (np.arange(80) >= 20) & (np.arange(80) < 60)
    seeds = pa.record_batch(
        {"number": range(10), "depth": [5] * 10, "reach": [80] * 10}
    )
    among_calls = []
    results = []
    original_arrange = packing._arrange
    original_among = retrieval.Index.among

    def spy_among(index, keep_mask, shard_bytes):
        filtered_index = original_among(index, keep_mask, shard_bytes)
        among_calls.append((keep_mask.tolist(), filtered_index.shards.inputFiles()))
        return filtered_index

    def arrange_and_search(index, *args):
        original_arrange(index, *args)
        index = index.among(is_indexed, 4_000)
        monkeypatch.setattr(retrieval.Index, "among", spy_among)
        for block_cells in (retrieval._BLOCK_CELLS, 1):
            monkeypatch.setattr(retrieval, "_BLOCK_CELLS", block_cells)
            neighbour_lists = pa.concat_tables(
                index.ranked_neighbours(seeds, is_unused, 32)
            )
            results.append(neighbour_lists.sort_by("number").to_pylist())

    monkeypatch.setattr(packing, "_arrange", arrange_and_search)
    pack_sequences(docs_df, window=100, end_id=0, shard_bytes=4_000)
    assert len(results[0]) == 10 and results[1] == results[0]
    [(keep_mask, files)] = among_calls
    assert keep_mask == is_unused.tolist()
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
