from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from millrace.llm import mixing, queries
from tests.helpers import get_data_dir, get_final_plan, rows, settings
from tests.llm.corpus import read_generated_rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(source_sizes: dict) -> dict:
    """Allocate the budget by weight, capping each source in turn and redistributing the excess."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    remaining = sum(source_sizes.values())
    for source in sorted(
        source_sizes, key=lambda source: source_sizes[source] / weights[source]
    ):
        targets[source] = min(
            3 * source_sizes[source],
            remaining * weights[source] / sum(weights.values()),
        )
        remaining -= targets[source]
        del weights[source]
    return targets


def assert_follows_targets(usage: list, docs: list[tuple]) -> None:
    word_counts = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in docs
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == Counter(
        word_counts
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in usage:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(source_sizes)
    max_doc_size = max(row.size for row in usage)
    for row in usage:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        assert abs(sampled_sizes[row.source] - row.target) <= max_doc_size
    assert 0 <= source_sizes.total() - sampled_sizes.total() < max_doc_size


def test_mixture_meets_targets_on_generated_documents(spark):
    docs = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_generated_rows("documents")
    ]
    assert_follows_targets(
        queries.source_mix(spark, get_data_dir("sf0.01")).collect(), docs
    )


def test_mixture_of_edge_case_rows_is_independent_of_partitioning(spark, table):
    docs = [(n, "w " * (1 + n % 5), "hot") for n in range(300)] + [(1, "a b", "é")] * 3
    docs += [
        (None, "x\u00a0y\tz", None),
        (400, None, "blank"),
        (401, " ", "blank"),
        (402, "q", "Z"),
    ]
    docs_df = table(docs, DOCS_SCHEMA).withColumns(
        {"size": lit("s"), "key": expr("map(1, source)")}
    )
    mixture = queries.plan_default_mixture(docs_df)
    usage = mixture.usage().collect()
    assert_follows_targets(usage, docs)
    mixed_df = mixture.documents()
    assert mixed_df.columns == docs_df.columns
    total_words = sum(len(row.text.encode().split()) for row in mixed_df.collect())
    assert total_words == sum(row.taken for row in usage)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert Counter(
            queries.plan_default_mixture(docs_df.repartition(5)).usage().collect()
        ) == Counter(usage)


def test_source_proportions_hold_in_every_sliding_window(table):
    docs_df = table(
        [(n, "w", "abc"[n % 3]) for n in range(600)] + [(600, "w " * 100_000, "d")],
        DOCS_SCHEMA,
    )
    weights_df = table([("a", 1.0), ("b", 1.0), ("b", 2.0), ("c", 0.0)], WEIGHTS_SCHEMA)
    mixed_df = mixing.plan_mixture(
        docs_df, weights_df, budget_share=400.5 / 100_600
    ).documents()
    sampled_rows = mixed_df.collect()
    assert len(sampled_rows) == 400
    assert all(
        abs([r.source for r in sampled_rows[n : n + 40]].count("a") - 10) <= 1
        for n in range(360)
    )
    source_b_ids = [row.doc_id for row in sampled_rows if row.source == "b"]
    assert len(set(source_b_ids[:200])) == 200 and source_b_ids[:200] != sorted(
        source_b_ids[:200]
    )
    assert "Python" not in get_final_plan(mixed_df)


def test_empty_table(table):
    mixture = queries.plan_default_mixture(table([], DOCS_SCHEMA))
    assert rows(mixture.usage()) == rows(mixture.documents()) == []
