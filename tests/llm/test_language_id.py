import zlib

import pyarrow as pa
import pytest

from millrace.llm import language_id, queries
from millrace.schemas import from_rows
from tests.helpers import get_data_dir, rows
from tests.llm.corpus import DOCS_SCHEMA, make_random_text, read_generated_rows

EXAMPLES_SCHEMA = "text string, lang string"
# Use ten synthetic languages so the bitmasks need a second byte. Each has three unique letters.
LETTERS_BY_LANGUAGE = {
    f"l{n}": "abcdefghijklmnopqrstuvwxαβγ日本語"[3 * n : 3 * n + 3] for n in range(10)
}


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (make_random_text(n, 200, LETTERS_BY_LANGUAGE[lang]), lang)
        for lang in LETTERS_BY_LANGUAGE
        for n in range(2)
    ]
    edge_cases = [
        (make_random_text(9, 200, LETTERS_BY_LANGUAGE["l4"]), "l4"),
        (None, "l0"),
        ("zzz", None),
        ("", "l4"),
    ]
    return language_id.fit(
        from_rows(spark, examples + edge_cases + examples[:3], EXAMPLES_SCHEMA)
    )


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_generated_rows("documents")}
    result = queries.languages(spark, get_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.97


def test_predicts_every_language_case_insensitively(model):
    texts = pa.array(
        [
            make_random_text(77, 20, letters).upper().encode()
            for letters in LETTERS_BY_LANGUAGE.values()
        ]
    )
    assert model.predict(texts).field("lang").to_pylist() == list(LETTERS_BY_LANGUAGE)


def test_handles_edge_case_rows(table, model):
    mixed_language_text = (
        make_random_text(1, 4_000, LETTERS_BY_LANGUAGE["l1"]) * 100
        + make_random_text(2, 4_500, LETTERS_BY_LANGUAGE["l9"]) * 100
    )
    texts = [None, "", " \n", "12 + ½ = ²", "a", "a", "ж", mixed_language_text]
    docs_df = table(
        [(None, text, "x", 7) for text in texts],
        f"{DOCS_SCHEMA}, score string, best int",
    )
    result_df = language_id.identify_languages(docs_df, model)
    assert result_df.columns == ["doc_id", "text", "score", "best", "lang_pred"]
    actual = [(row.lang_pred, row.score > 0, row.best) for row in result_df.collect()]
    expected_tie = ("l4", False, 7)
    assert actual == [("und", False, 7)] * 4 + [("l0", True, 7)] * 2 + [
        expected_tie,
        ("l9", True, 7),
    ]
    assert language_id.filter_by_language_score(docs_df, model, 0.3).count() == 3


def test_saturated_filter_false_positives_do_not_bias_prediction(table):
    large_vocab_examples = [
        (make_random_text(n, 12, "abcdefghijklm"), "rich") for n in range(20)
    ]
    model = language_id.fit(
        table([*large_vocab_examples, ("xyz", "poor")], EXAMPLES_SCHEMA), slot_bits=11
    )
    assert model.false_positive_rates[0] > 0.3
    text = f"{'xyz ' * 300}{make_random_text(5, 1_000, 'αβγδεζηθικλμνξοπρστυφχψω')}"
    assert model.predict(pa.array([text.encode()]))[0]["lang"].as_py() == "poor"


def test_empty_tables(table, model):
    assert rows(language_id.identify_languages(table([], DOCS_SCHEMA), model)) == []
    empty_model = language_id.fit(table([], EXAMPLES_SCHEMA))
    assert rows(
        language_id.identify_languages(table([(1, "a")], DOCS_SCHEMA), empty_model)
    ) == [(1, "a", "und", 0.0)]


def test_fit_rejects_too_many_labels(table):
    with pytest.raises(ValueError, match="more than 256"):
        language_id.fit(table([("a", str(n)) for n in range(257)], EXAMPLES_SCHEMA))
