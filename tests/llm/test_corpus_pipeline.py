from collections import Counter

import corpus_pipeline
from millrace.sources.tables import materialize
from tests.helpers import get_data_dir, rows
from tests.llm.corpus import reference_token_ids, read_generated_rows, unpack_token_ids

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Dummy credit card number.
CARD_NUMBER = "4111111111111111"


def test_each_stage_applies_its_transformation(spark, table):
    generated_rows = [
        tuple(row.values()) for row in read_generated_rows("documents", "sf0.001")
    ]
    words = max((text for _, text, *_ in generated_rows), key=len).split()
    invalid_rows = [(900, None), (901, ""), (902, "12 34"), (903, "совсем другой язык")]
    pii_row = (None, " ".join([*reversed(words[:300]), CARD_NUMBER]), None, None, None)
    duplicate_row = (904, " ".join(words), "en", "src1", 1)
    input_rows = [
        *generated_rows,
        *((*row, None, None, 0) for row in invalid_rows),
        duplicate_row,
        pii_row,
        pii_row,
    ]
    docs_df = table(
        [(*row, "x", 1) for row in input_rows],
        f"{DOCUMENTS_SCHEMA}, score string, n_pseudonyms int",
    )

    stage_outputs, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, get_data_dir("sf0.001")), name)
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, pseudonymized, mixed, chunks = stage_outputs

    id_counts = [Counter(row.doc_id for row in output) for output in stage_outputs]
    assert (
        not id_counts[0].keys() & {900, 901, 902, 903}
        and len(filtered) >= len(input_rows) - len(invalid_rows) - 2
    )
    assert (
        id_counts[0][904],
        id_counts[1][904],
        id_counts[0][None],
        id_counts[1][None],
    ) == (1, 0, 2, 1)
    assert len({row.text for row in deduplicated}) == len(deduplicated) > 170
    assert id_counts[2] == id_counts[1] and not any(
        CARD_NUMBER in row.text for row in pseudonymized
    )
    assert all(
        row.n_chars == len(row.text) and row[-2:] == ("x", 1) for row in pseudonymized
    )
    assert set(mixed) < set(pseudonymized) and max(id_counts[3].values()) in (2, 3)

    tokens_by_doc = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        tokens_by_doc.setdefault(chunk.doc_no, []).extend(
            unpack_token_ids(chunk.token_ids)
        )
    assert sorted(tokens_by_doc.values()) == sorted(
        reference_token_ids(row.text, 0) for row in mixed
    )


def test_empty_corpus(spark, table, tmp_path):
    table([], DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
