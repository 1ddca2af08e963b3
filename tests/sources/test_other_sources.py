"""Tests for JSON files, text files, SQL views and shared storage."""

import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from millrace.sources import json_files, storage, text_files, views
from tests.helpers import rows


def test_write_json_round_trips_nested_rows(table, path):
    records = [(1, ' "é"\n', [(2**62 + 1, None)]), (2, None, [])]
    df = table(records, "id int, text string, parts array<struct<a: bigint, b: int>>")
    assert rows(json_files.write_json(df, path)) == records
    lines = [
        line
        for file in Path(path).glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert len(lines) == 2


def test_explode_json_array_nulls_invalid_values_and_drops_malformed_documents(table):
    # The malformed documents are synthetic.
    documents = [
        '{"a": {"b": [{"id": 1, "n": "5"}, {"unknown": [], "n": 6}]}}',
        '{"a": {"b": [7, {"id": 2}]}}',
        '{"a": {"b": [{"id": 3}]}',
        '{"a": {"b": [{"id": 4}]}} trailing',
        '{"a": {"b": {"id": 5}}}',
        "",
        None,
        '{"a": {"b": [{"id": 6}]}},"ttl":60',
        '{"a": {"b": [{"id": 7}]}},"closed":true} junk',
        '{"a": {"b": [{"id": 8, "n": "x"}]}}, {}',
        '{}],"parts":[{},{"a": {"b": [{"id": 9}]}}',
        '{"ttl": 1, "ttl": 2, "a": {"b": [{"id": 10, "n": "x"}, {"id": 11}]}} ',
    ]
    df = table(enumerate(documents), "document int, text string")
    assert rows(
        json_files.explode_json_array(df, "text", "a.b", "id bigint, n int")
    ) == [
        (0, 0, 1, None),
        (0, 1, None, 6),
        (1, 0, None, None),
        (1, 1, 2, None),
        (11, 0, 10, None),
        (11, 1, 11, None),
    ]


def test_text_lines_are_neither_quoted_nor_trimmed(table, path):
    records = [('\t"a",  ',), ("é  \\",)]
    assert (
        rows(text_files.write_lines(table(records, "line string"), "line", path))
        == records
    )


def test_write_lines_preserves_leading_byte_order_mark(table, path):
    records = [("\ufeffa 1",), ("\ufeffb 1",)]
    lines_df = table(records, "line string").coalesce(1)
    assert rows(text_files.write_lines(lines_df, "line", path)) == records


def test_run_sql_replaces_existing_view(spark):
    query = "SELECT count(*) FROM numbers WHERE id >= :least"
    assert rows(views.run_sql(spark, query, {"numbers": spark.range(5)}, least=1)) == [
        (4,)
    ]
    assert rows(views.run_sql(spark, query, {"numbers": spark.range(9)}, least=1)) == [
        (8,)
    ]
    assert views.list_views(spark).count("numbers") == 1


@pytest.mark.parametrize(
    ("master", "named", "expected"),
    [
        ("local[2]", "/named", "/named"),
        ("local[2]", None, "/local"),
        ("local-cluster[2,1,1024]", None, "/warehouse/millrace-work"),
        ("yarn", None, "/warehouse/millrace-work"),
    ],
)
def test_shared_root_uses_local_dir_only_in_local_mode(
    monkeypatch, master, named, expected
):
    monkeypatch.setenv(storage.LOCAL_WORK_DIR_VARIABLE, "/local")
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": named, "spark.sql.warehouse.dir": "/warehouse"}
    assert (
        storage.get_shared_root(SimpleNamespace(conf=conf, sparkContext=spark_context))
        == expected
    )
