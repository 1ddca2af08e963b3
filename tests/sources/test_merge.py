import itertools
from pathlib import Path

import pytest

from millrace.operators.joins import upsert
from millrace.sources import merge, storage
from millrace.sources.merge import MergedTable
from millrace.sources.tables import read_table, write_table
from tests.helpers import rows

SCHEMA = "id int, value string, year int"
EXISTING_ROWS = [(1, "a", 2020), (2, "b", 2021), (3, "c", 2021)]
CHANGE_ROWS = [(2, "B", 2021), (4, "D", 2022)]
MERGED_ROWS = [(1, "a", 2020), (2, "B", 2021), (3, "c", 2021), (4, "D", 2022)]


@pytest.fixture
def stored(table, path) -> MergedTable:
    write_table(table(EXISTING_ROWS, SCHEMA), path, partition_by=["year"])
    return MergedTable(path, SCHEMA, "year")


@pytest.fixture
def merge_rows(spark, table, path, stored):
    """Return a function that upserts changes and reads the table's rows back as plain Parquet."""

    def merge_and_read(changes, target=stored):
        target.merge(
            table(changes, SCHEMA),
            lambda target_df, changes_df: upsert(target_df, changes_df, ["id"]),
        )
        return rows(read_table(spark, path, SCHEMA))

    return merge_and_read


def test_merge_rewrites_only_affected_partitions(merge_rows, path):
    unaffected_files = set(Path(path).glob("year=2020/*"))
    assert (
        merge_rows(CHANGE_ROWS)
        == merge_rows(CHANGE_ROWS)
        == merge_rows([])
        == MERGED_ROWS
    )
    assert set(Path(path).glob("year=2020/*")) == unaffected_files


def test_merge_retains_external_files_and_deletes_own_stale_versions(merge_rows, path):
    original_files = {file.name for file in Path(path).glob("year=2021/*.parquet")}
    for _ in range(3):
        merge_rows(CHANGE_ROWS)
    assert {file.name for file in Path(path).glob("_*/**/*.parquet")} == original_files


@pytest.mark.parametrize("renames", range(4))
def test_merge_interrupted_at_any_rename_keeps_all_rows_readable(
    spark, merge_rows, path, monkeypatch, renames
):
    move_counter = itertools.count()

    def move_or_interrupt(*args):
        if next(move_counter) == renames:
            raise InterruptedError
        storage.move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merge, "move", move_or_interrupt)
        merge_rows(CHANGE_ROWS)
    reopened_table = MergedTable(path, SCHEMA, "year")
    expected = MERGED_ROWS if renames else EXISTING_ROWS
    assert rows(reopened_table.read(spark)) == expected
    assert rows(reopened_table.read_partition(spark, 2021)) == expected[1:3]
    assert merge_rows([], reopened_table) == expected
    assert merge_rows(CHANGE_ROWS, reopened_table) == MERGED_ROWS
