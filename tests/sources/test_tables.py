from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, lit

from millrace.sources import sorted_files, storage, tables
from tests.awkward import write_parquet
from tests.helpers import rows, settings

SALES_SCHEMA = "code string, price int"


@pytest.fixture
def sales(table):
    return table([("01", 1), ("01", 1), ("1", 2), (None, 3)], SALES_SCHEMA)


def test_write_table_supports_all_save_modes(spark, path):
    first_df = spark.range(1)
    second_df = spark.range(5, 7)
    tables.write_table(first_df, path)
    with pytest.raises(tables.TableExistsError):
        tables.write_table(second_df, path)
    assert rows(tables.write_table(second_df, path, mode="ignore")) == [(0,)]
    assert rows(tables.write_table(second_df, path, mode="append")) == [
        (0,),
        (5,),
        (6,),
    ]
    assert rows(tables.write_table(second_df, path, mode="overwrite")) == [(5,), (6,)]


def test_string_partition_values_round_trip(spark, sales, path):
    assert rows(tables.write_table(sales, path, partition_by=["code"])) == rows(sales)
    partition_df = tables.read_partition(spark, path, SALES_SCHEMA, "code", "01")
    assert rows(partition_df) == [("01", 1)] * 2
    assert all("/code=01/" in file for file in partition_df.inputFiles())
    assert rows(tables.read_partition(spark, path, SALES_SCHEMA, "code", "02")) == []
    assert rows(tables.read_partition(spark, path, SALES_SCHEMA, "code", None)) == [
        (None, 3)
    ]


def test_write_table_coalesces_small_partitions_and_splits_skewed_ones(spark, path):
    df = spark.range(200_000, numPartitions=8).withColumn("hot", col("id") % 1_000 > 0)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        tables.write_table(
            df.withColumn("hot", df.hot.cast("int")), path, partition_by=["hot"]
        )
    assert len(list(Path(path).glob("hot=0/*.parquet"))) == 1
    assert len(list(Path(path).glob("hot=1/*.parquet"))) > 2


def test_orc_preserves_timestamp_ntz_across_time_zones(spark, table, path):
    df = table([(datetime(2024, 3, 10, 2, 30),), (None,)], "t timestamp_ntz")
    tables.write_table(df, path, file_format="orc")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert rows(spark.read.orc(path)) == rows(df)


@pytest.mark.parametrize("names", ["ab", "ba"])
def test_read_evolving_merges_schemas_regardless_of_file_order(spark, tmp_path, names):
    write_parquet(tmp_path / f"{names[0]}.parquet", [(1,)], "id int")
    write_parquet(tmp_path / f"{names[1]}.parquet", [(2, 0.75)], "id int, fee double")
    assert rows(tables.read_evolving(spark, str(tmp_path))) == [(1, None), (2, 0.75)]


def test_sorted_files_are_ordered_by_name_and_numbered_across_row_groups(spark, path):
    num_rows = 60_000
    df = spark.range(num_rows).withColumn("tie", lit(0))
    small_block_conf = {
        "parquet.block.size": 8_192,
        "spark.sql.files.maxPartitionBytes": "16k",
    }
    with settings(spark, small_block_conf):
        sorted_files.write_sorted(df, path, ["tie", desc("id")], files=4)
        numbered_df = sorted_files.read_with_row_numbers(spark, path, df.schema, "n")
        assert rows(numbered_df.select("n", "id")) == [
            (n, num_rows - n) for n in range(1, num_rows + 1)
        ]

    files = [pq.ParquetFile(file) for file in sorted(Path(path).glob("*.parquet"))]
    assert len(files) == 4 and files[0].num_row_groups > 1
    written_ids = [value for file in files for value in file.read()["id"].to_pylist()]
    assert written_ids == list(reversed(range(num_rows)))


def test_new_work_dir_returns_unique_path_under_checkpoint_dir(spark):
    first_dir, second_dir = (storage.new_work_dir(spark, "step") for _ in range(2))
    assert first_dir != second_dir and not storage.exists(spark, first_dir)
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_temporary_work_removes_only_work_dirs_created_in_scope(spark, path):
    existing_df = tables.materialize(spark.range(3), "earlier")
    with storage.temporary_work(spark):
        output_df = tables.write_table(tables.materialize(existing_df, "inside"), path)
    assert list(Path(storage.get_shared_root(spark)).glob("inside-*")) == []
    assert existing_df.count() == output_df.count() == 3
