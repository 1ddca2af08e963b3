from millrace.llm.__main__ import main
from millrace.sources.storage import get_shared_root, list_subdirs
from tests.helpers import get_data_dir


def test_command_writes_output_and_leaves_no_temp_dirs(spark, path):
    subdirs_before = list_subdirs(spark, get_shared_root(spark))
    main(["near-duplicate-texts", get_data_dir("sf0.001"), path])
    assert spark.read.parquet(path).filter("doc_id != component_id").count() > 0
    assert list_subdirs(spark, get_shared_root(spark)) == subdirs_before
