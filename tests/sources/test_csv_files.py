import csv
import gzip
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from millrace.operators.cleaning import MissingColumnError
from millrace.schemas import from_rows
from millrace.sources import csv_files
from millrace.sources.csv_files import Dialect
from tests import helpers
from tests.helpers import rows

TRICKY_TEXT = st.none() | st.text(alphabet='a é霧🎬,;"\\#\t\r\n', max_size=6)


def read_records_by_file(directory: str) -> list[list[list[str]]]:
    """Return the records of each CSV file, parsed independently of Spark."""
    paths = sorted(Path(directory).glob("*.csv"))
    return [list(csv.reader(path.read_text("utf-8").splitlines())) for path in paths]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(TRICKY_TEXT, TRICKY_TEXT), min_size=50, max_size=200))
def test_write_report_round_trips_arbitrary_text(spark, tmp_path_factory, text_pairs):
    records = [(first, number, last) for number, (first, last) in enumerate(text_pairs)]
    df = from_rows(spark, records, "first string, number int, last string")
    report_df = csv_files.write_report(
        df, str(tmp_path_factory.mktemp("report")), ["number"]
    )
    assert [tuple(row) for row in report_df.collect()] == records


def test_write_report_overwrites_with_single_sorted_file(spark, path):
    for num_rows in (50, 3):
        csv_files.write_report(
            spark.range(num_rows, numPartitions=4), path, [desc("id")]
        )
    assert read_records_by_file(path) == [[["id"], ["2"], ["1"], ["0"]]]


def test_large_files_remain_splittable_alongside_multiline_file(spark, tmp_path):
    single_line_records = [(n, f'5" disk, no. {n}') for n in range(5_000)]
    with open(tmp_path / "plain.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "title"), *single_line_records])
    schema = "id int, title string"
    with helpers.settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert (
            csv_files.read_csv(spark, str(tmp_path), schema).rdd.getNumPartitions() > 5
        )
        (tmp_path / "breaks.csv").write_text('id,title\n-1,"a\n\n""b"",\nc"\n')
        combined_df = csv_files.read_csv(
            spark, str(tmp_path), schema, csv_files.MULTILINE_DIALECT
        )
        assert combined_df.rdd.getNumPartitions() > 5
        assert rows(combined_df) == [(-1, 'a\n\n"b",\nc'), *single_line_records]
    with pytest.raises(csv_files.MalformedCsvError, match="breaks.csv.*line breaks"):
        csv_files.read_csv(spark, str(tmp_path), schema)


@pytest.mark.parametrize("line_breaks", [False, True])
@pytest.mark.parametrize("later", ["plain", '"quoted"', '"open too', '"a""b"'])
def test_read_csv_rejects_unclosed_quote(spark, tmp_path, line_breaks, later):
    # The malformed record is synthetic.
    (tmp_path / "films.csv").write_text(
        f'id,title\n1,a\n2,"open\n3,b\n4,{later}\n5,c\n'
    )
    dialect = Dialect(line_breaks=line_breaks)
    with pytest.raises(csv_files.MalformedCsvError, match="films.csv"):
        csv_files.read_csv(spark, str(tmp_path), "id int, title string", dialect)


def test_dialect_sets_separator_encoding_and_date_format(spark, tmp_path):
    file = tmp_path / "places.csv.gz"
    text = 'code;name;day\r\n01;"Été; ""x""";31/01/2024\r\n'
    file.write_bytes(gzip.compress(text.encode("latin-1")))
    dialect = Dialect(separator=";", encoding="ISO-8859-1", date_format="dd/MM/yyyy")
    df = csv_files.read_csv(
        spark, str(file), "code string, name string, day date", dialect
    )
    assert rows(df) == [("01", 'Été; "x"', date(2024, 1, 31))]


def test_check_header_rejects_schema_mismatch(spark, tmp_path):
    file = tmp_path / "swapped.csv"
    file.write_text("b,a\n1,x\n")
    assert rows(csv_files.read_csv(spark, str(file), "a int, b int")) == [(1, None)]
    with pytest.raises(Exception, match="swapped.csv"):
        csv_files.read_csv(
            spark, str(file), "a int, b int", check_header=True
        ).collect()


def test_integers_are_inferred_as_bigint(spark, tmp_path):
    (tmp_path / "zones.csv").write_text('id,share,name\n1,0.5," a, b"\n2,,\n')
    df = csv_files.read_csv_inferred(spark, str(tmp_path))
    assert df.dtypes == [("id", "bigint"), ("share", "double"), ("name", "string")]
    assert rows(df) == [(1, 0.5, " a, b"), (2, None, None)]


def test_columns_are_resolved_by_name_per_file(spark, tmp_path):
    (tmp_path / "a [1].csv").write_text("extra,code,n\ncode,01,1\n")
    (tmp_path / "b.csv").write_text('\ufeffN,extra,,extra,"code"\n2,y,,,02\n')
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"code\n03\n"))
    (tmp_path / "d.csv").touch()
    directory = str(tmp_path)
    schema = "code string, n int"
    df = csv_files.read_csv_columns(spark, directory, schema, optional=["n"])
    assert rows(df) == [("01", 1), ("02", 2), ("03", None)]
    with pytest.raises(MissingColumnError, match="'n'"):
        csv_files.read_csv_columns(spark, directory, schema)
    (tmp_path / "e.csv").write_text("04,4\ncode,n\n")
    with pytest.raises(MissingColumnError, match="e.csv"):
        csv_files.read_csv_columns(spark, directory, schema, optional=["n"])


def test_malformed_lines_are_flagged_with_all_fields_null(table):
    expected = {
        '1,"a,""b"': (1, 'a,"b', False),
        '"",': (None, None, False),
        "1": (None, None, True),
        "x,a": (None, None, True),
        "2147483648,a": (None, None, True),
    }
    lines_df = table(
        [(line, line) for line in expected], "original string, line string"
    )
    parsed_df = csv_files.parse_csv_lines(lines_df, "line", "id int, name string")
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected
