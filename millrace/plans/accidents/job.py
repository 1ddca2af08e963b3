"""Accident ETL jobs for semicolon-delimited Latin-1 files. Reruns overwrite existing output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.layout import cached
from millrace.plans.accidents import reports, tables
from millrace.plans.steps import run_concurrently, union_reports, write_reports
from millrace.sources.csv_files import write_report
from millrace.sources.storage import join_path
from millrace.sources.tables import read_table, write_table
from millrace.sources.verify import verify_write

_REPORT_COLUMNS = """
    atm accident_weekday accident_hour an dep age_band catu n_accidents n_persons n_unhurt n_killed
    n_hospitalised n_slightly_hurt n_unknown change_pct accident_rank
"""


def run(
    spark: SparkSession, source: str, output: str, *, line_breaks: bool = False
) -> DataFrame:
    """Deduplicate and write the four tables, then build a crosstab of the persons involved.

    ``source`` contains ``accidents.csv``, ``places.csv``, ``vehicles.csv`` and ``persons.csv``.
    Each is a file or a directory of files whose column order and count may vary. An unclosed quote
    fails the job. Tables are written to ``<output>/silver``. The report is computed from the silver
    tables, written to ``<output>/gold`` and returned.
    """

    def ingest_table(name: str) -> DataFrame:
        raw_df = tables.read_raw(
            spark, join_path(source, f"{name}.csv"), name, line_breaks
        )
        return tables.store_clean(raw_df, join_path(output, "silver"), name)

    silver_tables = run_concurrently(
        spark, {name: partial(ingest_table, name) for name in tables.SCHEMAS}
    )
    report_df = reports.build_crosstab(tables.person_facts(**silver_tables))
    path = join_path(output, "gold", "cross_table")
    return write_report(report_df, path, ["atm", "catr", "catv", "grav"])


def ingest(
    spark: SparkSession, source: str, output: str, *, line_breaks: bool = False
) -> DataFrame:
    """Write only the typed accidents table, partitioned by month, then verify and return it."""
    path = join_path(output, "silver", "accidents_by_month")
    raw_df = tables.read_raw(spark, source, "accidents", line_breaks)
    with cached(tables.typed_accidents(raw_df)) as typed_df:
        silver_df = write_table(
            typed_df, path, mode="overwrite", partition_by=["accident_month"]
        )
        verify_write(typed_df, path, ["accident_month"])
    return silver_df


def run_reports(
    spark: SparkSession,
    stored: str,
    output: str,
    *,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Write five reports from the silver ``accidents`` and ``persons`` tables under ``stored``.

    ``first_year`` and ``last_year`` are optional inclusive bounds that prune the accident
    partitions. Existing reports are overwritten. Returns the union of the reports, read back from
    storage.
    """
    accidents, persons = (
        read_table(spark, join_path(stored, name), tables.SCHEMAS[name])
        for name in ("accidents", "persons")
    )
    if first_year is not None:
        accidents = accidents.filter(col("an") >= first_year)
    if last_year is not None:
        accidents = accidents.filter(col("an") <= last_year)
    inputs = (accidents, persons)
    time_columns = ["accident_weekday", "accident_hour"]
    report_specs = {
        "accident_severity_by_weather": (
            reports.count_severity_by_weather(*inputs),
            ["atm"],
        ),
        "accidents_by_hour_weekday": (
            reports.count_by_weekday_and_hour(accidents),
            time_columns,
        ),
        "accidents_yearly_trend": (reports.compute_yearly_trend(*inputs), ["an"]),
        "accident_department_ranking": (
            reports.rank_departments(*inputs),
            ["accident_rank", "dep"],
        ),
        "road_user_profile": (
            reports.build_road_user_profile(*inputs),
            ["age_band", "catu"],
        ),
    }
    return union_reports(write_reports(spark, output, report_specs), _REPORT_COLUMNS)
