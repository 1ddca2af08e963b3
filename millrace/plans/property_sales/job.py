"""Property jobs that load wide CSV files of deeds into a verified sales table and report on it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.plans.property_sales import reports
from millrace.plans.property_sales.sales import (
    DEEDS_SCHEMA,
    SALES_SCHEMA,
    build_cleaning_pipeline,
    with_price_and_month,
)
from millrace.plans.steps import union_reports, write_reports
from millrace.sources.csv_files import Dialect, read_csv_columns
from millrace.sources.storage import join_path
from millrace.sources.tables import read_table, write_table
from millrace.sources.verify import verify_write

log = logging.getLogger(__name__)

# Older releases of the deed files have no coordinates.
OPTIONAL_COLUMNS = ("longitude", "latitude")

_REPORT_COLUMNS = """
    code_departement nom_commune sale_year sale_month type_local n_sales avg_price_m2 price_rank
    prev_price_m2 change_pct
"""


def run(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    by_department: bool = False,
    line_breaks: bool = False,
    optional_coordinates: bool = False,
) -> DataFrame:
    """Store the sales in the deed files at ``<output>/silver/sales``, replacing earlier output.

    The table has a folder per month, or per department. The files may be gzipped, and each may have
    its own order of columns and any further ones. The job logs what each cleaning step leaves. It
    fails if a needed column is missing, if a quote is not closed, or if the stored table differs
    from the sales. It returns their count and mean price by month and kind.
    """
    path = join_path(output, "silver", "sales")
    partition_columns = ["code_departement" if by_department else "sale_month"]
    optional_columns = OPTIONAL_COLUMNS if optional_coordinates else ()
    deeds = read_csv_columns(
        spark, source, DEEDS_SCHEMA, Dialect(line_breaks=line_breaks), optional_columns
    )
    with build_cleaning_pipeline().audited(deeds) as (cleaned_df, audit_df):
        for step in audit_df.collect():
            log.info(
                "%s: %d rows removed, %d left",
                step.step_name,
                step.n_removed,
                step.n_kept,
            )
        sales = with_price_and_month(cleaned_df)
        silver_df = write_table(
            sales, path, mode="overwrite", partition_by=partition_columns
        )
        verify_write(sales, path, partition_columns)
    return reports.aggregate_prices(silver_df, "sale_month", "type_local")


def run_reports(
    spark: SparkSession, stored: str, output: str, *, department: str | None = None
) -> DataFrame:
    """Write the commune ranking, monthly trend and price-by-type reports from the sales table.

    ``department`` filters the sales to one department, with partition pruning if the table is
    partitioned by department. Existing reports are overwritten. Returns the union of the three
    reports, read back from storage.
    """
    sales = read_table(spark, stored, SALES_SCHEMA)
    if department is not None:
        sales = sales.filter(col("code_departement") == department)
    rank_sort_columns = ["code_departement", "price_rank", "nom_commune"]
    report_specs = {
        "property_commune_ranking": (reports.rank_communes(sales), rank_sort_columns),
        "property_monthly_trend": (
            reports.compute_monthly_trend(sales),
            ["sale_year", "sale_month"],
        ),
        "property_price_by_type": (
            reports.aggregate_prices(sales, "type_local"),
            ["type_local"],
        ),
    }
    return union_reports(write_reports(spark, output, report_specs), _REPORT_COLUMNS)
