"""Queries over ``property_deeds``, whose columns are all strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.operators.cleaning import cast_to_schema
from millrace.operators.layout import cached
from millrace.plans import catalog
from millrace.plans.property_sales import job, reports, sales
from millrace.sources.storage import join_path, new_work_dir
from millrace.sources.tables import materialize, union_tables, write_table


def typed_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and cast the ten ``DEEDS_SCHEMA`` columns. Unparseable values become null."""
    return cast_to_schema(
        catalog.PROPERTY_DEEDS.load(spark, data_dir), sales.DEEDS_SCHEMA
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated sales of flats and houses, excluding price outliers."""
    return sales.clean_sales(typed_deeds(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and removed by each cleaning step."""
    return sales.build_cleaning_pipeline().audit(typed_deeds(spark, data_dir))


def stored_reports(
    spark: SparkSession, data_dir: str, department: str = "75"
) -> DataFrame:
    """Write sales partitioned by department and report per ``scope``: 'all' and one department."""
    work_dir = new_work_dir(spark, "property-reports")
    sales_path = join_path(work_dir, "sales")
    write_table(
        clean_sales(spark, data_dir), sales_path, partition_by=["code_departement"]
    )

    def run_scoped_reports(scope: str, department_filter: str | None) -> DataFrame:
        reports_df = job.run_reports(
            spark, sales_path, join_path(work_dir, scope), department=department_filter
        )
        return reports_df.select(lit(scope).alias("scope"), "*")

    return union_tables(
        [run_scoped_reports("all", None), run_scoped_reports(department, department)]
    )


def price_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales count and mean price per square metre by property type (flat or house)."""
    return reports.aggregate_prices(clean_sales(spark, data_dir), "type_local")


def commune_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communes within each department by mean price per square metre."""
    return reports.rank_communes(clean_sales(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend in mean price per square metre."""
    return reports.compute_monthly_trend(clean_sales(spark, data_dir))


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of price per square metre by department and property type."""
    return reports.compute_price_quartiles(clean_sales(spark, data_dir))
