"""Register DataFrames as temporary views and query them with SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Create or replace a session-scoped temporary view for each DataFrame."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def list_views(spark: SparkSession) -> list[str]:
    """Return the sorted names of the session's temporary views."""
    return sorted(
        view.viewName for view in spark.sql("SHOW VIEWS").collect() if view.isTemporary
    )


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    **parameters: object
) -> DataFrame:
    """Register ``tables`` as views and run ``query``, binding parameters to ``:name`` markers."""
    register_views(tables)
    return spark.sql(query, args=parameters)
