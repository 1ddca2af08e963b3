"""Reports over cleaned sales. Mean prices are unweighted means of the price per square metre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, month, year

from millrace.functions import ColumnOrName
from millrace.functions.clock import month_index, month_start
from millrace.functions.exact import percent, ratio
from millrace.operators.ranking import with_rank
from millrace.operators.series import lag_period
from millrace.operators.statistics import approximate_quartiles


def aggregate_prices(sales: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute ``n_sales`` and ``avg_price_m2`` (rounded to whole euros) per group."""
    sale_count = count("*")
    price_sum = F.sum(col("price_m2").cast("bigint"))
    avg_price = ratio(price_sum, sale_count, places=0)
    return sales.groupBy(*keys).agg(
        sale_count.alias("n_sales"), avg_price.alias("avg_price_m2")
    )


def rank_communes(sales: DataFrame) -> DataFrame:
    """Compute each commune's mean price and its ``price_rank`` within the department."""
    commune_keys = ["code_departement", "nom_commune"]
    prices_df = aggregate_prices(sales.dropna(subset=commune_keys), *commune_keys)
    return with_rank(prices_df, "price_rank", "avg_price_m2", keys=["code_departement"])


def compute_monthly_trend(sales: DataFrame) -> DataFrame:
    """Compute the monthly mean price and month-over-month change, excluding null sale dates."""
    dated_sales_df = sales.filter(isnotnull("date_mutation"))
    monthly_df = aggregate_prices(
        dated_sales_df, month_start("date_mutation").alias("month")
    )
    price = col("avg_price_m2").cast("bigint")
    prev_price = col("prev_price_m2").cast("bigint")
    lagged_df = monthly_df.withColumn(
        "prev_price_m2", lag_period("avg_price_m2", month_index("month"))
    )
    return lagged_df.select(
        year("month").alias("sale_year"),
        month("month").alias("sale_month"),
        "n_sales",
        "avg_price_m2",
        "prev_price_m2",
        percent(price - prev_price, prev_price, 1).alias("change_pct"),
    )


def compute_price_quartiles(sales: DataFrame) -> DataFrame:
    """Compute approximate price quartiles by department and property type."""
    return sales.groupBy("code_departement", "type_local").agg(
        count("*").alias("n_sales"), *approximate_quartiles(col("price_m2"))
    )
