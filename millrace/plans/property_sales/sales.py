"""Clean property deeds into deduplicated sales of flats and houses, excluding price outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month

from millrace.functions.exact import divide_doubles_half_up
from millrace.operators.cleaning import CleaningPipeline, DeduplicateStep, FilterStep

# Deed columns used by the jobs, named as in the source files. Codes are strings to preserve
# leading zeros.
DEEDS_SCHEMA = """
    date_mutation date, valeur_fonciere double, code_postal string, nom_commune string,
    code_departement string, type_local string, surface_reelle_bati double,
    nombre_pieces_principales int, longitude double, latitude double
"""
SALES_SCHEMA = f"{DEEDS_SCHEMA}, price_m2 double, sale_month int"

# Residential property types (flat and house), and outlier thresholds in euros per square metre.
HOME_TYPES = ("Appartement", "Maison")
MIN_PRICE_M2, MAX_PRICE_M2 = 1_000, 50_000


def price_m2() -> Column:
    """Return the price per square metre of built area, rounded to whole euros."""
    return divide_doubles_half_up("valeur_fonciere", "surface_reelle_bati")


def build_cleaning_pipeline() -> CleaningPipeline:
    """Build the cleaning pipeline for typed deeds. The price bounds apply after rounding."""
    price = col("valeur_fonciere")
    area = col("surface_reelle_bati")
    property_type = col("type_local")
    return CleaningPipeline(
        FilterStep(
            "missing", price.isNotNull() & area.isNotNull() & property_type.isNotNull()
        ),
        DeduplicateStep("repeats"),
        FilterStep(
            "invalid", property_type.isin(*HOME_TYPES) & (price > 0) & (area > 0)
        ),
        FilterStep("implausible", price_m2().between(MIN_PRICE_M2, MAX_PRICE_M2)),
    )


def with_price_and_month(sales: DataFrame) -> DataFrame:
    """Add ``price_m2`` and ``sale_month`` (1 to 12, or null if the sale date is null)."""
    return sales.withColumns(
        {"price_m2": price_m2(), "sale_month": month("date_mutation")}
    )


def clean_sales(deeds: DataFrame) -> DataFrame:
    """Clean typed deeds and add the price per square metre and sale month."""
    return with_price_and_month(build_cleaning_pipeline().apply(deeds))
