"""DuckDB reference SQL for the expected results of the property queries on the raw table."""

from millrace.plans.duckdb_terms import round_divide, union_reports


def _cast_column(name: str, type_name: str, pattern: str) -> str:
    cast_expr = f"try_cast({name} AS {type_name})"
    return f"CASE WHEN regexp_full_match({name}, '{pattern}') THEN {cast_expr} END AS {name}"


def _cast_double(name: str) -> str:
    return _cast_column(name, "DOUBLE", r"-?[0-9]+(\.[0-9]+)?")


def _to_billionths(name: str) -> str:
    return f"try_cast({name}::VARCHAR AS DECIMAL(27, 9)) * 1000000000"


_PRICE_M2 = round_divide(
    _to_billionths("valeur_fonciere"), _to_billionths("surface_reelle_bati"), 0
)
_PRICE_AGGREGATES = f"count(*) AS n_sales, {round_divide('sum(price_m2)', 'count(*)', 0)} AS avg_price_m2"

TYPED_DEEDS = f"""
SELECT {_cast_column("date_mutation", "DATE", "[0-9]{4}-[0-9]{2}-[0-9]{2}")},
    {_cast_double("valeur_fonciere")}, nullif(code_postal, '') AS code_postal,
    nullif(nom_commune, '') AS nom_commune, nullif(code_departement, '') AS code_departement,
    nullif(type_local, '') AS type_local, {_cast_double("surface_reelle_bati")},
    {_cast_column("nombre_pieces_principales", "INT", "-?[0-9]+")},
    {_cast_double("longitude")}, {_cast_double("latitude")}
FROM property_deeds"""

_SALES_CTES = f"""
WITH typed AS ({TYPED_DEEDS}), complete AS (
    SELECT * FROM typed
    WHERE valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL AND type_local IS NOT NULL
), different AS (
    SELECT DISTINCT * FROM complete
), homes AS (
    SELECT *, {_PRICE_M2} AS price_m2, month(date_mutation)::INT AS sale_month
    FROM different
    WHERE type_local IN ('Appartement', 'Maison') AND valeur_fonciere > 0
        AND surface_reelle_bati > 0
), sales AS (
    SELECT * FROM homes WHERE price_m2 BETWEEN 1000 AND 50000
)"""

CLEAN_SALES = f"{_SALES_CTES} SELECT * FROM sales"

CLEANING_AUDIT = f"""{_SALES_CTES}
SELECT *, n_in - n_kept AS n_removed FROM (VALUES
    (1, 'missing', (SELECT count(*) FROM typed), (SELECT count(*) FROM complete)),
    (2, 'repeats', (SELECT count(*) FROM complete), (SELECT count(*) FROM different)),
    (3, 'invalid', (SELECT count(*) FROM different), (SELECT count(*) FROM homes)),
    (4, 'implausible', (SELECT count(*) FROM homes), (SELECT count(*) FROM sales))
) AS steps (step_no, step_name, n_in, n_kept)"""

DEPARTMENT_COUNTS = f"""{_SALES_CTES}
SELECT code_departement, count(*) AS n_written, count(*) AS n_read, true AS verified
FROM sales GROUP BY code_departement"""

PRICE_BY_TYPE = f"{_SALES_CTES} SELECT type_local, {_PRICE_AGGREGATES} FROM sales GROUP BY type_local"

COMMUNE_RANKING = f"""{_SALES_CTES}
SELECT *, rank() OVER (PARTITION BY code_departement ORDER BY avg_price_m2 DESC)::INT AS price_rank
FROM (
    SELECT code_departement, nom_commune, {_PRICE_AGGREGATES} FROM sales
    WHERE code_departement IS NOT NULL AND nom_commune IS NOT NULL
    GROUP BY code_departement, nom_commune)"""

MONTHLY_TREND = f"""{_SALES_CTES}, months AS (
    SELECT date_trunc('month', date_mutation) AS first_day, {_PRICE_AGGREGATES}
    FROM sales WHERE date_mutation IS NOT NULL GROUP BY first_day
)
SELECT year(this.first_day)::INT AS sale_year, month(this.first_day)::INT AS sale_month,
    this.n_sales, this.avg_price_m2, previous.avg_price_m2 AS prev_price_m2,
    {round_divide("100 * (this.avg_price_m2 - prev_price_m2)", "prev_price_m2", 1)} AS change_pct
FROM months this
LEFT JOIN months previous ON previous.first_day = this.first_day - INTERVAL 1 MONTH"""

_COMBINED_REPORTS = union_reports(
    {
        "property_commune_ranking": COMMUNE_RANKING,
        "property_monthly_trend": MONTHLY_TREND,
        "property_price_by_type": PRICE_BY_TYPE,
    },
    """code_departement, nom_commune, sale_year, sale_month, type_local, n_sales, avg_price_m2,
    price_rank, prev_price_m2, change_pct""",
)

REPORTS_BY_SCOPE = f"""
SELECT 'all' AS scope, * FROM ({_COMBINED_REPORTS})
UNION ALL
SELECT '75', * FROM (
    WITH property_deeds AS (SELECT * FROM main.property_deeds WHERE code_departement = '75')
    {_COMBINED_REPORTS})"""
