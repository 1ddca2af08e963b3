"""DuckDB SQL expression builders shared by the datasets' ``duckdb_sql`` modules."""


def round_divide(numerator: str, denominator: str, places: int) -> str:
    """Build SQL to divide integers exactly, rounding half away from zero; null if dividing by 0."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    scaled_quotient = (
        f"(2 * {10**places} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"((sign({dividend}) * sign({divisor}) * ({scaled_quotient}))::DOUBLE / {10**places})"


def to_hundredths(amount: str) -> str:
    """Build SQL to convert a value with two decimal places to integer hundredths."""
    return f"(({amount})::DECIMAL(30, 2) * 100)::HUGEINT"


def money_sum(amount: str) -> str:
    """Build SQL for the exact sum of amounts with two decimal places."""
    return f"(sum({to_hundredths(amount)})::DOUBLE / 100)"


def money_mean(amount: str) -> str:
    """Build SQL for the mean of amounts with up to two decimal places, rounded to two places."""
    return round_divide(f"sum({to_hundredths(amount)})", f"100 * count({amount})", 2)


def union_reports(queries: dict[str, str], columns: str) -> str:
    """Build SQL to union queries, each named in a ``report`` column. Missing columns are null."""
    subqueries = (
        f"(SELECT '{name}' AS report, * FROM ({sql}))" for name, sql in queries.items()
    )
    return f"SELECT report, {columns} FROM ({' UNION ALL BY NAME '.join(subqueries)})"
