"""Exact decimal arithmetic on columns that are stored as doubles.

A sum of doubles depends on row order, and floating-point error can put a quotient just below a
rounding midpoint so that it rounds the wrong way. Amounts are therefore converted to fixed-point
integers for addition and division, and converted back to doubles only for output. Integers are
also much cheaper per row than Spark's decimals.

Ties round away from zero, and division by zero returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    lit,
    rint,
    try_divide,
    when,
)

from millrace.functions import ColumnOrName, as_column

_MAX_BIGINT = 2**63 - 1
_MAX_EXACT_AMOUNT = 1e13


def to_fixed_point(value: ColumnOrName, places: int) -> Column:
    """Convert a value with at most ``places`` decimals to an integer scaled by ``10**places``."""
    return rint(as_column(value) * float(10**places)).cast("bigint")


def cents(amount: ColumnOrName) -> Column:
    """Convert a monetary amount to integer cents."""
    return to_fixed_point(amount, 2)


def from_cents(amount: ColumnOrName) -> Column:
    """Convert integer cents to a monetary amount."""
    return as_column(amount) / 100


def divide_half_up(
    numerator: ColumnOrName, denominator: ColumnOrName, factor: int = 1
) -> Column:
    """Round ``factor * numerator / denominator`` to the nearest integer, for integer inputs.

    Falls back to decimal arithmetic for rows whose product would overflow 64 bits.
    """
    numerator, denominator = as_column(numerator), as_column(denominator)
    multiplier = lit(factor).cast("bigint")

    def divide_and_round(dividend: Column) -> Column:
        # trunc(2x) - trunc(x) rounds ties away from zero, regardless of sign.
        doubled_quotient = call_function("div", dividend * 2, denominator)
        return doubled_quotient - call_function("div", dividend, denominator)

    return (
        when(denominator == 0, None)
        .when(
            F.abs(numerator) <= _MAX_BIGINT // (2 * factor),
            divide_and_round(numerator * multiplier),
        )
        .otherwise(divide_and_round(numerator.cast("decimal(38,0)") * multiplier))
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, places: int) -> Column:
    """Divide two integers, rounding to ``places`` decimals."""
    return divide_half_up(numerator, denominator, 10**places) / 10**places


def percent(part: ColumnOrName, total: ColumnOrName, places: int) -> Column:
    """Return one integer as a percentage of another, rounded to ``places`` decimals."""
    return divide_half_up(part, total, 100 * 10**places) / 10**places


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact sum of the non-null amounts, or null if there are none.

    Amounts too large for a double to hold reliable cent precision are summed as doubles.
    """
    amount = as_column(amount)
    exceeds_precision = F.abs(amount) >= _MAX_EXACT_AMOUNT
    exact_sum_cents = F.sum(cents(when(exceeds_precision, 0.0).otherwise(amount)))
    return from_cents(exact_sum_cents) + F.sum(
        when(exceeds_precision, amount).otherwise(0.0)
    )


def mean_money(amount: ColumnOrName) -> Column:
    """Aggregate: return the mean of non-null amounts to the cent, or null if there are none."""
    return from_cents(divide_half_up(F.sum(cents(amount)), count(amount)))


def divide_doubles_half_up(
    numerator: ColumnOrName, denominator: ColumnOrName
) -> Column:
    """Divide two positive doubles with any number of decimals, rounding half up to a whole number.

    Uses the floating-point quotient unless its fractional part is within 1e-6 of 0.5. In that case
    a decimal comparison decides the rounding, for denominators and quotients up to a billion.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    quotient = try_divide(numerator, denominator)
    fraction = quotient % 1
    integer_part = quotient - fraction
    threshold = (2 * integer_part + 1).try_cast("decimal(10,0)") * denominator.try_cast(
        "decimal(27,18)"
    )
    decimal_rounds_up = when(
        F.abs(fraction - 0.5) < 1e-6,
        numerator.try_cast("decimal(36,18)") * 2 >= threshold,
    )
    return integer_part + coalesce(decimal_rounds_up, fraction >= 0.5).cast("double")
