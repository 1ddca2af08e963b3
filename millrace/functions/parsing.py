"""Strict parsing of strings into typed values. Malformed input becomes null.

Spark's casts also accept padding, exponents, ``NaN`` and dates without a day, so strings are
validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from millrace.functions import ColumnOrName, as_column
from millrace.functions.clock import from_epoch_seconds

_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern matches the entire string."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def get_type_pattern(data_type: DataType) -> str:
    """Return the regex for the accepted format of a numeric or date type."""
    if isinstance(data_type, IntegralType):
        return _INTEGER_PATTERN
    if isinstance(data_type, FractionalType):
        return _DECIMAL_PATTERN
    if isinstance(data_type, DateType):
        return _ISO_DATE_PATTERN
    raise TypeError(f"no text form is defined for {data_type.simpleString()}")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def parse(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return null_if_empty(text)
    return when(
        is_full_match(text, get_type_pattern(data_type)),
        as_column(text).try_cast(data_type),
    )


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse a double that uses a comma or a point as its decimal separator."""
    return parse(replace(text, lit(","), lit(".")), DoubleType())


def parse_hour(text: ColumnOrName) -> Column:
    """Extract the hour from an ``HH:mm`` string."""
    return when(
        is_full_match(text, _TIME_OF_DAY_PATTERN), substring(text, 1, 2).try_cast("int")
    )


def cast_lossless(field: StructField, data_type: DataType) -> Column:
    """Cast a column to ``data_type``, failing the job if any value would be changed or lost.

    Strings may use any format Spark accepts. Zoned timestamps convert to UTC wall-clock time.
    """
    value = col(field.name)
    type_pair = (type(field.dataType), type(data_type))
    if field.dataType == data_type:
        return value
    if type_pair == (TimestampType, TimestampNTZType):
        return timestamp_add(
            "MICROSECOND", unix_micros(value), from_epoch_seconds(lit(0))
        )
    if isinstance(field.dataType, StringType):
        is_integral = isinstance(data_type, IntegralType)
        converted = (
            regexp_replace(value, r"\.0*$", "") if is_integral else value
        ).try_cast(data_type)
        is_lossless = converted.isNotNull()
    else:
        converted = value.try_cast(data_type)
        is_lossless = converted.try_cast(field.dataType) == value
    error_prefix = (
        f"{field.name} has a value that does not fit {data_type.simpleString()}: "
    )
    error_expr = raise_error(concat(lit(error_prefix), value.cast("string")))
    return when(value.isNull() | is_lossless, converted).otherwise(error_expr)
