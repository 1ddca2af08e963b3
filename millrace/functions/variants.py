"""Extract typed values from mixed-type JSON fields read as ``variant``.

A cast would coerce ``"3"`` or ``3.7`` to the number 3, and 3 to a string. These expressions return
null unless the JSON value already has the expected type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, try_variant_get, when

from millrace.functions import ColumnOrName, as_column


def _cast_if_type(value: ColumnOrName, type_name: str) -> Column:
    return when(
        schema_of_variant(value) == type_name, as_column(value).try_cast(type_name)
    )


def as_bigint(value: ColumnOrName) -> Column:
    """Extract a JSON integer that fits in 64 bits."""
    return _cast_if_type(value, "BIGINT")


def text(value: ColumnOrName) -> Column:
    """Extract a decoded JSON string."""
    return _cast_if_type(value, "STRING")


def as_boolean(value: ColumnOrName) -> Column:
    """Return true for ``true`` or ``1``, and false for ``false`` or ``0``."""
    number = as_bigint(value)
    return (
        when(number == 1, True)
        .when(number == 0, False)
        .otherwise(_cast_if_type(value, "BOOLEAN"))
    )


def as_object_array(value: ColumnOrName) -> Column:
    """Extract a JSON array as an array of string-to-variant maps; non-objects become null."""
    return try_variant_get(value, "$", "array<map<string,variant>>")
