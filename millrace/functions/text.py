"""String splitting expressions."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, split

from millrace.functions import ColumnOrName, as_column


def split_on(text: ColumnOrName, separator: str, *extra_separators: str) -> Column:
    """Split a string on literal separators, preserving order and empty tokens."""
    text = as_column(text)
    # Normalize to one separator: Java skips the regex engine when splitting on a literal character.
    for extra_separator in extra_separators:
        text = replace(text, lit(extra_separator), lit(separator))
    return split(text, re.escape(separator))
