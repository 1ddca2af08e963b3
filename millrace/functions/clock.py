"""Date and time expressions that do not depend on the session time zone.

Spark's ``date_trunc`` and ``timestamp_diff`` convert a ``timestamp_ntz`` to the session time zone,
which shifts times that fall in a daylight saving gap. These expressions use wall-clock time only.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    last_day,
    lit,
    sequence,
    substring_index,
    timestamp_add,
    transform,
    trunc,
    try_make_timestamp_ntz,
    when,
)

from millrace.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` alone would apply the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole wall-clock seconds since 1970-01-01 00:00."""
    return seconds_between(
        timestamp_ntz_literal(_EPOCH), as_column(timestamp).cast("timestamp_ntz")
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``; the inverse of `to_epoch_seconds`."""
    return timestamp_ntz_literal(_EPOCH) + as_column(seconds).cast("interval second")


def epoch_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(seconds) / SECONDS_PER_DAY).cast("int"))


def epoch_year(seconds: ColumnOrName) -> Column:
    """Extract the UTC calendar year from epoch seconds."""
    return F.year(epoch_date(seconds))


def timestamp_at_hour(date: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the timestamp at the start of ``hour`` on ``date``."""
    return timestamp_add("HOUR", hour, as_column(date).cast("timestamp_ntz"))


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(date).cast("date"), "month")


def format_year_month(date: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring_index(as_column(date).cast("date").cast("string"), "-", 2)


def parse_year_month(year_month: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM`` string as the first day of that month."""
    return as_column(year_month).try_cast("date")


def month_index(date: ColumnOrName) -> Column:
    """Return the months since year 0, so consecutive months differ by one even across years."""
    return F.year(date) * 12 + F.month(date)


def hours_of_month(first_day: ColumnOrName) -> Column:
    """Return an array of hourly timestamps covering a month, always 24 per day."""
    offsets = sequence(lit(0), dayofmonth(last_day(first_day)) * 24 - 1)
    return transform(offsets, lambda offset: timestamp_at_hour(first_day, offset))


def calendar_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Build a date from its parts, or return null if it is invalid or outside years 1 to 9999."""
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(as_column(year).between(1, 9999), midnight.cast("date"))
