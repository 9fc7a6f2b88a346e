"""Time arithmetic in UTC.

Spark's calendar functions depend on the session time zone. These helpers use Unix epoch seconds instead,
so a job gives the same result in any session.
"""

from datetime import UTC, date, datetime, time
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    make_date,
    month,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    trim,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from isotherm.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Epochs outside this range (2001 to 2096) come from clocks that were reset or that count milliseconds.
MIN_EPOCH = 1e9
MAX_EPOCH = 4e9

_DAY_PATTERN = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH_PATTERN = r"(?:0?[1-9]|1[0-2])"
_YEAR_TIME_PATTERN = r"(?!0000)\d{4} (?:[01]?\d|2[0-3]):[0-5]\d"


class DateOrder(Enum):
    """Device timestamp formats, each defined by a Spark datetime pattern and a validation regex."""

    DAY_FIRST = (
        "d/M/yyyy H:mm",
        rf"\A{_DAY_PATTERN}/{_MONTH_PATTERN}/{_YEAR_TIME_PATTERN}\z",
    )
    MONTH_FIRST = (
        "M/d/yyyy H:mm",
        rf"\A{_MONTH_PATTERN}/{_DAY_PATTERN}/{_YEAR_TIME_PATTERN}\z",
    )


def parse_minute(text: ColumnOrName, order: DateOrder = DateOrder.DAY_FIRST) -> Column:
    """Trim and parse a minute-precision string as a UTC timestamp, returning null if it is invalid.

    The regex is checked first because the parser throws an expensive exception for each failure.
    """
    pattern, regex = order.value
    trimmed = trim(text)
    return when(
        trimmed.rlike(regex),
        try_to_timestamp(concat(trimmed, lit("Z")), lit(pattern + "X")),
    )


def is_plausible_epoch(epoch: ColumnOrName) -> Column:
    """Check whether the epoch is a plausible measurement time. Returns false for NaN and null for null."""
    column = as_column(epoch)
    return (column >= MIN_EPOCH) & (column < MAX_EPOCH)


def period_number(epoch: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between 1970-01-01 and `epoch`."""
    return floor(floor(epoch) / period_seconds)


def epoch_period(epoch: ColumnOrName, period_seconds: int) -> Column:
    """Truncate epoch seconds to the start of the minute, hour or other period, as a timestamp."""
    return timestamp_seconds(period_number(epoch, period_seconds) * period_seconds)


def epoch_date(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(period_number(epoch, DAY).try_cast("int"))


def utc_period(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period, like `epoch_period`."""
    return epoch_period(unix_seconds(timestamp), period_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    return epoch_date(unix_seconds(timestamp))


def swap_day_and_month(timestamp: ColumnOrName) -> Column:
    """Swap the UTC day and month, preserving the time of day. Returns null if the day is greater than 12."""
    day = utc_date(timestamp)
    swapped = make_date(year(day), when(F.day(day) <= 12, F.day(day)), month(day))
    return timestamp_micros(
        unix_micros(timestamp) + datediff(swapped, day) * lit(DAY * MICROS_PER_SECOND)
    )


def timestamp_from_micros(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, the format jobs use to exchange timestamps."""
    return timestamp_micros(lit(micros).cast("bigint"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC with millisecond precision, e.g. `2023-12-04T09:05:00.000Z`."""
    # Unlike date_format, the CSV formatter takes its time zone as an option.
    return to_csv(
        struct(timestamp),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSX", "timeZone": "UTC"},
    )


def utc_midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, UTC)
