"""Strict conversions of string-typed post columns to numbers and timestamps.

Malformed values become null instead of raising. All timestamps are UTC, regardless of the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_unsigned_bigint(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint; return null for ``1.2K``, ``-1``, ``3.0`` or overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def to_millionths(number: Column) -> Column:
    """Round to an integer number of millionths, which sorts like ``round(number, 6)`` but is much cheaper."""
    return floor(number * 1e6 + 0.5)


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; return null for other formats or invalid dates like June 31."""
    return when(text.rlike(_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``; the inverse of :func:`parse_time`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def timestamp_literal(text: str) -> Column:
    """Convert a job parameter to a timestamp literal. Unlike malformed data, a malformed parameter raises."""
    return lit(datetime.strptime(text, TIME_FORMAT).replace(tzinfo=timezone.utc))


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add the given number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def day_of(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length ``seconds``."""
    return timestamp_seconds(floor_div(unix_seconds(timestamp), seconds) * seconds)


def time_slice(
    timestamp: Column, origin: Column, first_seconds: int, next_seconds: int
) -> Column:
    """Return the window containing a timestamp as ``struct<start, end>``, or null before ``origin``.

    Windows are contiguous from ``origin``: the first lasts ``first_seconds`` and each subsequent one
    lasts ``next_seconds``. The start is inclusive and the end is exclusive.
    """
    first_end = add_seconds(origin, first_seconds)
    window_index = floor_div(
        micros_between(first_end, timestamp), next_seconds * MICROS_PER_SECOND
    )
    start = add_seconds(first_end, window_index * next_seconds)
    later_window = struct(
        start.alias("start"), add_seconds(start, next_seconds).alias("end")
    )
    first_window = struct(origin.alias("start"), first_end.alias("end"))
    return when(timestamp >= first_end, later_window).when(
        timestamp >= origin, first_window
    )
