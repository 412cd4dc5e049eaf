"""UTC date and duration helpers, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def to_month_key(day: Column) -> Column:
    """Convert a date to an integer month key in yyyyMM format."""
    return year(day) * 100 + month(day)


def distinct_month_keys(days: Iterable[date]) -> list[int]:
    """Return the sorted, distinct month keys of the dates (see `to_month_key`)."""
    return sorted({day.year * 100 + day.month for day in days})


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the unit of `unix_micros`."""
    return duration // timedelta(microseconds=1)


def time_bucket(instant: Column | str, length: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains a timestamp."""
    if length <= timedelta(0):
        raise ValueError(f"A span of time must be positive, not {length}")
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(length))))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of UTC calendar days from `start` to `end`."""
    return datediff(utc_date(end), utc_date(start))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, truncated toward zero."""
    micros = unix_micros(end) - unix_micros(start)
    return call_function("div", micros, lit(MICROS_PER_SECOND))


def parse_utc(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a UTC timestamp, returning null for any other input."""
    return try_to_timestamp(concat(text, lit("Z")), lit("yyyy-MM-dd HH:mm:ssX"))
