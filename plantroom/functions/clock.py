"""UTC time bucketing and duration helpers, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    lpad,
    month,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    year,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A timestamp below the minimum means the device clock was reset; one ahead by more than the
# tolerance means the clock is running fast.
MIN_VALID_TIMESTAMP = datetime(2000, 1, 1, tzinfo=timezone.utc)
CLOCK_SKEW_TOLERANCE = timedelta(minutes=5)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counted from the epoch."""
    if width < SECOND or width % SECOND:
        raise ValueError(
            f"a period must be a positive number of whole seconds, not {width}"
        )
    return floor(unix_seconds(timestamp) / (width // SECOND))


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    return timestamp_seconds(time_bucket(timestamp, width) * (width // SECOND))


def utc_hour(timestamp: Column | str) -> Column:
    return time_bucket_start(timestamp, HOUR)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def date_partition_value(day: Column | str) -> Column:
    """Format a date as a ``yyyyMMdd`` partition value. Arithmetic outperforms ``date_format``."""
    date_int = year(day) * 10_000 + month(day) * 100 + dayofmonth(day)
    return lpad(date_int.cast("string"), 8, "0")


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``timestamp``. Unlike a day interval, it ignores daylight saving."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in whole seconds, dropping the fraction."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def has_plausible_timestamp() -> Column:
    """Check that a fact's device clock was neither reset nor too far ahead of ``ingested_at``."""
    max_timestamp = add_duration("ingested_at", CLOCK_SKEW_TOLERANCE)
    return col("timestamp").between(lit(MIN_VALID_TIMESTAMP), max_timestamp)
