"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    expr,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    transform,
    unix_micros,
)

HOUR = timedelta(hours=1)


def clock_time(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{dt.replace(tzinfo=None).isoformat(' ')}'")


def _epoch() -> Column:
    return clock_time(datetime(1970, 1, 1))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def time_slot(ts: Column, width: timedelta = HOUR) -> Column:
    """Return the index of the time bucket containing ``ts``. ``width`` must be a whole number of seconds."""
    return floor((ts - _epoch()).cast("long") / int(width.total_seconds()))


def slot_start(slot: Column, width: timedelta = HOUR) -> Column:
    """Return the start time of a ``time_slot`` bucket."""
    return _epoch() + lit(width) * slot


def to_timestamp(ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the type that watermarks require."""
    return timestamp_seconds(seconds_between(_epoch(), ts))


def to_clock_time(ts: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return _epoch() + lit(timedelta(microseconds=1)) * unix_micros(ts)


def week_starting(date: Column) -> Column:
    """Return ``date`` and the next six days: the end dates of all trailing 7-day windows that contain it."""
    return transform(sequence(lit(0), lit(6)), lambda days: date_add(date, days))


def descending_time_key(ts: Column) -> Column:
    """Return a sort key that puts the latest timestamp first, for use alongside ascending keys."""
    return _epoch() - ts
