"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    date_sub,
    floor,
    hour,
    lit,
    minute,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    unix_micros,
    weekday,
)

from careloom.functions.expressions import ColumnOrName, as_column


def run_date(today: date | None = None) -> Column:
    """Return the given date as a column, defaulting to the current date."""
    return current_date() if today is None else lit(today)


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def floor_minutes(timestamp: ColumnOrName, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` since midnight."""
    bucket = floor((hour(timestamp) * 60 + minute(timestamp)) / minutes)
    return timestamp_add(
        "MINUTE", bucket * minutes, to_calendar_date(timestamp).cast("timestamp_ntz")
    )


def ntz_to_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC and convert it to ``timestamp``, the type that watermarks require."""
    return timestamp_micros(timestamp_diff("MICROSECOND", _epoch(), timestamp))


def utc_timestamp_to_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC. Inverse of ``ntz_to_utc_timestamp``."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
