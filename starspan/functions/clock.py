"""Arithmetic on timestamps without a time zone.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_seconds`` use the session time zone, which
shifts wall-clock times around daylight saving transitions. These functions avoid that conversion.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def instant(value: date | None) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def timestamp_array(values: Iterable[date]) -> Column:
    """Convert zero or more dates or naive datetimes to an array of ``timestamp_ntz``."""
    return F.array(*map(instant, values)).cast("array<timestamp_ntz>")


def start_of_day(day: Column) -> Column:
    """Return the midnight timestamp at the start of a date."""
    return day.cast("timestamp_ntz")


def to_seconds(time: Column) -> Column:
    """Return the seconds since Monday 0001-01-01, rounded half up. Never negative."""
    return (time - F.expr("TIMESTAMP_NTZ '0000-12-31 23:59:59.5'")).cast("long")


def from_seconds(seconds: Column) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp. The inverse of `to_seconds`."""
    return instant(date.min) + seconds.cast("interval second")


def round_to_second(time: Column) -> Column:
    """Round half up to whole seconds. A time just before midnight rolls over to the next day."""
    return from_seconds(to_seconds(time))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Return the whole seconds between two timestamps, negative if ``later`` comes first."""
    return (later - earlier).cast("long")


def floor_timestamp(time: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    elapsed = seconds_between(instant(date.min), time)
    return from_seconds(elapsed - elapsed % seconds)


def days_between(earlier: Column, later: Column) -> Column:
    """Return the exact time between two timestamps in fractional 24-hour days."""
    return (later - earlier).cast("decimal(20, 6)").cast("double") / SECONDS_PER_DAY
