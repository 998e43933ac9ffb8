"""Time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

HOURS_PER_DAY = 24


def is_valid_hour(hour: Column) -> Column:
    """Return whether ``hour`` is in the range [0, 24)."""
    return (hour >= 0) & (hour < HOURS_PER_DAY)


def to_hour_of_day(hour: Column) -> Column:
    """Truncate ``hour`` to an integer from 0 to 23, or return null if it is out of range."""
    return when(is_valid_hour(hour), hour.try_cast("int"))


def reading_time(date: Column, hour: Column) -> Column:
    """Return a reading's event time truncated to the hour, or null without a valid date and hour."""
    return add_hours(date.cast("timestamp_ntz"), to_hour_of_day(hour))


def add_hours(time: Column, hours: Column | int) -> Column:
    """Add a whole number of hours, which may be negative, to ``time``."""
    return timestamp_add("HOUR", lit(hours), time)


def epoch_hours(time: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(time.cast("date")).cast("long") * HOURS_PER_DAY + F.hour(time)


def hours_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in hours for hour-aligned timestamps."""
    return epoch_hours(end) - epoch_hours(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the floor of ``end - start`` in seconds."""
    return floor((end - start).cast("decimal(20,6)")).cast("long")


def utc_clock(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def utc_instant(time: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to an instant."""
    seconds = (time - lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(20,6)")
    return timestamp_seconds(seconds)
