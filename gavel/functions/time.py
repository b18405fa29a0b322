"""Time arithmetic that does not depend on the session time zone.

Message times are wall-clock text in a fixed UTC-5 zone; ``arrival_time`` is
an instant.  Bucketing and conversions work on microseconds since the epoch,
so buckets are whole UTC seconds, hours or days and wall-clock readings are
exact for any session zone, daylight-saving changes included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The producers' fixed wall-clock zone: UTC-5, all year.
MESSAGE_OFFSET_HOURS = -5
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("bigint")


def bucket_of(instant: Column, seconds: int) -> Column:
    """Index of the fixed-width bucket an instant falls in: floor(epoch seconds / width)."""
    return floor_div(F.unix_micros(instant), seconds * MICROS_PER_SECOND)


def bucket_start(instant: Column, seconds: int) -> Column:
    """The instant the bucket of ``instant`` begins."""
    micros = F.unix_micros(instant)
    width = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_micros(instant), 86_400 * MICROS_PER_SECOND).cast("int"))


def instant_literal(text: str) -> Column:
    """An instant from ``yyyy-MM-dd HH:mm:ss`` text in UTC, whatever the session zone."""
    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp()) * MICROS_PER_SECOND + moment.microsecond))


def wall_clock_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from ``yyyy-MM-dd HH:mm:ss`` text.

    Cast from text, never from a Python datetime, which Spark would first
    read as an instant in the session zone.
    """
    return F.lit(text).cast("timestamp_ntz")


def instant_as_wall_clock(instant: Column, offset_hours: int = MESSAGE_OFFSET_HOURS) -> Column:
    """The wall-clock time (TIMESTAMP_NTZ) an instant shows at a fixed UTC offset.

    Pure arithmetic on microseconds since the epoch, so neither the session
    zone nor its daylight-saving changes play a part.
    """
    micros = F.unix_micros(instant) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.timestamp_add("MICROSECOND", micros, wall_clock_literal("1970-01-01 00:00:00"))


def wall_clock_as_utc(wall: Column, offset_hours: int = MESSAGE_OFFSET_HOURS) -> Column:
    """A wall-clock time at a fixed UTC offset re-expressed as UTC wall clock."""
    return F.timestamp_add("HOUR", F.lit(-offset_hours), wall)


def instant_as_utc_wall_clock(instant: Column) -> Column:
    """An instant as UTC wall clock (TIMESTAMP_NTZ)."""
    return instant_as_wall_clock(instant, 0)


def plus_hours(wall: Column, hours: Column) -> Column:
    """``wall + hours`` on TIMESTAMP_NTZ."""
    return F.timestamp_add("HOUR", hours, wall)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both TIMESTAMP_NTZ), rounded down."""
    return floor_div(F.timestamp_diff("MICROSECOND", start, end), MICROS_PER_SECOND)
