"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import TimestampType

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def instant(value: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return timestamp_micros(lit((value - EPOCH) // MICROSECOND))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers, watermarks and `window`."""
    return f"{duration // MILLISECOND} milliseconds"


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(ts) + offset // MICROSECOND)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` in fractional `unit`s."""
    return (unix_micros(end) - unix_micros(start)) / (unit // MICROSECOND)


def elapsed_floor(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` in whole `unit`s, rounded down."""
    return _floor_div(unix_micros(end) - unix_micros(start), unit // MICROSECOND)


def slot_index(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the slot containing `ts`. Slots are epoch-aligned tumbling windows of size `width`."""
    return _floor_div(unix_micros(ts), width // MICROSECOND)


def ceil_slot_index(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the first slot that starts at or after `ts`."""
    return -_floor_div(-unix_micros(ts), width // MICROSECOND)


def slot_start(slot: Column, width: timedelta) -> Column:
    return timestamp_micros(slot.cast("bigint") * (width // MICROSECOND))


def floor_time(ts: Column | str, width: timedelta) -> Column:
    """Round `ts` down to the start of its slot."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(width // MICROSECOND)))


def utc_date(ts: Column | str) -> Column:
    """Format the UTC date as yyyy-MM-dd."""
    return date_from_unix_date(slot_index(ts, DAY).cast("int")).cast("string")


def utc_hour(ts: Column | str) -> Column:
    """Format the UTC hour of the day as HH."""
    return lpad(pmod(slot_index(ts, HOUR), lit(24)).cast("string"), 2, "0")


def utc_date_hour(ts: Column | str) -> Column:
    """Format the UTC date and hour as yyyy-MM-dd-HH."""
    return concat(utc_date(ts), lit("-"), utc_hour(ts))


def folder_start(dt: Column | str = "dt", hour: Column | str = "hour") -> Column:
    """Return the start timestamp of a dt/hour partition."""
    return concat(dt, lit("T"), hour, lit(":00:00Z")).try_cast(TimestampType())


def _floor_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
