"""Safe casts that return null for invalid raw values instead of raising.

Spark's built-in casts are too lenient: '12:30' parses as a timestamp on the current date and '1d' as
the number 1. Strings are therefore validated against the accepted formats before casting.
"""

from __future__ import annotations

from functools import cache
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    lit,
    nullif,
    overlay,
    regexp_extract,
    timestamp_micros,
    translate,
    trim,
    try_multiply,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    NumericType,
    TimestampType,
)

EpochUnit = Literal["auto", "seconds", "millis"]

# With the unit "auto", epoch values of at least this magnitude are interpreted as milliseconds.
EPOCH_MILLIS_THRESHOLD = 10**11
# Inclusive bounds of years 1 to 9999, in epoch microseconds.
TIMESTAMP_RANGE_MICROS = (-62_135_596_800_000_000, 253_402_300_799_999_999)
TIMESTAMP_RANGE_MILLIS = tuple(micros // 1000 for micros in TIMESTAMP_RANGE_MICROS)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_STRICT_ISO_PATTERN = (
    rf"^{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:{_TIMEZONE_PATTERN})\z"
)
_LENIENT_ISO_PATTERN = rf"^{_DATE_PATTERN}(?:[T ](\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?)({_TIMEZONE_PATTERN})?)?\z"
_INTEGER_EPOCH_PATTERN = r"^[+-]?\d{1,18}\z"
_NUMERIC_EPOCH_PATTERN = rf"^{_DECIMAL_PATTERN}(?:[eE][+-]?\d\d?)?\z"
_DOUBLE_PATTERN = rf"^(?:{_DECIMAL_PATTERN}(?:[eE][+-]?\d+)?|NaN|[+-]?Infinity)\z"
_EPOCH_DECIMAL_TYPE = DecimalType(22, 6)


@cache
def converted(
    name: str, source: DataType, target: DataType, epoch_unit: EpochUnit = "auto"
) -> Column:
    """Cast column `name` to type `target`. Cached because the expression is expensive to build."""
    return convert(col(name), source, target, epoch_unit).alias(name)


def convert(
    value: Column, source: DataType, target: DataType, epoch_unit: EpochUnit = "auto"
) -> Column:
    """Cast `value` from type `source` to type `target`."""
    if isinstance(target, TimestampType):
        return to_timestamp(value, source, epoch_unit)
    if source == target:
        return value
    if isinstance(source, NumericType):
        return value.try_cast(target)
    text = value.cast("string")
    return (
        text_to_double(text)
        if isinstance(target, DoubleType)
        else text.try_cast(target)
    )


def to_timestamp(
    value: Column, source: DataType, epoch_unit: EpochUnit = "auto"
) -> Column:
    """Convert a timestamp, epoch value or ISO-8601 string (UTC by default) to a timestamp in years 1 to 9999."""
    if isinstance(source, TimestampType):
        micros = unix_micros(value)
    elif isinstance(source, IntegralType):
        micros = _epoch_to_micros(value.cast("bigint"), epoch_unit)
    elif isinstance(source, NumericType):
        micros = _epoch_to_micros(value.try_cast(_EPOCH_DECIMAL_TYPE), epoch_unit)
    else:
        micros = _text_to_micros(trim(value.cast("string")), epoch_unit)
    return when(micros.between(*TIMESTAMP_RANGE_MICROS), timestamp_micros(micros))


def text_to_double(text: Column) -> Column:
    """Parse an ASCII decimal number, NaN or Infinity as a double, returning null on overflow."""
    text = trim(text)
    number = when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))
    overflowed = (
        (number == float("inf")) | (number == float("-inf"))
    ) & ~text.endswith("Infinity")
    return when(~overflowed, number)


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def is_finite(number: Column | str) -> Column:
    """Check that a value is finite. The comparison also excludes NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def _epoch_to_micros(epoch: Column, unit: EpochUnit) -> Column:
    if unit == "auto":
        scale = when(
            (epoch > -EPOCH_MILLIS_THRESHOLD) & (epoch < EPOCH_MILLIS_THRESHOLD),
            1_000_000,
        ).otherwise(1_000)
    elif unit in ("seconds", "millis"):
        scale = lit(1_000_000 if unit == "seconds" else 1_000)
    else:
        raise ValueError(f"epoch_unit must be auto, seconds or millis, not {unit!r}")
    return try_multiply(epoch, scale).try_cast("bigint")


def _text_to_micros(text: Column, unit: EpochUnit) -> Column:
    """Parse text to epoch microseconds, trying common formats first so most rows need at most two regex checks."""
    time_part = translate(regexp_extract(text, _LENIENT_ISO_PATTERN, 1), ",", ".")
    utc_offset = coalesce(
        empty_to_null(regexp_extract(text, _LENIENT_ISO_PATTERN, 2)), lit("Z")
    )
    normalized = concat(
        left(text, lit(10)),
        lit("T"),
        overlay(lit("00:00:00"), time_part, 1),
        utc_offset,
    )
    return (
        when(
            text.rlike(_STRICT_ISO_PATTERN), unix_micros(text.try_cast(TimestampType()))
        )
        .when(
            text.rlike(_INTEGER_EPOCH_PATTERN),
            _epoch_to_micros(text.try_cast("bigint"), unit),
        )
        .when(
            text.rlike(_LENIENT_ISO_PATTERN),
            unix_micros(normalized.try_cast(TimestampType())),
        )
        .when(
            text.rlike(_NUMERIC_EPOCH_PATTERN),
            _epoch_to_micros(text.try_cast(_EPOCH_DECIMAL_TYPE), unit),
        )
    )
