"""Expressions for missing numeric values, durations and timestamps.

Timestamps are ``TIMESTAMP_NTZ`` values in UTC. ``date_format``, ``date_trunc`` and ``timestampdiff``
convert such values via the session time zone and shift those that fall in a daylight-saving gap, so
this module uses only casts and interval arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    isnan,
    lit,
    replace,
    rpad,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return when(~isnan(number), number)


def finite(number: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(number) < float("inf"), number)


def double_to_int(number: Column) -> Column:
    """Cast a count exported as a double to int, returning null if it is missing."""
    return finite(number).try_cast("int")


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {seconds} SECONDS")


def micros_interval(micros: Column) -> Column:
    """Convert microseconds to an interval."""
    return expr("INTERVAL '0.000001' SECOND") * micros


def _to_decimal_seconds(duration: Column) -> Column:
    return duration.cast("interval day to second").cast("decimal(20,6)")


def duration_seconds(duration: Column) -> Column:
    """Convert an interval to total fractional seconds, including whole days."""
    return _to_decimal_seconds(duration).cast("double")


def duration_micros(duration: Column) -> Column:
    """Convert an interval to integer microseconds."""
    return (_to_decimal_seconds(duration) * MICROS_PER_SECOND).cast("bigint")


def timestamp_text(stamp: Column, separator: str = "T") -> Column:
    """Format a timestamp as ISO 8601 without a time zone, with six fractional digits unless the fraction is zero."""
    text = replace(stamp.cast("string"), lit(" "), lit(separator))
    return when(
        text.contains("."), rpad(text, len("yyyy-MM-ddTHH:mm:ss.ffffff"), "0")
    ).otherwise(text)


def to_utc_ntz(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return _epoch() + micros_interval(unix_micros(instant))


def time_bucket(stamp: Column, width_s: int) -> Column:
    """Return the index of the ``width_s``-second bucket containing ``stamp``, for partitioning by time."""
    return floor((stamp - _epoch()).cast("bigint") / width_s)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
