"""Parse typed values from payload strings. Invalid input yields null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, when

_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"
_POINTS_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
_DURATION_PATTERN = r"\A[0-9]{1,2}(:[0-9]{2}){0,2}\.[0-9]{3}\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_UTC_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"


def canonical_int(text: Column) -> Column:
    """Parse an optional sign and up to nine digits, allowing surrounding spaces: ' 007' is 7, '7.0' is null."""
    return when(text.rlike(_INTEGER_PATTERN), text.cast("int"))


def is_invalid_int(text: Column) -> Column:
    """Return true where the text is non-null and not a valid integer."""
    return text.isNotNull() & ~text.rlike(_INTEGER_PATTERN)


def exact_points(text: Column) -> Column:
    """Parse championship points as a decimal, so that sums do not depend on the order of addition."""
    return when(text.rlike(_POINTS_PATTERN), text.try_cast("decimal(38,18)"))


def clock_ms(text: Column) -> Column:
    """Parse a duration in 'S.fff', 'M:SS.fff' or 'H:MM:SS.fff' format into milliseconds."""

    def extract(from_end: int, width: int) -> Column:
        return concat(lit("0"), substring(text, -from_end, width)).cast("bigint")

    millis = (
        extract(12, 2) * 3_600_000
        + extract(9, 2) * 60_000
        + extract(6, 2) * 1_000
        + extract(3, 3)
    )
    return when(text.rlike(_DURATION_PATTERN), millis)


def calendar_day(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_utc_timestamp(date_text: Column, time_text: Column) -> Column:
    """Parse a 'yyyy-MM-dd' date and an 'HH:mm:ssZ' time into one ``TIMESTAMP_NTZ``."""
    combined = concat(date_text, lit(" "), substring(time_text, 1, 8))
    return when(
        date_text.rlike(_DATE_PATTERN) & time_text.rlike(_UTC_TIME_PATTERN),
        combined.try_cast("timestamp_ntz"),
    )
