"""Normalize session tables of any schema for JSON serialization."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnan, lit
from pyspark.sql.types import (
    DateType,
    DayTimeIntervalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from racelake.functions.values import (
    MICROS_PER_SECOND,
    duration_seconds,
    nan_to_null,
    timestamp_text,
    to_utc_ntz,
)

# Exports store durations as integer microseconds in columns with this suffix.
DURATION_SUFFIX = "_us"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots are not parsed as nested fields."""
    return col("`" + name.replace("`", "``") + "`")


def _normalize_column(field: StructField, existing_names: Sequence[str]) -> Column:
    value, name = quoted_col(field.name), field.name
    match field.dataType:
        case FloatType() | DoubleType():
            value = nan_to_null(value)
        case DayTimeIntervalType():
            value = duration_seconds(value)
        case IntegralType() if name.endswith(DURATION_SUFFIX):
            value = value / MICROS_PER_SECOND
            name = name.removesuffix(DURATION_SUFFIX)
            name = f"{name}_s" if name in existing_names else name
        case TimestampNTZType():
            value = timestamp_text(value)
        case TimestampType():
            value = concat(timestamp_text(to_utc_ntz(value)), lit("+00:00"))
        case DateType():
            value = value.cast("string")
    return value.alias(name)


def normalize_frame(df: DataFrame) -> DataFrame:
    """Convert each column by data type: NaN to null, durations to seconds, timestamps to ISO strings.

    Microsecond duration columns have their suffix removed, so ``elapsed_us`` becomes ``elapsed``.
    """
    fields = df.schema.fields
    return df.select(
        *(
            _normalize_column(field, [other.name for other in fields])
            for field in fields
        )
    )


def select_available(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the requested ``columns`` that exist in ``df``, in the requested order."""
    available = set(df.columns)
    return df.select(*(quoted_col(name) for name in columns if name in available))


def drop_missing_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is null or NaN. Return ``df`` unchanged if it has no such column."""
    if key not in df.columns:
        return df
    is_not_null = quoted_col(key).isNotNull()
    is_float = isinstance(df.schema[key].dataType, (FloatType, DoubleType))
    return df.filter(is_not_null & ~isnan(quoted_col(key)) if is_float else is_not_null)
