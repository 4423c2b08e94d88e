"""Parse the session provider's raw export files, whose columns vary from file to file.

Each file is unquoted CSV with a header row. Types are inferred from the format of each value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    forall,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from racelake.functions.json_text import to_json_string
from racelake.functions.reuse import bind_once, evaluate_once, prebuilt
from racelake.functions.values import SECONDS_PER_DAY, SECONDS_PER_HOUR
from racelake.operators.documents import TYRE_FIELDS

LAPS_KIND = "laps"
WEATHER_KIND = "weather"

_NULL_MARKERS = ("", "NaN", "NaT")
_TEXT_COLUMNS = ("Driver", "DriverNumber", "Compound")
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DURATION_PATTERN = rf"\A[0-9]+ days {_TIME_PATTERN}"
_TIMESTAMP_PATTERN = rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_TIME_PATTERN}"
_FILE_KEY_PATTERN = r"\A([0-9]{4})/([^/]+)/([^/]+)/([^/]+)\.csv\z"


def session_files(objects: DataFrame) -> DataFrame:
    """Build the ``session_files`` table from objects keyed ``<season>/<circuit_id>/<session_code>/<kind>.csv``."""
    names = ("season", "circuit_id", "session_code", "kind")
    parts = (
        regexp_extract("object_key", _FILE_KEY_PATTERN, group).alias(name)
        for group, name in enumerate(names, 1)
    )
    files = objects.filter(col("object_key").rlike(_FILE_KEY_PATTERN)).select(
        "series_id", *parts, "content"
    )
    return files.withColumn("season", col("season").try_cast("int"))


def _parse_duration_seconds(text: Column) -> Column:
    """Parse 'D days HH:mm:ss.ffffff' into seconds; null for any other format."""

    def to_seconds(parts: Column) -> Column:
        days, hours, minutes, seconds = (
            get(parts, index).try_cast("decimal(24,6)") for index in range(4)
        )
        return (
            days * SECONDS_PER_DAY + hours * SECONDS_PER_HOUR + minutes * 60 + seconds
        ).cast("double")

    return when(
        text.rlike(_DURATION_PATTERN), bind_once(split(text, " days |:"), to_seconds)
    )


def _to_json_value(name: Column, text: Column) -> Column:
    iso_text = replace(replace(text, lit(" "), lit("T")), lit(".000000"))
    typed_value = (
        when(text.isin(*_NULL_MARKERS), "null")
        .when(name.isin(*_TEXT_COLUMNS), None)
        .when(
            text.rlike(_NUMBER_PATTERN),
            regexp_replace(text, r"\A(-?)0+(?=[0-9])", "$1"),
        )
        .when(text.isin("True", "False"), lower(text))
        .when(text.rlike(_TIMESTAMP_PATTERN), concat(lit('"'), iso_text, lit('"')))
        .otherwise(_parse_duration_seconds(text).cast("string"))
    )
    return coalesce(typed_value, to_json_string(text))


def _get_field(row: Column, name: str) -> Column:
    """Return the row's raw value for column ``name``; null if the file has no such column."""
    return get(row, array_position("names", name).cast("int") - 1)


@prebuilt
def _encode_records() -> Column:
    def encode_row(row: Column) -> Column:
        def encode_field(field: Column) -> Column:
            return concat(
                field["quoted"],
                lit(":"),
                _to_json_value(field["name"], get(row, field["place"])),
            )

        return concat(
            lit("{"), array_join(transform("kept", encode_field), ","), lit("}")
        )

    return transform("rows", encode_row)


def parse_files(exports: DataFrame) -> DataFrame:
    """Parse each file, adding a ``readable`` flag, the selected ``fields`` and its ordered JSON ``records``.

    Laps files keep only their tyre columns and drop rows with a missing lap number. Other files keep everything.
    ``compounds`` lists the distinct compounds in the records, and ``last_time`` is the session time of the last record.
    """
    lines = transform(split("content", r"\r?\n"), lambda line: split(line, ","))
    split_df = exports.withColumn("lines", evaluate_once(lines)).withColumn(
        "names", evaluate_once(get("lines", 0))
    )
    rows = F.slice("lines", 2, greatest(size("lines") - 2, lit(0)))
    is_laps = col("kind") == LAPS_KIND
    width = size("names")

    def should_keep_row(row: Column) -> Column:
        return ~(
            is_laps
            & coalesce(_get_field(row, "LapNumber").isin(*_NULL_MARKERS), lit(False))
        )

    def to_field_spec(name: Column) -> Column:
        index = array_position("names", name).cast("int") - 1
        return struct(
            name.alias("name"),
            to_json_string(name).alias("quoted"),
            index.alias("place"),
        )

    widths_match = forall(rows, lambda row: size(row) == width)
    fields = when(
        is_laps, array_intersect(lit([*TYRE_FIELDS.values()]), "names")
    ).otherwise(col("names"))
    validated_df = split_df.withColumns(
        {
            "readable": col("content").endswith("\n")
            & (size(array_distinct("names")) == width)
            & widths_match,
            "fields": fields,
            "rows": F.filter(rows, should_keep_row),
        }
    ).withColumn("kept", evaluate_once(transform("fields", to_field_spec)))
    compounds = array_compact(
        transform("rows", lambda row: _get_field(row, "Compound"))
    )
    return validated_df.select(
        *exports.columns,
        "readable",
        "fields",
        when(col("readable"), _encode_records()).alias("records"),
        sort_array(array_except(compounds, lit(list(_NULL_MARKERS)))).alias(
            "compounds"
        ),
        when(
            ~is_laps,
            _parse_duration_seconds(
                _get_field(try_element_at("rows", lit(-1)), "Time")
            ),
        ).alias("last_time"),
    )
