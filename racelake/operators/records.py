"""Parse results, pit stops and lap timings into typed rows.

The *latest* records of a race are those on its current pages, deduplicated by key, whether or not the
download is complete. If pages overlap or a record is listed twice, the last occurrence is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    posexplode,
    shiftleft,
)

from racelake.functions.parsing import canonical_int, clock_ms, exact_points
from racelake.functions.reuse import prebuilt
from racelake.keys import ENTRANT_KEY, RACE_KEY
from racelake.operators.pages import current_pages
from racelake.operators.rows import deduplicate_sorted, shuffle_join
from racelake.sources.datasets import LAPS, PIT_STOPS, RESULTS, Endpoint


@dataclass(frozen=True)
class FieldSpec:
    """A column's JSON path within a record and the optional parser for its string value."""

    path: str
    read: Callable[[Column], Column] | None = None
    # Timings are nested under laps, so their lap number comes from the parent lap.
    on_lap: bool = False

    @prebuilt
    def value(self) -> Column:
        """Extract and parse the field from an exploded ``record`` or its parent lap ``fragment``."""
        raw_value = col(f"{'fragment' if self.on_lap else 'record'}.{self.path}")
        return self.read(raw_value) if self.read else raw_value


@dataclass(frozen=True)
class RecordType:
    """A record type's endpoint, unique key within a race and available columns."""

    endpoint: Endpoint
    key: tuple[str, ...]
    fields: Mapping[str, FieldSpec]

    def select(self, columns: Sequence[str]) -> dict[str, FieldSpec]:
        """Return the field specs for the key columns and ``columns``."""
        return {name: self.fields[name] for name in (*self.key, *columns)}

    def key_texts(self) -> list[str]:
        """Return the names of the columns that hold the raw strings of the numeric key fields."""
        return [f"{name}_text" for name in self.key if self.fields[name].read]


RESULT = RecordType(
    RESULTS,
    key=("driver_id",),
    fields={
        "driver_id": FieldSpec("Driver.driverId"),
        "family_name": FieldSpec("Driver.familyName"),
        "constructor_id": FieldSpec("Constructor.constructorId"),
        "car_number": FieldSpec("number"),
        "status": FieldSpec("status"),
        "grid": FieldSpec("grid", canonical_int),
        "position": FieldSpec("position", canonical_int),
        "position_text": FieldSpec("position"),
        "laps": FieldSpec("laps", canonical_int),
        "race_ms": FieldSpec(
            "Time.millis", lambda text: canonical_int(text).cast("bigint")
        ),
        "points": FieldSpec("points", exact_points),
        "points_text": FieldSpec("points"),
        "fastest_lap_ms": FieldSpec("FastestLap.Time.time", clock_ms),
    },
)

STOP = RecordType(
    PIT_STOPS,
    key=("driver_id", "stop_no"),
    fields={
        "driver_id": FieldSpec("driverId"),
        "stop_no": FieldSpec("stop", canonical_int),
        "stop_no_text": FieldSpec("stop"),
        "lap": FieldSpec("lap", canonical_int),
        "time_of_day": FieldSpec("time"),
        "duration_ms": FieldSpec("duration", clock_ms),
    },
)

TIMING = RecordType(
    LAPS,
    key=("driver_id", "lap"),
    fields={
        "driver_id": FieldSpec("driverId"),
        "lap": FieldSpec("number", canonical_int, on_lap=True),
        "lap_text": FieldSpec("number", on_lap=True),
        "position": FieldSpec("position", canonical_int),
        "position_text": FieldSpec("position"),
        "time_ms": FieldSpec("time", clock_ms),
        "time_text": FieldSpec("time"),
    },
)


def _struct_ddl(paths: Sequence[str]) -> str:
    subpaths_by_field: dict[str, list[str]] = {}
    for name, _, subpath in (path.partition(".") for path in paths):
        subpaths_by_field.setdefault(name, []).extend([subpath] if subpath else [])
    field_ddls = (
        f"{name} {_struct_ddl(subpaths) if subpaths else 'STRING'}"
        for name, subpaths in subpaths_by_field.items()
    )
    return f"STRUCT<{', '.join(field_ddls)}>"


def build_race_schema(record_type: RecordType, *columns: str) -> str:
    """Build the minimal race schema for the key and ``columns``, since Spark cannot prune the JSON schema here."""
    record_ddl = _struct_ddl(
        [
            field.path
            for field in record_type.select(columns).values()
            if not field.on_lap
        ]
    )
    if record_type is TIMING:
        record_ddl = f"STRUCT<number STRING, Timings ARRAY<{record_ddl}>>"
    return f"{record_type.endpoint.children} ARRAY<{record_ddl}>"


def explode_records(
    pages: DataFrame, record_type: RecordType, *columns: str
) -> DataFrame:
    """Explode each page's ``race`` into one row per record, with the page's columns, the key and ``columns``.

    ``slot`` increases with the record's position on its page.
    """

    def extract_fields(on_lap: bool) -> dict[str, Column]:
        return {
            name: field.value()
            for name, field in record_type.select(columns).items()
            if field.on_lap == on_lap
        }

    children = posexplode(f"race.{record_type.endpoint.children}")
    if record_type is TIMING:
        records = (
            pages.select("*", children.alias("lap_slot", "fragment"))
            .withColumns(extract_fields(on_lap=True))
            .select("*", posexplode("fragment.Timings").alias("slot", "record"))
            .withColumn(
                "slot", shiftleft(col("lap_slot").cast("bigint"), 32) + col("slot")
            )
            .drop("lap_slot", "fragment")
        )
    else:
        records = pages.select("*", children.alias("slot", "record"))
    return records.withColumns(extract_fields(on_lap=False)).drop("race", "record")


def record_pages(
    responses: DataFrame, record_type: RecordType, *columns: str
) -> DataFrame:
    """Return the current pages, decoding only the fields needed for the key and ``columns``."""
    pages = current_pages(
        responses, record_type.endpoint, build_race_schema(record_type, *columns)
    )
    return pages.select(
        *RACE_KEY,
        "circuit_id",
        "page_offset",
        "response_id",
        "next_offset",
        "is_last",
        "race",
    )


def has_key(record_type: RecordType) -> Column:
    """Check that all key columns of an exploded record are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in record_type.key))


def deduplicate_records(
    pages: DataFrame, record_type: RecordType, *columns: str
) -> DataFrame:
    """Return the latest record per key from the output of ``record_pages``, partitioned by race and driver.

    A driver has few records per race regardless of race size, and this partitioning lets results,
    stops and timings join on that key without another shuffle.
    """
    records = explode_records(pages, record_type, *columns).filter(has_key(record_type))
    latest = deduplicate_sorted(
        records, ENTRANT_KEY, record_type.key[-1], desc("page_offset"), desc("slot")
    )
    return latest.select(*RACE_KEY, *record_type.key, "circuit_id", *columns)


def latest_results(responses: DataFrame, *columns: str) -> DataFrame:
    """Return one row per race and ``driver_id``, with the requested ``RESULT`` columns."""
    return deduplicate_records(
        record_pages(responses, RESULT, *columns), RESULT, *columns
    )


def latest_stops(responses: DataFrame, *columns: str) -> DataFrame:
    """Return one row per race, ``driver_id`` and ``stop_no``, with the requested ``STOP`` columns."""
    return deduplicate_records(record_pages(responses, STOP, *columns), STOP, *columns)


def latest_timings(responses: DataFrame, *columns: str) -> DataFrame:
    """Return one row per race, ``driver_id`` and ``lap``, with the requested ``TIMING`` columns."""
    return deduplicate_records(
        record_pages(responses, TIMING, *columns), TIMING, *columns
    )


def unit_timings(responses: DataFrame, rounds: DataFrame, *columns: str) -> DataFrame:
    """Return the ``latest_timings`` for each unit in ``rounds``, with the unit's ``circuit_id``.

    Units are joined before pages are exploded, when there are 100x fewer rows. Two units can map to the same race.
    """
    units_by_race = rounds.groupBy(*RACE_KEY).agg(
        collect_list("circuit_id").alias("circuit_id")
    )
    pages = shuffle_join(
        record_pages(responses, TIMING, *columns).drop("circuit_id"),
        units_by_race,
        RACE_KEY,
    )
    return deduplicate_records(pages, TIMING, *columns).withColumn(
        "circuit_id", explode("circuit_id")
    )
