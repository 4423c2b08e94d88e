"""Build typed tables and a per-driver race summary using only the landed documents."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    get,
    lit,
    posexplode,
    sort_array,
    when,
)

from racelake.functions.json_text import decode_json, is_well_formed
from racelake.functions.reuse import evaluate_once
from racelake.functions.values import finite
from racelake.keys import UNIT_KEY
from racelake.operators import records
from racelake.operators.documents import TYRE_FIELDS
from racelake.operators.rows import first_per_key
from racelake.runtime import run_together
from racelake.sources.datasets import build_response_schema, extract_races
from racelake.sources.objects import filter_document_objects
from racelake.sources.warehouse import save_table

DRIVER_KEY = [*UNIT_KEY, "driver_id"]

# Data types of the non-string tyre columns and of the fields usually present in a weather record.
_TYRE_TYPES = {
    "lap_number": "double",
    "stint": "double",
    "tyre_life": "double",
    "fresh_tyre": "boolean",
}
_WEATHER_TYPES = {
    "elapsed": "double",
    "observed_at": "timestamp_ntz",
    "air_temp": "double",
    "track_temp": "double",
    "humidity": "double",
    "wind_speed": "double",
    "raining": "boolean",
    "note": "string",
}


def _decode_documents(objects: DataFrame, dataset: str, schema: str) -> DataFrame:
    document = evaluate_once(decode_json(col("content"), schema))
    return filter_document_objects(objects, dataset).select(
        *UNIT_KEY, document.alias("document")
    )


def _extract_service_records(
    objects: DataFrame, record_type: records.RecordType, *columns: str
) -> DataFrame:
    """Return one row per unit and record key, deduplicated by keeping the last occurrence."""
    schema = records.build_race_schema(record_type, *columns)
    race = col("document")
    if record_type is not records.TIMING:
        schema = build_response_schema(schema)
        race = get(extract_races(race), 0)
    races = _decode_documents(objects, record_type.endpoint.dataset, schema).select(
        *UNIT_KEY, race.alias("race")
    )
    exploded = records.explode_records(races, record_type, *columns).filter(
        records.has_key(record_type)
    )
    return first_per_key(exploded, [*UNIT_KEY, *record_type.key], desc("slot")).drop(
        "slot"
    )


def _extract_session_records(
    objects: DataFrame,
    dataset: str,
    array_field: str,
    field_names: Mapping[str, str],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Return one typed row per record. ``field_names`` maps each output column to its field in the document."""

    def cast_column(name: str) -> Column:
        raw_value = col(f"record.{field_names[name]}")
        data_type = column_types.get(name, "string")
        return (
            (
                when(raw_value.isin("true", "false"), raw_value)
                if data_type == "boolean"
                else raw_value
            )
            .try_cast(data_type)
            .alias(name)
        )

    schema = f"{array_field} ARRAY<STRUCT<{', '.join(f'{name} STRING' for name in field_names.values())}>>"
    exploded = posexplode(f"document.{array_field}").alias("record_index", "record")
    return (
        _decode_documents(objects, dataset, schema)
        .select(*UNIT_KEY, exploded)
        .select(*UNIT_KEY, "record_index", *map(cast_column, field_names))
    )


def build_lake_tables(objects: DataFrame, root: str) -> dict[str, DataFrame]:
    """Rebuild the ``<root>/lake_<name>`` tables from ``objects``, partitioned by season; return them keyed by name.

    In addition to the five record tables, ``documents`` lists the well-formed documents and ``quarantine`` holds the rest.
    """
    landed = filter_document_objects(objects)
    is_readable = is_well_formed(col("content"))
    weather_fields = {name: name for name in _WEATHER_TYPES}
    tables = {
        "results": _extract_service_records(
            objects, records.RESULT, "constructor_id", "car_number", "grid", "position"
        ),
        "stops": _extract_service_records(objects, records.STOP, "lap", "duration_ms"),
        "timings": _extract_service_records(
            objects, records.TIMING, "position", "time_ms"
        ),
        "tyres": _extract_session_records(
            objects, "tyres", "laps", TYRE_FIELDS, _TYRE_TYPES
        ),
        "weather": _extract_session_records(
            objects, "weather", "weather", weather_fields, _WEATHER_TYPES
        ),
        "documents": landed.filter(is_readable).select(*UNIT_KEY, "dataset"),
        "quarantine": landed.filter(~is_readable).select(
            *UNIT_KEY, "dataset", "object_key", "content"
        ),
    }
    save_tasks = (
        partial(save_table, df, root, f"lake_{name}", "season")
        for name, df in tables.items()
    )
    return dict(zip(tables, run_together(objects.sparkSession, *save_tasks)))


def build_driver_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich each result with stop, lap, tyre and weather metrics. A metric is null if its source document is missing."""
    landed_datasets = (
        tables["documents"].groupBy(*UNIT_KEY).agg(collect_set("dataset").alias("held"))
    )
    weather = (
        tables["weather"]
        .groupBy(*UNIT_KEY)
        .agg(
            avg(finite(col("track_temp"))).alias("mean_track_temp"),
            bool_or("raining").alias("rained"),
        )
    )
    compounds = array_join(sort_array(collect_set("compound")), "|").alias("compounds")
    tyres = (
        tables["tyres"]
        .groupBy(*UNIT_KEY, col("driver_number").alias("car_number"))
        .agg(compounds)
    )
    stops = tables["stops"].groupBy(*DRIVER_KEY).agg(count("*").alias("stops"))
    laps = (
        tables["timings"]
        .groupBy(*DRIVER_KEY)
        .agg(
            count("time_ms").alias("timed_laps"), F.min("time_ms").alias("best_lap_ms")
        )
    )

    def coalesce_if_landed(dataset: str, name: str, default: object) -> Column:
        return when(
            array_contains("held", dataset), coalesce(name, lit(default))
        ).alias(name)

    joined = (
        tables["results"]
        .join(landed_datasets.join(weather, UNIT_KEY, "left"), UNIT_KEY)
        .join(tyres, [*UNIT_KEY, "car_number"], "left")
    )
    return (
        joined.join(stops, DRIVER_KEY, "left")
        .join(laps, DRIVER_KEY, "left")
        .select(
            *DRIVER_KEY,
            "constructor_id",
            "position",
            coalesce_if_landed("pit_stops", "stops", 0),
            coalesce_if_landed("laps", "timed_laps", 0),
            "best_lap_ms",
            coalesce_if_landed("tyres", "compounds", ""),
            "mean_track_temp",
            coalesce_if_landed("weather", "rained", False),
        )
    )
