"""Builders for small test inputs. All races, people and payloads are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from racelake import Tables
from racelake.sources.tables import SCHEMAS, UNIT_SCHEMA

# 30 minutes before the DST transition (02:00 to 03:00) in the test session's time zone.
START_TIME = datetime(2024, 3, 10, 1, 30)
UNIT = {"series_id": 1, "season": 2024, "circuit_id": "vale"}
SESSION = {**UNIT, "session_code": "R"}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_id_counter = count(1)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in (column.split() for column in schema.split(", "))
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(
    spark: SparkSession, table_or_schema: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame for an input table name or a DDL schema. Missing columns are null."""
    schema = SCHEMAS.get(table_or_schema, table_or_schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_tables(spark: SparkSession, **rows: Iterable[Mapping]) -> Tables:
    """Build all input tables, leaving unspecified ones empty."""
    return Tables(
        spark, **{name: make_df(spark, name, rows.get(name, [])) for name in SCHEMAS}
    )


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def units(spark: SparkSession, *circuit_ids: str) -> DataFrame:
    return make_df(
        spark,
        UNIT_SCHEMA,
        [{**UNIT, "circuit_id": circuit_id} for circuit_id in circuit_ids],
    )


def collect_sorted_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls last."""
    return sorted(
        (tuple(row) for row in rows.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )


def read_all_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def body(
    races: list | None,
    total: object = 1,
    offset: object = 0,
    limit: object = 100,
    **extra: object,
) -> dict:
    pagination = {
        name: str(v)
        for name, v in {"total": total, "offset": offset, "limit": limit}.items()
        if v is not None
    }
    return {"MRData": {**pagination, **extra, "RaceTable": {"Races": races}}}


def make_response(
    content: dict | str | None, page_offset: int = 0, **columns: object
) -> dict:
    text = (
        json.dumps(content, ensure_ascii=False)
        if isinstance(content, dict)
        else content
    )
    defaults = {
        "response_id": next(_id_counter),
        "round": "1",
        "attempt": 1,
        "fetched_at": START_TIME,
        "http_status": 200,
    }
    return {**UNIT, **defaults, "page_offset": page_offset, "body": text, **columns}


def make_calendar_page(*circuit_ids: str, **columns: object) -> dict:
    """Build a single-page calendar response with one round per circuit, numbered from 1."""
    races = [
        {"round": str(n), "Circuit": {"circuitId": circuit_id}}
        for n, circuit_id in enumerate(circuit_ids, start=1)
    ]
    return make_response(body(races, total=len(races)), **columns)


def result(
    driver_id: str | None,
    position: object = None,
    team: str | None = None,
    **fields: object,
) -> dict:
    return {
        "Driver": {"driverId": driver_id},
        "Constructor": {"constructorId": team},
        "position": position,
        **fields,
    }


def make_results_page(
    *results: dict, header: dict | None = None, **columns: object
) -> dict:
    return make_response(
        body([{**(header or {}), "Results": list(results)}], total=len(results)),
        **columns,
    )


def lap(number: object, *driver_ids: str) -> dict:
    return {
        "number": number,
        "Timings": [
            {"driverId": driver_id, "time": "1:00.000"} for driver_id in driver_ids
        ],
    }


def make_laps_page(
    *laps: dict, offset: int = 0, limit: int = 100, total: int = 1, **columns: object
) -> dict:
    return make_response(
        body([{"Laps": list(laps)}], total, offset, limit), offset, **columns
    )


def make_landed_object(
    dataset: str, circuit_id: str, content: dict | str, season: int = 2024
) -> dict:
    text = content if isinstance(content, str) else json.dumps(content, indent=2)
    key = f"bronze/{dataset}/{season}/{circuit_id}/{dataset}.json"
    return {
        "series_id": 1,
        "object_key": key,
        "modified_at": START_TIME,
        "content": text,
    }


def session(**columns: object) -> dict:
    return {**SESSION, "grand_prix": "Vale", **columns}


def make_lap_row(lap_number: float | None, **columns: object) -> dict:
    return {
        **SESSION,
        "row_idx": next(_id_counter),
        "driver_number": "7",
        "lap_number": lap_number,
        **columns,
    }


def make_weather_row(seconds: float | None, **columns: object) -> dict:
    return {
        **SESSION,
        "row_idx": next(_id_counter),
        "observed_at": None if seconds is None else at(seconds),
        **columns,
    }
