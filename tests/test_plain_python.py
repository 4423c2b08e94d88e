"""Check queries that are hard to express in SQL against Python reference implementations on the sample tables."""

from __future__ import annotations

import json
import math
import re
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from racelake.plans import ingestion
from tests.builders import collect_sorted_rows

TYRE_COLUMNS = (
    "Driver",
    "DriverNumber",
    "LapNumber",
    "Stint",
    "Compound",
    "TyreLife",
    "FreshTyre",
)
MISSING_VALUES = {"", "NaN", "NaT"}


def read_distinct_rows(data_dir, table):
    return list(
        {
            tuple(row.values()): row
            for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        }.values()
    )


def get_unit_key(row):
    return row["series_id"], row["season"], row["circuit_id"]


def parse_json_object(text):
    try:
        value = json.loads(
            text or "", parse_int=str, parse_float=str, parse_constant=int
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_nested_value(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def integer(text):
    return (
        int(text)
        if isinstance(text, str) and re.fullmatch(" *[+-]?[0-9]{1,9} *", text)
        else None
    )


def assert_rows_match(df, expected, num_key_columns):
    actual = {
        row[:num_key_columns]: row[num_key_columns:]
        for row in collect_sorted_rows(df, "*")
    }
    assert len(actual) == len(expected) > 0
    for row in expected:
        values = [
            pytest.approx(value) if isinstance(value, float) else value
            for value in row[num_key_columns:]
        ]
        assert list(actual[row[:num_key_columns]]) == values, row


def compute_file_metrics(content, is_tyres):
    header, *rows = [line.split(",") for line in re.split("\r?\n", content)[:-1]] or [
        []
    ]
    if (
        not content.endswith("\n")
        or len(set(header)) < len(header)
        or any(len(row) != len(header) for row in rows)
    ):
        return ("unreadable",)
    columns = [name for name in TYRE_COLUMNS if name in header] if is_tyres else header
    records = [{name: row[header.index(name)] for name in columns} for row in rows]
    records = [
        record
        for record in records
        if not (is_tyres and record.get("LapNumber") in MISSING_VALUES)
    ]
    if not (columns if is_tyres else records):
        return ("no_tyre_columns" if is_tyres else "no_weather",)
    metrics = (
        "written",
        ",".join(columns),
        len(records),
        sum(v in MISSING_VALUES for r in records for v in r.values()),
    )
    if is_tyres:
        return *metrics, "|".join(
            sorted({record.get("Compound", "") for record in records} - MISSING_VALUES)
        )
    time_match = re.fullmatch(
        r"(\d+) days (\d\d):(\d\d):(\d\d(?:\.\d{6})?)", records[-1].get("Time", "")
    )
    return (
        *metrics,
        None,
        time_match
        and math.sumprod(map(float, time_match.groups()), (86_400, 3600, 60, 1)),
    )


def test_ingest_provider_files_matches_reference(spark, sample_dir):
    watchlist_keys = {
        (row["series_id"], season, row["circuit_id"])
        for row in read_distinct_rows(sample_dir, "watchlist")
        for season in range(
            max(row["first_season"] or 0, 2018),
            min(row["last_season"] or 2025, 2025) + 1,
        )
    }
    race_keys = {
        get_unit_key(row)
        for row in read_distinct_rows(sample_dir, "session_meta")
        if row["session_code"] == "R"
    }
    expected = []
    for row in read_distinct_rows(sample_dir, "session_files"):
        if get_unit_key(row) in watchlist_keys and row["session_code"] == "R":
            metrics = (
                compute_file_metrics(row["content"], row["kind"] == "laps")
                if get_unit_key(row) in race_keys
                else ("no_session",)
            )
            expected.append(
                (
                    row["kind"].replace("laps", "tyres"),
                    *get_unit_key(row),
                    *metrics,
                    *[None] * 5,
                )[:10]
            )
    assert_rows_match(ingestion.ingest_provider_files(spark, sample_dir), expected, 4)


def compute_driver_metrics(driver_id, driver_number, payloads):
    def get_first_race_records(dataset, records_field):
        return (
            get_nested_value(
                (
                    get_nested_value(payloads[dataset], "MRData", "RaceTable", "Races")
                    or [None]
                )[0],
                records_field,
            )
            or []
        )

    stop_count = timed_lap_count = best_lap_ms = compounds = mean_track_temp = (
        rained
    ) = None
    if "pit_stops" in payloads:
        driver_records = [
            stop
            for stop in get_first_race_records("pit_stops", "PitStops")
            if stop.get("driverId") == driver_id
        ]
        stop_count = len(
            {integer(stop.get("stop")) for stop in driver_records} - {None}
        )
    if "laps" in payloads:
        raw_times_by_lap = {
            integer(lap.get("number")): timing.get("time") or ""
            for lap in payloads["laps"].get("Laps") or []
            for timing in lap.get("Timings") or []
            if timing.get("driverId") == driver_id
            and integer(lap.get("number")) is not None
        }
        split_times = [
            text.split(":")
            for text in raw_times_by_lap.values()
            if re.fullmatch(r"\d\d?(:\d\d){0,2}\.\d{3}", text)
        ]
        lap_times_ms = [
            round(1000 * sum(float(part) * 60**n for n, part in enumerate(parts[::-1])))
            for parts in split_times
        ]
        timed_lap_count = len(lap_times_ms)
        best_lap_ms = min(lap_times_ms, default=None)
    if "tyres" in payloads:
        driver_records = [
            r
            for r in payloads["tyres"].get("laps") or []
            if driver_number is not None and r.get("DriverNumber") == driver_number
        ]
        compounds = "|".join(
            sorted({record.get("Compound") for record in driver_records} - {None})
        )
    if "weather" in payloads:
        readings = payloads["weather"].get("weather") or []
        track_temps = list(
            filter(
                math.isfinite,
                (float(reading.get("track_temp") or "nan") for reading in readings),
            )
        )
        mean_track_temp = fmean(track_temps) if track_temps else None
        rained = any(r.get("raining") is True for r in readings)
    return stop_count, timed_lap_count, best_lap_ms, compounds, mean_track_temp, rained


def assemble_complete_calendar(responses):
    pages = {}
    for row in sorted(responses, key=lambda row: (row["attempt"], row["response_id"])):
        if (
            row["http_status"] == 200
            and row["error"] is None
            and (page := parse_json_object(row["body"])) is not None
        ):
            defaults = {"total": 0, "offset": row["page_offset"], "limit": 100}
            raw_cursor = {
                name: get_nested_value(page, "MRData", name) for name in defaults
            }
            cursor = [
                defaults[name] if text is None else integer(text)
                for name, text in raw_cursor.items()
            ]
            if None not in cursor:
                pages[row["page_offset"]] = (
                    *cursor,
                    get_nested_value(page, "MRData", "RaceTable", "Races"),
                )
    races, request_offset = [], 0
    while request_offset in pages and pages[request_offset][3] is not None:
        total, offset, limit, page_races = pages[request_offset]
        races += page_races
        if offset + limit >= total:
            return races
        request_offset = offset + limit if offset + limit > request_offset else None
    return None


def classify_calendar_change(previous, current):
    if None in (previous, current):
        return "restored" if current else "dropped"
    return (
        "moved"
        if previous[2] != current[2]
        else "renamed" if previous[1] != current[1] else "renumbered"
    )
