from __future__ import annotations

import json
from math import inf, nan

from pyspark.sql.functions import lit

from racelake.keys import SESSION_KEY
from racelake.operators import documents, sessions
from racelake.operators.normalize import normalize_frame
from racelake.operators.rows import add_record_index
from tests.builders import (
    at,
    make_df,
    make_lap_row,
    collect_sorted_rows,
    session,
    units,
    make_weather_row,
)


def make_session_headers(spark):
    circuits = make_df(
        spark, "circuits", [{"circuit_id": "vale", "circuit_name": "São Vale"}]
    )
    return documents.session_header(
        make_df(spark, "session_meta", [session(event_date=at(3600))] * 2), circuits
    )


def run_tyre_export(spark, laps_df):
    [(status, document_json)] = collect_sorted_rows(
        documents.tyre_documents(
            units(spark, "vale"), make_session_headers(spark), laps_df
        ),
        "status",
        "document",
    )
    return status, document_json and json.loads(document_json)


def test_normalize_frame_converts_columns_by_data_type(spark):
    df = spark.sql(
        """SELECT float('nan') AS `wind.gust`, 'nan' AS note, INTERVAL '1 00:01:30.5' DAY TO SECOND AS clock,
            1500000L AS wait_us, 2000000L AS gap_us, 'wide' AS gap, DATE '2024-03-10' AS day,
            TIMESTAMP '2024-03-10 02:30:00Z' AS zoned, true AS raining"""
    )
    assert normalize_frame(df).first().asDict() == {
        "wind.gust": None,
        "note": "nan",
        "clock": 86490.5,
        "wait": 1.5,
        "gap_s": 2.0,
        "gap": "wide",
        "day": "2024-03-10",
        "zoned": "2024-03-10T02:30:00+00:00",
        "raining": True,
    }


def test_weather_document_preserves_export_order_and_input_columns(spark):
    first = make_weather_row(60, air_temp=nan, elapsed_us=1_500_000)
    second = make_weather_row(0.25, air_temp=inf, note="🌧")
    weather_df = make_df(
        spark,
        "session_weather",
        [second, first, first, make_weather_row(0, session_code="Q")],
    )
    weather_df = weather_df.select(
        *documents.ROW_KEY,
        "elapsed_us",
        "observed_at",
        "air_temp",
        "note",
        lit(3).alias("gust.max"),
    )
    documents_df = documents.weather_documents(
        units(spark, "vale", "dune"), make_session_headers(spark), weather_df
    )
    no_session_row, (_, document_json) = collect_sorted_rows(
        documents_df, "status", "document"
    )
    assert no_session_row == ("no_session", None)
    assert document_json == (
        '{"season":2024,"grand_prix":"Vale","circuit":"São Vale","session":"R","session_name":null,"event_name":null,'
        '"location":null,"event_date":"2024-03-10 02:30:00","weather_records":2,"weather":['
        '{"elapsed":1.5,"observed_at":"2024-03-10T01:31:00","air_temp":null,"note":null,"gust.max":3},'
        '{"elapsed":null,"observed_at":"2024-03-10T01:30:00.250000","air_temp":"Infinity","note":"🌧","gust.max":3}]}'
    )


def test_tyre_document_drops_rows_without_lap_number_before_listing_compounds(spark):
    rows = [
        make_lap_row(n, compound=name)
        for n, name in [(1, "SOFT"), (2, None), (3, "HARD"), (3, "SOFT"), (nan, "WET")]
    ]
    _, document = run_tyre_export(spark, make_df(spark, "session_laps", rows))
    assert (document["lap_records"], document["compounds"]) == (4, ["HARD", "SOFT"])
    assert list(document["laps"][0]) == [
        "Driver",
        "DriverNumber",
        "LapNumber",
        "Stint",
        "Compound",
        "TyreLife",
        "FreshTyre",
    ]


def test_tyre_document_handles_missing_columns(spark):
    laps_df = make_df(
        spark, "session_laps", [make_lap_row(nan, stint=nan, compound="SOFT")]
    )
    _, document = run_tyre_export(
        spark, laps_df.select(*documents.ROW_KEY, "team", "stint", "driver_number")
    )
    assert (document["compounds"], document["laps"]) == (
        [],
        [{"DriverNumber": "7", "Stint": None}],
    )
    assert run_tyre_export(spark, laps_df.select(*documents.ROW_KEY, "team")) == (
        "no_tyre_columns",
        None,
    )


def test_empty_session_has_tyre_document_but_no_weather_document(spark):
    status, document = run_tyre_export(spark, make_df(spark, "session_laps", []))
    assert (status, document["lap_records"], document["laps"]) == ("written", 0, [])
    documents_df = documents.weather_documents(
        units(spark, "vale"),
        make_session_headers(spark),
        make_df(spark, "session_weather", []),
    )
    assert collect_sorted_rows(documents_df, "status", "document") == [
        ("no_weather", None)
    ]


def test_record_index_is_contiguous_across_blocks(spark):
    row_indices = [-(2**40), -1, 0, 32_767, 32_768, 32_769, 2**40]
    rows = [
        make_weather_row(0, row_idx=row_idx, session_code=code)
        for row_idx in row_indices * 2
        for code in "QR"
    ]
    indexed_df = add_record_index(make_df(spark, "session_weather", rows), SESSION_KEY)
    expected = [
        (code, row_idx, index)
        for code in "QR"
        for index, row_idx in enumerate(row_indices)
    ]
    assert (
        collect_sorted_rows(indexed_df, "session_code", "row_idx", "record_index")
        == expected
    )


def test_as_of_join_matches_latest_reading_within_tolerance_across_hour_boundary(spark):
    rows = [
        make_weather_row(1700, air_temp=1.0),
        make_weather_row(1700, air_temp=2.0),
        make_weather_row(2500, air_temp=None),
    ]
    lap_starts = {1: 1699.999999, 2: 1700, 3: 2000, 4: 2000.000001, 5: 2501}
    laps_df = make_df(
        spark,
        "session_laps",
        [
            *(make_lap_row(n, lap_start_at=at(s)) for n, s in lap_starts.items()),
            make_lap_row(6),
        ],
    )
    readings_df = sessions.weather_readings(make_df(spark, "session_weather", rows))
    joined_df = sessions.with_weather(
        sessions.car_laps(laps_df), readings_df, "air_temp"
    )
    actual = [
        weather
        for _, weather in collect_sorted_rows(joined_df, "lap_number", "weather")
    ]
    assert actual == [
        None,
        (at(1700), 2.0),
        (at(1700), 2.0),
        None,
        (at(2500), None),
        None,
    ]
