"""Edge-case tests for valid but unusual response bodies and exports. All data is synthetic."""

from __future__ import annotations

import json
import math
import random
from statistics import median

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from racelake import Lake
from racelake.functions.json_text import decode_json
from racelake.jobs import ingest
from racelake.models import lap_time
from racelake.operators import documents, laps, records
from racelake.operators.pages import classify_responses
from racelake.operators.rows import exact_median
from racelake.plans import lap_records
from racelake.sources.datasets import RESULTS
from racelake.sources.tables import RACE_SCHEMA, SESSION_SCHEMA
from tests.builders import (
    SESSION,
    make_calendar_page,
    make_df,
    make_response,
    collect_sorted_rows,
    session,
    make_tables,
    units,
    write_tables,
)


def make_raw_page(field_name, raw_json, **columns):
    return make_response(
        f'{{"MRData":{{"RaceTable":{{"Races":[{{"{field_name}":{raw_json}}}]}}}}}}',
        **columns,
    )


def test_unquoted_json_numbers_preserve_original_digits(spark, tmp_path):
    stops_page = make_raw_page(
        "PitStops",
        '[{"driverId":"a","stop":1,"duration":23.410},{"driverId":"a","stop":2.0}]',
    )
    latest_stops_df = records.latest_stops(
        make_df(spark, "pit_stop_pages", [stops_page]), "duration_ms"
    )
    assert collect_sorted_rows(latest_stops_df, "stop_no", "duration_ms") == [
        (1, 23410)
    ]

    timing_json = r'{"driverId":"a \" 1.50,","time":59.870,"fuel":[0.12345678901234567890123,-1E+2,7]}'
    pages = [make_raw_page("Laps", f'[{{"number":1,"Timings":[{timing_json}]}}]')]
    responses_df = make_df(spark, "lap_pages", pages)
    assert collect_sorted_rows(
        records.latest_timings(responses_df, "time_ms"), "driver_id", "time_ms"
    ) == [('a " 1.50,', 59870)]
    assert collect_sorted_rows(laps.merge_lap_pages(responses_df), "timings_json") == [
        (f"[{timing_json}]",)
    ]
    merged_df = lap_records.merge_lap_pages(
        spark, write_tables(tmp_path, lap_pages=pages)
    )
    assert collect_sorted_rows(merged_df, "times") == [("59.870",)]


def test_decodes_large_body_with_decimal_in_last_field(spark):
    large_json = (
        json.dumps({"pad": [{"a": "b\\", "n": n} for n in range(50_000)]})[:-1]
        + ', "last": 1.50}'
    )
    decoded_df = make_df(spark, "x STRING", [{"x": large_json}]).select(
        decode_json(col("x"), "last STRING")
    )
    assert decoded_df.first()[0].last == "1.50"


def test_non_object_array_element_does_not_affect_other_records(spark, tmp_path):
    results_page = make_raw_page(
        "Results",
        '[{"Driver":{"driverId":"a"},"points":2.50},"junk",[],{"Driver":{"driverId":"b"}}]',
    )
    sources = make_tables(
        spark, calendar_pages=[make_calendar_page("vale")], result_pages=[results_page]
    )
    assert collect_sorted_rows(
        classify_responses(sources["result_pages"], RESULTS), "outcome", "records"
    ) == [("ok", 4)]
    latest_results_df = records.latest_results(sources["result_pages"], "points_text")
    assert collect_sorted_rows(latest_results_df, "driver_id", "points_text") == [
        ("a", "2.50"),
        ("b", None),
    ]
    assert collect_sorted_rows(
        ingest.ingest_results(units(spark, "vale"), sources, str(tmp_path)), "records"
    ) == [(4,)]
    assert collect_sorted_rows(
        Lake(spark, str(tmp_path))["results"].read(), "document"
    ) == [(results_page["body"],)]


def test_valid_body_with_trailing_text_is_malformed(spark):
    responses = [
        make_response(make_raw_page("Results", "[]")["body"] + suffix)
        for suffix in ('],"closed":true} junk', '],"x":[{}')
    ]
    classified_df = classify_responses(
        make_df(spark, "result_pages", responses), RESULTS
    )
    assert collect_sorted_rows(classified_df, "outcome") == [("malformed",)] * 2


def test_tyre_documents_accept_provider_column_names(spark):
    schema = f"{SESSION_SCHEMA}, row_idx BIGINT, Compound STRING, LapNumber DOUBLE, Driver STRING"
    rows = [
        {**SESSION, "row_idx": 1, "Compound": "SOFT", "LapNumber": 1, "Driver": "ANA"},
        {**SESSION, "row_idx": 2},
    ]
    headers_df = ingest.build_session_headers(
        make_tables(spark, session_meta=[session()])
    )
    documents_df = documents.tyre_documents(
        units(spark, "vale"), headers_df, make_df(spark, schema, rows)
    )
    document = json.loads(documents_df.first().document)
    assert document["compounds"] == ["SOFT"]
    assert document["laps"] == [{"Driver": "ANA", "LapNumber": 1, "Compound": "SOFT"}]


def test_extreme_lap_count_does_not_materialize_full_array(spark):
    schema = f"{RACE_SCHEMA}, total_laps INT, found ARRAY<INT>"
    races_df = spark.createDataFrame([(1, 2024, "1", 999_999_999, [1, 3])], schema)
    assert [
        row.lap
        for row in laps.missing_laps(
            races_df.withColumn("total_laps", lit(70_000))
        ).collect()
    ] == [
        2,
        *range(4, 70_001),
    ]
    assert laps.expected_laps(races_df).agg(count("*"), F.max("lap")).first() == (
        999_999_999,
        999_999_999,
    )


def test_only_invalid_lap_time_predictions_fall_back_to_first_lap(spark, monkeypatch):
    log_ratios = (math.log(10), math.log(0.1), 1e6, -1e6, math.nan)
    rows = [
        {**SESSION, "lap_number": n, "prediction": log_ratio}
        for n, log_ratio in enumerate(log_ratios)
    ]
    lap_struct = struct(lit(90.0).alias("time_s"))
    schema = (
        f"{SESSION_SCHEMA}, driver_number STRING, lap_number INT, prediction DOUBLE"
    )
    monkeypatch.setattr(lap_time, "with_prediction", lambda model, df, features: df)
    predictions_df = lap_time.predict(
        None,
        make_df(spark, schema, rows).withColumns(
            {"now": lap_struct, "first": lap_struct}
        ),
    )
    assert [
        round(predicted_s)
        for _, predicted_s in collect_sorted_rows(
            predictions_df, "lap_number", "predicted_s"
        )
    ] == [900, 9, 90, 90, 90]


def test_bucketed_median_is_exact(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.randint(-40, 40) / 2 for _ in range(size)] for size in range(1, 30)
    }
    df = make_df(
        spark,
        "k INT, v DOUBLE",
        [{"k": key, "v": value} for key in groups for value in groups[key]],
    )
    assert dict(exact_median(df, ["k"], "v", 3).collect()) == {
        key: median(values) for key, values in groups.items()
    }
