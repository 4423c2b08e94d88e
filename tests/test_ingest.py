from __future__ import annotations

import json

import pytest

from racelake import Lake, Tables, load_table
from racelake.jobs import ingest, resume
from racelake.jobs.typed_tables import build_record_table, quarantine_responses
from racelake.operators import records
from racelake.sources.datasets import DATASETS
from racelake.sources.lake import DocumentStore
from tests.builders import (
    UNIT,
    body,
    make_calendar_page,
    read_all_files,
    make_df,
    lap,
    make_lap_row,
    make_laps_page,
    make_response,
    result,
    make_results_page,
    collect_sorted_rows,
    session,
    make_tables,
    units,
    make_weather_row,
)

DETAIL_COLUMNS = (
    "blocked_by",
    "page_offset",
    "reason",
    "http_status",
    "error",
    "lap_numbers",
)


def make_single_race_sources(spark, marker, **overrides):
    """Build source tables for ingesting all six datasets of one unit, with ``marker`` embedded in each dataset."""
    rows_by_table = {
        "calendar_pages": [make_calendar_page("vale", marker)],
        "result_pages": [make_results_page(result(marker, laps=1))],
        "pit_stop_pages": [make_response(body([{"PitStops": [{"driverId": marker}]}]))],
        "lap_pages": [make_laps_page(lap(1, marker))],
        "session_meta": [session()],
        "session_weather": [make_weather_row(0, note=marker)],
        "session_laps": [make_lap_row(n, driver=marker) for n in range(1, 13)],
    }
    return make_tables(spark, **{**rows_by_table, **overrides})


def read_stored_documents(spark, root, dataset):
    rows = collect_sorted_rows(
        Lake(spark, str(root))[dataset].read(), "part", "document"
    )
    return [json.loads(text) for _, text in rows]


def test_rerun_overwrites_mutable_datasets_and_skips_laps_and_tyres(spark, tmp_path):
    first_report_df = ingest.ingest_datasets(
        DATASETS,
        units(spark, "vale"),
        make_single_race_sources(spark, "first"),
        str(tmp_path),
    )
    assert set(collect_sorted_rows(first_report_df, "status")) == {("written",)}
    immutable_files = {
        name: read_all_files(tmp_path / name)
        for name in ("laps", "tyres", "tyre_previews")
    }

    second_report_df = ingest.ingest_datasets(
        DATASETS,
        units(spark, "vale"),
        make_single_race_sources(spark, "second"),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        second_report_df.filter("status = 'already_landed'"), "dataset"
    ) == [("laps",), ("tyres",)]
    assert load_table(spark, str(tmp_path), "ingest_report").count() == len(DATASETS)
    assert {
        name: read_all_files(tmp_path / name) for name in immutable_files
    } == immutable_files
    for dataset in DATASETS:
        [document] = read_stored_documents(spark, tmp_path, dataset)
        assert ("first" if dataset in immutable_files else "second") in json.dumps(
            document
        )
    previews = collect_sorted_rows(
        ingest.tyre_previews(Lake(spark, str(tmp_path))).read(),
        "record_index",
        "record",
    )
    assert [json.loads(record)["LapNumber"] for _, record in previews] == list(
        range(1, 11)
    )


def test_dataset_failure_does_not_block_other_datasets(spark, tmp_path):
    all_sources = make_single_race_sources(spark, "ana")
    sources_without_sessions = Tables(
        spark,
        calendar_pages=all_sources["calendar_pages"],
        result_pages=all_sources["result_pages"],
    )
    report_df = ingest.ingest_datasets(
        ["weather", "results"],
        units(spark, "vale"),
        sources_without_sessions,
        str(tmp_path),
    )
    assert collect_sorted_rows(report_df, "dataset", "status", "records") == [
        ("results", "written", 1),
        ("weather", "job_failed", None),
    ]
    [(reason, error), success_row] = collect_sorted_rows(
        load_table(spark, str(tmp_path), "ingest_report"), "reason", "error"
    )
    assert (reason, success_row) == (
        "job_failed",
        (None, None),
    ) and "session_weather" in error
    with pytest.raises(ValueError):
        ingest.ingest_datasets(
            ["telemetry"], units(spark, "vale"), all_sources, str(tmp_path)
        )


def test_paginated_download_is_written_only_when_complete(spark, tmp_path):
    pages = [
        body([{"PitStops": [{"stop": n}] * size}], 3, n, 2, notice="Olá")
        for n, size in ((0, 2), (2, 1))
    ]
    responses = [
        make_response(pages[0]),
        make_response(pages[1], 2),
        make_response(pages[0], round="2"),
        make_response(body([]), round="3"),
    ]
    sources = make_tables(
        spark,
        calendar_pages=[make_calendar_page("vale", "dune", "fjord")],
        pit_stop_pages=responses,
    )
    report_df = ingest.ingest_pit_stops(
        units(spark, "vale", "dune", "fjord", "moor"), sources, str(tmp_path)
    )
    assert collect_sorted_rows(
        report_df, "circuit_id", "status", "pages", "records"
    ) == [
        ("dune", "fetch_failed", None, None),
        ("fjord", "no_race", None, None),
        ("moor", "no_round", None, None),
        ("vale", "written", 2, 3),
    ]
    assert read_stored_documents(spark, tmp_path, "pit_stops") == pages


def test_failed_refetch_keeps_existing_document_and_reports_null_metrics(
    spark, tmp_path
):
    ingest.ingest_calendar(
        units(spark, "not raced"), make_single_race_sources(spark, "ana"), str(tmp_path)
    )
    outage_sources = make_tables(
        spark, calendar_pages=[make_response({"detail": "no envelope"})]
    )
    report_df = ingest.ingest_calendar(
        units(spark, "vale"), outage_sources, str(tmp_path)
    )
    assert collect_sorted_rows(report_df, "status", "pages", "races", "round") == [
        ("failed", None, None, None)
    ]
    assert len(read_stored_documents(spark, tmp_path, "calendar")) == 1


def test_lap_ingestion_resumes_from_saved_progress_even_after_crash(
    spark, tmp_path, monkeypatch
):
    def run_ingest(*lap_pages):
        sources = make_single_race_sources(spark, "ana", lap_pages=lap_pages)
        return collect_sorted_rows(
            resume.ingest_new_laps(units(spark, "vale"), sources, str(tmp_path)),
            "status",
            "resumed_at",
        )

    def raise_os_error(*_, **kwargs):
        raise OSError("lost the connection")

    first_page = make_laps_page(lap(1, "a"), limit=1, total=2)
    last_page = make_laps_page(lap(1, "b"), offset=1, limit=1, total=2)
    assert run_ingest(first_page) == [("interrupted", 0)]
    assert run_ingest(first_page) == [("interrupted", 1)]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DocumentStore, "put_documents", raise_os_error)
        run_ingest(last_page)
    assert run_ingest() == [("written", 0)]
    assert read_stored_documents(spark, tmp_path, "laps")[0]["Laps"] == [
        lap("1", "a", "b")
    ]
    assert resume.open_lap_progress_store(spark, str(tmp_path)).read().isEmpty()


def test_only_consistent_checkpoints_are_restored(spark, tmp_path):
    def make_checkpoint(circuit_id, *drivers):
        return {
            **UNIT,
            "circuit_id": circuit_id,
            "content": json.dumps(
                {"next_offset": 1, "voltas": {"1": lap(1, *drivers)}}
            ),
        }

    # The truncated checkpoint is synthetic test data.
    checkpoints = [
        make_checkpoint("vale", "saved"),
        make_checkpoint("dune", "saved", "new"),
        {**make_checkpoint("fjord"), "content": "{"},
    ]
    lap_pages = [
        make_laps_page(lap(1, "new"), offset=1, limit=1, total=2, round=race_round)
        for race_round in "123"
    ]
    sources = make_tables(
        spark,
        calendar_pages=[make_calendar_page("vale", "dune", "fjord")],
        result_pages=[
            make_results_page(result("ana", laps=1), round=race_round)
            for race_round in "123"
        ],
        lap_pages=[
            *lap_pages,
            make_laps_page(lap(1, "refetched"), limit=1, total=2, round="2"),
        ],
    )
    report_df = resume.ingest_laps_from_checkpoints(
        make_df(spark, "lap_checkpoints", checkpoints), sources, str(tmp_path)
    )
    assert collect_sorted_rows(
        report_df, "circuit_id", "adopted", "start_offset", "status"
    ) == [
        ("dune", False, 0, "written"),
        ("fjord", False, 0, "interrupted"),
        ("vale", True, 1, "written"),
    ]
    laps_by_round = {
        document["round"]: document["Laps"]
        for document in read_stored_documents(spark, tmp_path, "laps")
    }
    assert laps_by_round == {
        "1": [lap("1", "saved", "new")],
        "2": [lap("1", "refetched", "new")],
    }
    assert collect_sorted_rows(
        load_table(spark, str(tmp_path), "remaining_checkpoints"),
        "circuit_id",
        "content",
    ) == [("fjord", "{")]


def test_typed_table_build_quarantines_null_keys_and_is_idempotent(spark, tmp_path):
    page = make_laps_page(lap(1, "ana", None), lap("L2", "ana"))
    for _ in range(2):
        timings_df = build_record_table(
            make_df(spark, "lap_pages", [page]),
            records.TIMING,
            ["time_ms"],
            str(tmp_path),
            "timings",
        )
    assert collect_sorted_rows(timings_df, "driver_id", "lap", "time_ms") == [
        ("ana", 1, 60_000)
    ]
    assert len(list(tmp_path.glob("timings/season=2024/*.parquet"))) == 1
    quarantine_df = load_table(spark, str(tmp_path), "timings_quarantine")
    assert collect_sorted_rows(
        quarantine_df, "response_id", "driver_id", "lap", "lap_text"
    ) == [
        (page["response_id"], "ana", None, "L2"),
        (page["response_id"], None, 1, "1"),
    ]


def test_invalid_responses_are_quarantined_with_their_bodies(spark, tmp_path):
    rate_limited_response = make_response("<html>Slow down</html>", http_status=429)
    quarantine_responses(
        make_tables(
            spark,
            lap_pages=[
                make_laps_page(lap(1)),
                rate_limited_response,
                rate_limited_response,
            ],
        ),
        str(tmp_path),
    )
    quarantine_df = load_table(spark, str(tmp_path), "quarantined_responses")
    assert collect_sorted_rows(quarantine_df, "dataset", "outcome", "body") == [
        ("laps", "rate_limited", rate_limited_response["body"])
    ]


def test_ingest_report_records_failure_details_until_unit_succeeds(spark, tmp_path):
    circuit_ids = (
        "limited",
        "slow",
        "cut",
        "stuck",
        "unasked",
        "short",
        "long",
        "unmeasured",
    )
    first_page = make_laps_page(lap(1, "a"), limit=1, total=2)
    # The truncated body is synthetic test data.
    lap_pages = [
        first_page,
        make_response(None, 1, http_status=500),
        make_response(None, 1, http_status=429, attempt=2),
        make_response(None, round="2", http_status=None, error="timed out"),
        make_response(first_page["body"][:-1], round="3"),
        make_laps_page(lap(1), limit=0, round="4"),
        make_laps_page(lap(2), lap(9), round="6"),
        make_laps_page(*(lap(n) for n in (10, 1, 2, 3, "009", 0)), round="7"),
    ]

    def run_ingest():
        sources = make_tables(
            spark,
            calendar_pages=[make_calendar_page(*circuit_ids)],
            result_pages=[
                make_results_page(result("a", laps=3), round=race_round)
                for race_round in "1234567"
            ],
            lap_pages=lap_pages,
        )
        ingest.ingest_datasets(
            ["laps"], units(spark, *circuit_ids, "not raced"), sources, str(tmp_path)
        )
        report_df = load_table(spark, str(tmp_path), "ingest_report")
        return {
            circuit_id: tuple(details)
            for circuit_id, *details in report_df.select(
                "circuit_id", *DETAIL_COLUMNS
            ).collect()
        }

    assert run_ingest() == {
        "limited": ("laps", 1, "rate_limited", 429, None, None),
        "slow": ("laps", 0, "transport_error", None, "timed out", None),
        "cut": ("laps", 0, "malformed", 200, None, None),
        "stuck": ("laps", 0, "stalled", None, None, None),
        "unasked": ("laps", 0, "never_fetched", None, None, None),
        "short": (None, None, "missing_laps", None, None, "1,3"),
        "long": (None, None, "count_mismatch", None, None, "0,9,10"),
        "unmeasured": ("results", 0, "never_fetched", None, None, None),
        "not raced": (None, None, "no_round", None, None, None),
    }
    lap_pages.append(
        make_laps_page(lap(2), lap(3), offset=1, limit=1, total=2, attempt=3)
    )
    assert set(run_ingest()["limited"]) == {None}
