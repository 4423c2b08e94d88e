"""Tests for streaming job state after each input batch, across restarts and after a crash."""

from __future__ import annotations

import json
import os
import time
import uuid
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from racelake.sources import files
from racelake.sources.tables import SCHEMAS
from racelake.streaming.job import STATE_STORE_CONF
from racelake.streaming.service import FetchHealthJob, LapAssemblyJob, SeasonTotalsJob
from racelake.streaming.sessions import (
    SlicksInRainAlertJob,
    TyreBoardJob,
    WeatherWindowsJob,
)
from tests.builders import (
    make_arrow_table,
    at,
    make_df,
    lap,
    make_lap_row,
    make_laps_page,
    result,
    make_results_page,
    collect_sorted_rows,
    make_weather_row,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one file per table to the inbox and runs the job until all are processed.

    Each file's modification time is a month earlier than the previous one's, to simulate late-arriving files.
    """
    modification_times = count(time.time(), step=-30 * 86_400)

    def run(job, **rows_by_table):
        for table, rows in rows_by_table.items():
            file = tmp_path / "inbox" / table / f"{uuid.uuid4().hex}.parquet"
            file.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(make_arrow_table(SCHEMAS[table], rows), file)
            os.utime(file, (next(modification_times),) * 2)
        job.start(str(tmp_path / "inbox")).awaitTermination()
        return job.result()

    return run


def test_late_page_publishes_race_and_newer_pages_update_or_retract_it(
    spark, tmp_path, deliver
):
    job = LapAssemblyJob(
        spark,
        str(tmp_path),
        make_df(spark, "result_pages", [make_results_page(result("a", laps=1))]),
    )

    def process_page(*fragments, **columns):
        [(status,)] = collect_sorted_rows(
            deliver(
                job, lap_pages=[make_laps_page(*fragments, limit=1, total=2, **columns)]
            ),
            "status",
        )
        return status, [
            json.loads(text)["Laps"]
            for (text,) in collect_sorted_rows(job.documents.read(), "document")
        ]

    assert process_page(lap(1, "b"), offset=1) == ("waiting", [])
    assert process_page(lap(1, "a")) == ("published", [[lap("1", "a", "b")]])
    assert process_page(lap(1, "c"), attempt=2) == ("published", [[lap("1", "c", "b")]])
    assert process_page(lap(2, "c"), attempt=3) == ("invalid", [])


def test_amended_page_retracts_previous_totals_after_mid_batch_crash(
    spark, tmp_path, deliver, monkeypatch
):
    original_create_marker = files.create_marker

    def fail_on_totals_commit(session, path):
        if "/totals/" in path:
            raise OSError("lost the connection")
        original_create_marker(session, path)

    job = SeasonTotalsJob(spark, str(tmp_path))
    original_page = make_results_page(result("ana", 1, points="25"))
    assert collect_sorted_rows(
        deliver(job, result_pages=[original_page]), "driver_id", "wins", "points"
    ) == [("ana", 1, 25.0)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_marker", fail_on_totals_commit)
        deliver(
            job,
            result_pages=[make_results_page(result("bo", 2, points="0.5"), attempt=2)],
        )
    assert collect_sorted_rows(deliver(job), "driver_id", "wins", "points") == [
        ("bo", 0, 0.5)
    ]
    assert deliver(
        job, result_pages=[original_page, make_results_page(attempt=3)]
    ).isEmpty()


def test_responses_are_deduplicated_across_runs(spark, tmp_path, deliver):
    job = FetchHealthJob(spark, str(tmp_path))
    rate_limited_page = make_laps_page(http_status=429, body="é", fetched_at=at(3600))
    deliver(job, lap_pages=[rate_limited_page])
    hourly_df = deliver(
        job,
        lap_pages=[
            rate_limited_page,
            make_laps_page(http_status=None, body=None, attempt=2, fetched_at=at(1800)),
        ],
    )
    assert collect_sorted_rows(hourly_df, "*") == [("laps", at(1800), 2, 1, 1, 1, 2)]
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONF)


def test_reading_arriving_days_late_is_included_in_its_windows(
    spark, tmp_path, deliver
):
    job = WeatherWindowsJob(spark, str(tmp_path))
    first_reading = make_weather_row(0, track_temp=10.0)
    deliver(job, session_weather=[first_reading, make_weather_row(10 * 86_400)])
    windows_df = deliver(
        job, session_weather=[first_reading, make_weather_row(300, track_temp=20.0)]
    ).dropna(subset="mean_track_temp")
    assert collect_sorted_rows(
        windows_df, "window_start", "samples", "mean_track_temp"
    ) == [
        (at(-300), 1, 10.0),
        (at(0), 2, 15.0),
        (at(300), 1, 20.0),
    ]


def test_alert_is_emitted_once_regardless_of_arrival_order(spark, tmp_path, deliver):
    def make_slick_lap(row_idx, start_seconds):
        return make_lap_row(
            1,
            row_idx=row_idx,
            compound="SOFT",
            lap_start_at=at(start_seconds),
            lap_time_us=90_000_000,
        )

    def make_rain_reading(row_idx, observed_seconds):
        return make_weather_row(observed_seconds, row_idx=row_idx, raining=True)

    job = SlicksInRainAlertJob(spark, str(tmp_path))
    assert deliver(
        job,
        session_laps=[make_slick_lap(1, 860)],
        session_weather=[make_rain_reading(20, 2000)],
    ).isEmpty()
    alerts_df = deliver(
        job,
        session_laps=[make_slick_lap(1, 860), make_slick_lap(2, 2000)],
        session_weather=[make_rain_reading(10, 949), make_rain_reading(11, 950)],
    )
    assert collect_sorted_rows(alerts_df, "lap_row_idx", "weather_row_idx") == [
        (1, 10),
        (2, 20),
    ]


def test_correction_retracts_best_time_without_reverting_latest_lap(
    spark, tmp_path, deliver
):
    job = TyreBoardJob(spark, str(tmp_path))
    laps = [
        make_lap_row(1, compound="SOFT", lap_time_us=80),
        make_lap_row(2, compound="HARD", lap_time_us=90),
    ]
    assert collect_sorted_rows(deliver(job, session_laps=laps), "best_lap_us") == [
        (80,)
    ]
    board_df = deliver(
        job, session_laps=[laps[0], make_lap_row(1, compound="WET", lap_time_us=95)]
    )
    assert collect_sorted_rows(
        board_df, "laps", "last_lap", "compound", "best_lap_us"
    ) == [(2, 2, "HARD", 90)]
