"""Connector tests using a stubbed ``urlopen``. No test opens a network connection."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import partial
from io import BytesIO
from itertools import pairwise
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from racelake import Tables, cli
from racelake.jobs.collect import collect_pages
from racelake.operators.pages import decode_valid_pages
from racelake.plans import fetching
from racelake.sources import connector
from racelake.sources.datasets import LAPS
from racelake.sources.transports import FetchOptions, HttpTransport, FetchResponse
from tests.builders import (
    body,
    make_calendar_page,
    make_df,
    collect_sorted_rows,
    units,
    write_tables,
)

BASE_URL = "https://service.invalid/one-series"
OPTIONS = FetchOptions(
    BASE_URL, page_size=2, timeout_s=7, pause_s=0, user_agent="tests", fresh_for_s=0
)
SIMULATED_EXECUTOR_LOSS = "the task dies while it waits for this answer"


def make_fake_transport(responses, user_agent=OPTIONS.user_agent):
    """Build a transport that returns a canned body or HTTP error status for each (path, offset)."""
    responses_by_url = {
        f"{BASE_URL}/2024/{path}/?limit=2&offset={offset}": response
        for (path, offset), response in responses.items()
    }

    def opener(request, timeout):
        if (timeout, request.get_header("User-agent")) != (
            7,
            user_agent,
        ) or request.full_url not in responses_by_url:
            raise TimeoutError("timed out")
        response = responses_by_url[request.full_url]
        if response == SIMULATED_EXECUTOR_LOSS:
            raise KeyboardInterrupt
        if isinstance(response, int):
            raise HTTPError(
                request.full_url, response, "refused", {}, BytesIO(b"slow down")
            )
        return addinfourl(
            BytesIO(json.dumps(response).encode()), {}, request.full_url, 200
        )

    return HttpTransport(opener=opener)


def make_calendar_responses(*circuit_ids):
    return {("races", 0): json.loads(make_calendar_page(*circuit_ids)["body"])}


def make_lap_page_body(offset):
    return body([{}], total=6, offset=offset, limit=2)


def test_interrupted_lap_download_resumes_at_missing_page(spark, tmp_path):
    def run_fetch(responses):
        requests_df = collect_pages(
            units(spark, "vale", "dune"),
            make_fake_transport(responses),
            str(tmp_path),
            OPTIONS,
            units(spark, "dune"),
        )
        return collect_sorted_rows(
            requests_df.filter("dataset = 'laps'"),
            "round",
            "page_offset",
            "attempt",
            "outcome",
        )

    responses = {
        **make_calendar_responses("vale", "dune"),
        ("1/results", 0): 503,
        ("1/laps", 0): make_lap_page_body(0),
        ("1/laps", 2): 429,
    }
    assert run_fetch(responses) == [("1", 0, 1, "more"), ("1", 2, 1, "rate_limited")]
    response_logs = Tables(spark, str(tmp_path))
    assert collect_sorted_rows(
        response_logs["result_pages"], "round", "http_status", "body", "error"
    ) == [
        ("1", 503, "slow down", None),
        ("2", None, None, "TimeoutError: timed out"),
    ]
    assert run_fetch(
        {
            **responses,
            ("1/laps", 2): make_lap_page_body(2),
            ("1/laps", 4): make_lap_page_body(4),
        }
    ) == [
        ("1", 2, 2, "more"),
        ("1", 4, 2, "done"),
    ]
    assert len(set(collect_sorted_rows(response_logs["lap_pages"], "response_id"))) == 4


def test_rate_limit_stops_requests_and_next_run_prioritizes_unattempted_downloads(
    spark, tmp_path
):
    transport = make_fake_transport(
        {
            **make_calendar_responses("vale", "dune"),
            ("1/results", 0): 429,
            ("2/results", 0): 429,
        }
    )
    for race_round in "12":
        requests_df = collect_pages(
            units(spark, "vale", "dune"), transport, str(tmp_path), OPTIONS
        )
        expected = [("calendar", None, "done"), ("results", race_round, "rate_limited")]
        assert (
            collect_sorted_rows(requests_df, "dataset", "round", "outcome") == expected
        )


def test_fetch_command_saves_progress_before_exiting(spark, tmp_path, monkeypatch):
    transport = make_fake_transport(
        {
            **make_calendar_responses("vale"),
            ("1/laps", 0): make_lap_page_body(0),
            ("1/laps", 2): 429,
        },
        FetchOptions.user_agent,
    )
    monkeypatch.setattr(cli, "HttpTransport", lambda connections: transport)
    make_df(spark, "watchlist", [{"series_id": 1, "circuit_id": "vale"}]).write.parquet(
        f"{tmp_path}/watchlist.parquet"
    )
    cli_args = f"--url {BASE_URL} --page-size 2 --timeout 7 --pause 0 --first-season 2024 --datasets laps".split()
    with pytest.raises(SystemExit, match="Progress is saved"):
        cli.main(
            ["fetch", "--data", str(tmp_path), "--lake", f"{tmp_path}/lake", *cli_args],
            spark,
        )
    assert collect_sorted_rows(
        Tables(spark, str(tmp_path))["lap_pages"], "page_offset", "http_status"
    ) == [(0, 200), (2, 429)]


def test_requests_are_throttled_by_configured_pause(spark, tmp_path):
    transport = make_fake_transport(
        {("1/laps", offset): make_lap_page_body(offset) for offset in (0, 2, 4)}
    )
    downloads_df = connector.plan_downloads(
        units(spark, "vale").selectExpr("*", "'1' AS round"), LAPS
    )
    fetched_df = connector.fetch_pages(
        downloads_df, transport, str(tmp_path / "pages"), replace(OPTIONS, pause_s=0.2)
    )
    timestamps = [
        fetched_at
        for _, fetched_at in collect_sorted_rows(fetched_df, "step", "fetched_at")
    ]
    assert len(timestamps) == 3
    assert all(
        (later - earlier).total_seconds() >= 0.2
        for earlier, later in pairwise(timestamps)
    )


def test_connector_and_page_operators_agree_on_pagination_cursor(spark, messy_dir):
    responses_df = Tables(spark, messy_dir)["lap_pages"].distinct()
    classified = (
        (
            row.response_id,
            *connector.classify_reply(
                FetchResponse(row.http_status, row.body, row.error),
                row.page_offset,
                True,
            ),
        )
        for row in responses_df.collect()
    )
    expected = sorted(
        (response_id, offset, outcome == "done")
        for response_id, outcome, offset in classified
        if offset is not None
    )
    assert (
        collect_sorted_rows(
            decode_valid_pages(responses_df, LAPS),
            "response_id",
            "next_offset",
            "is_last",
        )
        == expected
    )


def test_simulated_fetch_stops_at_first_rate_limit(spark, sample_dir):
    assert (
        fetching.fetch_live_service(spark, sample_dir, connections=1)
        .filter("outcome = 'rate_limited'")
        .count()
        == 1
    )


def test_live_fetch_accepts_custom_transport_and_uses_series_slugs_in_urls(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        watchlist=[
            {
                "series_id": n,
                "circuit_id": "vale",
                "first_season": 2024,
                "last_season": 2024,
            }
            for n in (1, 2)
        ],
        series_slugs=[{"series_id": 1, "slug": "one-series"}] * 2 + [{"series_id": 2}],
    )
    transport_factory = partial(
        replace,
        make_fake_transport({**make_calendar_responses("vale"), ("1/results", 0): 429}),
    )
    options = replace(OPTIONS, base_url="https://service.invalid/{slug}")
    requests_df = fetching.fetch_live_service(
        spark, data_dir, transport=transport_factory, options=options, connections=3
    )
    expected = [(1, "calendar", "done"), (1, "results", "rate_limited")]
    assert (
        collect_sorted_rows(requests_df, "series_id", "dataset", "outcome") == expected
    )


def test_pages_saved_before_task_failure_are_not_refetched(spark, tmp_path):
    circuit_ids = "abcdef"
    options = replace(OPTIONS, group_size=2, fresh_for_s=600)

    def run_fetch(responses, output_dir):
        requests_df = collect_pages(
            units(spark, *circuit_ids),
            make_fake_transport(responses),
            output_dir,
            options,
            endpoints=[LAPS],
        )
        return collect_sorted_rows(requests_df, "dataset", "round")

    def read_saved_rounds(output_dir):
        return [
            race_round
            for _, race_round in collect_sorted_rows(
                Tables(spark, output_dir)["lap_pages"], "response_id", "round"
            )
        ]

    responses = {
        **make_calendar_responses(*circuit_ids),
        **{(f"{n}/laps", 0): body([{}]) for n in range(1, 7)},
    }
    run_fetch(responses, f"{tmp_path}/whole")
    fetch_order = read_saved_rounds(f"{tmp_path}/whole")
    with pytest.raises(Exception, match="KeyboardInterrupt"):
        run_fetch(
            {**responses, (f"{fetch_order[-1]}/laps", 0): SIMULATED_EXECUTOR_LOSS},
            f"{tmp_path}/cut",
        )
    saved_rounds = read_saved_rounds(f"{tmp_path}/cut")
    assert saved_rounds and run_fetch(responses, f"{tmp_path}/cut") == [
        ("laps", race_round) for race_round in sorted(fetch_order[len(saved_rounds) :])
    ]


def test_replay_can_be_rerun_in_same_output_directory(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", calendar_pages=[make_calendar_page("vale")]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            fetching.replay_paged_fetch(spark, data_dir, f"{tmp_path}/out"), "outcome"
        ) == [("done",)]
