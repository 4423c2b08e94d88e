from __future__ import annotations

from random import Random

from racelake.keys import RACE_KEY
from racelake.operators import calendars, pages, worklist
from racelake.sources.datasets import LAPS, RESULTS
from tests.builders import (
    body,
    make_calendar_page,
    make_df,
    lap,
    make_laps_page,
    make_response,
    collect_sorted_rows,
    units,
)


def test_classify_responses_assigns_first_matching_outcome(spark):
    page = body([{"Laps": [lap(1), lap(2)]}, {"Laps": [lap(3)]}])
    # The malformed response bodies are synthetic.
    cases = [
        (make_response(page), "ok", 2),
        (make_response(body([{}])), "ok", 0),
        (make_response(page, http_status=429, error="reset"), "rate_limited", None),
        (make_response(page, error="reset"), "transport_error", None),
        (make_response(None, http_status=None), "transport_error", None),
        (make_response("<html>", http_status=503), "http_error", None),
        (make_response('{"MRData":{"RaceTable":{"Races":[{}]}}'), "malformed", None),
        (make_response(body([{}], total="many")), "malformed", None),
        (make_response({"mrdata": page["MRData"]}), "no_envelope", None),
        (make_response(body([])), "no_race", None),
    ]
    classified_df = pages.classify_responses(
        make_df(spark, "lap_pages", [row for row, *_ in cases]), LAPS
    )
    assert collect_sorted_rows(classified_df, "response_id", "outcome", "records") == [
        (row["response_id"], *expected) for row, *expected in cases
    ]


def test_failed_response_does_not_replace_valid_page(spark):
    original = make_laps_page(lap(1))
    updated = make_laps_page(lap(1), attempt=2)
    responses = [
        original,
        updated,
        updated,
        make_response(None, attempt=3, http_status=429),
        make_response(body([]), attempt=4),
    ]
    responses_df = make_df(spark, "lap_pages", responses)
    assert collect_sorted_rows(pages.current_pages(responses_df, LAPS), "attempt") == [
        (2,)
    ]
    assert collect_sorted_rows(
        pages.current_pages(responses_df, RESULTS), "attempt"
    ) == [(4,)]


def reference_pagination(cursors):
    visited_offsets, offset = [], 0
    while offset in cursors:
        visited_offsets.append(offset)
        next_offset, is_last = cursors[offset]
        if is_last or next_offset <= offset:
            return "finished" if is_last else "stalled", None, visited_offsets
        offset = next_offset
    return "waiting", offset, visited_offsets


def test_page_chains_match_reference_pagination(spark):
    rng = Random(0)
    downloads = [
        {
            offset: (offset + rng.choice([-1, 0, 1, 1, 1, 1, 2, 3]), rng.random() < 0.1)
            for offset in rng.sample(range(12), 10)
        }
        for _ in range(300)
    ]
    rows = [
        {
            "id": download_id,
            "page_offset": offset,
            "next_offset": next_offset,
            "is_last": is_last,
        }
        for download_id, cursors in enumerate(downloads)
        for offset, (next_offset, is_last) in cursors.items()
    ]
    chains_df = pages.build_page_chains(
        make_df(
            spark, "id INT, page_offset INT, next_offset BIGINT, is_last BOOLEAN", rows
        ),
        ["id"],
    )
    expected = [
        (download_id, *reference_pagination(cursors))
        for download_id, cursors in enumerate(downloads)
    ]
    assert (
        collect_sorted_rows(chains_df, "id", "state", "waiting_at", "pages.page_offset")
        == expected
    )
    assert {state for _, state, *_ in expected} == {"finished", "stalled", "waiting"}


def test_pagination_uses_body_values_and_falls_back_to_defaults(spark):
    responses = [
        make_response(body([{}], total=None), round="no total"),
        make_response(
            body([{}], total=150, offset=None, limit=None), round="no cursor"
        ),
        make_response(body([{}], total=150, offset=30, limit=10), round="own offset"),
        make_response(body([{}], total=150, limit=0), round="zero limit"),
    ]
    chains_df = pages.build_page_chains(
        pages.current_pages(make_df(spark, "lap_pages", responses), LAPS), RACE_KEY
    )
    assert collect_sorted_rows(chains_df, "round", "state", "waiting_at") == [
        ("no cursor", "waiting", 100),
        ("no total", "finished", None),
        ("own offset", "waiting", 40),
        ("zero limit", "stalled", None),
    ]


def test_resolve_round_uses_first_calendar_entry_for_circuit(spark):
    races = [
        {"round": "1"},
        *(
            {"round": round_id, "Circuit": {"circuitId": "vale"}}
            for round_id in ("9", "3")
        ),
    ]
    responses_df = make_df(
        spark,
        "calendar_pages",
        [make_response(body(races)), make_calendar_page("dune", season=2023)],
    )
    resolved_df = calendars.resolve_round(
        units(spark, "vale", "Vale", "dune"), calendars.season_calendars(responses_df)
    )
    assert collect_sorted_rows(resolved_df, "circuit_id", "round") == [
        ("Vale", None),
        ("dune", None),
        ("vale", "9"),
    ]


def test_worklist_expands_inclusive_open_ended_and_empty_season_ranges(spark):
    ranges = [(2016, 2017), (2016, 2017), (None, 2016), (2019, 2018), (2025, None)]
    watchlist = [
        {
            "series_id": 1,
            "circuit_id": "vale",
            "first_season": start,
            "last_season": end,
        }
        for start, end in ranges
    ]
    worklist_df = worklist.season_worklist(make_df(spark, "watchlist", watchlist))
    assert collect_sorted_rows(worklist_df, "season", "entries") == [
        (2015, 1),
        (2016, 2),
        (2017, 1),
        (2025, 1),
    ]
