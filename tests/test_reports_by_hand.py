"""Check each report against hand-computed results on small synthetic inputs covering ties, nulls and boundaries."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from math import inf, nan

import pytest

from racelake.plans.catalog import all_queries
from tests.builders import (
    at,
    body,
    make_calendar_page,
    make_landed_object,
    lap,
    make_lap_row,
    make_laps_page,
    make_response,
    result,
    make_results_page,
    collect_sorted_rows,
    session,
    make_weather_row,
    write_tables,
)

CASES = {}
MICROS_PER_SECOND = 1_000_000


def register_case(query, columns, expected, **tables):
    CASES[query] = (columns.split(), expected, tables)


def timings(field, **values_by_driver):
    """Build a laps page from each driver's values for ``field``, starting at lap 1. None omits that lap's timing."""
    laps = [
        {"number": str(lap_number), "Timings": [{"driverId": driver_id, field: value}]}
        for driver_id, values in values_by_driver.items()
        for lap_number, value in enumerate(values, 1)
        if value is not None
    ]
    return make_laps_page(*laps)


def make_pit_stops_page(*stops, **columns):
    """Build a pit stops page from (driver ID, lap, duration) tuples."""
    records = [
        {"driverId": d, "lap": n, "duration": duration, "stop": stop}
        for stop, (d, n, duration) in enumerate(stops)
    ]
    return make_response(body([{"PitStops": records}]), **columns)


def make_clean_lap(lap_number, seconds, **columns):
    return make_lap_row(
        lap_number,
        **{
            "lap_time_us": round(seconds * MICROS_PER_SECOND),
            "track_status": "1",
            **columns,
        },
    )


def make_named_result(driver_id, family_name, position=None, **fields):
    return {
        **result(driver_id, position, **fields),
        "Driver": {"driverId": driver_id, "familyName": family_name},
    }


def make_tyre_records(driver_number, *compounds):
    return [
        {"DriverNumber": driver_number, "Compound": compound} for compound in compounds
    ]


def make_calendar_fetch(seconds, *races, **columns):
    records = [
        {"Circuit": {"circuitId": c}, "round": n, "raceName": name, "date": date}
        for c, n, name, date in races
    ]
    return make_response(
        body(records, columns.pop("total", 0)), fetched_at=at(seconds), **columns
    )


register_case(
    "driver_standings",
    "round driver_id points wins place",
    [
        ("10", "a", 0.3, 1, 1),
        ("10", "b", 0.3, 0, 2),
        ("10", "c", 0.3, 0, 2),
        ("10", "d", 0.0, 0, 4),
        ("9", "a", 0.1, 1, 2),
        ("9", "b", 0.3, 0, 1),
    ],
    result_pages=[
        make_results_page(
            result("a", 1, points="0.1"), result("b", 2, points="0.3"), round="9"
        ),
        make_results_page(
            result("a", 2, points="0.2"),
            result("c", points="0.3"),
            result("d", points="x"),
            round="10",
        ),
    ],
)
register_case(
    "constructor_standings",
    "constructor_id points wins podiums one_twos place points_behind",
    [
        ("blue", 9.0, 1, 2, 0, 1, 0.0),
        ("grey", 0.0, 0, 0, 0, 3, 9.0),
        ("red", 9.0, 1, 3, 1, 1, 0.0),
    ],
    result_pages=[
        make_results_page(
            result("a", 1, "red", points=5),
            result("b", 2, "red", points=4),
            result("c", 3, "blue"),
        ),
        make_results_page(
            result("c", 1, "blue", points=9),
            result("a", 2, "red"),
            result("d", 4, "grey"),
            round="2",
        ),
        make_results_page(result("e", 1, points=50), round="3"),
    ],
)
register_case(
    "teammate_head_to_head",
    "driver_a driver_b races a_ahead b_ahead shared_laps a_faster_laps median_gap_ms",
    [("Z", "a", 2, 0, 1, 2, 1, -1.5), ("c", "d", 1, 0, 0, 0, 0, None)],
    result_pages=[
        make_results_page(
            result("a", 1, "red"),
            result("Z", 2, "red"),
            result("c", 3, "blue"),
            result("d", 3, "blue"),
        ),
        make_results_page(result("a", "R", "red"), result("Z", 1, "red"), round="2"),
    ],
    lap_pages=[
        timings("time", Z=["1.000", "1.000", "1.000"], a=["1.000", "1.003", "?"])
    ],
)
register_case(
    "driver_team_spells",
    "spell constructor_id first_round last_round races",
    [(1, "red", "2", "9", 2), (2, "blue", "10", "10", 1), (3, "red", "x", "x", 1)],
    result_pages=[
        make_results_page(result("a", team=team), round=round_id)
        for round_id, team in (
            ("x", "red"),
            ("10", "blue"),
            ("9", "red"),
            ("5", None),
            ("2", "red"),
        )
    ],
)
register_case(
    "race_gaps",
    "lap driver_id elapsed_ms place gap_ms interval_ms",
    [
        (1, "a", 2000, 2, 1000, 1000),
        (1, "b", 2000, 3, 1000, 0),
        (1, "c", 1000, 1, 0, None),
        (2, "a", 5000, 1, 0, None),
    ],
    lap_pages=[
        timings(
            "time",
            a=["2.000", "3.000"],
            b=["2.000", None, "1.000"],
            c=["1.000", "?", "1.000"],
        )
    ],
)
register_case(
    "overtakes",
    "lap driver_id passed_driver_id position pit_related",
    [(2, "c", "a", 1, True), (2, "c", "b", 1, False), (3, "b", "a", 1, False)],
    lap_pages=[timings("position", a=[1, 2, 3], b=[2, 3, 1], c=[3, 1, 1])],
    pit_stop_pages=[make_pit_stops_page(("a", 1, None))],
)
register_case(
    "undercut_outcomes",
    "attacker_id defender_id attack_lap reply_lap succeeded",
    [("b", "a", 2, 5, True), ("f", "e", 2, 3, None)],
    lap_pages=[
        timings(
            "position",
            a=[1, *[None] * 4, 2],
            b=[2, *[None] * 4, 1],
            c=[4],
            d=[5],
            e=[7],
            f=[8],
            g=[9],
        )
    ],
    pit_stop_pages=[
        make_pit_stops_page(
            *(
                (driver_id, n, None)
                for driver_id, n in zip("abbcdefg", (5, 2, 2, 6, 2, 3, 2, 2))
            )
        )
    ],
)
register_case(
    "pit_crew_ranking",
    "constructor_id stops best_ms median_ms median_excess_ms place",
    [
        ("blue", 1, 2000, 2000.0, -1000.0, 1),
        ("grey", 1, 4000, 4000.0, 1000.0, 3),
        ("red", 2, 1000, 2000.0, -1000.0, 1),
    ],
    result_pages=[
        make_results_page(
            result("a", team="red"), result("b", team="blue"), result("c", team="grey")
        )
    ],
    pit_stop_pages=[
        make_pit_stops_page(
            *zip(
                "aabbcd",
                [1] * 6,
                ("1.000", "3.000", "2.000", "?", "4.000", "30:00.000"),
            )
        )
    ],
)
register_case(
    "circuit_fastest_laps",
    "place series_id lap_number",
    [(1, 1, 2), (2, 2, 1), *((rank, 1, rank) for rank in range(3, 11))],
    session_laps=[
        make_clean_lap(1, 2, series_id=2),
        *(make_clean_lap(n, n) for n in range(13)),
        make_clean_lap(1, 99),
    ],
)
register_case(
    "circuit_record_progression",
    "record_no set_at lap_time_us gain_us held_until",
    [
        (1, at(90), 90 * MICROS_PER_SECOND, None, at(280)),
        (2, at(280), 80 * MICROS_PER_SECOND, 10 * MICROS_PER_SECOND, None),
    ],
    session_laps=[
        *(
            make_clean_lap(n, time, lap_start_at=at(start))
            for n, (start, time) in enumerate([(0, 90), (90, 90), (199, 85)])
        ),
        make_clean_lap(1, 80, lap_start_at=at(200), series_id=2),
        make_clean_lap(9, 1),
    ],
)
register_case(
    "lap_time_outliers",
    "session_code lap_time_us median_us spread_us score",
    [
        (
            "R",
            94 * MICROS_PER_SECOND,
            100.0 * MICROS_PER_SECOND,
            1.0 * MICROS_PER_SECOND,
            -6.0,
        )
    ],
    session_laps=[
        make_clean_lap(n, time, session_code=code)
        for code, first_lap in (("R", 2), ("Q", 1))
        for n, time in enumerate(
            (100, 100, 100, 100, 99, 99, 101, 101, 105, 94), first_lap
        )
    ],
)
register_case(
    "fill_tyre_gaps",
    "lap_number compound tyre_life compound_filled life_filled",
    [
        (1, "SOFT", -1, True, True),
        (3, "SOFT", 1, False, False),
        (6, "SOFT", 4, True, True),
        (7, "HARD", 9, False, False),
        (8, None, None, False, False),
        (9, None, None, False, False),
    ],
    session_laps=[
        make_lap_row(1, stint=1, compound="nan"),
        make_lap_row(3, stint=1, compound="soft ", tyre_life=1),
        make_lap_row(6, stint=1, tyre_life=nan),
        make_lap_row(7, stint=1, compound="HARD", tyre_life=9),
        make_lap_row(8, stint=nan),
        make_lap_row(9, stint=2),
    ],
)
register_case(
    "tyre_stints",
    "stint first_lap last_lap laps compound start_life clean_laps mean_clean_s",
    [(1, 1, 5, 3, "SOFT", None, 2, 90.5), (2, 6, 6, 1, None, 3, 0, None)],
    session_laps=[
        make_clean_lap(1, 99, stint=1, compound="hard", tyre_life=nan),
        make_clean_lap(2, 90, stint=1, compound="SOFT", tyre_life=2),
        make_clean_lap(5, 91, stint=1),
        make_clean_lap(6, 95, stint=2, tyre_life=3, pit_out_us=1),
        make_clean_lap(7, 90, stint=nan),
    ],
)
register_case(
    "tyre_strategy_outcomes",
    "strategy starts wins mean_position",
    [("SOFT>SOFT>?", 2, 1, 2.5)],
    calendar_pages=[make_calendar_page("vale")],
    result_pages=[
        make_results_page(
            result("a", 1, number="7"),
            result("b", 4, number=7),
            result("c", "R", number="8"),
        )
    ],
    session_laps=[
        *(
            make_lap_row(n, stint=1, compound=compound)
            for n, compound in enumerate((None, "SOFT", "HARD"))
        ),
        make_lap_row(4, stint=2, compound="SOFT"),
        make_lap_row(5, stint=10),
        make_lap_row(1, stint=1, driver_number="8"),
    ],
)
register_case(
    "tyre_degradation",
    "compound runs laps seconds_per_lap",
    [("SOFT", 2, 4, pytest.approx(-0.2))],
    session_laps=[
        make_clean_lap(
            n,
            time,
            stint=stint,
            tyre_life=tyre_life,
            compound="soft" if stint == 4 else "SOFT",
        )
        for n, (stint, tyre_life, time) in enumerate(
            [
                (1, 1, 90),
                (1, 2, 91),
                (2, 1, 80),
                (2, 3, 79),
                (3, 5, 70),
                (3, 5, 75),
                (4, 1, 60),
                (4, 2, 69),
            ],
            2,
        )
    ],
)
register_case(
    "compound_usage_totals",
    "grain circuit_id season compound laps fresh_laps tyre_sets lap_share",
    [
        (*grain, *metrics)
        for grain in (
            ("all", None, None),
            ("circuit", "vale", None),
            ("circuit_season", "vale", 2024),
            ("season", None, 2024),
        )
        for metrics in (("OTHER", 1, 0, 0, 0.25), ("SOFT", 3, 1, 2, 0.75))
    ],
    session_laps=[
        make_lap_row(1, stint=1, compound=" soft", fresh_tyre=True),
        make_lap_row(2, stint=1, compound="SOFT", fresh_tyre=False),
        make_lap_row(1, stint=1, compound="SOFT", session_code="Q"),
        make_lap_row(3, stint=nan),
    ],
)
register_case(
    "laps_with_weather",
    "lap_number observed_at air_temp",
    [
        (1, at(0), 10.0),
        (2, at(60), None),
        (3, at(60), None),
        (4, None, None),
        (5, None, None),
    ],
    session_laps=[
        *(
            make_lap_row(n, lap_start_at=at(s))
            for n, s in enumerate((59, 60, 360, 360.000001), 1)
        ),
        make_lap_row(5),
    ],
    session_weather=[
        make_weather_row(0, air_temp=10),
        make_weather_row(60, air_temp=11),
        make_weather_row(60, air_temp=nan),
    ],
)
register_case(
    "session_weather_summary",
    "session_code readings min_air_temp max_air_temp mean_track_temp mean_humidity rain_share longest_gap_us",
    [
        ("Q", 0, None, None, None, None, None, None),
        ("R", 3, 10.0, 12.0, 25.0, None, 0.5, 7140 * MICROS_PER_SECOND),
    ],
    session_meta=[session(session_code="Q")],
    session_weather=[
        make_weather_row(7200, air_temp=inf, track_temp=20, raining=True),
        make_weather_row(0, air_temp=99),
        make_weather_row(0, air_temp=10, track_temp=30, humidity=nan),
        make_weather_row(60, air_temp=12, raining=False),
        make_weather_row(None, air_temp=-5),
    ],
)
register_case(
    "rain_spells",
    "started_at ended_at readings laps_started wet_tyre_laps",
    [
        (at(0), at(180), 2, 2, 1),
        (at(361), at(361), 1, 0, 0),
        (at(363), at(363), 1, 0, 0),
    ],
    session_weather=[
        make_weather_row(seconds, raining=raining)
        for seconds, raining in (
            (0, True),
            (90, None),
            (180, True),
            (361, True),
            (362, False),
            (363, True),
        )
    ],
    session_laps=[
        make_lap_row(n, lap_start_at=at(seconds), compound=compound)
        for n, (seconds, compound) in enumerate(
            ((0, "WET"), (180, "wet"), (181, "WET"))
        )
    ],
)
register_case(
    "session_column_coverage",
    "session_code has_meta lap_rows dropped_rows retimed_laps empty_columns",
    [
        (
            "Q",
            True,
            0,
            0,
            0,
            "driver,driver_number,lap_number,stint,compound,tyre_life,fresh_tyre",
        ),
        ("R", False, 3, 1, 1, "stint,tyre_life,fresh_tyre"),
    ],
    session_meta=[session(session_code="Q")],
    session_laps=[
        make_lap_row(1, driver=""),
        make_lap_row(1, compound="nan"),
        *[make_lap_row(nan, stint=nan)] * 2,
    ],
)
register_case(
    "session_location_check",
    "season verdict located_circuit_id",
    [
        (0, "exact", "vale"),
        (1, "loose", "vale"),
        (2, "other_circuit", "dune"),
        (3, "unknown", None),
        (4, "mismatch", None),
    ],
    circuits=[
        {"circuit_id": c, "locality": name}
        for c, name in (("vale", "São"), ("moor", "Rye"), ("dune", "rye"))
    ],
    session_meta=[
        session(season=n, event_location=name)
        for n, name in enumerate(("São", " SÃO", "Rye", None, "Sao"))
    ],
)
register_case(
    "driver_lap_gaps",
    "driver_id expected_laps timed_laps missing_laps first_missing surplus_laps",
    [("b", 2, 2, 1, 2, 1), ("c", 1, 0, 1, 1, 0), ("d", -1, 1, 0, None, 1)],
    result_pages=[
        make_results_page(
            *(result(d, laps=n) for d, n in zip("abcde", (2, 2, 1, -1, "x")))
        )
    ],
    lap_pages=[make_laps_page(lap(1, "a", "a", "b", "d"), lap("02", "a"), lap(3, "b"))],
)
register_case(
    "provider_reconciliation",
    "timings car_laps unmatched_timings unmatched_car_laps agreeing differing max_diff_us",
    [(4, 4, 1, 1, 1, 1, 1)],
    calendar_pages=[make_calendar_page("vale")],
    result_pages=[make_results_page(result("a", number="7"), result("b", number="07"))],
    lap_pages=[timings("time", a=["1.000", "1.000", "?"], b=["1.000"])],
    session_laps=[
        make_clean_lap(1, 1),
        make_clean_lap(2, 1.000001),
        make_clean_lap(3, 1),
        make_clean_lap(4, 1),
    ],
)
register_case(
    "landed_lap_drift",
    "circuit_id doubled added removed changed unchanged",
    [("dune", 0, 0, 0, 0, 0), ("vale", 1, 1, 1, 1, 1)],
    lake_objects=[
        make_landed_object(
            "laps",
            "vale",
            {"round": "1", "Laps": [lap(1, "a", "a", "b", "gone", None)]},
        ),
        make_landed_object("laps", "dune", {}),
        make_landed_object("laps", "moor", "{"),
    ],
    lap_pages=[timings("time", a=["1:00.000"], b=["60.000"], new=["1:00.000"])],
)
register_case(
    "lake_coverage",
    "dataset season wanted landed unwanted to_backfill",
    [
        ("laps", 2017, 2, 1, 0, "Vale"),
        ("pit_stops", 2017, 2, 0, 0, "Vale,dune"),
        ("results", 2017, 2, 0, 0, "Vale,dune"),
        ("tyres", 2024, 0, 0, 1, ""),
    ],
    watchlist=[
        {"series_id": 1, "circuit_id": c, "first_season": 2017, "last_season": 2017}
        for c in ("dune", "Vale")
    ],
    lake_objects=[
        make_landed_object("laps", "dune", "", season=2017),
        make_landed_object("tyres", "vale", {}),
    ],
)
register_case(
    "page_chain_audit",
    "round chain_pages stray_pages declared_total total_changed records first_page_records verdict",
    [
        ("1", 2, 1, 3, True, 4, 2, "excess"),
        ("2", 1, 0, 3, False, 1, 1, "unfinished"),
        ("3", 1, 0, 2, False, 1, 1, "short"),
    ],
    lap_pages=[
        make_laps_page(lap(1, "a", "a"), limit=2, total=3),
        make_laps_page(lap(None, "a", "b"), offset=2, limit=2, total=4),
        make_laps_page(lap(1, "a"), offset=1),
        make_laps_page(lap(1, "a"), limit=0, total=3, round="2"),
        make_laps_page(lap(1, "a"), total=2, round="3"),
        make_laps_page(lap(1, "a"), offset=5, round="4"),
    ],
)
register_case(
    "rate_limit_episodes",
    "started_at ended_at responses requests unrecovered recovered_at",
    [
        (at(0), at(300), 3, 2, 0, at(500)),
        (at(600.000001), at(600.000001), 1, 1, 1, None),
    ],
    lap_pages=[
        make_response(None, http_status=status, fetched_at=at(seconds))
        for seconds, status in (
            (0, 429),
            (100, 200),
            (300, 429),
            (400, 200),
            (600.000001, 429),
        )
    ],
    result_pages=[
        make_response(None, http_status=429, fetched_at=at(300)),
        make_response("cut", fetched_at=at(500)),
    ],
)
register_case(
    "payload_field_profile",
    "field elements filled kinds",
    [("Stop", 3, 1, "array"), ("stop", 3, 2, "number,string")],
    pit_stop_pages=[
        make_response(
            body(
                [{"PitStops": [{"stop": 1, "lap": None}, {"stop": "", "Stop": []}, {}]}]
            )
        )
    ],
)
register_case(
    "qualifying_to_grid",
    "driver_number driver_id qualifying_rank grid places_lost verdict",
    [
        ("1", "a", 1, 1, 0, "as_qualified"),
        ("2", "b", 1, 6, 5, "demoted"),
        ("3", "c", 3, 2, -1, "promoted"),
        ("3", "d", 3, 0, None, "pit_lane"),
        ("4", "e", 4, -1, None, "no_grid"),
        ("5", "f", None, 3, None, "no_time"),
        ("6", None, 5, None, None, "no_result"),
        (None, "g", None, 4, None, "no_car"),
    ],
    calendar_pages=[make_calendar_page("vale", "dune", "moor")],
    result_pages=[
        make_results_page(
            *(
                result(d, number=n, grid=g)
                for d, n, g in zip("abcdefg", [*"123345", None], (1, 6, 2, 0, -1, 3, 4))
            )
        ),
        make_results_page(result("a", number="1"), round="2"),
    ],
    session_laps=[
        *(
            make_clean_lap(1, time, session_code="Q", driver_number=n)
            for n, time in zip("123456", (80, 80, 81, 82, 0, 83))
        ),
        make_clean_lap(1, 70, driver_number="4"),
        make_clean_lap(1, 70, session_code="Q", circuit_id="moor"),
    ],
)
register_case(
    "neutralised_periods",
    "first_lap last_lap car_laps track_status started_at pit_stops pitted_cars",
    [
        (1, 2, 5, "4", at(1), 3, "10,9,10"),
        (4, 4, 1, "6", at(4), 0, ""),
        (6, 6, 1, "6", at(6), 0, ""),
    ],
    session_laps=[
        make_lap_row(
            n,
            driver_number=car,
            track_status=status,
            lap_start_at=at(n),
            pit_in_us=1 if n + car_index < 3 else None,
        )
        for n, statuses in {
            1: ("6", "4", "1"),
            2: ("7", None),
            3: ("4", "1"),
            4: ("6",),
            6: ("6",),
        }.items()
        for car_index, (car, status) in enumerate(zip(("10", "9", "8"), statuses))
    ],
)
register_case(
    "pit_stop_time_loss",
    "track stops median_loss_s mean_loss_s",
    [("clear", 4, 20.5, 110.0), ("not_clear", 1, 5.0, 5.0)],
    session_laps=[
        *(
            make_clean_lap(n, time, driver_number=f"out {time}")
            for n in (2, 3)
            for time in (89, 91)
        ),
        *(
            make_clean_lap(2, 90, driver_number=car, pit_in_us=1, track_status=s)
            for car, s in zip("abcdef", [*"11114", None])
        ),
        *(
            make_clean_lap(3, 90 + loss, driver_number=car, pit_out_us=1)
            for car, loss in zip("abcdef", (-1, 20, 21, 400, 5, 7))
        ),
    ],
)


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Submit all selected queries to a thread pool and yield their futures, keyed by query name.

    The queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(query, data_dir):
        columns, _, tables = CASES[query]
        return collect_sorted_rows(
            all_queries()[query](spark, write_tables(data_dir, **tables)), *columns
        )

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        query: pool.submit(run_query, query, tmp_path_factory.mktemp(query))
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", CASES)
def test_report_matches_expected_rows(answers, query):
    assert answers[query].result() == CASES[query][1]
