"""Check the iterative and approximate algorithms against brute-force reference implementations."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

import pytest

from racelake import Tables
from racelake.analytics import pace, ratings
from racelake.operators.graphs import connected_components
from racelake.operators.inversions import find_inversions
from racelake.operators.records import latest_results, latest_timings
from racelake.operators.sessions import car_laps
from racelake.plans import race_reports, session_reports
from tests.builders import (
    make_df,
    lap,
    make_laps_page,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def races(spark, messy_dir):
    """Return results with a non-null position, grouped by race and ordered by series, season and round."""
    results_by_race = defaultdict(list)
    for row in latest_results(
        Tables(spark, messy_dir)["result_pages"], "position", "constructor_id"
    ).collect():
        if row.position is not None:
            results_by_race[row.series_id, row.season, row.round].append(row)
    sorted_races = sorted(
        results_by_race,
        key=lambda race: (
            *race[:2],
            int(race[2]) if race[2].isdigit() else 10**9,
            race[2],
        ),
    )
    return {race: results_by_race[race] for race in sorted_races}


def assert_close(actual, expected):
    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    assert actual == [tuple(map(approx_if_float, row)) for row in sorted(expected)]


def test_elo_ratings(spark, messy_dir, races):
    current_ratings = defaultdict(lambda: 1500.0)
    expected = []
    for race, results in races.items():
        prior_ratings = {
            row.driver_id: current_ratings[row.series_id, row.driver_id]
            for row in results
        }
        for driver, opponent in permutations(results, 2):
            actual_score = (
                1
                if driver.position < opponent.position
                else 0.5 if driver.position == opponent.position else 0
            )
            expected_score = 1 / (
                1
                + 10
                ** (
                    (
                        prior_ratings[opponent.driver_id]
                        - prior_ratings[driver.driver_id]
                    )
                    / 400
                )
            )
            current_ratings[driver.series_id, driver.driver_id] += (
                32 / (len(results) - 1) * (actual_score - expected_score)
            )
        expected += [
            (*race, driver_id, rating, current_ratings[race[0], driver_id])
            for driver_id, rating in prior_ratings.items()
        ]
    assert min(map(len, races.values())) == 1
    assert_close(
        collect_sorted_rows(race_reports.driver_elo_ratings(spark, messy_dir), "*"),
        expected,
    )


@pytest.mark.parametrize("broadcast_limit", [ratings.BROADCAST_LIMIT_BYTES, 0])
def test_dominance_scores(spark, messy_dir, races, monkeypatch, broadcast_limit):
    monkeypatch.setattr(ratings, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    loss_edges = [
        (a.driver_id, b.driver_id)
        for results in races.values()
        for a, b in permutations(results, 2)
        if b.position < a.position
    ]
    loss_counts = Counter(loser for loser, _ in loss_edges)
    driver_ids = {row.driver_id for results in races.values() for row in results}
    scores = dict.fromkeys(driver_ids, 1 / len(driver_ids))
    for _ in range(20):
        dangling_mass = sum(
            score for driver_id, score in scores.items() if not loss_counts[driver_id]
        )
        next_scores = dict.fromkeys(
            driver_ids, (0.15 + 0.85 * dangling_mass) / len(driver_ids)
        )
        for loser, winner in loss_edges:
            next_scores[winner] += 0.85 * scores[loser] / loss_counts[loser]
        scores = next_scores
    expected = [
        (driver_id, score, loss_counts[driver_id])
        for driver_id, score in scores.items()
    ]
    assert_close(
        collect_sorted_rows(
            race_reports.driver_dominance_scores(spark, messy_dir), "*"
        ),
        expected,
    )


def test_unbeaten_driver_score_is_redistributed_uniformly(spark):
    schema = (
        "series_id BIGINT, season INT, round STRING, driver_id STRING, position INT"
    )
    race = {"series_id": 1, "season": 2024, "round": "1"}
    results_df = make_df(
        spark,
        schema,
        [
            {**race, "driver_id": "a", "position": 1},
            {**race, "driver_id": "b", "position": 2},
        ],
    )
    first_iteration_winner_score = 0.075 + 0.85 * (0.25 + 0.5)
    loser_score = 0.075 + 0.85 * first_iteration_winner_score / 2
    assert_close(
        collect_sorted_rows(
            ratings.compute_dominance_scores(results_df, sweeps=2), "*"
        ),
        [("a", 1 - loser_score, 0), ("b", loser_score, 1)],
    )


def test_team_effects(spark, messy_dir, races):
    by_team = defaultdict(list)
    by_driver = defaultdict(list)
    for results in races.values():
        results_with_team = [row for row in results if row.constructor_id is not None]
        for row in results_with_team:
            team_key, y = (
                row.series_id,
                row.season,
                row.constructor_id,
            ), row.position / len(results_with_team)
            by_team[team_key].append((row.driver_id, y))
            by_driver[row.driver_id].append((team_key, y))
    driver_effects = dict.fromkeys(by_driver, 0.0)
    for _ in range(20):
        team_effects = {
            key: sum(y - driver_effects[driver_id] for driver_id, y in rows)
            / (len(rows) + 5)
            for key, rows in by_team.items()
        }
        driver_effects = {
            driver_id: sum(y - team_effects[key] for key, y in rows) / (len(rows) + 5)
            for driver_id, rows in by_driver.items()
        }
    expected = [
        (
            driver_id,
            len(rows),
            driver_effects[driver_id],
            sum(team_effects[key] for key, _ in rows) / len(rows),
        )
        for driver_id, rows in by_driver.items()
    ]
    assert_close(
        collect_sorted_rows(race_reports.driver_team_effects(spark, messy_dir), "*"),
        expected,
    )


def test_connected_components_on_long_chains_with_random_node_ids(spark):
    nodes = Random(0).sample(range(1000), 600)
    chains = [nodes[:400], nodes[400:599], nodes[599:] * 2]
    edges_df = make_df(
        spark,
        "a INT, b INT",
        [{"a": a, "b": b} for chain in chains for a, b in pairwise(chain)],
    )
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert (
        collect_sorted_rows(connected_components(edges_df), "node", "hub") == expected
    )


def test_find_inversions_matches_brute_force(spark):
    rng = Random(0)
    groups = [
        [
            {
                "lap": n,
                "car": car,
                "before": rng.randint(1, 9),
                "after": rng.randint(1, 9) * 10**8,
            }
            for car in range(n % 14)
        ]
        for n in range(100)
    ]
    df = make_df(
        spark,
        "lap INT, car INT, before INT, after INT",
        [row for group in groups for row in group],
    )
    expected = sorted(
        (a["lap"], a["car"], b["car"])
        for group in groups
        for a, b in permutations(group, 2)
        if a["before"] > b["before"] and a["after"] < b["after"]
    )
    assert (
        collect_sorted_rows(
            find_inversions(df, ["lap"], "car", "before", "after"),
            "lap",
            "passer.car",
            "passed.car",
        )
        == expected
    )


def test_approx_quantiles_have_rank_error_within_one_percent(spark, sample_dir):
    lap_times = defaultdict(list)
    clean_laps_df = car_laps(Tables(spark, sample_dir)["session_laps"]).filter("clean")
    for circuit_id, session_code, lap_time_us in collect_sorted_rows(
        clean_laps_df, "circuit_id", "session_code", "lap_time_us"
    ):
        lap_times[circuit_id, session_code].append(lap_time_us)
    estimates = session_reports.approx_lap_time_quantiles(spark, sample_dir).collect()
    assert len(estimates) == len(lap_times)
    for row in estimates:
        sorted_times = lap_times[row.circuit_id, row.session_code]
        assert row.laps == len(sorted_times)
        for column, quantile in pace.QUANTILES.items():
            ranks = range(
                bisect_left(sorted_times, row[column]) + 1,
                bisect_right(sorted_times, row[column]) + 1,
            )
            assert (
                min(abs(rank - quantile * row.laps) for rank in ranks)
                <= 0.01 * row.laps + 1
            )


def test_approx_distinct_drivers_are_close_to_exact_counts(spark, sample_dir):
    timings = collect_sorted_rows(
        latest_timings(Tables(spark, sample_dir)["lap_pages"]),
        "circuit_id",
        "season",
        "driver_id",
    )
    timing_counts = Counter(row[:2] for row in timings)
    distinct_timings = set(timings)
    estimates = race_reports.approx_distinct_drivers(spark, sample_dir).collect()
    assert {
        (row.circuit_id, row.season): row.timings for row in estimates
    } == timing_counts
    for row in estimates:
        circuit_drivers = [
            (season, driver_id)
            for circuit_id, season, driver_id in distinct_timings
            if circuit_id == row.circuit_id
        ]
        assert row.drivers == pytest.approx(
            sum(season == row.season for season, _ in circuit_drivers), rel=0.05, abs=2
        )
        assert row.drivers_to_date == pytest.approx(
            len(
                {
                    driver_id
                    for season, driver_id in circuit_drivers
                    if season <= row.season
                }
            ),
            rel=0.05,
            abs=2,
        )


def test_driver_sketches_are_accurate_at_high_cardinality(spark):
    timings_df = spark.range(300_000).selectExpr(
        "'vale' AS circuit_id",
        "int(id / 150000) AS season",
        "string(id % 200000) AS driver_id",
    )
    estimates = collect_sorted_rows(
        pace.estimate_distinct_drivers(pace.build_driver_sketches(timings_df)),
        "season",
        "drivers",
        "drivers_to_date",
    )
    assert estimates == [
        pytest.approx(row, rel=0.05)
        for row in [(0, 150_000, 150_000), (1, 150_000, 200_000)]
    ]


def test_approx_distinct_drivers_update_incrementally_per_season(spark, tmp_path):
    for season, driver_ids in {2023: "abc", 2024: "cd"}.items():
        data_dir = write_tables(
            tmp_path / str(season),
            lap_pages=[make_laps_page(lap(1, *driver_ids), season=season)],
        )
        estimates_df = race_reports.approx_distinct_drivers(
            spark, data_dir, str(tmp_path / "out")
        )
    assert collect_sorted_rows(
        estimates_df, "season", "drivers", "drivers_to_date"
    ) == [(2023, 3, 3), (2024, 2, 4)]
