"""Check the physical plan properties that determine how the jobs scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import desc

from racelake import Tables
from racelake.jobs import ingest
from racelake.keys import ENTRANT_KEY, RACE_KEY
from racelake.operators.records import latest_results, latest_timings
from racelake.operators.rows import (
    HOT_KEY_MIN_ROWS,
    deduplicate_within_groups,
    shuffle_join,
)
from racelake.operators.worklist import watched_units
from racelake.plans import (
    fetching,
    lake_upkeep,
    lap_records,
    race_reports,
    session_reports,
    session_stages,
)
from racelake.runtime import materialize
from tests.compare import UNSCALABLE_OPERATORS, get_physical_plan

TOP_K_SHUFFLE_PATTERN = re.compile(r"Exchange .*\n.*WindowGroupLimit .* Partial")


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def get_operators_after_single_scan(df):
    """Return the part of the final plan downstream of its only file scan.

    Without hot keys, the branch that deduplicates them is an empty relation and reads no data.
    """
    operators, hot_key_branch = get_final_plan(df).split("FileScan")
    assert "EmptyRelation" in hot_key_branch
    return operators


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def get_scan_details(df, capsys):
    df.explain("formatted")
    return [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(("ReadSchema", "PushedFilters"))
    ]


def test_json_bodies_are_parsed_in_one_operator_per_table(spark, sample_dir):
    operators = get_physical_plan(
        lap_records.lap_completeness(spark, sample_dir)
    ).splitlines()
    json_operators = [operator for operator in operators if "from_json" in operator]
    assert len(json_operators) == 2 and all(
        "Generate" in operator for operator in json_operators
    )


def test_failed_response_filters_are_pushed_down(spark, sample_dir, capsys):
    details = " ".join(
        get_scan_details(race_reports.race_gaps(spark, sample_dir), capsys)
    )
    assert "EqualTo(http_status,200)" in details and "IsNull(error)" in details


def test_unused_payload_columns_are_pruned(spark, sample_dir, capsys):
    for query in (fetching.rate_limit_episodes, lake_upkeep.lake_coverage):
        details = get_scan_details(query(spark, sample_dir), capsys)
        assert details and not any(
            "body" in line or "content" in line for line in details
        )


def test_joining_latest_records_on_entrant_key_adds_no_shuffle(spark, sample_dir):
    source = Tables(spark, sample_dir)
    timings_df = latest_timings(source["lap_pages"])
    results_df = latest_results(source["result_pages"])
    assert (
        count_shuffles(get_physical_plan(timings_df))
        == count_shuffles(get_physical_plan(results_df))
        == 2
    )
    assert (
        count_shuffles(
            get_physical_plan(shuffle_join(timings_df, results_df, ENTRANT_KEY))
        )
        == 4
    )


def test_partition_keys_are_finer_grained_than_race_key(spark, sample_dir):
    for query in (
        race_reports.race_gaps,
        race_reports.overtakes,
        race_reports.undercut_outcomes,
    ):
        partition_keys = re.findall(
            r"hashpartitioning\(([^)]*), \d+\)",
            get_physical_plan(query(spark, sample_dir)),
        )
        assert partition_keys and all(
            len(key.split(", ")) > len(RACE_KEY) for key in partition_keys
        )


def test_replayed_pages_are_deduplicated_before_first_shuffle(spark, sample_dir):
    assert (
        len(
            TOP_K_SHUFFLE_PATTERN.findall(
                get_physical_plan(race_reports.race_gaps(spark, sample_dir))
            )
        )
        == 1
    )


def test_per_car_queries_use_one_shuffle(spark, sample_dir):
    for query in (session_reports.tyre_stints, session_reports.fill_tyre_gaps):
        assert (
            count_shuffles(get_operators_after_single_scan(query(spark, sample_dir)))
            == 1
        )


def test_fastest_laps_apply_partial_top_k_before_circuit_shuffle(spark, sample_dir):
    [shuffle] = TOP_K_SHUFFLE_PATTERN.findall(
        get_operators_after_single_scan(
            session_reports.circuit_fastest_laps(spark, sample_dir)
        )
    )
    assert "hashpartitioning(circuit_id" in shuffle


def test_hot_keys_are_deduplicated_before_shuffle(spark):
    num_duplicates = 2 * HOT_KEY_MIN_ROWS
    df = spark.range(num_duplicates + 4).selectExpr(
        f"greatest(id - {num_duplicates}, 0) AS car", "id % 2 AS lap", "id"
    )
    latest_df = deduplicate_within_groups(df, ["car"], "lap", desc("id"))
    expected = [
        (0, 0, num_duplicates),
        (0, 1, num_duplicates - 1),
        *((car, car % 2, num_duplicates + car) for car in (1, 2, 3)),
    ]
    assert sorted(latest_df.collect()) == expected
    plan = get_final_plan(latest_df)
    assert TOP_K_SHUFFLE_PATTERN.search(plan) and "EmptyRelation" not in plan


@pytest.fixture
def stock_session(spark):
    """Return a session without the recommended skew join setting.

    Automatic broadcast joins are also disabled, to simulate tables that are too large to broadcast.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_first_shuffle_inputs(plan, table):
    """For each scan of ``table``, yield the operator that feeds the first downstream shuffle."""
    nodes = [
        (len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-"))
        for line in plan.splitlines()
    ]
    for index, (depth, child) in enumerate(nodes):
        if child.startswith("FileScan") and f"{table}.parquet" in child:
            for operator_depth, operator in reversed(nodes[:index]):
                if operator_depth < depth and operator.startswith("Exchange"):
                    yield child
                    break
                if operator_depth < depth:
                    depth, child = operator_depth, operator


def drops_copies(step):
    return bool(
        re.search(
            r"WindowGroupLimit .* Partial|partial_collect_set|HashAggregate\(keys=.*row_idx",
            step,
        )
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (ingest.ingest_calendar, ["calendar_pages"]),
        (ingest.ingest_results, ["calendar_pages", "result_pages"]),
        (ingest.ingest_pit_stops, ["calendar_pages", "pit_stop_pages"]),
        (ingest.ingest_laps, ["calendar_pages", "result_pages", "lap_pages"]),
        (ingest.ingest_weather, ["session_weather"]),
        (ingest.ingest_tyres, ["session_laps"]),
    ],
)
def test_jobs_deduplicate_before_shuffle_and_push_down_season_filters(
    stock_session, sample_dir, tmp_path, monkeypatch, job, tables
):
    plans = []
    monkeypatch.setattr(
        ingest,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    stock_session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    source = Tables(stock_session, sample_dir)
    job(watched_units(source["watchlist"], 2024, 2024), source, str(tmp_path))

    plan = "\n".join(plans)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    for table in tables:
        shuffle_inputs = list(get_first_shuffle_inputs(plan, table))
        assert shuffle_inputs and all(map(drops_copies, shuffle_inputs))
        pushed_filters = re.findall(rf"{table}\.parquet.*PushedFilters: (.*)", plan)
        assert all(
            "GreaterThanOrEqual(season,2024), LessThanOrEqual(season,2024)" in filters
            for filters in pushed_filters
        )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (session_stages.session_laps_scan, "session_laps"),
        (session_stages.record_counts, "session_weather"),
        (session_stages.preview_records, "session_laps"),
        (session_stages.attach_header, "session_laps"),
        (session_stages.nonempty_gate, "session_weather"),
        (lake_upkeep.landed_lap_drift, "lap_pages"),
    ],
)
def test_scans_counts_and_previews_deduplicate_before_shuffle_without_collect_aggregates(
    stock_session, sample_dir, query, table
):
    plan = get_physical_plan(query(stock_session, sample_dir))
    shuffle_inputs = list(get_first_shuffle_inputs(plan, table))
    assert (
        shuffle_inputs
        and all(map(drops_copies, shuffle_inputs))
        and "collect_" not in plan
    )


def test_standings_scan_once_and_reuse_partitioning(stock_session, sample_dir):
    plan = get_physical_plan(race_reports.driver_standings(stock_session, sample_dir))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 3)
