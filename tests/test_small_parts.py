"""Tests that exports read by a single task are still sorted in small partitions. All lap data is synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from racelake import Tables
from racelake.keys import SESSION_KEY
from racelake.operators import rows
from racelake.plans import session_reports
from racelake.plans.sql import sql_statements
from tests.builders import make_lap_row, write_tables
from tests.compare import assert_tables_equal, get_physical_plan, run_sql
from tests.test_query_plans import get_first_shuffle_inputs

PART_ROWS = 200
REPARTITION_PATTERN = re.compile(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM")


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(rows, "TASK_INPUT_BYTES", 0)
    monkeypatch.setattr(rows, "PART_ROWS", PART_ROWS)


def verify_query_and_get_plan(spark, query, data_dir):
    """Assert that the query's result matches its SQL equivalent and return its physical plan."""
    actual_df = query(spark, data_dir)
    plan = get_physical_plan(actual_df)
    assert_tables_equal(actual_df, run_sql(sql_statements()[query.__name__], data_dir))
    return plan


def buffers_laps_in_scan_stage(plan):
    labeled_plan = re.sub(
        r"FileScan parquet \[[^\]]*row_idx.*", "FileScan laps.parquet", plan
    )
    [shuffle_input] = get_first_shuffle_inputs(labeled_plan, "laps")
    return bool(re.match(r"Sort|WindowGroupLimit|\w*Aggregate", shuffle_input))


def make_repartitioned_laps(spark, data_dir, laps):
    laps_df = Tables(spark, write_tables(data_dir, session_laps=laps))["session_laps"]
    return rows.repartition_if_large(laps_df, SESSION_KEY, "row_idx")


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("laps", [0, 2000, 8000])
def test_partition_size_stays_bounded_as_row_group_grows(spark, tmp_path, laps):
    sizes = get_partition_sizes(
        make_repartitioned_laps(
            spark,
            tmp_path,
            [make_lap_row(n % 4, series_id=n // 4) for n in range(laps)],
        )
    )
    assert sum(sizes) == laps and max(sizes, default=0) < 2 * PART_ROWS


def test_duplicates_from_different_tasks_are_spread_across_partitions(spark, tmp_path):
    spark.range(4000, numPartitions=8).selectExpr("1 AS car", "1 AS lap").write.parquet(
        f"{tmp_path}/copies"
    )
    repartitioned_df = rows.repartition_if_large(
        spark.read.parquet(f"{tmp_path}/copies"), ["car"], "lap"
    )
    sizes = get_partition_sizes(repartitioned_df)
    assert sum(sizes) == 4000 and len(sizes) > 1
    assert rows.first_per_key(repartitioned_df, ["car", "lap"], "lap").collect() == [
        (1, 1)
    ]


def test_per_car_sort_partition_count_scales_with_row_count(spark, tmp_path):
    laps = [
        make_lap_row(n % 4, stint=1, series_id=n // 4) for n in range(40 * PART_ROWS)
    ]
    plan = get_physical_plan(
        session_reports.tyre_strategy_outcomes(
            spark, write_tables(tmp_path, session_laps=laps)
        )
    )
    [num_partitions] = REPARTITION_PATTERN.findall(plan)
    assert int(num_partitions) >= 40
