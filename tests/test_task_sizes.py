"""Tests that per-task memory use stays bounded as tables grow. All data is synthetic."""

from __future__ import annotations

import re
import time
import tracemalloc
import uuid
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, rpad

from racelake import Tables, runtime
from racelake.plans import forecasts, session_records, session_reports, session_stages
from racelake.runtime import flat_map_rows
from racelake.sources import buckets
from racelake.sources.tables import SCHEMAS
from racelake.streaming.sessions import SlicksInRainAlertJob, TyreBoardJob
from tests.builders import (
    UNIT,
    make_arrow_table,
    make_calendar_page,
    make_lap_row,
    result,
    make_results_page,
)
from tests.compare import get_physical_plan

ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def busy_session(spark):
    """Return a default session with parallelism 1, so Spark does not shrink tasks to fill idle cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    return session


def test_large_arrow_batch_is_converted_to_python_rows_in_chunks(busy_session):
    def measure_peak_memory(rows):
        tracemalloc.start()
        size = sum(len(row["body"]) for row in rows)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        yield {"size": size, "peak": peak}

    busy_session.conf.set(ARROW_MAX_BYTES_CONF, "64m")
    pages_df = busy_session.range(8000, numPartitions=1).select(
        rpad(expr("string(id)"), 4000, "x").alias("body")
    )
    [(size, peak)] = flat_map_rows(
        pages_df, measure_peak_memory, "size BIGINT, peak BIGINT"
    ).collect()
    # The peak includes the Arrow batch itself, which is read as one Python bytes object.
    assert size == 8000 * 4000 and peak - size < size / 4
    assert busy_session.conf.get(ARROW_MAX_BYTES_CONF) == "64m"


def test_large_documents_are_published_with_bounded_memory(
    busy_session, tmp_path, monkeypatch
):
    def traced_flat_map_rows(df, func, schema):
        def run(input_rows):
            tracemalloc.start()
            output_rows = list(func(input_rows))
            _, peak = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            return ({**row, "peak": peak} for row in output_rows)

        return flat_map_rows(df, run, f"{schema}, peak BIGINT")

    monkeypatch.setattr(buckets, "flat_map_rows", traced_flat_map_rows)
    objects_df = busy_session.range(200, numPartitions=1).selectExpr(
        "1L AS series_id",
        "concat(id, '.json') AS object_key",
        "rpad(string(id), 300000, ' ') AS content",
    )
    published_rows = buckets.publish_objects(objects_df, str(tmp_path)).collect()
    assert [row.action for row in published_rows] == 200 * ["created"]
    assert max(row.peak for row in published_rows) < 200 * 300_000 / 2


@pytest.fixture(scope="module")
def laps_dir(tmp_path_factory):
    """Write laps to 30 files. Spark counts each as 4 MB, so they fit in one default-sized input partition."""
    data_dir = tmp_path_factory.mktemp("laps")
    file_rows_by_table = {
        "session_laps": [
            [make_lap_row(n, stint=1, lap_time_us=90_000_000 + n, track_status="1")]
            for n in range(30)
        ],
        "watchlist": [[UNIT]],
        "calendar_pages": [[make_calendar_page("vale")]],
        "result_pages": [[make_results_page(result("a", 1, number="7"))]],
    }
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir()
        for file_index, rows in enumerate(file_rows_by_table.get(name, [[]])):
            pq.write_table(
                make_arrow_table(schema, rows),
                data_dir / f"{name}.parquet" / f"{file_index}.parquet",
            )
    return str(data_dir)


def get_max_tasks_per_stage(session, action):
    context = session.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    job_ids = context._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    # Skip schema-merging stages: reading Parquet footers uses one task per core but processes no rows.
    return max(
        stage.numTasks
        for stage in stages
        if stage and not stage.name.startswith("parquet")
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (forecasts.lap_time_model, 27),
        (session_records.session_column_coverage, 1),
        (session_stages.normalize_frame, 30),
        (session_stages.session_laps_scan, 30),
        (session_stages.preview_records, 10),
        (session_stages.select_available, 30),
        (session_reports.tyre_strategy_outcomes, 1),
    ],
)
def test_laps_are_processed_in_small_partitions_without_idle_cores(
    busy_session, laps_dir, query, rows
):
    def run():
        assert len(query(busy_session, laps_dir).collect()) == rows

    assert get_max_tasks_per_stage(busy_session, run) >= 8


def test_shuffle_partitions_scale_with_table_size_and_explicit_config_is_preserved(
    busy_session, laps_dir, monkeypatch
):
    monkeypatch.setattr(runtime, "TASK_INPUT_BYTES", 10_000)
    busy_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    laps_df = Tables(busy_session, laps_dir)["session_laps"]
    [num_partitions] = re.findall(
        r"hashpartitioning\(.*, (\d+)\)",
        get_physical_plan(laps_df.groupBy("row_idx").count()),
    )
    assert laps_df.rdd.getNumPartitions() == 1
    assert int(num_partitions) > runtime.input_size_bytes(laps_df) / 10_000 > 4


def test_replay_splits_input_into_batches_without_sorting(
    busy_session, laps_dir, tmp_path
):
    job = SlicksInRainAlertJob(busy_session, str(tmp_path))
    job.start = Mock()
    job.replay(Tables(busy_session, laps_dir))
    [inbox] = job.start.call_args.args
    assert busy_session.read.parquet(f"{inbox}/session_laps").count() == 30

    busy_session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        busy_session._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(10)
    )
    plans = [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]
    staging_plans = [
        plan for plan in plans if inbox.replace("/inbox", "/pending") in plan
    ]
    assert len(staging_plans) == 2 and not any("Sort" in plan for plan in staging_plans)


def test_replay_state_partitions_scale_with_input_size(
    busy_session, laps_dir, tmp_path, monkeypatch
):
    source = Tables(busy_session, laps_dir)
    monkeypatch.setattr(
        "racelake.streaming.job.TASK_INPUT_BYTES",
        runtime.input_size_bytes(source["session_laps"]) // 50,
    )
    job = TyreBoardJob(busy_session, str(tmp_path))
    job.start = Mock()
    job.replay(source)
    assert [call.kwargs["partitions"] for call in job.start.call_args_list] == [
        50,
        50,
        50,
    ]


def test_concurrent_replays_preserve_writer_config(
    busy_session, laps_dir, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    delays = [2, 1]
    observed_values = []

    def slow_write(spark, *steps):
        time.sleep(delays.pop())
        observed_values.append(spark.conf.get(conf_key))

    def replay():
        TyreBoardJob(busy_session, str(tmp_path)).replay(Tables(busy_session, laps_dir))

    monkeypatch.setattr("racelake.streaming.job.run_together", slow_write)
    monkeypatch.setattr(TyreBoardJob, "start", Mock())
    runtime.run_together(busy_session, replay, replay)
    assert observed_values == ["4", "4"] and busy_session.conf.get(conf_key) == "0"
