"""Queries that ingest watchlist units into the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from racelake.jobs import ingest, provider_files, resume
from racelake.keys import UNIT_KEY
from racelake.operators import export_files, laps
from racelake.operators.rows import union_all
from racelake.operators.worklist import watched_units
from racelake.plans.inputs import SECOND_RUN_FROM, fetched_before
from racelake.runtime import materialize, resolve_output_dir
from racelake.sources.buckets import list_buckets, read_buckets, read_objects
from racelake.sources.datasets import DATASETS, LAPS, LAP_TIMINGS_SCHEMA
from racelake.sources.lake import Lake
from racelake.sources.objects import KeyLayout, match_key_template
from racelake.sources.page_store import PageStore
from racelake.sources.tables import Tables


def _job_arguments(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, Tables, str]:
    source = Tables(spark, data_dir)
    return (
        watched_units(source["watchlist"]),
        source,
        resolve_output_dir(spark, out_dir, "lake"),
    )


def ingest_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the calendar for each watchlist season and report the race at each watchlist circuit."""
    return ingest.ingest_calendar(*_job_arguments(spark, data_dir, out_dir))


def ingest_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest results for each watchlist race and report the status of each unit."""
    return ingest.ingest_results(*_job_arguments(spark, data_dir, out_dir))


def ingest_pit_stops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest pit stops for each watchlist race and report the status of each unit."""
    return ingest.ingest_pit_stops(*_job_arguments(spark, data_dir, out_dir))


def ingest_laps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest laps for each new, complete watchlist race and report why the others were not written."""
    return ingest.ingest_laps(*_job_arguments(spark, data_dir, out_dir))


def ingest_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a weather document for each watchlist race session."""
    return ingest.ingest_weather(*_job_arguments(spark, data_dir, out_dir))


def ingest_tyres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a tyre document for each watchlist race session that does not already have one."""
    return ingest.ingest_tyres(*_job_arguments(spark, data_dir, out_dir))


def ingest_all_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all six ingestion jobs against one lake and return a combined report."""
    report = ingest.ingest_datasets(DATASETS, *_job_arguments(spark, data_dir, out_dir))
    return report.select("dataset", *UNIT_KEY, "status", "records")


def ingest_failure_reasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all six ingestion jobs and return the saved report's failure reason for each unit that did not land."""
    report = ingest.ingest_datasets(DATASETS, *_job_arguments(spark, data_dir, out_dir))
    return report.filter(ingest.is_not_landed()).drop("records")


def ingest_provider_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bucket_root: str | None = None,
) -> DataFrame:
    """Ingest tyre and weather documents from the provider's export files, whose schemas may vary.

    Reads ``<bucket_root>/<series_id>/<season>/<circuit_id>/<session_code>/<kind>.csv`` if ``bucket_root`` is set,
    otherwise the ``session_files`` table.
    """
    units, source, lake_root = _job_arguments(spark, data_dir, out_dir)
    if bucket_root:
        source = Tables(
            spark,
            data_dir,
            session_files=export_files.session_files(read_buckets(spark, bucket_root)),
        )
    return provider_files.ingest_provider_files(units, source, lake_root)


def ingest_laps_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_run_from: str = SECOND_RUN_FROM,
) -> DataFrame:
    """Split the response log by fetch time, ingest each part in its own run and report what each run published."""
    units, source, lake_root = _job_arguments(spark, data_dir, out_dir)
    units = materialize(units)
    calendars = ingest.wanted_calendars(units, source)
    is_first_run = fetched_before(second_run_from)
    reports = []
    for run, run_filter in enumerate((is_first_run, ~is_first_run), start=1):
        run_source = Tables(
            spark,
            result_pages=source["result_pages"],
            lap_pages=source["lap_pages"].filter(run_filter),
        )
        report = resume.ingest_new_laps(units, run_source, lake_root, calendars)
        reports.append(report.filter(ingest.was_written()).withColumn("run", lit(run)))

    laps_col = col("document.Laps")
    published = Lake(spark, lake_root)["laps"].read(
        f"totalLaps INT, {LAP_TIMINGS_SCHEMA}"
    )
    lap_metrics = published.select(
        *UNIT_KEY,
        col("document.totalLaps").alias("total_laps"),
        laps.timing_count(laps_col).alias("timings"),
        laps.total_time_ms(laps_col).alias("time_ms"),
    )
    resumed_at = when(col("run") > 1, col("resumed_at")).alias("resumed_at")
    return (
        union_all(reports)
        .select(*UNIT_KEY, "run", resumed_at)
        .join(lap_metrics, UNIT_KEY)
    )


def ingest_laps_from_checkpoints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bucket_root: str | None = None,
    checkpoint_key: str = KeyLayout.checkpoint,
) -> DataFrame:
    """Resume partially ingested races from a previous collector's checkpoints.

    Reads the collector's documents and checkpoints from ``bucket_root`` if set, otherwise from the input tables.
    """
    source = Tables(spark, data_dir)
    if bucket_root:
        object_keys = materialize(list_buckets(spark, bucket_root))
        checkpoints = materialize(
            read_objects(match_key_template(object_keys, checkpoint_key), bucket_root)
        )
        source = Tables(
            spark, data_dir, lake_objects=object_keys, lap_checkpoints=checkpoints
        )
    return resume.ingest_laps_from_checkpoints(
        source["lap_checkpoints"], source, resolve_output_dir(spark, out_dir, "lake")
    )


def merge_resumed_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_run_from: str = SECOND_RUN_FROM,
) -> DataFrame:
    """Save the first run's lap pages, upsert the second run's pages and report the merge action for each page."""
    responses = Tables(spark, data_dir)["lap_pages"]
    is_first_run = fetched_before(second_run_from)
    store = PageStore(
        spark, f"{resolve_output_dir(spark, out_dir, 'pages')}/saved_lap_pages", LAPS
    )
    store.merge(responses.filter(is_first_run))
    first_run_pages = store.read().select(
        *LAPS.request_key, col("response_id").alias("saved_id")
    )
    store.merge(responses.filter(~is_first_run))

    action = (
        when(col("saved_id").isNull(), "inserted")
        .when(col("saved_id") == col("response_id"), "kept")
        .otherwise("replaced")
    )
    merged = store.read().join(first_run_pages, LAPS.request_key, "left")
    next_offset = col("next_offset").try_cast("int")
    return merged.select(
        *LAPS.request_key,
        "response_id",
        "attempt",
        next_offset,
        "is_last",
        action.alias("action"),
    )
