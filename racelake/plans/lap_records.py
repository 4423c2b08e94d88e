"""Queries that merge and validate the lap pages of each race."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from racelake.analytics import quality
from racelake.functions.arrays import join_with_commas, count_of
from racelake.functions.json_text import decode_json, encode_json
from racelake.functions.reuse import evaluate_once
from racelake.keys import RACE_KEY, UNIT_KEY
from racelake.operators import laps
from racelake.operators.checkpoints import checkpoint_to_rows
from racelake.operators.records import latest_results, unit_timings
from racelake.operators.sessions import race_laps
from racelake.plans.inputs import load_unit_rounds
from racelake.runtime import materialize, resolve_output_dir
from racelake.sources.datasets import COUNT_ONLY_SCHEMA
from racelake.sources.lake import DocumentStore
from racelake.sources.tables import RACE_SCHEMA, Tables


def _with_timing_lists(laps_df: DataFrame) -> DataFrame:
    """Parse ``timings_json`` into a ``timings`` count and comma-separated ``drivers`` and ``times`` columns."""
    lap_json = encode_json({"Timings": col("timings_json")}, raw=["Timings"])
    decoded = evaluate_once(
        decode_json(lap_json, "Timings ARRAY<STRUCT<driverId STRING, time STRING>>")[
            "Timings"
        ]
    )
    return laps_df.withColumn("decoded", decoded).withColumns(
        {
            "timings": count_of(col("decoded")),
            "drivers": join_with_commas(col("decoded.driverId")),
            "times": join_with_commas(col("decoded.time")),
        }
    )


def lap_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lap completeness per race, including missing and unexpected laps."""
    source = Tables(spark, data_dir)
    return laps.lap_completeness(
        laps.total_laps(source["result_pages"]),
        laps.collect_lap_numbers(source["lap_pages"]),
    )


def merge_lap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge laps that are split across pages, preserving all timings in arrival order."""
    merged = _with_timing_lists(
        laps.merge_lap_pages(Tables(spark, data_dir)["lap_pages"])
    )
    lap_number = col("lap").cast("string").alias("number")
    return merged.select(
        *RACE_KEY, "lap", lap_number, "fragments", "timings", "drivers", "times"
    )


def lap_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a laps document for every complete race, ignoring the watchlist, then read back and summarise each one."""
    source = Tables(spark, data_dir)
    races = source["lap_pages"].select(*RACE_KEY).distinct()
    assembled = laps.assemble_laps(
        races, laps.race_header(source["result_pages"]), source["lap_pages"]
    )
    store = DocumentStore(
        spark, f"{resolve_output_dir(spark, out_dir, 'lake')}/laps_by_race", RACE_SCHEMA
    )
    store.put_documents(
        materialize(assembled.select(*RACE_KEY, "document")).filter(
            col("document").isNotNull()
        )
    )

    document_schema = (
        "raceName STRING, circuit STRUCT<circuitName STRING>, date STRING, time STRING, totalLaps INT, "
        f"Laps ARRAY<STRUCT<number STRING, Timings {COUNT_ONLY_SCHEMA}>>"
    )
    return store.read(document_schema).select(
        *RACE_KEY,
        col("document.raceName").alias("race_name"),
        col("document.circuit.circuitName").alias("circuit_name"),
        col("document.date").alias("race_date"),
        col("document.time").alias("race_time"),
        col("document.totalLaps").alias("total_laps"),
        join_with_commas(col("document.Laps.number")).alias("lap_numbers"),
        join_with_commas(transform("document.Laps.Timings", count_of)).alias(
            "timing_counts"
        ),
    )


def checkpoint_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode a previous collector's checkpoints into lap rows with a consistency flag."""
    checkpoint_rows = _with_timing_lists(
        checkpoint_to_rows(Tables(spark, data_dir)["lap_checkpoints"])
    )
    return checkpoint_rows.select(
        *UNIT_KEY, "lap", "timings", "drivers", "next_offset", "consistent"
    )


def driver_lap_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers whose timings do not match the lap count in their race result."""
    source = Tables(spark, data_dir)
    return quality.driver_lap_gaps(source["result_pages"], source["lap_pages"])


def provider_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile lap times between the timing service and the session provider for each race."""
    source = Tables(spark, data_dir)
    return quality.reconcile_providers(
        latest_results(source["result_pages"], "car_number"),
        unit_timings(source["lap_pages"], load_unit_rounds(source), "time_ms"),
        race_laps(source["session_laps"]),
    )
