"""Queries that replay stored tables through a streaming job, with restarts, and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racelake.runtime import resolve_output_dir
from racelake.sources.tables import Tables
from racelake.streaming.service import FetchHealthJob, LapAssemblyJob, SeasonTotalsJob
from racelake.streaming.sessions import (
    SlicksInRainAlertJob,
    TyreBoardJob,
    WeatherWindowsJob,
)


def stream_lap_assembly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble lap pages as they arrive and publish each race once it is complete."""
    source = Tables(spark, data_dir)
    return LapAssemblyJob(
        spark, resolve_output_dir(spark, out_dir, "stream"), source["result_pages"]
    ).replay(source)


def stream_results_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each driver's season totals as results and amendments arrive."""
    return SeasonTotalsJob(spark, resolve_output_dir(spark, out_dir, "stream")).replay(
        Tables(spark, data_dir)
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute hourly health metrics for the collector."""
    return FetchHealthJob(spark, resolve_output_dir(spark, out_dir, "stream")).replay(
        Tables(spark, data_dir)
    )


def stream_weather_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each session's weather over sliding ten-minute windows."""
    return WeatherWindowsJob(
        spark, resolve_output_dir(spark, out_dir, "stream")
    ).replay(Tables(spark, data_dir))


def stream_slicks_in_rain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever rain is measured during a lap on dry tyres."""
    return SlicksInRainAlertJob(
        spark, resolve_output_dir(spark, out_dir, "stream")
    ).replay(Tables(spark, data_dir))


def stream_tyre_board(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a live board of each car's tyres, laps and best time."""
    return TyreBoardJob(spark, resolve_output_dir(spark, out_dir, "stream")).replay(
        Tables(spark, data_dir)
    )
