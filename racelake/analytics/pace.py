"""Lap time analytics by session and by circuit.

Laps are heavily skewed towards popular circuits, so no query here shuffles all of a circuit's laps to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    median,
    percentile_approx,
    row_number,
)

from racelake.functions.values import SECONDS_PER_DAY, micros_interval, time_bucket
from racelake.keys import CAR_KEY, SESSION_KEY

CIRCUIT_SESSION_KEY = ["circuit_id", "session_code"]

# Outlier threshold in median absolute deviations (MAD), and the minimum laps a session needs for a reliable median.
OUTLIER_MAD_THRESHOLD = 5
OUTLIER_MIN_LAPS = 10

QUANTILES = {"p10_us": 0.1, "p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
# A quantile's relative rank error is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent in at most 16 KiB.
SKETCH_LG_CONFIG_K = 14


def find_fastest_laps(laps: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` fastest car laps per circuit and session type.

    Spark keeps only each partition's top ``count`` rows before the shuffle, so the per-circuit ranking stays small.
    """
    rank_window = Window.partitionBy(*CIRCUIT_SESSION_KEY).orderBy(
        "lap_time_us", "series_id", "season", "row_idx"
    )
    ranked = laps.filter("lap_time_us > 0").withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") <= count).select(
        *CIRCUIT_SESSION_KEY,
        "place",
        "series_id",
        "season",
        "driver_number",
        "lap_number",
        "compound",
        "lap_time_us",
    )


def compute_lap_record_progression(laps: DataFrame) -> DataFrame:
    """Return every car lap that was faster than all earlier laps at its circuit, across all series.

    A circuit record is also a record within any subset that contains it. Laps are therefore prefiltered
    per session and then per day, and only the few remaining candidates are sorted per circuit.
    """
    order_cols = [
        "set_at",
        "lap_time_us",
        "series_id",
        "season",
        "session_code",
        "row_idx",
    ]
    lap_time = col("lap_time_us")

    def keep_running_best(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        preceding_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumn("to_beat", F.min(lap_time).over(preceding_rows)).filter(
            "to_beat IS NULL OR lap_time_us < to_beat"
        )

    timed_laps = laps.filter((lap_time > 0) & col("lap_start_at").isNotNull())
    candidates = keep_running_best(
        timed_laps.withColumn(
            "set_at", col("lap_start_at") + micros_interval(lap_time)
        ),
        *SESSION_KEY,
    )
    candidates = keep_running_best(
        candidates, "circuit_id", time_bucket(col("set_at"), SECONDS_PER_DAY)
    )
    circuit_window = Window.partitionBy("circuit_id").orderBy(*order_cols)
    return keep_running_best(candidates, "circuit_id").select(
        "circuit_id",
        row_number().over(circuit_window).alias("record_no"),
        "set_at",
        "series_id",
        "driver_number",
        lap_time,
        (col("to_beat") - lap_time).alias("gain_us"),
        lead("set_at").over(circuit_window).alias("held_until"),
    )


def lap_time_outliers(laps: DataFrame) -> DataFrame:
    """Return the clean laps that are outliers from their session's median, scored in median absolute deviations."""
    session_window = Window.partitionBy(*SESSION_KEY)
    deviation = col("lap_time_us") - col("median_us")
    mad = col("spread_us")
    return (
        laps.filter("clean")
        .select(*CAR_KEY, "lap_number", "lap_time_us")
        .withColumns(
            {
                "median_us": median("lap_time_us").over(session_window),
                "laps": F.count("*").over(session_window),
            }
        )
        .withColumn("spread_us", median(F.abs(deviation)).over(session_window))
        .filter(
            (col("laps") >= OUTLIER_MIN_LAPS)
            & (mad > 0)
            & (F.abs(deviation) > OUTLIER_MAD_THRESHOLD * mad)
        )
        .withColumn("score", deviation / mad)
        .drop("laps")
    )


def estimate_lap_time_quantiles(laps: DataFrame) -> DataFrame:
    """Return approximate quantiles of clean lap times per circuit and session type."""
    estimates = percentile_approx(
        "lap_time_us", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        laps.filter("clean")
        .groupBy(*CIRCUIT_SESSION_KEY)
        .agg(F.count("*").alias("laps"), estimates.alias("estimates"))
        .select(
            *CIRCUIT_SESSION_KEY,
            "laps",
            *(get("estimates", i).alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def build_driver_sketches(timings: DataFrame) -> DataFrame:
    """Return the ``timings`` count and a mergeable HyperLogLog ``sketch`` of driver ids per circuit and season."""
    return timings.groupBy("circuit_id", "season").agg(
        F.count("*").alias("timings"),
        hll_sketch_agg("driver_id", SKETCH_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_drivers(sketches: DataFrame) -> DataFrame:
    """Estimate each circuit's distinct drivers, per season and cumulatively, from ``build_driver_sketches`` output."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("circuit_id").orderBy("season")
    )
    return sketches.select(
        "circuit_id",
        "season",
        "timings",
        hll_sketch_estimate("sketch").alias("drivers"),
        hll_sketch_estimate(cumulative_sketch).alias("drivers_to_date"),
    )
