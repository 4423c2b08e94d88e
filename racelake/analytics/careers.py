"""Result change history, driver career statistics and team tenures, derived from race results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lead,
    mode,
    row_number,
    struct,
)

from racelake.functions.arrays import count_of
from racelake.functions.racing import race_sort_key, total_points, win_count
from racelake.functions.values import SECONDS_PER_HOUR, time_bucket
from racelake.keys import ENTRANT_KEY
from racelake.operators import records
from racelake.operators.pages import decode_valid_pages
from racelake.operators.rows import deduplicate_sorted, first_per_key
from racelake.sources.datasets import RESULTS


def build_result_history(result_responses: DataFrame) -> DataFrame:
    """Return every version of each driver's result with its validity period (SCD Type 2).

    Uses all valid responses, not just the latest pages. Unchanged snapshots are first dropped within
    hourly buckets, so a continuously polled race does not skew a single task.
    """
    tracked_cols = ("position_text", "points_text", "status")
    pages = decode_valid_pages(
        result_responses,
        RESULTS,
        records.build_race_schema(records.RESULT, *tracked_cols),
    )
    hourly_pages = pages.withColumn(
        "hour", time_bucket(col("fetched_at"), SECONDS_PER_HOUR)
    )
    unique_pages = first_per_key(hourly_pages, ["response_id"], "fetched_at")
    result_rows = records.explode_records(
        unique_pages, records.RESULT, *tracked_cols
    ).filter(records.has_key(records.RESULT))
    snapshots = deduplicate_sorted(
        result_rows, [*ENTRANT_KEY, "hour"], "response_id", desc("slot")
    )

    def drop_unchanged(df: DataFrame, *partition_cols: str) -> DataFrame:
        previous = lag(struct(*tracked_cols)).over(
            Window.partitionBy(*partition_cols).orderBy("fetched_at", "response_id")
        )
        return df.withColumn("same", previous.eqNullSafe(struct(*tracked_cols))).filter(
            ~col("same")
        )

    version_window = Window.partitionBy(*ENTRANT_KEY).orderBy(
        "fetched_at", "response_id"
    )
    return drop_unchanged(
        drop_unchanged(snapshots, *ENTRANT_KEY, "hour"), *ENTRANT_KEY
    ).select(
        *ENTRANT_KEY,
        row_number().over(version_window).alias("version"),
        col("position_text").alias("position"),
        col("points_text").alias("points"),
        "status",
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(version_window).alias("valid_to"),
    )


def build_driver_dimension(results: DataFrame) -> DataFrame:
    """Return one row per driver across all series, using the most frequent spelling of the family name."""
    return results.groupBy("driver_id").agg(
        mode("family_name", deterministic=True).alias("family_name"),
        count_of(collect_set("family_name")).alias("spellings"),
        count_distinct("series_id").alias("series"),
        count("*").alias("starts"),
        win_count().alias("wins"),
        total_points().cast("double").alias("points"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def compute_team_tenures(results: DataFrame) -> DataFrame:
    """Group each driver's consecutive results for one team in a series into tenures. Missed races do not end one."""
    career_key = ["series_id", "driver_id"]
    career_window = Window.partitionBy(*career_key).orderBy("race")

    def flatten_boundary(boundary: str) -> list[Column]:
        return [
            col(f"{boundary}.{field}").alias(f"{boundary}_{field}")
            for field in ("season", "round")
        ]

    return (
        results.filter(col("constructor_id").isNotNull())
        .select(*career_key, "constructor_id", race_sort_key().alias("race"))
        .withColumn(
            "moved",
            ~col("constructor_id").eqNullSafe(
                lag("constructor_id").over(career_window)
            ),
        )
        .withColumn("spell", count_if("moved").over(career_window).cast("int"))
        .groupBy(*career_key, "spell", "constructor_id")
        .agg(
            F.min("race").alias("first"),
            F.max("race").alias("last"),
            count("*").alias("races"),
        )
        .select(
            *career_key,
            "spell",
            "constructor_id",
            *flatten_boundary("first"),
            *flatten_boundary("last"),
            "races",
        )
    )
