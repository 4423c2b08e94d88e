"""Race control analytics: grid penalties, neutralised laps and pit stop time loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    dense_rank,
    flatten,
    lead,
    median,
    rank,
    size,
    sort_array,
    struct,
    when,
)

from racelake.functions.arrays import join_with_commas
from racelake.functions.values import MICROS_PER_SECOND
from racelake.keys import CAR_KEY, RACE_KEY, SESSION_KEY, UNIT_KEY
from racelake.operators.rows import exact_median, shuffle_join
from racelake.runtime import materialize

TRACK_STATUS_CLEAR = "1"


def qualifying_to_grid(
    qualifying_laps: DataFrame, results: DataFrame, rounds: DataFrame
) -> DataFrame:
    """Compare each car's rank by best qualifying lap with its grid position, for units present in both sources."""
    lap_time = col("lap_time_us")
    best_lap = col("best_lap_us")
    rank_window = Window.partitionBy(*UNIT_KEY).orderBy(best_lap.asc_nulls_last())
    ranked_cars = (
        qualifying_laps.groupBy(*CAR_KEY)
        .agg(F.min(when(lap_time > 0, lap_time)).alias("best_lap_us"))
        .withColumn(
            "qualifying_rank", when(best_lap.isNotNull(), rank().over(rank_window))
        )
    )
    starters = shuffle_join(
        results.drop("circuit_id"), rounds, RACE_KEY
    ).withColumnRenamed("car_number", "driver_number")
    unit_window = Window.partitionBy(*UNIT_KEY)
    grid = col("grid")
    places_lost = col("places_lost")
    joined = shuffle_join(
        ranked_cars, starters, [*UNIT_KEY, "driver_number"], "full"
    ).withColumns(
        {
            "has_both": (count("session_code").over(unit_window) > 0)
            & (count("driver_id").over(unit_window) > 0),
            "places_lost": when(grid > 0, grid - col("qualifying_rank")),
        }
    )
    verdict = (
        when(col("driver_id").isNull(), "no_result")
        .when(col("session_code").isNull(), "no_car")
        .when(best_lap.isNull(), "no_time")
        .when(grid.isNull() | (grid < 0), "no_grid")
        .when(grid == 0, "pit_lane")
        .when(places_lost > 0, "demoted")
        .when(places_lost < 0, "promoted")
        .otherwise("as_qualified")
    )
    return joined.filter("has_both").select(
        *UNIT_KEY,
        "driver_number",
        "driver_id",
        best_lap,
        "qualifying_rank",
        grid,
        places_lost,
        verdict.alias("verdict"),
    )


def neutralised_periods(laps: DataFrame) -> DataFrame:
    """Find runs of consecutive laps on which most cars reported a non-clear track status, with their pit stops."""
    status = col("track_status")
    car_laps = col("car_laps")
    pit_stop = when(col("pit_in_us").isNotNull(), struct("lap_number", "driver_number"))
    status_counts = laps.groupBy(*SESSION_KEY, "lap_number", status).agg(
        count("*").alias("car_laps"),
        F.min("lap_start_at").alias("started_at"),
        collect_list(pit_stop).alias("stops"),
    )
    not_clear_margin = F.sum(
        when(status != TRACK_STATUS_CLEAR, car_laps).when(
            status == TRACK_STATUS_CLEAR, -car_laps
        )
    )
    period_id = col("lap_number") - dense_rank().over(
        Window.partitionBy(*SESSION_KEY).orderBy("lap_number")
    )
    status_sort_key = when(
        status != TRACK_STATUS_CLEAR, struct((-col("votes")).alias("rarity"), status)
    )
    sorted_stops = sort_array(flatten(collect_list("stops")))
    return (
        status_counts.withColumn(
            "margin",
            not_clear_margin.over(Window.partitionBy(*SESSION_KEY, "lap_number")),
        )
        .filter("margin > 0")
        .withColumn("period", period_id)
        .withColumn(
            "votes",
            F.sum(car_laps).over(Window.partitionBy(*SESSION_KEY, "period", status)),
        )
        .groupBy(*SESSION_KEY, "period")
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.sum(car_laps).alias("car_laps"),
            F.min(status_sort_key)["track_status"].alias("track_status"),
            F.min("started_at").alias("started_at"),
            F.sum(size("stops")).alias("pit_stops"),
            join_with_commas(sorted_stops["driver_number"]).alias("pitted_cars"),
        )
        .drop("period")
    )


def pit_stop_time_loss(race_laps: DataFrame) -> DataFrame:
    """Return the seconds lost on a stop's in-lap and out-lap versus non-pitting cars, per circuit and track status."""
    is_in_lap = col("pit_in_us").isNotNull()
    is_out_lap = col("pit_out_us").isNotNull()
    baseline = median(when(~is_in_lap & ~is_out_lap, col("lap_time_us"))).over(
        Window.partitionBy(*SESSION_KEY, "lap_number")
    )
    lap_struct = struct(
        "lap_number", is_out_lap.alias("leaves"), "lost_us", "track_status"
    )
    pit_laps = (
        race_laps.filter("lap_number > 1 AND lap_time_us > 0")
        .withColumn("lost_us", col("lap_time_us") - baseline)
        .filter(
            (is_in_lap != is_out_lap)
            & col("lost_us").isNotNull()
            & col("track_status").isNotNull()
        )
        .withColumn(
            "next",
            lead(lap_struct).over(Window.partitionBy(*CAR_KEY).orderBy("lap_number")),
        )
    )
    is_clear = (col("track_status") == TRACK_STATUS_CLEAR) & (
        col("next.track_status") == TRACK_STATUS_CLEAR
    )
    next_is_out_lap = col("next.leaves") & (
        col("next.lap_number") == col("lap_number") + 1
    )
    stops = pit_laps.filter(is_in_lap & next_is_out_lap).select(
        "circuit_id",
        when(is_clear, "clear").otherwise("not_clear").alias("track"),
        (col("lost_us") + col("next.lost_us")).alias("loss_us"),
    )
    stops = materialize(stops)
    group_key = ["circuit_id", "track"]
    stop_stats = stops.groupBy(*group_key).agg(
        count("*").alias("stops"), avg("loss_us").alias("mean")
    )
    return stop_stats.join(
        exact_median(stops, group_key, "loss_us", MICROS_PER_SECOND // 10), group_key
    ).select(
        *group_key,
        "stops",
        *(
            (col(name) / MICROS_PER_SECOND).alias(f"{name}_loss_s")
            for name in ("median", "mean")
        ),
    )
