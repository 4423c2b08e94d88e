"""Championship standings and teammate comparisons, computed from the latest results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lead,
    map_from_entries,
    map_values,
    map_zip_with,
    median,
    posexplode,
    posexplode_outer,
    rank,
    signum,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from racelake.functions.arrays import or_empty
from racelake.functions.racing import race_sort_key, total_points, win_count
from racelake.keys import ENTRANT_KEY, RACE_KEY, SEASON_KEY
from racelake.operators.rows import shuffle_join

TEAM_SEASON_KEY = [*SEASON_KEY, "constructor_id"]


def _standings_rank(*partition_cols: str) -> Column:
    return rank().over(
        Window.partitionBy(*partition_cols).orderBy(desc("points"), desc("wins"))
    )


def driver_standings(results: DataFrame) -> DataFrame:
    """Return the driver standings after each race. Drivers appear in every round from their first start of the season.

    Running totals are computed over the races a driver entered, then forward-filled until their
    next start, so the cost is proportional to the output size. All steps reuse the same
    partitioning by season.
    """
    rounds = sort_array(collect_set("race").over(Window.partitionBy(*SEASON_KEY)))[
        "round"
    ]
    entries = results.withColumn("race", race_sort_key()).withColumn("rounds", rounds)
    entries = entries.withColumn(
        "race_no", array_position("rounds", col("round")).cast("int")
    )

    driver_window = Window.partitionBy(*SEASON_KEY, "driver_id").orderBy("race_no")
    next_start = coalesce(lead("race_no").over(driver_window), size("rounds") + 1)
    running_totals = entries.select(
        *SEASON_KEY,
        "driver_id",
        F.slice("rounds", col("race_no"), next_start - col("race_no")).alias(
            "stands_after"
        ),
        zeroifnull(F.sum("points").over(driver_window)).alias("points"),
        win_count().over(driver_window).alias("wins"),
    )
    standings = running_totals.withColumn("round", explode("stands_after")).withColumn(
        "place", _standings_rank(*RACE_KEY)
    )
    return standings.select(*ENTRANT_KEY, col("points").cast("double"), "wins", "place")


def constructor_standings(results: DataFrame) -> DataFrame:
    """Return the final constructor standings for each season."""
    position = col("position")
    race_totals = (
        results.filter(col("constructor_id").isNotNull())
        .groupBy(*RACE_KEY, "constructor_id")
        .agg(
            F.sum("points").alias("points"),
            win_count().alias("wins"),
            count_if(position == 2).alias("seconds"),
            count_if(position.between(1, 3)).alias("podiums"),
        )
    )
    season_totals = race_totals.groupBy(*TEAM_SEASON_KEY).agg(
        total_points().alias("points"),
        F.sum("wins").alias("wins"),
        F.sum("podiums").alias("podiums"),
        count_if((col("wins") > 0) & (col("seconds") > 0)).alias("one_twos"),
    )
    points_behind = F.max("points").over(Window.partitionBy(*SEASON_KEY)) - col(
        "points"
    )
    standings = season_totals.withColumns(
        {
            "place": _standings_rank(*SEASON_KEY),
            "points_behind": points_behind.cast("double"),
        }
    )
    return standings.withColumn("points", col("points").cast("double"))


def compare_teammates(results: DataFrame, timings: DataFrame) -> DataFrame:
    """Compare each pair of teammates over a season, by finishing position and by lap time.

    Returns one row per pair and season. Pairs are generated once per team and race: each driver's lap
    times are first collected into a map and joined to their result, which avoids a self-join on timings.
    """
    lap_times = (
        timings.filter(col("time_ms").isNotNull())
        .groupBy(*ENTRANT_KEY)
        .agg(map_from_entries(collect_list(struct("lap", "time_ms"))).alias("times"))
    )
    entrants = shuffle_join(
        results.filter(col("constructor_id").isNotNull()),
        lap_times,
        ENTRANT_KEY,
        "left",
    )
    line_up = array_sort(
        collect_list(struct("driver_id", "position", "times")),
        lambda x, y: when(x["driver_id"] < y["driver_id"], -1)
        .when(x["driver_id"] > y["driver_id"], 1)
        .otherwise(0),
    )
    pairs = (
        entrants.groupBy(*RACE_KEY, "constructor_id")
        .agg(line_up.alias("line_up"))
        .select(*TEAM_SEASON_KEY, "line_up", posexplode("line_up").alias("seat", "a"))
        .select(
            *TEAM_SEASON_KEY,
            "a",
            explode(F.slice("line_up", col("seat") + 2, array_size("line_up"))).alias(
                "b"
            ),
        )
    )
    gaps = array_compact(
        map_values(map_zip_with("a.times", "b.times", lambda _, a, b: a - b))
    )
    lap_gaps = pairs.select(
        *TEAM_SEASON_KEY,
        col("a.driver_id").alias("driver_a"),
        col("b.driver_id").alias("driver_b"),
        signum(col("a.position") - col("b.position")).alias("order"),
        posexplode_outer(or_empty(gaps)).alias("slot", "gap_ms"),
    )
    # Count each race once, on its first row. The outer explode emits that row even with no shared laps.
    is_first_row = zeroifnull("slot") == 0
    return lap_gaps.groupBy(*TEAM_SEASON_KEY, "driver_a", "driver_b").agg(
        count_if(is_first_row).alias("races"),
        count_if(is_first_row & (col("order") < 0)).alias("a_ahead"),
        count_if(is_first_row & (col("order") > 0)).alias("b_ahead"),
        count("gap_ms").alias("shared_laps"),
        count_if(col("gap_ms") < 0).alias("a_faster_laps"),
        median("gap_ms").alias("median_gap_ms"),
    )
