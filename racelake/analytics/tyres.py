"""Tyre usage, degradation and strategy metrics derived from car laps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    get,
    grouping_id,
    last,
    lit,
    min_by,
    mode,
    regr_sxx,
    regr_sxy,
    sort_array,
    struct,
    when,
)

from racelake.functions.racing import COMPOUNDS, normalise_compound, win_count
from racelake.functions.values import MICROS_PER_SECOND
from racelake.keys import CAR_KEY, RACE_KEY, UNIT_KEY
from racelake.operators.rows import shuffle_join
from racelake.operators.sessions import is_race_session

STINT_KEY = [*CAR_KEY, "stint"]


def _has_stint() -> Column:
    return col("stint").isNotNull()


def fill_missing_tyre_data(laps: DataFrame) -> DataFrame:
    """Normalise each lap's compound and impute a missing compound or tyre age within its stint.

    Values are forward-filled, or back-filled if no earlier lap has one.
    """
    stint_window = Window.partitionBy(*STINT_KEY).orderBy("lap_number")
    running_window = stint_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = stint_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def impute(name: str) -> Column:
        # If no earlier lap has a value, the next non-null value is the first one in the stint.
        nearest = coalesce(
            last(name, True).over(running_window), first(name, True).over(full_window)
        )
        return when(col(name).isNull() & _has_stint(), nearest)

    return (
        laps.select(
            *STINT_KEY,
            "lap_number",
            normalise_compound(col("compound")).alias("compound"),
            (col("tyre_life") - col("lap_number")).alias("age_offset"),
        )
        .withColumns(
            {"other_compound": impute("compound"), "other_offset": impute("age_offset")}
        )
        .select(
            *CAR_KEY,
            "lap_number",
            coalesce("compound", "other_compound").alias("compound"),
            (coalesce("age_offset", "other_offset") + col("lap_number")).alias(
                "tyre_life"
            ),
            col("other_compound").isNotNull().alias("compound_filled"),
            col("other_offset").isNotNull().alias("life_filled"),
        )
    )


def build_stints(laps: DataFrame) -> DataFrame:
    """Aggregate laps to one row per stint (a car's run on one set of tyres)."""
    clean_lap_time_us = when(col("clean"), col("lap_time_us"))
    return (
        laps.filter(_has_stint())
        .groupBy(*STINT_KEY)
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            count("*").alias("laps"),
            mode("compound", deterministic=True).alias("compound"),
            min_by("tyre_life", "lap_number").alias("start_life"),
            count(clean_lap_time_us).alias("clean_laps"),
            (avg(clean_lap_time_us) / MICROS_PER_SECOND).alias("mean_clean_s"),
        )
    )


def compute_strategy_outcomes(
    laps: DataFrame, rounds: DataFrame, results: DataFrame
) -> DataFrame:
    """Compute starts, wins and mean position per circuit and compound sequence, such as 'SOFT>HARD'."""
    first_compound = min_by(
        "compound", when(col("compound").isNotNull(), col("lap_number"))
    )
    compound_sequence = sort_array(collect_list(struct("stint", "compound")))[
        "compound"
    ]
    strategies = (
        laps.filter(is_race_session() & _has_stint())
        .groupBy(*STINT_KEY)
        .agg(first_compound.alias("compound"))
        .groupBy(*UNIT_KEY, "driver_number")
        .agg(array_join(compound_sequence, ">", "?").alias("strategy"))
    )
    positions = results.select(
        *RACE_KEY, col("car_number").alias("driver_number"), "position"
    )
    finishes = shuffle_join(
        positions.filter(col("position").isNotNull()), rounds, RACE_KEY
    )
    return (
        shuffle_join(strategies, finishes, [*UNIT_KEY, "driver_number"])
        .groupBy("circuit_id", "strategy")
        .agg(
            count("*").alias("starts"),
            win_count().alias("wins"),
            avg("position").alias("mean_position"),
        )
    )


def estimate_tyre_degradation(laps: DataFrame) -> DataFrame:
    """Estimate the seconds lost per lap of tyre age, by circuit and compound, from clean race laps.

    The regression slope is fitted within stints, so pace differences between cars do not bias it.
    Each stint is reduced to two sums (Sxy and Sxx), which are additive across stints.
    """
    time_s = col("lap_time_us") / MICROS_PER_SECOND
    age = col("tyre_life")
    is_valid = (
        is_race_session()
        & col("clean")
        & _has_stint()
        & age.isNotNull()
        & col("compound").isin(*COMPOUNDS)
    )
    stint_stats = (
        laps.filter(is_valid)
        .groupBy(*STINT_KEY, "compound")
        .agg(
            count("*").alias("laps"),
            (F.min(age) < F.max(age)).alias("aged"),
            regr_sxy(time_s, age).alias("sxy"),
            regr_sxx(time_s, age).alias("sxx"),
        )
    )
    slope = F.sum("sxy") / F.sum("sxx")
    return (
        stint_stats.filter("aged")
        .groupBy("circuit_id", "compound")
        .agg(
            count("*").alias("runs"),
            F.sum("laps").alias("laps"),
            slope.alias("seconds_per_lap"),
        )
    )


def compute_compound_usage(laps: DataFrame) -> DataFrame:
    """Count laps and tyre sets per compound by circuit and season, by circuit, by season, and overall.

    A tyre set belongs to one circuit and season. Sets are therefore counted once, at that grain, and
    the subtotals are plain sums over a small table.
    """
    base_counts = (
        laps.groupBy(
            *STINT_KEY,
            coalesce(normalise_compound(col("compound")), lit("OTHER")).alias(
                "compound"
            ),
        )
        .agg(count("*").alias("laps"), count_if("fresh_tyre").alias("fresh_laps"))
        .groupBy("circuit_id", "season", "compound")
        .agg(
            F.sum("laps").alias("laps"),
            F.sum("fresh_laps").alias("fresh_laps"),
            count("stint").alias("tyre_sets"),
        )
    )
    grains = {
        "circuit_season": ["circuit_id", "season"],
        "circuit": ["circuit_id"],
        "season": ["season"],
        "all": [],
    }
    measures = ("laps", "fresh_laps", "tyre_sets")
    grain = get(lit(list(grains)), grouping_id().cast("int"))
    totals = base_counts.groupingSets(
        [["compound", *columns] for columns in grains.values()],
        "compound",
        "circuit_id",
        "season",
    ).agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
    group_key = ["grain", "circuit_id", "season"]
    share = col("laps") / F.sum("laps").over(Window.partitionBy(*group_key))
    return totals.select(*group_key, "compound", *measures, share.alias("lap_share"))
