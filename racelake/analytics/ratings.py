"""Driver rating models that use final results to compare drivers who never raced each other."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    get,
    inline,
    lit,
    octet_length,
    rank,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from racelake.functions.racing import race_sort_key
from racelake.keys import RACE_KEY, SEASON_KEY
from racelake.operators.graphs import connected_components
from racelake.operators.rows import skew_join
from racelake.runtime import materialize, register_pickle_by_value

DEFAULT_ITERATIONS = 20

DAMPING = 0.85

# L2 penalty: shrinks each effect towards zero as if it had this many extra results with no effect.
RIDGE_PENALTY = 5

ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 32.0
ELO_SCALE = 400.0
_ELO_BLOCK_SIZE = 512

# Maximum estimated size at which the per-driver values are broadcast in each iteration.
BROADCAST_LIMIT_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48
_MIN_ROWS_PER_TASK = 25_000


def find_teammate_networks(results: DataFrame) -> DataFrame:
    """Return each driver's connected component in the teammate graph, its size, and their teammate count.

    Line-ups repeat across races, so they are deduplicated first. To compute the components, each
    member of a line-up gets an edge to its first member only.
    """
    solo_driver_id = when(col("constructor_id").isNull(), col("driver_id"))
    members = sort_array(collect_list("driver_id"))
    line_ups = results.groupBy(*RACE_KEY, "constructor_id", solo_driver_id).agg(
        members.alias("line_up")
    )
    memberships = materialize(line_ups.select("line_up").distinct()).withColumn(
        "driver_id", explode("line_up")
    )

    components = connected_components(
        memberships.select(col("driver_id").alias("a"), get("line_up", 0).alias("b"))
    )
    networks = components.select(
        col("node").alias("driver_id"), col("hub").alias("network_id")
    )
    network_sizes = networks.groupBy("network_id").agg(count("*").alias("linked"))
    drivers = (
        memberships.select("driver_id", explode("line_up").alias("mate"))
        .groupBy("driver_id")
        .agg((count_distinct("mate") - 1).alias("teammates"))
        .join(networks, "driver_id", "left")
        .withColumn("network_id", coalesce("network_id", "driver_id"))
    )
    return skew_join(drivers, network_sizes, "network_id", "left").select(
        "driver_id",
        "network_id",
        (zeroifnull("linked") + 1).alias("network_size"),
        "teammates",
    )


@contextmanager
def _cache_partitioned(
    rows: DataFrame, key: Sequence[str], *order: Column
) -> Iterator[DataFrame]:
    """Reliably checkpoint ``rows``, then cache them partitioned and sorted by ``key`` for iterative use."""
    checkpointed = materialize(rows)
    # AQE cannot coalesce the partitions of a cached table, so the partition count is set here.
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(max_partitions, checkpointed.count() // _MIN_ROWS_PER_TASK + 1)
    cached = (
        checkpointed.repartition(num_partitions, *key)
        .sortWithinPartitions(*key, *order)
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def _choose_join_strategy(drivers: DataFrame) -> str:
    """Estimate the size of ``drivers`` once and return the join hint to use in every iteration.

    Per-driver values within the limit are broadcast, which avoids shuffling the results. Above it a
    sort-merge join is used, and AQE splits the partitions skewed by drivers with many results.
    """
    size_bytes = (
        drivers.agg(F.sum(octet_length("driver_id") + _ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )
    return "broadcast" if size_bytes <= BROADCAST_LIMIT_BYTES else "merge"


def compute_dominance_scores(
    results: DataFrame, sweeps: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Run PageRank on the "finished behind" graph, where score flows from each driver to those who beat them.

    The pairwise edges are never materialized. A driver's inflow from a race is a running sum over
    the drivers behind them, so an iteration processes one row per result rather than one per pair.
    """
    race_window = Window.partitionBy(*RACE_KEY)
    num_ahead = (rank().over(race_window.orderBy("position")) - 1).alias("ahead")
    classified = results.filter(col("position").isNotNull()).select(
        *RACE_KEY, "driver_id", "position", num_ahead
    )
    inflow = F.sum("share").over(
        race_window.orderBy(desc("position")).rangeBetween(
            Window.unboundedPreceding, -1
        )
    )
    defeats = F.sum("ahead").alias("defeats")
    received = (DAMPING * zeroifnull(F.sum("inflow"))).alias("received")

    with _cache_partitioned(classified, RACE_KEY, desc("position")) as finishes:
        drivers = materialize(finishes.groupBy("driver_id").agg(defeats))
        join_hint = _choose_join_strategy(drivers)
        num_drivers = max(drivers.count(), 1)
        score = lit(1 / num_drivers)
        for _ in range(sweeps):
            shares = drivers.select(
                "driver_id", try_divide(score, col("defeats")).alias("share")
            )
            flows = finishes.join(shares.hint(join_hint), "driver_id").withColumn(
                "inflow", inflow
            )
            drivers = materialize(flows.groupBy("driver_id").agg(defeats, received))
            # Redistribute the score lost to damping and dangling nodes (undefeated drivers) uniformly.
            total_received = drivers.agg(F.sum("received")).first()[0] or 0.0
            score = col("received") + (1 - total_received) / num_drivers
    return drivers.select("driver_id", score.alias("score"), "defeats")


def fit_team_effects(results: DataFrame, sweeps: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Decompose relative finishing positions into a driver effect and a team-season effect.

    Fits a ridge regression by alternating least squares. Results are pre-aggregated to a count and a
    sum per driver and team-season, which is all that the iterations need.
    """
    team_key = [*SEASON_KEY, "constructor_id"]
    team_window = Window.partitionBy(*team_key)
    totals = (
        results.filter(col("position").isNotNull() & col("constructor_id").isNotNull())
        .withColumn(
            "y", col("position") / count("*").over(Window.partitionBy(*RACE_KEY))
        )
        .groupBy(*team_key, "driver_id")
        .agg(count("*").alias("n"), F.sum("y").alias("y"))
    )
    n, y = col("n"), col("y")
    team_effect = F.sum(y - n * col("driver_effect")).over(team_window) / (
        F.sum(n).over(team_window) + RIDGE_PENALTY
    )
    team_total = F.sum(n * col("team_effect"))
    driver_aggs = (
        F.sum(n).alias("results"),
        ((F.sum(y) - team_total) / (F.sum(n) + RIDGE_PENALTY)).alias("driver_effect"),
        (team_total / F.sum(n)).alias("mean_team_effect"),
    )

    with _cache_partitioned(totals, team_key) as cached_totals:
        drivers = cached_totals.select(
            "driver_id", lit(0.0).alias("driver_effect")
        ).distinct()
        join_hint = _choose_join_strategy(drivers)
        for _ in range(sweeps):
            joined = cached_totals.join(
                drivers.select("driver_id", "driver_effect").hint(join_hint),
                "driver_id",
            )
            drivers = materialize(
                joined.withColumn("team_effect", team_effect)
                .groupBy("driver_id")
                .agg(*driver_aggs)
            )
    return drivers


def compute_elo_ratings(results: DataFrame) -> DataFrame:
    """Compute each driver's Elo rating before and after every race, independently per series.

    Each race depends on the ratings from the previous one, so a series is processed sequentially. Series
    run in parallel, Spark does the sorting, and a task holds only one batch of races and one series'
    current ratings in memory, never its full history.
    """
    register_pickle_by_value()
    finishers = sort_array(collect_list(struct("position", "driver_id"))).alias("field")
    races = (
        results.filter(col("position").isNotNull())
        .groupBy(*RACE_KEY)
        .agg(finishers)
        .select(*RACE_KEY, "field.driver_id", "field.position")
        .repartition("series_id")
        .sortWithinPartitions("series_id", race_sort_key())
    )
    schema = (
        "series_id BIGINT, season INT, round STRING, driver_id ARRAY<STRING>, "
        "rating_before ARRAY<DOUBLE>, rating_after ARRAY<DOUBLE>"
    )
    rated = races.mapInArrow(_compute_elo_batches, schema)
    return rated.select(
        *RACE_KEY, inline(arrays_zip("driver_id", "rating_before", "rating_after"))
    )


def _compute_elo_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_series, ratings = None, {}
    for batch in batches:
        ratings_before, ratings_after = [], []
        for series, drivers, positions in zip(
            *(batch[c].to_pylist() for c in ("series_id", "driver_id", "position"))
        ):
            if series != current_series:
                current_series, ratings = series, {}
            before = np.array(
                [ratings.get(driver, ELO_INITIAL_RATING) for driver in drivers]
            )
            after = before + _compute_elo_deltas(before, np.array(positions))
            ratings.update(zip(drivers, after))
            ratings_before.append(before)
            ratings_after.append(after)
        yield (
            batch.drop_columns("position")
            .append_column(
                "rating_before", pa.array(ratings_before, pa.list_(pa.float64()))
            )
            .append_column(
                "rating_after", pa.array(ratings_after, pa.list_(pa.float64()))
            )
        )


def _compute_elo_deltas(
    ratings: np.ndarray, sorted_positions: np.ndarray
) -> np.ndarray:
    """Return one race's rating changes. Self-comparison adds 0.5 to both actual and expected scores, so it cancels."""
    size = len(ratings)
    ahead, ahead_or_tied = (
        np.searchsorted(sorted_positions, sorted_positions, side)
        for side in ("left", "right")
    )
    actual = size - (ahead + ahead_or_tied) / 2
    strength = 10 ** ((ratings - ELO_INITIAL_RATING) / ELO_SCALE)
    blocks = (
        strength[start : start + _ELO_BLOCK_SIZE, None]
        for start in range(0, size, _ELO_BLOCK_SIZE)
    )
    expected = np.concatenate(
        [(block / (block + strength)).sum(axis=1) for block in blocks]
    )
    return ELO_K_FACTOR / max(size - 1, 1) * (actual - expected)
