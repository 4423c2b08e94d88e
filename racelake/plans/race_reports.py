"""Championship, race and driver reports built from timing service records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racelake.analytics import careers, championship, pace, racecraft, ratings
from racelake.operators.records import latest_results, latest_stops, latest_timings
from racelake.runtime import resolve_output_dir
from racelake.sources.tables import Tables
from racelake.sources.warehouse import save_table


def _load_results(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return latest_results(Tables(spark, data_dir)["result_pages"], *columns)


def _load_stops(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return latest_stops(Tables(spark, data_dir)["pit_stop_pages"], *columns)


def _load_timings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return latest_timings(Tables(spark, data_dir)["lap_pages"], *columns)


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drivers' championship standings after each race."""
    return championship.driver_standings(
        _load_results(spark, data_dir, "position", "points")
    )


def constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final constructors' championship standings for each season."""
    return championship.constructor_standings(
        _load_results(spark, data_dir, "constructor_id", "position", "points")
    )


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teammates in each season by finishing position and lap time."""
    results = _load_results(spark, data_dir, "constructor_id", "position")
    return championship.compare_teammates(
        results, _load_timings(spark, data_dir, "time_ms")
    )


def driver_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's continuous tenures with a team."""
    return careers.compute_team_tenures(
        _load_results(spark, data_dir, "constructor_id")
    )


def race_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elapsed time, gap to the leader and interval to the car ahead for each lap."""
    return racecraft.race_gaps(_load_timings(spark, data_dir, "time_ms"))


def overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all position swaps and flag those explained by a pit stop."""
    return racecraft.overtakes(
        _load_timings(spark, data_dir, "position"), _load_stops(spark, data_dir, "lap")
    )


def undercut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undercut attempts (pitting just before the car ahead) and flag those that gained the position."""
    return racecraft.undercuts(
        _load_timings(spark, data_dir, "position"), _load_stops(spark, data_dir, "lap")
    )


def pit_crew_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams in each season by pit stop duration, adjusted for each race's pit lane."""
    stops = _load_stops(spark, data_dir, "duration_ms")
    return racecraft.pit_crew_ranking(
        stops, _load_results(spark, data_dir, "constructor_id")
    )


def approx_distinct_drivers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct driver count for each circuit, per season and cumulatively, from stored sketches.

    Existing sketches in ``out_dir`` are included, so a new season can be loaded incrementally from its own pages.
    """
    sketches = pace.build_driver_sketches(_load_timings(spark, data_dir))
    tables_root = resolve_output_dir(spark, out_dir, "tables")
    lap_pages = Tables(spark, data_dir)["lap_pages"]
    return pace.estimate_distinct_drivers(
        save_table(sketches, tables_root, "driver_sketches", "season", lap_pages)
    )


def teammate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers into connected components of the teammate graph."""
    return ratings.find_teammate_networks(
        _load_results(spark, data_dir, "constructor_id")
    )


def driver_dominance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all drivers on a common scale, giving more weight to wins over stronger opponents."""
    return ratings.compute_dominance_scores(_load_results(spark, data_dir, "position"))


def driver_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver Elo ratings for each series, updated after each race."""
    return ratings.compute_elo_ratings(_load_results(spark, data_dir, "position"))


def driver_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's effect on finishing position, controlling for team effects."""
    return ratings.fit_team_effects(
        _load_results(spark, data_dir, "constructor_id", "position")
    )
