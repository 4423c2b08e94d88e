"""Determine which units a run needs to process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from racelake.keys import SEASON_KEY, UNIT_KEY
from racelake.operators.rows import flag_matches, union_all
from racelake.sources.datasets import (
    CALENDAR,
    DEFAULT_BASE_URL,
    LAPS,
    PAGE_SIZE,
    RACE_ENDPOINTS,
    object_key,
    build_page_query,
    build_resource_url,
)

# The range of seasons to ingest, and the first season for which the session provider has data.
FIRST_SEASON = 2015
LAST_SEASON = 2025
FIRST_SESSION_SEASON = 2018


def season_worklist(
    watchlist: DataFrame, min_season: int = FIRST_SEASON, max_season: int = LAST_SEASON
) -> DataFrame:
    """Expand the watchlist's season ranges into units, counting the distinct ``entries`` that cover each.

    Bounds are inclusive, a null bound is open-ended and a reversed range produces no rows.
    """
    return (
        _expand_season_ranges(watchlist.distinct(), min_season, max_season)
        .groupBy(*UNIT_KEY)
        .agg(count("*").alias("entries"))
    )


def watched_units(
    watchlist: DataFrame, min_season: int = FIRST_SEASON, max_season: int = LAST_SEASON
) -> DataFrame:
    """Return the worklist: one row per unit, with only the key columns."""
    return _expand_season_ranges(watchlist, min_season, max_season).distinct()


def _expand_season_ranges(
    watchlist: DataFrame, min_season: int, max_season: int
) -> DataFrame:
    start = greatest("first_season", lit(min_season))
    end = least("last_season", lit(max_season))
    return (
        watchlist.filter(start <= end)
        .withColumn("season", explode(sequence(start, end)))
        .select(*UNIT_KEY)
    )


def has_session_data() -> Column:
    """Check whether the session provider covers the row's ``season``."""
    return col("season") >= FIRST_SESSION_SEASON


def skip_landed(units: DataFrame, landed_units: DataFrame) -> DataFrame:
    """Return the units that have no landed document yet."""
    return units.join(landed_units, UNIT_KEY, "left_anti")


def add_resource_paths(
    targets: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Add the ``url`` of each target's first request and the ``object_key`` of its document."""
    page_query = when(
        col("dataset") == LAPS.dataset, build_page_query(PAGE_SIZE, 0)
    ).otherwise("")
    return targets.withColumns(
        {
            "url": concat(build_resource_url(base_url), page_query),
            "object_key": object_key(),
        }
    )


def build_fetch_targets(rounds: DataFrame, landed_lap_units: DataFrame) -> DataFrame:
    """Return one row per ``dataset`` and document that the next run must fetch.

    ``rounds`` is the worklist with each unit's round. Calendars, results and pit stops can be
    amended, so they are always refetched; laps take many requests and are fetched only once.
    """
    calendar_targets = (
        rounds.select(*SEASON_KEY)
        .distinct()
        .withColumn("dataset", lit(CALENDAR.dataset))
    )
    race_targets = (
        flag_matches(
            rounds.filter(col("round").isNotNull()),
            landed_lap_units,
            UNIT_KEY,
            "has_laps",
        )
        .withColumn(
            "dataset", explode(lit([endpoint.dataset for endpoint in RACE_ENDPOINTS]))
        )
        .filter(~(col("has_laps") & (col("dataset") == LAPS.dataset)))
    )
    return union_all(
        [race_targets.select("dataset", *UNIT_KEY, "round"), calendar_targets]
    )
