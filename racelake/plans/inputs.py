"""Derived inputs shared by the query modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from racelake.keys import UNIT_KEY
from racelake.operators.calendars import (
    resolve_round,
    season_calendars,
    unit_rounds,
    explode_races,
)
from racelake.operators.worklist import watched_units
from racelake.sources.objects import filter_document_objects
from racelake.sources.tables import Tables

# Default cutoff timestamp for splitting a response log into a first and a second run.
SECOND_RUN_FROM = "2026-01-15 00:00:00"


def fetched_before(cutoff: str) -> Column:
    """Return a predicate matching responses fetched before the UTC timestamp ``cutoff``."""
    return col("fetched_at") < lit(cutoff).cast("timestamp_ntz")


def load_calendar_races(source: Tables) -> DataFrame:
    """Return one row per race across all season calendars."""
    return explode_races(season_calendars(source["calendar_pages"]))


def load_unit_rounds(source: Tables) -> DataFrame:
    """Return all units that have a round, including those not on the watchlist."""
    return unit_rounds(season_calendars(source["calendar_pages"]))


def load_watched_rounds(source: Tables) -> DataFrame:
    """Return each watchlist unit with its round, or a null round if it has none."""
    return resolve_round(
        watched_units(source["watchlist"]), season_calendars(source["calendar_pages"])
    )


def load_landed_lap_units(source: Tables) -> DataFrame:
    """Return the units that already have a laps document from a previous run."""
    return filter_document_objects(source.or_empty("lake_objects"), "laps").select(
        *UNIT_KEY
    )
