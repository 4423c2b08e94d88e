"""Parse season calendars and look up the round in which each circuit was raced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, flatten, forall, posexplode, struct

from racelake.functions.parsing import calendar_day, canonical_int, parse_utc_timestamp
from racelake.keys import SEASON_KEY, UNIT_KEY
from racelake.operators.pages import (
    finished_chains,
    decode_valid_pages,
    latest_attempts,
)
from racelake.operators.rows import first_per_key
from racelake.sources.datasets import CALENDAR

CALENDAR_RACE_FIELDS = (
    "round STRING, raceName STRING, date STRING, time STRING, "
    "Circuit STRUCT<circuitId STRING, circuitName STRING, Location STRUCT<locality STRING, country STRING>>"
)


def season_calendars(
    responses: DataFrame, key: Sequence[str] = SEASON_KEY
) -> DataFrame:
    """Return one row per season with its ordered ``races`` and the raw response ``bodies``.

    A season is included only if its download is complete and every page has a race list, even an
    empty one. Add columns to ``key`` to distinguish multiple downloads of the same season.
    """
    pages = latest_attempts(
        decode_valid_pages(responses, CALENDAR, CALENDAR_RACE_FIELDS), CALENDAR, key
    )
    chains = finished_chains(pages, key, "races", "body")
    return chains.filter(forall("pages.races", lambda races: races.isNotNull())).select(
        *key, flatten("pages.races").alias("races"), col("pages.body").alias("bodies")
    )


def explode_races(calendars: DataFrame) -> DataFrame:
    """Explode calendars into one row per race, with its ``race_index`` and its fields as strings."""
    return calendars.select(
        *SEASON_KEY, posexplode("races").alias("race_index", "race")
    ).select(
        *SEASON_KEY,
        "race_index",
        "race.round",
        col("race.raceName").alias("race_name"),
        col("race.Circuit.circuitId").alias("circuit_id"),
        col("race.Circuit.circuitName").alias("circuit_name"),
        "race.Circuit.Location.locality",
        "race.Circuit.Location.country",
        col("race.date").alias("race_date"),
        col("race.time").alias("race_time"),
    )


def filter_circuit(races: DataFrame, units: DataFrame) -> DataFrame:
    """Keep the races that match one of ``units``. Circuit ids must match exactly."""
    return races.join(units, UNIT_KEY, "left_semi")


def first_race_per_unit(races: DataFrame) -> DataFrame:
    """Deduplicate to one race per unit, keeping the first listed regardless of its round number."""
    return first_per_key(
        races.filter(col("circuit_id").isNotNull()), UNIT_KEY, "race_index"
    )


def first_race_with_meeting_count(races: DataFrame) -> DataFrame:
    """Select races as ``first_race_per_unit`` does, and count the ``meetings`` at the circuit in that season."""
    first_race = F.min(struct("race_index", "round", "race_name")).alias("first")
    return (
        races.filter(col("circuit_id").isNotNull())
        .groupBy(*UNIT_KEY)
        .agg(first_race, count("*").alias("meetings"))
        .select(
            *UNIT_KEY, "first.round", "first.race_name", "first.race_index", "meetings"
        )
    )


def unit_rounds(calendars: DataFrame) -> DataFrame:
    """Return every unit with a non-null ``round``, whether or not it is on the watchlist."""
    return (
        first_race_per_unit(explode_races(calendars))
        .select(*UNIT_KEY, "round")
        .filter(col("round").isNotNull())
    )


def resolve_round(units: DataFrame, calendars: DataFrame) -> DataFrame:
    """Add each unit's ``round``; null if there is no calendar or the circuit is not on it."""
    return units.join(unit_rounds(calendars), UNIT_KEY, "left")


def cast_race_fields(races: DataFrame) -> DataFrame:
    """Parse the round, date and start time of exploded races. Invalid values become null."""
    return races.select(
        *SEASON_KEY,
        "race_index",
        canonical_int(col("round")).alias("round_no"),
        "race_name",
        "circuit_id",
        "circuit_name",
        "locality",
        "country",
        calendar_day(col("race_date")).alias("race_date"),
        parse_utc_timestamp(col("race_date"), col("race_time")).alias("start_at"),
    )
