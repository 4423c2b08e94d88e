"""Change history of race calendars across fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lag,
    last,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from racelake.keys import SEASON_KEY, UNIT_KEY
from racelake.operators.calendars import season_calendars
from racelake.operators.rows import first_per_key, union_all

CALENDAR_ENTRY_KEY = [*UNIT_KEY, "meeting"]


def build_calendar_snapshots(*logs: DataFrame) -> DataFrame:
    """Return each complete calendar snapshot with its ``races``, ``visit_no``, fetch time and next fetch time.

    Within a log, every request for the first page starts a new snapshot. Ties on fetch time and response id are
    broken by the order in which the logs are passed.
    """
    responses = union_all(
        log.withColumn("log", lit(index)) for index, log in enumerate(logs)
    )
    log_window = Window.partitionBy(*SEASON_KEY, "log").orderBy(
        "fetched_at", "response_id"
    )
    snapshot_start = when(
        col("page_offset") == 0, struct("fetched_at", "response_id", "log")
    )
    pages = first_per_key(responses, ["log", "response_id"], "attempt").withColumn(
        "visit", last(snapshot_start, ignorenulls=True).over(log_window)
    )
    season_window = Window.partitionBy(*SEASON_KEY).orderBy("visit")
    return season_calendars(
        pages.filter(col("visit").isNotNull()), [*SEASON_KEY, "visit"]
    ).select(
        *SEASON_KEY,
        "races",
        row_number().over(season_window).alias("visit_no"),
        col("visit.fetched_at").alias("visited_at"),
        lead("visit.fetched_at").over(season_window).alias("next_visit_at"),
    )


def build_calendar_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the entries from ``build_calendar_snapshots``, with each version's ``change``.

    Only snapshots that contain an entry are compared; a dropped entry is detected from a gap in ``visit_no``.
    """
    races = snapshots.select("*", posexplode("races").alias("place", "race")).select(
        *SEASON_KEY,
        "visit_no",
        "visited_at",
        "next_visit_at",
        "place",
        col("race.Circuit.circuitId").alias("circuit_id"),
        struct("race.round", "race.raceName", "race.date").alias("now"),
    )
    meeting = row_number().over(
        Window.partitionBy(*UNIT_KEY, "visit_no").orderBy("place")
    )
    entry_window = Window.partitionBy(*CALENDAR_ENTRY_KEY).orderBy("visit_no")
    visit_no = col("visit_no")
    entries = races.filter(col("circuit_id").isNotNull()).withColumn("meeting", meeting)
    entries = entries.withColumns(
        {
            "before": lag("now").over(entry_window),
            "seen_last": lag(visit_no).over(entry_window),
            "seen_next": lead(visit_no).over(entry_window),
        }
    )

    def has_changed(name: str) -> Column:
        return ~col(f"now.{name}").eqNullSafe(col(f"before.{name}"))

    def make_version(
        number: Column, valid_from_col: str, change: Column, race: Column
    ) -> Column:
        fields = {
            "visit_no": number,
            "valid_from": col(valid_from_col),
            "change": change,
            "race": race,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    change = (
        when(col("seen_last").isNull(), "added")
        .when(col("seen_last") < visit_no - 1, "restored")
        .when(has_changed("date"), "moved")
        .when(has_changed("raceName"), "renamed")
        .when(has_changed("round"), "renumbered")
    )
    drop = when(
        col("next_visit_at").isNotNull() & ~col("seen_next").eqNullSafe(visit_no + 1),
        "dropped",
    )
    candidates = array(
        make_version(visit_no, "visited_at", change, col("now")),
        make_version(visit_no + 1, "next_visit_at", drop, lit(None)),
    )
    versions = entries.select(*CALENDAR_ENTRY_KEY, inline(candidates)).filter(
        col("change").isNotNull()
    )
    return versions.select(
        *CALENDAR_ENTRY_KEY,
        row_number().over(entry_window).alias("version"),
        "change",
        "race.round",
        col("race.raceName").alias("race_name"),
        col("race.date").alias("race_date"),
        "valid_from",
        lead("valid_from").over(entry_window).alias("valid_to"),
    )
