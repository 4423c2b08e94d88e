"""Resumable lap ingestion from saved progress or checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from racelake.jobs import ingest
from racelake.keys import RACE_KEY, UNIT_KEY
from racelake.operators.calendars import resolve_round, season_calendars
from racelake.operators.checkpoints import resolve_resume_state
from racelake.operators.pages import resume_offsets
from racelake.operators.worklist import skip_landed
from racelake.runtime import materialize
from racelake.sources.datasets import LAPS
from racelake.sources.lake import Lake
from racelake.sources.page_store import PageStore
from racelake.sources.tables import Tables
from racelake.sources.warehouse import save_table


def open_lap_progress_store(spark: SparkSession, lake_root: str) -> PageStore:
    """Open the store of lap pages received so far for unpublished races."""
    return PageStore(spark, f"{lake_root}/lap_progress", LAPS)


def ingest_new_laps(
    units: DataFrame, source: Tables, lake_root: str, calendars: DataFrame | None = None
) -> DataFrame:
    """Incrementally ingest lap documents from saved progress and the responses received since the last run.

    ``source`` only needs the new lap responses, although replaying old ones is safe. Responses are
    persisted before assembly and cleared only after publication, so a run that fails at any point
    can be restarted. The report covers the units that were still unpublished, and ``resumed_at``
    is the offset each one resumed from, or 0 if it had to start over.
    """
    spark = source.spark
    progress_store = open_lap_progress_store(spark, lake_root)
    source = source.covering(units)
    calendars = (
        ingest.wanted_calendars(units, source) if calendars is None else calendars
    )
    resolved_units = resolve_round(units.select(*UNIT_KEY), calendars)
    pending = skip_landed(
        resolved_units, ingest.get_landed_units(source, lake_root, LAPS.dataset)
    )
    resumed_at = coalesce("waiting_at", lit(0)).alias("resumed_at")
    targets = materialize(
        resume_offsets(pending, progress_store.read(), RACE_KEY).select(
            *UNIT_KEY, "round", resumed_at
        )
    )

    progress_store.merge(
        ingest.filter_responses_for_races(targets, source, LAPS), targets
    )
    staged_tables = Tables(
        spark, result_pages=source["result_pages"], lap_pages=progress_store.read()
    )
    validation_results = ingest.land_laps(targets, staged_tables, lake_root)
    progress_store.clear(
        resolved_units.join(
            Lake(spark, lake_root)[LAPS.dataset].units(), UNIT_KEY, "left_semi"
        )
    )
    return validation_results.select(
        *UNIT_KEY,
        ingest.laps_status(col("verdict")).alias("status"),
        "round",
        "resumed_at",
    )


def ingest_laps_from_checkpoints(
    checkpoints: DataFrame, source: Tables, lake_root: str
) -> DataFrame:
    """Resume lap ingestion from the ``checkpoints`` left by an earlier collector.

    A consistent checkpoint is marked ``adopted``: its laps are kept and pagination resumes from its offset.
    All other races restart from the beginning. Checkpoints that still have no document afterwards are saved
    to the lake's ``remaining_checkpoints`` table.
    """
    source = source.covering(checkpoints)
    resume_states = materialize(
        resolve_round(
            resolve_resume_state(checkpoints),
            season_calendars(source["calendar_pages"]),
        )
    )
    pending = skip_landed(
        resume_states, ingest.get_landed_units(source, lake_root, LAPS.dataset)
    )
    validation_results = ingest.land_laps(pending, source, lake_root)

    remaining = skip_landed(
        checkpoints, ingest.get_landed_units(source, lake_root, LAPS.dataset)
    )
    save_table(remaining, lake_root, "remaining_checkpoints")

    outcomes = validation_results.select(
        *UNIT_KEY, ingest.laps_status("invalid").alias("status"), "timings"
    )
    return (
        resume_states.select(*UNIT_KEY, "adopted", "start_offset")
        .join(outcomes, UNIT_KEY, "left")
        .fillna(ingest.ALREADY_LANDED, ["status"])
    )
