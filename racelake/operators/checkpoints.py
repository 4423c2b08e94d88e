"""Read the checkpoints that a previous collector saved for partially fetched races."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    json_array_length,
    lit,
    map_entries,
    struct,
    transform,
    when,
)

from racelake.functions.arrays import array_sum
from racelake.functions.json_text import decode_json
from racelake.functions.parsing import canonical_int
from racelake.functions.reuse import evaluate_once
from racelake.keys import UNIT_KEY

# ``voltas`` maps each lap number to the timings collected for that lap.
CHECKPOINT_SCHEMA = "next_offset STRING, voltas MAP<STRING, STRUCT<Timings STRING>>"


def decode_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Parse checkpoints into ``next_offset``, ``saved_fragments``, ``saved_timings`` and a ``consistent`` flag.

    Offsets count timings, so a checkpoint is consistent only if it contains exactly ``next_offset`` timings.
    One with more was saved after the page it points to, and resuming from it would duplicate that page.
    """

    def to_fragment(entry: Column) -> Column:
        return struct(
            entry["key"].alias("number"), entry["value"]["Timings"].alias("Timings")
        )

    timing_count = array_sum(
        col("saved_fragments"), lambda lap: json_array_length(lap["Timings"])
    )
    return (
        checkpoints.withColumn(
            "saved", evaluate_once(decode_json(col("content"), CHECKPOINT_SCHEMA))
        )
        .withColumn(
            "saved_fragments", transform(map_entries("saved.voltas"), to_fragment)
        )
        .select(
            *UNIT_KEY,
            canonical_int(col("saved.next_offset")).alias("next_offset"),
            "saved_fragments",
            when(col("saved").isNotNull(), timing_count).alias("saved_timings"),
        )
        .withColumn(
            "consistent",
            coalesce(col("saved_timings") == col("next_offset"), lit(False)),
        )
    )


def resolve_resume_state(checkpoints: DataFrame) -> DataFrame:
    """Return each unit's resume state: its saved offset and laps if the checkpoint is ``adopted``, else offset 0."""
    is_consistent = col("consistent")
    return decode_checkpoints(checkpoints).select(
        *UNIT_KEY,
        is_consistent.alias("adopted"),
        when(is_consistent, col("next_offset")).otherwise(0).alias("start_offset"),
        when(is_consistent, col("saved_fragments")).alias("saved_fragments"),
    )


def checkpoint_to_rows(checkpoints: DataFrame) -> DataFrame:
    """Return one row per saved lap with an integer lap number, leaving its timings unparsed in ``timings_json``."""
    return (
        decode_checkpoints(checkpoints)
        .select(*UNIT_KEY, "next_offset", "consistent", inline("saved_fragments"))
        .select(
            *UNIT_KEY,
            canonical_int(col("number")).alias("lap"),
            col("Timings").alias("timings_json"),
            "next_offset",
            "consistent",
        )
        .filter(col("lap").isNotNull())
    )
