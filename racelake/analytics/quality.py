"""Data quality checks that reconcile the sources with each other and with the landed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    max_by,
    row_number,
    sort_array,
    struct,
    trim,
    when,
    zeroifnull,
)

from racelake.functions.arrays import join_with_commas, count_of, or_empty
from racelake.functions.json_text import decode_json
from racelake.functions.reuse import evaluate_once
from racelake.keys import ENTRANT_KEY, RACE_KEY, SEASON_KEY, SESSION_KEY, UNIT_KEY
from racelake.operators import records
from racelake.operators.documents import TYRE_FIELDS
from racelake.operators.normalize import normalize_frame
from racelake.operators.pages import finished_chains
from racelake.operators.rows import (
    repartition_if_large,
    shuffle_join,
    prefilter_by_keys,
    union_all,
)
from racelake.operators.worklist import has_session_data
from racelake.runtime import materialize
from racelake.sources.datasets import (
    SESSION_DATASETS,
    LAP_TIMINGS_SCHEMA,
    UNIT_DATASETS,
)


def compute_column_coverage(
    session_meta: DataFrame, session_laps: DataFrame
) -> DataFrame:
    """Report, per session, the lap rows the tyre job drops or duplicates and the tyre columns that are all null."""
    normalized = normalize_frame(
        session_laps.select(*SESSION_KEY, "row_idx", *TYRE_FIELDS)
    )
    field_bits = {name: 1 << index for index, name in enumerate(TYRE_FIELDS)}
    non_null_mask = sum(
        when(col(name).isNotNull(), bit).otherwise(0)
        for name, bit in field_bits.items()
    )
    is_car_lap = col("driver_number").isNotNull() & col("lap_number").isNotNull()
    car_lap_key = [*SESSION_KEY, "driver_number", "lap_number"]
    row_masks = repartition_if_large(
        normalized.select(*car_lap_key, "row_idx", non_null_mask.alias("filled")),
        SESSION_KEY,
        "row_idx",
    )
    laps = row_masks.groupBy(*car_lap_key).agg(
        count_distinct("row_idx").alias("rows"), bit_or("filled").alias("filled")
    )
    empty_columns = (
        when(zeroifnull(bit_or("filled")).bitwiseAND(bit) == 0, name)
        for name, bit in field_bits.items()
    )
    return (
        union_all(
            [laps, session_meta.select(*SESSION_KEY, lit(True).alias("described"))]
        )
        .groupBy(*SESSION_KEY)
        .agg(
            (count("described") > 0).alias("has_meta"),
            zeroifnull(F.sum("rows")).alias("lap_rows"),
            zeroifnull(F.sum(when(col("lap_number").isNull(), col("rows")))).alias(
                "dropped_rows"
            ),
            count_if(is_car_lap & (col("rows") > 1)).alias("retimed_laps"),
            concat_ws(",", *empty_columns).alias("empty_columns"),
        )
    )


def check_session_locations(session_meta: DataFrame, circuits: DataFrame) -> DataFrame:
    """Check that each session's provider-reported location matches the circuit it is stored under."""

    def normalize_location(col_name: str) -> Column:
        return lower(trim(col_name))

    location_lookup = circuits.groupBy(
        normalize_location("locality").alias("place")
    ).agg(F.min("circuit_id").alias("circuit_there"))
    verdict = (
        when(col("event_location") == col("locality"), "exact")
        .when(col("place") == normalize_location("locality"), "loose")
        .when(col("circuit_there").isNotNull(), "other_circuit")
        .when(col("event_location").isNull() | col("locality").isNull(), "unknown")
        .otherwise("mismatch")
    )
    matched_circuit = when(
        col("place") == normalize_location("locality"), col("circuit_id")
    ).otherwise(col("circuit_there"))
    return (
        session_meta.select(*SESSION_KEY, "event_location")
        .distinct()
        .withColumn("place", normalize_location("event_location"))
        .join(circuits, "circuit_id", "left")
        .join(location_lookup, "place", "left")
        .select(
            *SESSION_KEY,
            verdict.alias("verdict"),
            matched_circuit.alias("located_circuit_id"),
        )
    )


def driver_lap_gaps(result_responses: DataFrame, lap_responses: DataFrame) -> DataFrame:
    """Find drivers in fully paginated races whose timed laps are not exactly 1 through their result's lap count.

    The race-level completeness check passes as long as some driver has a timing on each lap; this
    finds the gaps in an individual driver's timings.
    """
    pages = materialize(records.record_pages(lap_responses, records.TIMING))
    complete_races = finished_chains(pages, RACE_KEY)
    timings = records.explode_records(pages, records.TIMING)
    timed_laps = timings.groupBy(*ENTRANT_KEY).agg(
        sort_array(collect_set("lap")).alias("timed")
    )
    results = records.latest_results(result_responses, "laps").filter(
        col("laps").isNotNull()
    )
    joined = shuffle_join(
        shuffle_join(results, complete_races, RACE_KEY, "left_semi"),
        timed_laps,
        ENTRANT_KEY,
        "left",
    )

    in_range = F.filter(or_empty(col("timed")), lambda lap: lap.between(1, col("laps")))
    # Sorted distinct lap numbers equal their 1-based index up to the first gap and never after it.
    contiguous_count = array_size(
        F.filter("in_range", lambda lap, index: lap == index + 1)
    )
    return (
        joined.withColumn("in_range", in_range)
        .withColumn(
            "missing_laps", greatest("laps", lit(0)) - count_of(col("in_range"))
        )
        .select(
            *ENTRANT_KEY,
            col("laps").alias("expected_laps"),
            count_of(col("timed")).alias("timed_laps"),
            "missing_laps",
            when(col("missing_laps") > 0, contiguous_count + 1).alias("first_missing"),
            (count_of(col("timed")) - count_of(col("in_range"))).alias("surplus_laps"),
        )
        .filter("missing_laps > 0 OR surplus_laps > 0")
    )


def reconcile_providers(
    results: DataFrame, timings: DataFrame, laps: DataFrame
) -> DataFrame:
    """Reconcile the API's ``timings`` with the session provider's race ``laps``, per unit.

    The two sources identify cars differently, so ``results`` maps each driver id to a car number for the join.
    """
    car_lap_key = [*UNIT_KEY, "driver_number", "lap_number"]
    # Two results can share a car number, which fans out the join. Count each car lap on its first match only.
    api_timings = (
        shuffle_join(timings, results.drop("circuit_id"), ENTRANT_KEY, "left")
        .select(
            *UNIT_KEY,
            col("car_number").alias("driver_number"),
            col("lap").alias("lap_number"),
            "time_ms",
        )
        .withColumn(
            "match_no",
            row_number().over(Window.partitionBy(*car_lap_key).orderBy("time_ms")),
        )
    )
    has_timing = col("match_no").isNotNull()
    has_car_lap = col("row_idx").isNotNull()
    diff_us = F.abs(col("time_ms") * 1000 - col("lap_time_us"))
    return (
        shuffle_join(api_timings, laps, car_lap_key, "full")
        .groupBy(*UNIT_KEY)
        .agg(
            count_if(has_timing).alias("timings"),
            count_if(has_car_lap & (~has_timing | (col("match_no") == 1))).alias(
                "car_laps"
            ),
            count_if(~has_car_lap).alias("unmatched_timings"),
            count_if(~has_timing).alias("unmatched_car_laps"),
            count_if(diff_us == 0).alias("agreeing"),
            count_if(diff_us > 0).alias("differing"),
            F.max(diff_us).alias("max_diff_us"),
        )
        .filter("timings > 0 AND car_laps > 0")
    )


def detect_lap_drift(lap_documents: DataFrame, lap_responses: DataFrame) -> DataFrame:
    """Compare each well-formed landed laps document with the latest timings for its race.

    ``doubled`` counts duplicate timings within the document, which indicate that a collector
    resumed from a page it had already fetched.
    """
    value_cols = ("position_text", "time_text")
    timing_key = [*ENTRANT_KEY, "lap"]
    race = evaluate_once(
        decode_json(col("content"), f"round STRING, {LAP_TIMINGS_SCHEMA}")
    )
    decoded = lap_documents.select(*UNIT_KEY, race.alias("race"))
    valid_documents = materialize(
        decoded.filter(col("race").isNotNull()).withColumn("round", col("race.round"))
    )
    document_keys = valid_documents.select(*UNIT_KEY, "round")
    landed_timings = (
        records.explode_records(valid_documents, records.TIMING, *value_cols)
        .filter(records.has_key(records.TIMING))
        .groupBy(*timing_key, "circuit_id")
        .agg(
            count("*").alias("copies"),
            max_by(struct(*value_cols), "slot").alias("then"),
        )
    )
    latest = records.latest_timings(
        prefilter_by_keys(lap_responses, document_keys, RACE_KEY), *value_cols
    )
    current_timings = shuffle_join(
        latest.select(*timing_key, struct(*value_cols).alias("now")),
        document_keys,
        RACE_KEY,
    )
    old_value, new_value = col("then"), col("now")
    # Union in the document keys so that a document with no timings still gets an output row.
    compared = union_all(
        [
            shuffle_join(
                landed_timings, current_timings, [*timing_key, "circuit_id"], "full"
            ),
            document_keys,
        ]
    )
    return compared.groupBy(*UNIT_KEY).agg(
        zeroifnull(F.sum(col("copies") - 1)).alias("doubled"),
        count_if(old_value.isNull() & new_value.isNotNull()).alias("added"),
        count_if(old_value.isNotNull() & new_value.isNull()).alias("removed"),
        count_if(new_value != old_value).alias("changed"),
        count_if(new_value == old_value).alias("unchanged"),
    )


def lake_coverage(units: DataFrame, landed: DataFrame) -> DataFrame:
    """Report, per dataset and season, how many expected ``units`` have ``landed`` and which need a backfill."""
    join_key = ["dataset", *UNIT_KEY]
    expected = (
        units.withColumn("dataset", explode(lit(list(UNIT_DATASETS))))
        .filter(has_session_data() | ~col("dataset").isin(*SESSION_DATASETS))
        .select(*join_key, lit(True).alias("is_wanted"))
    )
    actual = landed.filter(col("dataset").isin(*UNIT_DATASETS)).select(
        *join_key, lit(True).alias("is_landed")
    )
    missing_circuit = when(col("is_landed").isNull(), col("circuit_id"))
    return (
        expected.join(actual, join_key, "full")
        .groupBy("dataset", *SEASON_KEY)
        .agg(
            count("is_wanted").alias("wanted"),
            count_if(col("is_wanted") & col("is_landed")).alias("landed"),
            count_if(col("is_wanted").isNull()).alias("unwanted"),
            join_with_commas(sort_array(collect_list(missing_circuit))).alias(
                "to_backfill"
            ),
        )
    )
