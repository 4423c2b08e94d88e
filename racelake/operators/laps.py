"""Merge a race's paginated lap data, validate it and serialize it as one JSON document.

The API paginates by timing record, so a lap can span several pages. Each part is a *fragment*:
a ``number`` and its ``Timings``. Timings are kept as raw JSON strings to preserve unknown fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_prepend,
    arrays_zip,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode_outer,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from racelake.functions.arrays import (
    join_with_commas,
    concat_arrays,
    count_of,
    group_sorted,
    or_empty,
    array_sum,
)
from racelake.functions.json_text import (
    encode_json,
    inner_text,
    to_json_array,
    quote_unless_json_object,
)
from racelake.functions.parsing import canonical_int, clock_ms
from racelake.functions.reuse import bind_once, evaluate_once, prebuilt
from racelake.keys import RACE_KEY
from racelake.operators.pages import (
    FINISHED,
    WAITING,
    current_pages,
    finished_chains,
    gather_pages,
    decode_valid_pages,
    latest_attempts,
    resolve_page_chains,
)
from racelake.operators.rows import explode_range, shuffle_join
from racelake.sources.datasets import LAP_NUMBERS_SCHEMA, LAPS, RESULTS

COMPLETE = "complete"

_RACE_HEADER_FIELDS = "raceName STRING, Circuit STRING, date STRING, time STRING"
_RESULT_LAPS_FIELDS = "Results ARRAY<STRUCT<laps STRING>>"
_LAP_FRAGMENT_FIELDS = "Laps ARRAY<STRUCT<number STRING, Timings STRING>>"


def _parse_integers(strings: Column) -> Column:
    """Parse the non-null elements of a string array as integers; invalid values become null."""
    return transform(array_compact(or_empty(strings)), canonical_int)


def _any_null(items: Column) -> Column:
    return exists(items, lambda item: item.isNull())


@prebuilt
def _max_laps_driven() -> Column:
    def summarize_lap_counts(laps: Column) -> Column:
        return struct(
            array_max(laps).alias("most"), _any_null(laps).alias("unreadable")
        )

    return bind_once(_parse_integers(col("race.Results.laps")), summarize_lap_counts)


def _races_with_total_laps(
    result_responses: DataFrame, race_fields: str, *payload: Column
) -> DataFrame:
    pages = decode_valid_pages(result_responses, RESULTS, race_fields).withColumn(
        "driven", _max_laps_driven()
    )
    race_length = when(
        ~array_contains("pages.driven.unreadable", True), array_max("pages.driven.most")
    )
    chains = finished_chains(
        latest_attempts(pages, RESULTS), RACE_KEY, "driven", *payload
    )
    return chains.withColumn("total_laps", evaluate_once(race_length)).filter(
        col("total_laps").isNotNull()
    )


def total_laps(result_responses: DataFrame) -> DataFrame:
    """Return each race's ``total_laps``: the maximum number of laps driven by any car.

    A race is omitted if its results are incomplete, any lap count is unparseable or all lap counts are missing.
    """
    return _races_with_total_laps(result_responses, _RESULT_LAPS_FIELDS).select(
        *RACE_KEY, "total_laps"
    )


def race_header(result_responses: DataFrame) -> DataFrame:
    """Return ``total_laps`` and the laps document ``header``, taken from the first page of results."""
    header = col("race").dropFields("Results").alias("header")
    races = _races_with_total_laps(
        result_responses, f"{_RACE_HEADER_FIELDS}, {_RESULT_LAPS_FIELDS}", header
    )
    return races.select(
        *RACE_KEY, "total_laps", get("pages", 0)["header"].alias("header")
    )


def collect_lap_numbers(lap_responses: DataFrame) -> DataFrame:
    """Collect the distinct integer lap numbers on each race's current pages into the sorted array ``found``."""
    pages = current_pages(lap_responses, LAPS, LAP_NUMBERS_SCHEMA)
    lap_numbers = pages.select(
        *RACE_KEY, explode_outer("race.Laps.number").alias("number")
    )
    distinct_laps = sort_array(collect_set(canonical_int(col("number"))))
    return lap_numbers.groupBy(*RACE_KEY).agg(distinct_laps.alias("found"))


def collect_chained_lap_numbers(lap_responses: DataFrame) -> DataFrame:
    """Like ``collect_lap_numbers``, but restricted to the pages of finished chains."""
    pages = current_pages(lap_responses, LAPS, LAP_NUMBERS_SCHEMA)
    chains = finished_chains(pages, RACE_KEY, col("race.Laps.number").alias("number"))
    lap_numbers = array_compact(_parse_integers(concat_arrays(col("pages.number"))))
    return chains.select(
        *RACE_KEY, sort_array(array_distinct(lap_numbers)).alias("found")
    )


def expected_laps(races: DataFrame) -> DataFrame:
    """Return one row per ``lap`` from 1 to each race's ``total_laps``, or no rows if that is below 1."""
    return explode_range(races, lit(1), col("total_laps"), "lap")


def missing_laps(races: DataFrame) -> DataFrame:
    """Return one row per expected ``lap`` absent from a race's ``found`` array. Only the gaps are enumerated."""
    race_length = col("total_laps")
    in_range = F.filter(or_empty(col("found")), lambda lap: lap.between(1, race_length))
    gaps = arrays_zip(
        array_prepend(in_range, 0).alias("after"),
        array_append(in_range, race_length + 1).alias("until"),
    )
    gap_ranges = races.select(*RACE_KEY, inline(gaps))
    return explode_range(gap_ranges, col("after") + 1, col("until") - 1, "lap").drop(
        "after", "until"
    )


def lap_completeness(race_lengths: DataFrame, lap_numbers: DataFrame) -> DataFrame:
    """Report each race's missing and surplus laps, given the output of ``total_laps`` and ``collect_lap_numbers``."""
    race_length = col("total_laps")
    laps = or_empty(col("found"))
    status = (
        when(col("missing") != "", "missing_laps")
        .when(col("found_laps") != race_length, "count_mismatch")
        .otherwise(COMPLETE)
    )
    return (
        shuffle_join(race_lengths, lap_numbers, RACE_KEY, "left")
        .select(
            *RACE_KEY,
            "total_laps",
            count_of(laps).alias("found_laps"),
            join_with_commas(
                when(
                    race_length >= 1, array_except(sequence(lit(1), race_length), laps)
                )
            ).alias("missing"),
            join_with_commas(
                F.filter(laps, lambda lap: ~lap.between(1, race_length))
            ).alias("surplus"),
        )
        .withColumn("status", status)
    )


@prebuilt
def _lap_validation_status() -> Column:
    """Return the first of 'bad_lap', 'missing_laps' and 'count_mismatch' that applies, otherwise 'complete'."""
    race_length = col("total_laps")

    def validate_laps(laps: Column) -> Column:
        expected_count = greatest(race_length, lit(0))
        return (
            when(_any_null(laps), "bad_lap")
            .when(
                count_of(F.filter(laps, lambda lap: lap.between(1, race_length)))
                < expected_count,
                "missing_laps",
            )
            .when(count_of(laps) > expected_count, "count_mismatch")
            .otherwise(COMPLETE)
        )

    return bind_once(
        array_distinct(_parse_integers(col("fragments.number"))), validate_laps
    )


def lap_downloads(lap_responses: DataFrame) -> DataFrame:
    """Group the current lap pages and their fragments by race, as input for ``resolve_page_chains``."""
    pages = current_pages(lap_responses, LAPS, _LAP_FRAGMENT_FIELDS)
    return gather_pages(pages, RACE_KEY, col("race.Laps").alias("fragments"))


def order_laps(fragments: Column) -> Column:
    """Merge fragments, given in arrival order, into one element per lap, sorted by lap number.

    Each element holds the integer ``lap``, the number of ``fragments`` merged and ``timings_json``,
    their timings concatenated in arrival order. Fragments without an integer lap number are dropped.
    """

    def add_sort_key(fragment: Column, arrival_index: Column) -> Column:
        timings = fragment["Timings"]
        return struct(
            canonical_int(fragment["number"]).alias("lap"),
            arrival_index.alias("arrival"),
            when(timings.rlike(r"\A\[\s*[^\s\]]"), inner_text(timings)).alias(
                "timings"
            ),
        )

    def merge_fragments(lap_fragments: Column) -> Column:
        return struct(
            get(lap_fragments, 0)["lap"].alias("lap"),
            count_of(lap_fragments).alias("fragments"),
            to_json_array(lap_fragments["timings"]).alias("timings_json"),
        )

    valid_fragments = F.filter(
        transform(fragments, add_sort_key), lambda fragment: fragment["lap"].isNotNull()
    )
    return transform(group_sorted(sort_array(valid_fragments), "lap"), merge_fragments)


def merge_lap_pages(lap_responses: DataFrame) -> DataFrame:
    """Return one row per race and lap in its page chain, finished or not, with the columns of ``order_laps``."""
    chains = resolve_page_chains(lap_downloads(lap_responses))
    return chains.select(
        *RACE_KEY, inline(order_laps(concat_arrays(col("pages.fragments"))))
    )


def _encode_lap(lap: Column) -> Column:
    return concat(
        lit('{"number":"'),
        lap["lap"],
        lit('","Timings":'),
        lap["timings_json"],
        lit("}"),
    )


@prebuilt
def _encode_checkpoint() -> Column:
    """Encode a race's checkpoint in the legacy collector's format. Progress is reset unless the chain is waiting."""
    is_waiting = col("state") == WAITING
    saved_laps = order_laps(when(is_waiting, col("fragments")))
    lap_entries = transform(
        saved_laps,
        lambda lap: concat(lit('"'), lap["lap"], lit('":'), _encode_lap(lap)),
    )
    json_fields = {
        "season": col("season"),
        "next_offset": when(is_waiting, col("waiting_at")).otherwise(0),
        "voltas": concat(lit("{"), concat_ws(",", lap_entries), lit("}")),
    }
    return encode_json(json_fields, raw=["voltas"])


@prebuilt
def _encode_laps_document() -> Column:
    header = col("header")
    json_fields = {
        "season": col("season"),
        "round": col("round"),
        "raceName": header["raceName"],
        "circuit": quote_unless_json_object(header["Circuit"]),
        "date": header["date"],
        "time": header["time"],
        "totalLaps": col("total_laps"),
        "Laps": to_json_array(transform(order_laps(col("fragments")), _encode_lap)),
    }
    return encode_json(json_fields, raw=["circuit", "Laps"])


def assemble_laps(
    targets: DataFrame, headers: DataFrame, lap_responses: DataFrame
) -> DataFrame:
    """Validate each target's race and build its laps ``document`` if validation passes.

    Adds ``total_laps``, the chain's ``state`` and ``chain_pages``, the lap number validation status
    (``verdict``) and the ``document``. The last lap can span two pages, so a race gets no document
    until pagination has finished, even if every lap number is present.

    Targets that resume an earlier run provide ``start_offset`` and ``saved_fragments``. Those that
    have a ``total_laps`` but are still incomplete also get a new ``checkpoint``.
    """
    is_resumed = "saved_fragments" in targets.columns
    fragments = concat_arrays(col("pages.fragments"))
    if is_resumed:
        fragments = concat(or_empty(col("saved_fragments")), fragments)
    races = shuffle_join(
        shuffle_join(targets, headers, RACE_KEY, "left"),
        lap_downloads(lap_responses),
        RACE_KEY,
        "left",
    )
    can_validate = (col("state") == FINISHED) & col("total_laps").isNotNull()
    assembled = (
        resolve_page_chains(races, "start_offset" if is_resumed else None)
        .withColumns({"fragments": fragments, "chain_pages": count_of(col("pages"))})
        .withColumn("verdict", when(can_validate, _lap_validation_status()))
        .withColumn(
            "document", when(col("verdict") == COMPLETE, _encode_laps_document())
        )
    )
    output_cols: list[Column | str] = [
        "total_laps",
        "state",
        "chain_pages",
        "verdict",
        "document",
    ]
    if is_resumed:
        needs_checkpoint = col("total_laps").isNotNull() & ~col("verdict").eqNullSafe(
            COMPLETE
        )
        output_cols.append(
            when(needs_checkpoint, _encode_checkpoint()).alias("checkpoint")
        )
    return assembled.select(*targets.columns, *output_cols).drop("saved_fragments")


def timing_count(laps: Column) -> Column:
    """Count the timings in a decoded ``Laps`` array."""
    return array_sum(laps, lambda lap: count_of(lap["Timings"]))


def total_time_ms(laps: Column) -> Column:
    """Sum the parseable lap times in a decoded ``Laps`` array, in milliseconds."""
    return array_sum(laps, lambda lap: array_sum(lap["Timings"]["time"], clock_ms))
