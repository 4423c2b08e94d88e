"""Standalone queries for each pipeline stage from the timing service to the lake, for debugging stalled units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, posexplode

from racelake.functions import json_text, parsing
from racelake.functions.arrays import join_with_commas, concat_arrays, count_of
from racelake.functions.reuse import evaluate_once
from racelake.jobs import ingest
from racelake.keys import RACE_KEY, SEASON_KEY, UNIT_KEY
from racelake.operators import calendars, checkpoints, laps, pages, rows, worklist
from racelake.plans.inputs import (
    SECOND_RUN_FROM,
    fetched_before,
    load_landed_lap_units,
    load_calendar_races,
    load_watched_rounds,
)
from racelake.runtime import resolve_output_dir
from racelake.sources import datasets
from racelake.sources.connector import fetch_pages, plan_downloads
from racelake.sources.datasets import CALENDAR, LAPS, PIT_STOPS, RESULTS, Endpoint
from racelake.sources.lake import DocumentStore
from racelake.sources.objects import DOCUMENT_SPECS
from racelake.sources.scratch import ScratchDirectory
from racelake.sources.tables import RACE_SCHEMA, Tables
from racelake.sources.transports import REPLAY, RecordedTransport


def _fetch_watched(source: Tables, endpoint: Endpoint) -> DataFrame:
    targets = (
        load_watched_rounds(source).dropna()
        if endpoint.children
        else worklist.watched_units(source["watchlist"])
    )
    path = ScratchDirectory(source.spark, "fetched").path()
    fetched = fetch_pages(
        plan_downloads(targets, endpoint),
        RecordedTransport(source, [endpoint]),
        path,
        REPLAY,
    )
    return fetched.select(
        *endpoint.request_key, "http_status", "body", "error", "outcome"
    )


def calendar_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded calendar responses for each watchlist season through the connector."""
    return _fetch_watched(Tables(spark, data_dir), CALENDAR)


def results_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded results responses for each watchlist race through the connector."""
    return _fetch_watched(Tables(spark, data_dir), RESULTS)


def pit_stops_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded pit stop responses for each watchlist race through the connector."""
    return _fetch_watched(Tables(spark, data_dir), PIT_STOPS)


def lap_pages_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded lap responses for each watchlist race through the connector."""
    return _fetch_watched(Tables(spark, data_dir), LAPS)


def resource_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL and object key of each download in the response logs."""
    source = Tables(spark, data_dir)
    downloads = rows.union_all(
        plan_downloads(source[endpoint.table], endpoint)
        for endpoint in datasets.ENDPOINTS
    )
    return worklist.add_resource_paths(downloads).select(
        "dataset", *RACE_KEY, "url", "object_key"
    )


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each lap response is well-formed JSON and extract its raw pagination fields."""
    responses = Tables(spark, data_dir)[LAPS.table]
    body = evaluate_once(
        json_text.decode_json(col("body"), datasets.build_response_schema(""))
    )
    pagination_cols = (
        col(f"body.MRData.{name}").alias(f"{name}_text")
        for name in ("total", "offset", "limit")
    )
    decoded = responses.select("response_id", body.alias("body"))
    return decoded.select(
        "response_id", col("body").isNotNull().alias("well_formed"), *pagination_cols
    ).distinct()


def page_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next offset and last-page flag for each current lap page."""
    current_pages = pages.current_pages(Tables(spark, data_dir)[LAPS.table], LAPS)
    return current_pages.select(*LAPS.request_key, "total", "next_offset", "is_last")


def union_resumed_pages(
    spark: SparkSession, data_dir: str, second_run_from: str = SECOND_RUN_FROM
) -> DataFrame:
    """Return the current lap pages after merging the second run's responses with the first run's pages."""
    responses = Tables(spark, data_dir)[LAPS.table]
    is_first_run = fetched_before(second_run_from)
    first_run_pages = pages.current_pages(responses.filter(is_first_run), LAPS).select(
        *LAPS.request_key, "response_id", "attempt"
    )
    return pages.union_resumed_pages(
        first_run_pages, responses.filter(~is_first_run), LAPS
    )


def unwrap_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all calendars into one row per race, preserving the service's raw field values."""
    return load_calendar_races(Tables(spark, data_dir))


def filter_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all calendar entries for watchlist circuits, including repeat races in the same season."""
    source = Tables(spark, data_dir)
    watched_races = calendars.filter_circuit(
        load_calendar_races(source), worklist.watched_units(source["watchlist"])
    )
    return watched_races.select(*UNIT_KEY, "race_index", "round", "race_name")


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first calendar entry for each circuit in each season."""
    first_races = calendars.first_race_per_unit(
        load_calendar_races(Tables(spark, data_dir))
    )
    return first_races.select(
        *UNIT_KEY, "race_index", "round", "race_name", "race_date"
    )


def resolve_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the round for each watchlist unit, or null if no race was held."""
    return load_watched_rounds(Tables(spark, data_dir))


def skip_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist units whose laps have not landed yet."""
    source = Tables(spark, data_dir)
    return worklist.skip_landed(
        worklist.watched_units(source["watchlist"]), load_landed_lap_units(source)
    )


def race_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the current pit stop pages into raw JSON records, each with its index within the page."""
    current_pages = pages.current_pages(
        Tables(spark, data_dir)[PIT_STOPS.table], PIT_STOPS, "PitStops ARRAY<STRING>"
    )
    return current_pages.select(
        *PIT_STOPS.request_key, posexplode("race.PitStops").alias("slot", "record")
    )


def total_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total lap count for each race whose results provide one."""
    return laps.total_laps(Tables(spark, data_dir)[RESULTS.table])


def race_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header fields for each race's laps document."""
    return laps.race_header(Tables(spark, data_dir)[RESULTS.table]).select(
        *RACE_KEY,
        col("header.raceName").alias("race_name"),
        json_text.compact_json(col("header.Circuit")).alias("circuit"),
        col("header.date").alias("race_date"),
        col("header.time").alias("race_time"),
        "total_laps",
    )


def canonical_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw lap number on the current pages with its parsed value and occurrence count."""
    current_pages = pages.current_pages(
        Tables(spark, data_dir)[LAPS.table], LAPS, datasets.LAP_NUMBERS_SCHEMA
    )
    raw_numbers = current_pages.select(explode("race.Laps.number").alias("number"))
    parsed_lap = parsing.canonical_int(col("number")).alias("lap")
    return raw_numbers.groupBy("number", parsed_lap).agg(count("*").alias("fragments"))


def distinct_lap_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct laps collected so far for each race."""
    collected_laps = laps.collect_lap_numbers(Tables(spark, data_dir)[LAPS.table])
    return collected_laps.select(*RACE_KEY, count_of(col("found")).alias("laps"))


def expected_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per expected lap, based on each race's results."""
    return laps.expected_laps(total_laps(spark, data_dir)).drop("total_laps")


def missing_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lap that is expected from the race results but missing from the current pages."""
    collected_laps = laps.collect_lap_numbers(Tables(spark, data_dir)[LAPS.table])
    return laps.missing_laps(
        rows.shuffle_join(total_laps(spark, data_dir), collected_laps, RACE_KEY, "left")
    )


def order_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's lap numbers in both pagination order and final document order."""
    page_chains = pages.resolve_page_chains(
        laps.lap_downloads(Tables(spark, data_dir)[LAPS.table])
    )
    fragments = concat_arrays(col("pages.fragments"))
    ordered = join_with_commas(laps.order_laps(fragments)["lap"])
    return page_chains.select(
        *RACE_KEY,
        join_with_commas(fragments["number"]).alias("arrived"),
        ordered.alias("ordered"),
    )


def checkpoint_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laps checkpointed by a previous collector, with their timings as raw JSON."""
    checkpoint_rows = checkpoints.checkpoint_to_rows(
        Tables(spark, data_dir)["lap_checkpoints"]
    )
    return checkpoint_rows.select(
        *UNIT_KEY,
        "lap",
        json_text.compact_json(col("timings_json")).alias("timings_json"),
    )


def raw_json_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the raw pages of every complete results download, ignoring the watchlist, and list the stored pages."""
    page_chains = pages.finished_chains(
        pages.current_pages(Tables(spark, data_dir)[RESULTS.table], RESULTS),
        RACE_KEY,
        "body",
    )
    store = DocumentStore(
        spark,
        f"{resolve_output_dir(spark, out_dir, 'lake')}/results_by_race",
        RACE_SCHEMA,
    )
    store.put_pages(page_chains.withColumn("bodies", col("pages.body")))
    spec = DOCUMENT_SPECS[RESULTS.dataset]
    return store.read(spec.fields).select(
        *RACE_KEY, "part", spec.record_count(col("document")).alias("records")
    )


def ingest_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the mutable datasets and count units and records by dataset, season, status and reason."""
    source = Tables(spark, data_dir)
    dataset_names = [endpoint.dataset for endpoint in (CALENDAR, RESULTS, PIT_STOPS)]
    units = worklist.watched_units(source["watchlist"])
    report = ingest.ingest_datasets(
        dataset_names, units, source, resolve_output_dir(spark, out_dir, "lake")
    )
    grouped = report.groupBy("dataset", *SEASON_KEY, "status", "reason")
    return grouped.agg(count("*").alias("units"), F.sum("records").alias("records"))
