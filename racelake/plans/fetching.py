"""Queries that plan, execute and audit requests to the timing service."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from racelake.analytics import collection
from racelake.functions.arrays import count_of
from racelake.jobs.collect import collect_pages
from racelake.jobs.typed_tables import quarantine_responses
from racelake.keys import RACE_KEY, UNIT_KEY
from racelake.operators import calendars, pages, worklist
from racelake.operators.rows import flag_matches, union_all
from racelake.plans.inputs import (
    load_landed_lap_units,
    load_calendar_races,
    load_watched_rounds,
)
from racelake.runtime import resolve_output_dir
from racelake.sources.connector import fetch_pages, plan_downloads
from racelake.sources.datasets import ENDPOINTS, LAPS, RACE_ENDPOINTS
from racelake.sources.tables import Tables
from racelake.sources.transports import (
    REPLAY,
    FetchOptions,
    RecordedTransport,
    Transport,
)

# A replay follows the same rules as a live run, but responses are instant, so it uses shorter pauses and fewer writes.
REPLAY_OPTIONS = FetchOptions(pause_s=0.002, group_size=5_000)


def season_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the watchlist into units, flagging unknown circuits and seasons without session data."""
    source = Tables(spark, data_dir)
    units = worklist.season_worklist(source["watchlist"])
    units = flag_matches(units, source["circuits"], ["circuit_id"], "known_circuit")
    return units.select(
        *UNIT_KEY,
        "entries",
        "known_circuit",
        worklist.has_session_data().alias("has_session_data"),
    )


def resolve_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each circuit in each calendar to its round, using the first entry if the circuit appears more than once."""
    return calendars.first_race_with_meeting_count(
        load_calendar_races(Tables(spark, data_dir))
    )


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial request URL and object key for each fetch target of the next run."""
    source = Tables(spark, data_dir)
    targets = worklist.add_resource_paths(
        worklist.build_fetch_targets(
            load_watched_rounds(source), load_landed_lap_units(source)
        )
    )
    return targets.select(
        "series_id", "object_key", "dataset", "season", "circuit_id", "url"
    )


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page offset at which to resume the lap download for each unpublished watchlist race."""
    source = Tables(spark, data_dir)
    pending = worklist.skip_landed(
        load_watched_rounds(source).filter(col("round").isNotNull()),
        load_landed_lap_units(source),
    )
    offsets = pages.resume_offsets(
        pending, pages.current_pages(source["lap_pages"], LAPS), RACE_KEY
    )
    return offsets.select(
        *UNIT_KEY,
        "round",
        "state",
        count_of(col("pages")).alias("pages"),
        col("waiting_at").alias("next_offset"),
    )


def replay_paged_fetch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pagination connector against recorded responses and return every request it makes."""
    source = Tables(spark, data_dir)
    downloads = union_all(
        plan_downloads(source[endpoint.table], endpoint) for endpoint in ENDPOINTS
    )
    path = f"{resolve_output_dir(spark, out_dir, 'replay')}/fetched_pages"
    fetched = fetch_pages(downloads, RecordedTransport(source), path, REPLAY)
    return fetched.select(
        "dataset", *RACE_KEY, "step", "page_offset", "response_id", "outcome"
    )


def fetch_live_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transport: Callable[..., Transport] | None = None,
    options: FetchOptions | None = None,
    connections: int = 4,
) -> DataFrame:
    """Fetch the watchlist's pages into response logs, stopping at a rate limit, and return the requests made.

    ``transport`` is a factory called with ``connections``. For a live run, pass ``HttpTransport`` and set the service
    URL in ``options``. If ``transport`` is omitted, responses are replayed from the logs in ``data_dir``.
    """
    source = Tables(spark, data_dir)
    options = options or (FetchOptions() if transport else REPLAY_OPTIONS)
    client = (transport or partial(RecordedTransport, source))(connections=connections)
    units = worklist.watched_units(source["watchlist"])
    log_dir = resolve_output_dir(spark, out_dir, "logs")
    return collect_pages(
        units,
        client,
        log_dir,
        options,
        load_landed_lap_units(source),
        slugs=source.or_empty("series_slugs"),
    )


def classify_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each logged response by outcome and quarantine the unusable ones."""
    return quarantine_responses(
        Tables(spark, data_dir), resolve_output_dir(spark, out_dir, "tables")
    )


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each download's record count against the total declared by the service."""
    source = Tables(spark, data_dir)
    return union_all(
        collection.audit_pagination(source[endpoint.table], endpoint)
        for endpoint in RACE_ENDPOINTS
    )


def rate_limit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of rate limiting per series and report when the throttled pages were successfully fetched."""
    source = Tables(spark, data_dir)
    requests = union_all(
        collection.build_request_log(source[endpoint.table], endpoint)
        for endpoint in ENDPOINTS
    )
    return collection.rate_limit_episodes(requests)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and JSON types of the fields in the service's records, per season."""
    source = Tables(spark, data_dir)
    return union_all(
        collection.profile_fields(source[endpoint.table], endpoint)
        for endpoint in ENDPOINTS
    )
