"""Fetch data for the work list from the timing service and append it to the response logs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    zeroifnull,
)

from racelake.keys import RACE_KEY, UNIT_KEY
from racelake.operators.calendars import resolve_round, season_calendars
from racelake.operators.pages import (
    FINISHED,
    current_pages,
    gather_pages,
    resolve_page_chains,
)
from racelake.operators.worklist import skip_landed
from racelake.runtime import materialize
from racelake.sources.connector import (
    NO_ANSWER,
    RATE_LIMITED,
    fetch_pages,
    read_fetched_pages,
    plan_downloads,
)
from racelake.sources.datasets import (
    CALENDAR,
    LAPS,
    RACE_ENDPOINTS,
    SLUG_PLACEHOLDER,
    Endpoint,
)
from racelake.sources.scratch import ScratchDirectory
from racelake.sources.tables import Tables
from racelake.sources.transports import FetchOptions, Transport


def collect_pages(
    units: DataFrame,
    transport: Transport,
    log_dir: str,
    options: FetchOptions = FetchOptions(),
    landed_laps: DataFrame | None = None,
    endpoints: Sequence[Endpoint] = RACE_ENDPOINTS,
    slugs: DataFrame | None = None,
) -> DataFrame:
    """Fetch the calendars for ``units``, then ``endpoints`` for their races; return one row per request.

    Responses are appended to the four page tables in ``log_dir``, which the ingestion jobs read.
    They are written after each small batch of downloads, so a lost executor or a crash repeats
    at most one batch. Laps are skipped for the units in ``landed_laps``, and an interrupted lap
    download resumes at the missing page. The run stops on HTTP 429 unless ``options`` specify
    otherwise; the next run resumes from the logs.

    If the base URL contains a slug placeholder, series with no entry in ``slugs`` are skipped.
    """
    spark = units.sparkSession
    if SLUG_PLACEHOLDER not in options.base_url:
        slugs = None
    elif slugs is None:
        raise ValueError(
            f"An address with {SLUG_PLACEHOLDER} needs the table of series slugs"
        )
    logs = Tables(spark, log_dir)
    staging_dir = ScratchDirectory(spark, "fetched").path()

    def fetch_endpoint(targets: DataFrame, endpoint: Endpoint) -> bool:
        """Fetch and log the pending downloads; return False if rate limiting should stop the run."""
        downloads = _find_pending_downloads(
            targets, logs.or_empty(endpoint.table), endpoint, options
        )
        if slugs is not None:
            downloads = downloads.join(slugs.dropna().distinct(), "series_id")
        for batch in _iter_download_batches(materialize(downloads), options.group_size):
            fetched = fetch_pages(batch, transport, staging_dir, options)
            _append_to_log(fetched, logs, endpoint)
            if options.stop_on_rate_limit and was_rate_limited(fetched):
                return False
        return True

    if fetch_endpoint(units, CALENDAR):
        rounds = resolve_round(
            units.select(*UNIT_KEY), season_calendars(logs.or_empty(CALENDAR.table))
        )
        races = materialize(rounds.filter(col("round").isNotNull()))
        races_without_laps = (
            races if landed_laps is None else skip_landed(races, landed_laps)
        )
        for endpoint in endpoints:
            if not fetch_endpoint(
                races_without_laps if endpoint is LAPS else races, endpoint
            ):
                break
    requests = read_fetched_pages(spark, staging_dir)
    return requests.select(
        "dataset", *RACE_KEY, "step", "page_offset", "attempt", "http_status", "outcome"
    )


def was_rate_limited(requests: DataFrame) -> bool:
    """Return whether any of the ``requests`` was rate limited."""
    return not requests.filter(col("outcome") == RATE_LIMITED).isEmpty()


def _find_pending_downloads(
    targets: DataFrame, log: DataFrame, endpoint: Endpoint, options: FetchOptions
) -> DataFrame:
    """Return downloads that are missing, incomplete or stale in the log, with ``start_offset`` and the next ``attempt``.

    A complete but stale download restarts, since the data may have been amended or, for laps, had invalid pages.
    """
    key = endpoint.download_key
    downloads = plan_downloads(targets, endpoint)
    pages = gather_pages(current_pages(log, endpoint), key, "fetched_at")
    attempts = log.groupBy(*key).agg(F.max("attempt").alias("attempts_made"))
    chains = resolve_page_chains(downloads.join(pages, key, "left")).join(
        attempts, key, "left"
    )

    freshness_cutoff = datetime.now(UTC).replace(tzinfo=None) - timedelta(
        seconds=options.fresh_for_s
    )
    is_fresh = array_max("pages.fetched_at") > lit(freshness_cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    start_offset = zeroifnull("waiting_at") if endpoint is LAPS else lit(0)
    pending = chains.filter((col("state") != FINISHED) | ~is_fresh)
    return pending.withColumns(
        {"start_offset": start_offset, "attempt": zeroifnull("attempts_made") + 1}
    )[downloads.columns]


def _iter_download_batches(
    downloads: DataFrame, batch_size: int
) -> Iterator[DataFrame]:
    """Yield batches of about ``batch_size`` downloads, fewest attempts first, so interrupted runs still make progress."""
    for attempt, count in sorted(downloads.groupBy("attempt").count().collect()):
        num_batches = math.ceil(count / batch_size)
        for batch_index in range(num_batches):
            yield downloads.filter(
                (col("attempt") == attempt)
                & (pmod(F.hash(*RACE_KEY), lit(num_batches)) == batch_index)
            )


def _append_to_log(fetched: DataFrame, logs: Tables, endpoint: Endpoint) -> None:
    log = logs.or_empty(endpoint.table)
    first_id = log.agg(zeroifnull(F.max("response_id")) + 1).first()[0]
    received = fetched.filter(col("outcome") != NO_ANSWER)
    responses = received.withColumn(
        "response_id", monotonically_increasing_id() + first_id
    )
    responses.select(*log.columns).write.mode("append").parquet(
        logs.path(endpoint.table)
    )
