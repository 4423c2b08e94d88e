"""Paginated API connector: downloads run in parallel, and each download fetches its pages sequentially.

Each response determines the next page's offset, so pagination is a loop inside the task. The loop reads
only the cursor; all other page processing is left to the DataFrame operators.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from racelake.operators.pages import HTTP_OK, HTTP_TOO_MANY_REQUESTS
from racelake.runtime import Row, flat_map_rows
from racelake.sources.commits import CommitLog
from racelake.sources.datasets import ENDPOINTS, PAGE_SIZE, Endpoint, build_resource_url
from racelake.sources.tables import UNIT_SCHEMA, create_empty_df
from racelake.sources.transports import FetchOptions, FetchResponse, Sender, Transport

MORE = "more"
RATE_LIMITED = "rate_limited"
NO_ANSWER = "no_answer"

FETCHED_SCHEMA = (
    f"dataset STRING, {UNIT_SCHEMA}, round STRING, attempt INT, step INT, page_offset INT, "
    "fetched_at TIMESTAMP_NTZ, response_id BIGINT, http_status INT, body STRING, error STRING, outcome STRING"
)

_PASSTHROUGH_COLUMNS = (
    "dataset",
    "series_id",
    "season",
    "circuit_id",
    "round",
    "attempt",
)
_DATASETS_REQUIRING_RACE = frozenset(
    endpoint.dataset for endpoint in ENDPOINTS if endpoint.needs_race
)
_INTEGER_PATTERN = re.compile(r" *[+-]?[0-9]{1,9} *")


def plan_downloads(targets: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Plan one download per distinct season or race in ``targets``, as a first attempt from offset 0."""
    circuit_id = F.min("circuit_id") if endpoint.children else lit(None).cast("string")
    downloads = targets.groupBy(*endpoint.download_key).agg(
        circuit_id.alias("circuit_id")
    )
    if not endpoint.children:
        downloads = downloads.withColumn("round", lit(None).cast("string"))
    return downloads.withColumns(
        {"dataset": lit(endpoint.dataset), "start_offset": lit(0), "attempt": lit(1)}
    )


def fetch_pages(
    downloads: DataFrame, transport: Transport, path: str, options: FetchOptions
) -> DataFrame:
    """Paginate through ``downloads``, append one row per request to the table at ``path`` and return those rows.

    A download continues while the ``outcome`` is 'more' and ends with 'done', 'stalled', 'failed',
    'rate_limited' or 'no_answer'. Failures are recorded as rows and never retried here. The rows are written
    before anything reads them, because a lazy plan would call the service again for every action.
    """
    routed = transport.route(
        downloads.withColumn("url", build_resource_url(options.base_url))
    )
    fetch_partition = partial(_fetch_all, send=transport.sender(), options=options)
    commit_log = CommitLog(downloads.sparkSession, path)
    commit_log.add(flat_map_rows(routed, fetch_partition, FETCHED_SCHEMA).write.parquet)
    return downloads.sparkSession.read.schema(FETCHED_SCHEMA).parquet(
        commit_log.latest()
    )


def read_fetched_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows that ``fetch_pages`` has committed to ``path``."""
    commit_dirs = CommitLog(spark, path).folders()
    return (
        spark.read.schema(FETCHED_SCHEMA).parquet(*commit_dirs)
        if commit_dirs
        else create_empty_df(spark, FETCHED_SCHEMA)
    )


def _fetch_all(
    downloads: Iterable[Row], send: Sender, options: FetchOptions
) -> Iterator[Row]:
    for download in downloads:
        offset = download["start_offset"]
        outcome = MORE
        step = 0
        while outcome == MORE:
            # Throttle a task's first request too, since it may closely follow the previous task's last request.
            time.sleep(options.pause_s)
            response = _send_request(send, download, offset, options)
            outcome, next_offset = classify_reply(
                response, offset, download["dataset"] in _DATASETS_REQUIRING_RACE
            )
            step += 1
            yield {
                **{name: download[name] for name in _PASSTHROUGH_COLUMNS},
                **vars(response or FetchResponse()),
                "step": step,
                "page_offset": offset,
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "outcome": outcome,
            }
            offset = next_offset
        if outcome == RATE_LIMITED and options.stop_on_rate_limit:
            return


def _send_request(
    send: Sender, download: Row, offset: int, options: FetchOptions
) -> FetchResponse | None:
    try:
        return send(download, offset, options)
    except Exception as exc:
        return FetchResponse(error=f"{type(exc).__name__}: {exc}")


def classify_reply(
    response: FetchResponse | None, offset: int, needs_race: bool
) -> tuple[str, int | None]:
    """Return the outcome of the request for ``offset`` and, for a valid page, the next offset."""
    if response is None:
        return NO_ANSWER, None
    if response.http_status == HTTP_TOO_MANY_REQUESTS:
        return RATE_LIMITED, None
    if response.http_status != HTTP_OK or response.error is not None:
        return "failed", None
    try:
        next_offset, total = _parse_cursor(response.body or "", offset, needs_race)
    except (ValueError, RecursionError):
        return "failed", None
    if next_offset >= total:
        return "done", next_offset
    return (MORE if next_offset > offset else "stalled"), next_offset


def _parse_cursor(body: str, offset: int, needs_race: bool) -> tuple[int, int]:
    # NaN and Infinity are not valid JSON; passing them to int() rejects them with a ValueError.
    parsed = json.loads(body, parse_constant=int)
    envelope = _get_field(parsed, "MRData")
    races = _get_field(_get_field(envelope, "RaceTable"), "Races")
    if not isinstance(parsed, dict) or (
        needs_race and not (isinstance(races, list) and races)
    ):
        raise ValueError("not a page")
    next_offset = _parse_int_field(envelope, "offset", offset) + _parse_int_field(
        envelope, "limit", PAGE_SIZE
    )
    return next_offset, _parse_int_field(envelope, "total", 0)


def _get_field(value: Any, name: str) -> Any:
    return value.get(name) if isinstance(value, dict) else None


def _parse_int_field(envelope: Any, name: str, default: int) -> int:
    value = _get_field(envelope, name)
    if value is not None and not _INTEGER_PATTERN.fullmatch(str(value)):
        raise ValueError(f"{name} is no integer")
    return default if value is None else int(value)
