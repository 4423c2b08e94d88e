"""Transports for the timing service: live HTTP requests or replay from a log of recorded responses."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, map_from_entries, nvl, struct

from racelake.keys import SEASON_KEY
from racelake.operators.rows import first_per_key, union_all
from racelake.sources.datasets import (
    DEFAULT_BASE_URL,
    ENDPOINTS,
    PAGE_SIZE,
    Endpoint,
    build_page_query,
)
from racelake.sources.tables import Tables


@dataclass(frozen=True)
class FetchOptions:
    """Request and throttling settings for the timing service."""

    base_url: str = DEFAULT_BASE_URL
    page_size: int = PAGE_SIZE
    timeout_s: float = 30.0
    pause_s: float = 2.0
    user_agent: str = "racelake/0.1"
    # The rate limit is per client, not per download, so a task stops sending requests after a 429.
    stop_on_rate_limit: bool = True
    # Responses are saved after about this many downloads.
    group_size: int = 50
    # Downloads completed within this many seconds are not fetched again.
    fresh_for_s: float = 6 * 3600.0


# Replay needs no throttling, and a recorded 429 stops only the affected download.
REPLAY = FetchOptions(pause_s=0.0, stop_on_rate_limit=False)


@dataclass(frozen=True)
class FetchResponse:
    """The response to one request. ``response_id`` is set only for recorded responses."""

    http_status: int | None = None
    body: str | None = None
    error: str | None = None
    response_id: int | None = None


# Runs on executors. Returns the response for one page offset of a download, or None if none is available.
Sender = Callable[[Mapping[str, Any], int, FetchOptions], FetchResponse | None]


class Transport(Protocol):
    """Partitions downloads across tasks and executes their requests."""

    def route(self, downloads: DataFrame) -> DataFrame:
        """Partition ``downloads`` for fetching, adding any columns the sender needs."""

    def sender(self) -> Sender:
        """Return the function that tasks call for each request."""


def _partition_by_url(downloads: DataFrame, connections: int) -> DataFrame:
    return downloads.repartition(connections, "url").sortWithinPartitions("url")


@dataclass(frozen=True)
class HttpTransport:
    """Fetches responses from the live service over HTTP.

    ``connections`` is the number of concurrent downloads. Size it to the service's rate limit rather
    than the cluster, as each connection throttles its requests independently.
    """

    connections: int = 1
    opener: Callable[..., Any] = urlopen

    def route(self, downloads: DataFrame) -> DataFrame:
        return _partition_by_url(downloads, self.connections)

    def sender(self) -> Sender:
        return self._get

    def _get(
        self, download: Mapping[str, Any], offset: int, options: FetchOptions
    ) -> FetchResponse:
        url = download["url"] + build_page_query(options.page_size, offset)
        request = Request(url, headers={"User-Agent": options.user_agent})
        try:
            response = self.opener(request, timeout=options.timeout_s)
        except HTTPError as http_error:
            response = http_error
        with response:
            return FetchResponse(
                response.status, response.read().decode("utf-8", errors="replace")
            )


class RecordedTransport:
    """Replays response logs in place of the service, returning the earliest recorded response for each request.

    The logs are joined to the downloads, so they can be of any size. If ``connections`` is set, downloads are
    partitioned and sorted as for the live service; otherwise they use the whole cluster.
    """

    def __init__(
        self,
        logs: Tables,
        endpoints: Sequence[Endpoint] = ENDPOINTS,
        connections: int | None = None,
    ) -> None:
        self._connections = connections
        self._log = union_all(
            logs[endpoint.table].withColumns(
                {
                    "dataset": lit(endpoint.dataset),
                    "race": col("round") if endpoint.children else lit(""),
                }
            )
            for endpoint in endpoints
        )

    def route(self, downloads: DataFrame) -> DataFrame:
        join_key = ["dataset", *SEASON_KEY, "race"]
        earliest_df = first_per_key(
            self._log, [*join_key, "page_offset"], "attempt", "response_id"
        )
        response_entry = struct(
            "page_offset", struct("http_status", "body", "error", "response_id")
        )
        recorded_df = earliest_df.groupBy(*join_key).agg(
            map_from_entries(collect_list(response_entry)).alias("answers")
        )
        joined_df = downloads.withColumn("race", nvl("round", lit(""))).join(
            recorded_df.hint("merge"), join_key, "left"
        )
        return (
            _partition_by_url(joined_df, self._connections)
            if self._connections
            else joined_df
        )

    def sender(self) -> Sender:
        return _get_recorded_response


def _get_recorded_response(
    download: Mapping[str, Any], offset: int, options: FetchOptions
) -> FetchResponse | None:
    response = (download["answers"] or {}).get(offset)
    return FetchResponse(**response) if response else None
