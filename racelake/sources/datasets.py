"""Endpoints, object keys and JSON schemas for the six datasets.

Scalars are declared as strings because the service sends numbers both quoted and unquoted. A field
that holds an object or array but is declared as a string is preserved as raw JSON text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    replace,
    when,
)

from racelake.keys import RACE_KEY, SEASON_KEY

# A base URL identifies a series by id or slug. A URL with neither placeholder refers to a single series.
SLUG_PLACEHOLDER = "{slug}"
DEFAULT_BASE_URL = "https://api.timing.example/{series_id}"
PAGE_SIZE = 100


@dataclass(frozen=True)
class Endpoint:
    """A paginated resource of the timing service."""

    dataset: str
    table: str
    resource: str
    # The array field within a race that holds the records; None if the races themselves are the records.
    children: str | None = None
    # Whether a page without a race is treated as a failed request rather than a valid response.
    needs_race: bool = False

    @property
    def download_key(self) -> list[str]:
        """The key columns that identify a paginated download."""
        return RACE_KEY if self.children else SEASON_KEY

    @property
    def request_key(self) -> list[str]:
        """The key columns that identify one page of a download."""
        return [*self.download_key, "page_offset"]


CALENDAR = Endpoint("calendar", "calendar_pages", "races")
RESULTS = Endpoint("results", "result_pages", "results", "Results")
PIT_STOPS = Endpoint("pit_stops", "pit_stop_pages", "pitstops", "PitStops")
LAPS = Endpoint("laps", "lap_pages", "laps", "Laps", needs_race=True)

RACE_ENDPOINTS = (RESULTS, PIT_STOPS, LAPS)
ENDPOINTS = (CALENDAR, *RACE_ENDPOINTS)

SESSION_DATASETS = ("weather", "tyres")
UNIT_DATASETS = (*(endpoint.dataset for endpoint in RACE_ENDPOINTS), *SESSION_DATASETS)
DATASETS = (CALENDAR.dataset, *UNIT_DATASETS)

# Schema for arrays that are only counted. The empty struct makes the parser skip each element's fields.
COUNT_ONLY_SCHEMA = "ARRAY<STRUCT<>>"
TIMINGS_COUNT_SCHEMA = f"Laps ARRAY<STRUCT<Timings {COUNT_ONLY_SCHEMA}>>"
LAP_NUMBERS_SCHEMA = "Laps ARRAY<STRUCT<number STRING>>"
LAP_TIMINGS_SCHEMA = "Laps ARRAY<STRUCT<number STRING, Timings ARRAY<STRUCT<driverId STRING, position STRING, time STRING>>>>"


def build_response_schema(race_fields: str) -> str:
    """Build the DDL schema of a response body, parsing only ``race_fields`` for each race."""
    return (
        "MRData STRUCT<total STRING, offset STRING, limit STRING, "
        f"RaceTable STRUCT<Races ARRAY<STRUCT<{race_fields}>>>>"
    )


def extract_races(body: Column) -> Column:
    """Return the races in a parsed response body, or null if any level of the envelope is missing."""
    return body["MRData"]["RaceTable"]["Races"]


def get_record_count_schema(endpoint: Endpoint) -> str:
    """Return the minimal race schema needed to count an endpoint's records."""
    return f"{endpoint.children} {COUNT_ONLY_SCHEMA}" if endpoint.children else ""


def extract_page_records(races: Column, endpoint: Endpoint) -> Column:
    """Return a page's records: all races for a calendar, otherwise only the first race's child records."""
    return get(races, 0)[endpoint.children] if endpoint.children else races


def build_resource_url(base_url: str = DEFAULT_BASE_URL) -> Column:
    """Build a download's URL from ``dataset``, ``series_id`` or ``slug``, ``season`` and ``round``."""
    resource = coalesce(
        *(when(col("dataset") == e.dataset, e.resource) for e in ENDPOINTS)
    )
    series_url = replace(
        lit(base_url.rstrip("/")), lit("{series_id}"), col("series_id").cast("string")
    )
    if SLUG_PLACEHOLDER in base_url:
        series_url = replace(series_url, lit(SLUG_PLACEHOLDER), col("slug"))
    return concat_ws("/", series_url, "season", "round", resource, lit(""))


def build_page_query(page_size: int, offset: int) -> str:
    """Build the query string for a page request."""
    return f"?limit={page_size}&offset={offset}"


def object_key() -> Column:
    """Build a document's object key within its series bucket from ``dataset``, ``season`` and ``circuit_id``."""
    file_name = concat("dataset", lit(".json"))
    return concat_ws("/", lit("bronze"), "dataset", "season", "circuit_id", file_name)
