"""Reconstruct paginated downloads from a log of HTTP responses.

* A response is *valid* if it has status 200, no transport error, a well-formed body and parseable
  pagination fields. A lap page must also contain a race.
* The *current page* of a request is its valid response with the highest attempt number.
* A download's *chain* is its current page at the start offset, then the page at that page's next
  offset, and so on. It is *finished* once it includes a last page, *stalled* if a page does not
  advance the offset, and otherwise *waiting* for the offset that has no page yet.

Bodies are decoded in the scan stage, and duplicate responses are dropped before the first shuffle. A
download corresponds to one landed document and is the largest group ever collected into a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from racelake.functions.arrays import count_of, or_empty
from racelake.functions.json_text import decode_json
from racelake.functions.parsing import canonical_int, is_invalid_int
from racelake.functions.reuse import evaluate_once, prebuilt
from racelake.operators.rows import first_per_key
from racelake.sources.datasets import (
    PAGE_SIZE,
    Endpoint,
    get_record_count_schema,
    build_response_schema,
    extract_page_records,
    extract_races,
)

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

FINISHED = "finished"
STALLED = "stalled"
WAITING = "waiting"


@prebuilt
def _decode_body(race_fields: str) -> Column:
    return evaluate_once(decode_json(col("body"), build_response_schema(race_fields)))


@prebuilt
def _is_malformed() -> Column:
    bad_total, bad_offset, bad_limit = (
        is_invalid_int(col(f"decoded.MRData.{name}"))
        for name in ("total", "offset", "limit")
    )
    return col("decoded").isNull() | bad_total | bad_offset | bad_limit


@prebuilt
def page_cursor() -> dict[str, Column]:
    """Return ``total``, ``next_offset`` and ``is_last`` for a ``decoded`` page. Response values override the request's."""
    pagination = col("decoded.MRData")
    total = coalesce(canonical_int(pagination["total"]), lit(0))
    offset = coalesce(canonical_int(pagination["offset"]), "page_offset")
    next_offset = offset.cast("bigint") + coalesce(
        canonical_int(pagination["limit"]), lit(PAGE_SIZE)
    )
    return {"total": total, "next_offset": next_offset, "is_last": next_offset >= total}


def classify_responses(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Add each response's ``outcome`` and, if the outcome is 'ok', its record count as ``records``."""
    status = col("http_status")
    races = extract_races(col("decoded"))
    outcome = (
        when(status == HTTP_TOO_MANY_REQUESTS, "rate_limited")
        .when(col("error").isNotNull() | status.isNull(), "transport_error")
        .when(status != HTTP_OK, "http_error")
        .when(_is_malformed(), "malformed")
        .when(races.isNull(), "no_envelope")
        .when(array_size(races) == 0, "no_race")
        .otherwise("ok")
    )
    return (
        responses.withColumn("decoded", _decode_body(get_record_count_schema(endpoint)))
        .withColumn("outcome", outcome)
        .withColumn(
            "records",
            when(
                col("outcome") == "ok", count_of(extract_page_records(races, endpoint))
            ),
        )
        .drop("decoded")
    )


def decode_valid_pages(
    responses: DataFrame, endpoint: Endpoint, race_fields: str = ""
) -> DataFrame:
    """Return the valid responses with their pagination cursor and content, decoded with the ``race_fields`` schema.

    The content column is ``races`` for calendar pages and ``race`` (the first race) for all others.
    """
    races = extract_races(col("decoded"))
    content_cols = {"race": get(races, 0)} if endpoint.children else {"races": races}
    has_race = count_of(races) > 0
    is_valid = ~_is_malformed() & has_race if endpoint.needs_race else ~_is_malformed()
    return (
        responses.filter(f"http_status = {HTTP_OK} AND error IS NULL")
        .withColumn("decoded", _decode_body(race_fields))
        .filter(is_valid)
        .withColumns({**page_cursor(), **content_cols, "has_race": has_race})
        .drop("decoded")
    )


def latest_attempts(
    pages: DataFrame, endpoint: Endpoint, download_key: Sequence[str] | None = None
) -> DataFrame:
    """Keep the latest attempt per request. Pages are deduplicated by request key, never by content."""
    request_key = [*(download_key or endpoint.download_key), "page_offset"]
    return first_per_key(pages, request_key, desc("attempt"), desc("response_id"))


def current_pages(
    responses: DataFrame, endpoint: Endpoint, race_fields: str = ""
) -> DataFrame:
    """Return the latest valid page for each request. A failed retry never replaces a valid page."""
    return latest_attempts(
        decode_valid_pages(responses, endpoint, race_fields), endpoint
    )


def union_resumed_pages(
    saved_pages: DataFrame, responses: DataFrame, endpoint: Endpoint
) -> DataFrame:
    """Merge a later run's ``responses`` into ``saved_pages``, keeping the current page for each request."""
    new_pages = decode_valid_pages(responses, endpoint).select(*saved_pages.columns)
    return latest_attempts(saved_pages.unionByName(new_pages), endpoint)


def gather_pages(
    pages: DataFrame, key: Sequence[str], *payload: Column | str
) -> DataFrame:
    """Return one row per download, collecting each page's cursor and ``payload`` into ``fetched``, sorted by offset."""
    page = struct("page_offset", "next_offset", "is_last", *payload)
    return pages.groupBy(*key).agg(sort_array(collect_list(page)).alias("fetched"))


@prebuilt
def _build_page_chain(start: str | None) -> Column:
    fetched = or_empty(col("fetched"))

    def make_accumulator(state: Column, offset: Column, page_indices: Column) -> Column:
        return struct(
            state.alias("state"),
            offset.cast("bigint").alias("offset"),
            page_indices.alias("taken"),
        )

    def advance_chain(acc: Column, index: Column) -> Column:
        page = get(fetched, index)
        state = (
            when(page["is_last"], FINISHED)
            .when(page["next_offset"] <= page["page_offset"], STALLED)
            .otherwise(WAITING)
        )
        is_next_page = (acc["state"] == WAITING) & (
            page["page_offset"] == acc["offset"]
        )
        next_acc = make_accumulator(
            state, page["next_offset"], array_append(acc["taken"], index)
        )
        return when(is_next_page, next_acc).otherwise(acc)

    def finalize_chain(acc: Column) -> Column:
        return struct(
            acc["state"].alias("state"),
            when(acc["state"] == WAITING, acc["offset"].cast("int")).alias(
                "waiting_at"
            ),
            transform(acc["taken"], lambda index: get(fetched, index)).alias("pages"),
            (count_of(fetched) - count_of(acc["taken"])).alias("stray_pages"),
        )

    initial_acc = make_accumulator(
        lit(WAITING), col(start) if start else lit(0), array().cast("array<int>")
    )
    return aggregate(
        transform(fetched, lambda _, index: index),
        initial_acc,
        advance_chain,
        finalize_chain,
    )


def resolve_page_chains(downloads: DataFrame, start: str | None = None) -> DataFrame:
    """Follow each row's ``fetched`` pages from offset 0, or from the offset in the column named by ``start``.

    Replaces ``fetched`` with ``state``, ``waiting_at`` (null unless waiting), the chain's ``pages``
    and ``stray_pages``, the number of pages outside the chain. Offsets strictly increase along a
    chain, so a single pass over the sorted pages avoids one join per page.
    """
    return downloads.select("*", inline(array(_build_page_chain(start)))).drop(
        "fetched"
    )


def build_page_chains(
    pages: DataFrame, key: Sequence[str], *payload: Column | str
) -> DataFrame:
    """Build the chain from offset 0 for every download in the current ``pages``; see ``resolve_page_chains``."""
    return resolve_page_chains(gather_pages(pages, key, *payload))


def finished_chains(
    pages: DataFrame, key: Sequence[str], *payload: Column | str
) -> DataFrame:
    """Return the ``key`` and ``pages`` columns of the downloads whose chain is finished."""
    return (
        build_page_chains(pages, key, *payload)
        .filter(col("state") == FINISHED)
        .select(*key, "pages")
    )


def resume_offsets(
    targets: DataFrame, pages: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join each target to its page chain. A target that was never fetched is waiting at offset 0 with no pages."""
    return resolve_page_chains(
        targets.join(gather_pages(pages, key), list(key), "left")
    )
