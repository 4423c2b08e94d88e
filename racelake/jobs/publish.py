"""Publish the lake to object storage for consumers that fetch individual documents by key."""

from __future__ import annotations

import json
from collections.abc import Sequence
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, sort_array, struct

from racelake.operators.rows import union_all
from racelake.runtime import register_pickle_by_value
from racelake.sources.buckets import publish_objects
from racelake.sources.datasets import CALENDAR, DATASETS, PIT_STOPS, RESULTS, object_key
from racelake.sources.lake import Lake

_RACES_PATH = ("MRData", "RaceTable", "Races")
# JSON path to the records array in a page, for the datasets that are stored page by page.
_RECORD_PATHS = {
    CALENDAR.dataset: _RACES_PATH,
    **{
        endpoint.dataset: (*_RACES_PATH, 0, endpoint.children)
        for endpoint in (RESULTS, PIT_STOPS)
    },
}


def publish_lake(
    lake: Lake, bucket_root: str, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Sync the lake to the buckets under ``bucket_root``; see ``publish_objects``."""
    return publish_objects(
        union_all(lake_objects(lake, dataset) for dataset in datasets), bucket_root
    )


def lake_objects(lake: Lake, dataset: str) -> DataFrame:
    """Return one dataset's documents as ``series_id``, ``object_key`` and ``content``.

    A multi-page download is merged into a single response containing all of its records in order.
    """
    store = lake[dataset]
    documents = store.read()
    if path := _RECORD_PATHS.get(dataset):
        register_pickle_by_value()

        def merge_batch(downloads: pa.Array) -> pa.Array:
            return pa.array(
                [merge_pages(pages, path) for pages in downloads.to_pylist()],
                pa.string(),
            )

        pages = sort_array(collect_list(struct("part", "document")))["document"]
        documents = documents.groupBy(*store.key).agg(
            arrow_udf(merge_batch, "STRING")(pages).alias("document")
        )
    if "circuit_id" not in store.key:
        documents = documents.withColumn("circuit_id", lit(None).cast("string"))
    objects = documents.withColumn("dataset", lit(dataset)).withColumn(
        "object_key", object_key()
    )
    return objects.select("series_id", "object_key", col("document").alias("content"))


def merge_pages(bodies: Sequence[str], path: Sequence[str | int]) -> str:
    """Concatenate every page's array at ``path`` into the first page and update its ``limit`` to match."""
    if len(bodies) == 1:
        return bodies[0]
    pages = [
        json.loads(body, parse_float=Decimal, parse_int=Decimal) for body in bodies
    ]
    records = [
        record
        for page in pages
        if isinstance(page_records := _get_at_path(page, path), list)
        for record in page_records
    ]
    for page in pages:
        if isinstance(parent := _get_at_path(page, path[:-1]), dict):
            parent[path[-1]], page["MRData"]["limit"] = records, str(len(records))
            return _to_json(page).encode(errors="backslashreplace").decode()
    return bodies[0]


def _get_at_path(value: Any, path: Sequence[str | int]) -> Any:
    try:
        for key in path:
            value = value[key]
    except (LookupError, TypeError):
        return None
    return value


def _to_json(value: Any) -> str:
    """Serialise like ``json.dumps``, but preserve the precision of ``Decimal`` values."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json(key)}:{_to_json(item)}" for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    return (
        str(value)
        if isinstance(value, Decimal)
        else json.dumps(value, ensure_ascii=False)
    )
