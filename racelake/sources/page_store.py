"""Download progress: the latest page for each request, persisted across runs and micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from racelake.operators.pages import current_pages
from racelake.sources.datasets import Endpoint
from racelake.sources.keyed_table import KeyedTable
from racelake.sources.tables import SCHEMAS


class PageStore:
    """Stores one successful response per request, with its body and pagination cursor."""

    def __init__(self, spark: SparkSession, path: str, endpoint: Endpoint) -> None:
        self._endpoint = endpoint
        schema = f"{SCHEMAS[endpoint.table]}, next_offset BIGINT, is_last BOOLEAN"
        self._table = KeyedTable(spark, path, schema, endpoint.request_key)

    def read(self) -> DataFrame:
        """Return the saved pages. They include every response log column, so they can be used as a response log."""
        return self._table.read()

    def pages_of(self, downloads: DataFrame) -> DataFrame:
        """Return the saved pages for the seasons or races in ``downloads``, which must contain only key columns."""
        return self._table.lookup(downloads)

    def merge(self, responses: DataFrame, downloads: DataFrame | None = None) -> None:
        """Upsert responses that are newer than the saved page for their request, optionally limited to ``downloads``.

        Failed, duplicate and stale responses are ignored, so arrival order does not matter.
        """
        key = self._endpoint.request_key
        version = struct("attempt", "response_id")
        saved_df = self.read().select(*key, version.alias("saved_rank"))
        incoming_df = current_pages(responses, self._endpoint).join(
            saved_df, key, "left"
        )
        if downloads is not None:
            incoming_df = incoming_df.join(
                downloads.select(*self._endpoint.download_key).distinct(),
                self._endpoint.download_key,
            )
        self._table.upsert(
            incoming_df.filter(
                col("saved_rank").isNull() | (version > col("saved_rank"))
            )
        )

    def clear(self, downloads: DataFrame) -> None:
        """Delete the saved pages for ``downloads``."""
        self._table.withdraw(
            self.read().join(downloads, self._endpoint.download_key, "left_semi")
        )
