"""Data lake storage for each dataset's JSON documents, with many documents per file.

    <root>/<dataset>/documents/batch=<id>/season=<year>/part-*    JSON lines
    <root>/<dataset>/index/                                       maps each unit to its batch

Each line is ``{"series_id", "season", "circuit_id", "part", "digest", "document"}``. An assembled
document is one line; a raw download has one line per page, numbered by ``part``. Storage is
append-only. A batch becomes visible once the index references it, so updates to a unit are atomic
for readers, and listing the ingested units reads only the small index, not the documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    from_json,
    inline,
    lit,
    posexplode_outer,
    row_number,
    substring_index,
    try_parse_json,
    try_variant_get,
    xxhash64,
)
from pyspark.sql.types import StructType

from racelake.functions.json_text import compact_json, encode_json
from racelake.functions.reuse import prebuilt
from racelake.runtime import materialize
from racelake.sources import files
from racelake.sources.datasets import CALENDAR, DATASETS
from racelake.sources.keyed_table import KeyedTable
from racelake.sources.tables import UNIT_SCHEMA, create_empty_df

MAX_BATCHES = 32

_FALLBACK_LINE_COLUMN = "odd_line"


@dataclass(frozen=True)
class DocumentMetrics:
    """Per-line metrics: ``columns`` evaluated over a ``document`` decoded with the DDL schema ``fields``."""

    fields: str | None
    columns: Sequence[Column | str]


def _build_document_decoder(fields: str | None) -> tuple[str, Column]:
    """Return the DDL read schema for a line and the column that decodes its ``document`` with ``fields``."""
    if fields is None:
        return "document STRING", col("document")
    # One malformed element makes the JSON reader drop the whole array, so such lines are cast element by element.
    fallback_document = try_variant_get(
        try_parse_json(_FALLBACK_LINE_COLUMN), "$.document", f"STRUCT<{fields}>"
    )
    return f"document STRUCT<{fields}>, {_FALLBACK_LINE_COLUMN} STRING", coalesce(
        fallback_document, "document"
    ).alias("document")


@prebuilt
def _encode_json_line(*key: str) -> Column:
    metadata_columns = {name: col(name) for name in (*key, "part", "digest")}
    return encode_json(
        {**metadata_columns, "document": compact_json(col("text"))}, raw=["document"]
    )


class DocumentStore:
    """The documents of one dataset, keyed by the columns of the DDL ``key_schema``.

    A write that leaves a season with more than ``max_batches`` batches also compacts the small ones, so
    the number of directories that readers open stays bounded as the lake grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str = UNIT_SCHEMA,
        max_batches: int = MAX_BATCHES,
    ) -> None:
        self.spark = spark
        self.key = StructType.fromDDL(key_schema).names
        self._key_schema = key_schema
        self._max_batches = max_batches
        self._documents = f"{path}/documents"
        self._index = KeyedTable(
            spark,
            f"{path}/index",
            f"{key_schema}, digest BIGINT, batch STRING",
            self.key,
        )

    def units(self) -> DataFrame:
        """Return the keys that have a document."""
        return self._index.read().select(*self.key)

    def read(
        self, fields: str | None = None, units: DataFrame | None = None
    ) -> DataFrame:
        """Return the key, ``part`` and ``document`` of every current line, optionally filtered to ``units``.

        ``document`` is decoded with the DDL schema ``fields``, or left as text if no schema is given.
        Stored content that is not a JSON object decodes to null. Only the partitions containing the
        requested documents are read, so a small run never scans the whole lake.
        """
        index_df = (
            self._index.read()
            if units is None
            else self._index.read().join(units, self.key, "left_semi")
        )
        read_schema, document = _build_document_decoder(fields)
        lines_df = self._scan(self._folders_of(index_df), read_schema).join(
            index_df, [*self.key, "batch"], "left_semi"
        )
        return lines_df.select(*self.key, "part", document)

    def measure(self, units: DataFrame, figures: DocumentMetrics) -> DataFrame:
        """Return the key, ``part`` and the metrics in ``figures`` for the current lines of ``units``."""
        return self.read(figures.fields, units).select(
            *self.key, "part", *figures.columns
        )

    def put_pages(
        self, units: DataFrame, *, figures: DocumentMetrics | None = None
    ) -> DataFrame | None:
        """Upsert each unit's raw response ``bodies``, replacing all of its existing pages.

        If ``figures`` is given, return the same result as ``measure``, computed while indexing the new files.
        """
        return self._put(units, col("bodies"), None, figures)

    def put_documents(
        self,
        units: DataFrame,
        withdrawn: DataFrame | None = None,
        *,
        figures: DocumentMetrics | None = None,
    ) -> DataFrame | None:
        """Upsert one JSON ``document`` per unit, like ``put_pages``, and delete ``withdrawn`` in the same commit."""
        return self._put(units, array("document"), withdrawn, figures)

    def compact(self, max_batches: int = 1) -> None:
        """Compact each season that has more than ``max_batches`` batches into well-sized files.

        The ``max_batches // 2`` batches with the most documents are skipped to avoid rewriting most of the data.
        Lines are copied byte for byte.
        """
        index_df = self._index.read()
        season_window = Window.partitionBy("season")
        is_fragmented = count("*").over(season_window) > max_batches
        is_small = (
            row_number().over(season_window.orderBy(desc("count"), "batch"))
            > max_batches // 2
        )
        to_compact_df = (
            index_df.groupBy("season", "batch")
            .count()
            .withColumn("merged", is_fragmented & is_small)
            .filter("merged")
        )
        if paths := self._folders_of(to_compact_df):
            lines_df = self.spark.read.option("basePath", self._documents).text(paths)
            current_df = self._with_heads(lines_df, "batch", "value").join(
                index_df, [*self.key, "batch"], "left_semi"
            )
            self._commit(
                current_df.select("season", "value").hint("rebalance", "season"),
                withdrawn=None,
            )

    def superseded_folders(self) -> list[str]:
        """List the batch directories with no current documents, which a retention policy can expire between runs."""
        active_batch_paths = {
            path.rpartition("/")[0] for path in self._folders_of(self._index.read())
        }
        return [
            path for path in self._batch_folders() if path not in active_batch_paths
        ]

    def _batch_folders(self) -> list[str]:
        return [
            f"{self._documents}/{name}"
            for name in files.child_names(self.spark, self._documents)
        ]

    def _folders_of(self, index_df: DataFrame) -> list[str]:
        """Return the partition paths referenced by the index entries, at most one per batch and season."""
        partitions = index_df.select("batch", "season").distinct().collect()
        return [
            f"{self._documents}/batch={batch}/season={season}"
            for batch, season in partitions
        ]

    def _scan(self, paths: list[str], fields: str) -> DataFrame:
        schema = f"{self._key_schema}, part INT, {fields}, batch STRING"
        reader = self.spark.read.schema(schema).options(
            basePath=self._documents, columnNameOfCorruptRecord=_FALLBACK_LINE_COLUMN
        )
        return reader.json(paths) if paths else create_empty_df(self.spark, schema)

    def _put(
        self,
        units: DataFrame,
        parts: Column,
        withdrawn: DataFrame | None,
        figures: DocumentMetrics | None,
    ) -> DataFrame | None:
        """Write only new or changed units, skipping the commit if there is nothing to write or delete."""
        updates_df = units.select(
            *self.key, parts.alias("parts"), xxhash64(parts).alias("digest")
        )
        deletes_df = unchanged_df = None
        if commit_count := self._index.commits.count():
            index_df = self._index.read()
            unchanged_df, updates_df = (
                updates_df.join(index_df, [*self.key, "digest"], how)
                for how in ("left_semi", "left_anti")
            )
            deletes_df = (
                None
                if withdrawn is None
                else withdrawn.join(index_df, self.key, "left_semi")
            )
            if updates_df.isEmpty() and (deletes_df is None or deletes_df.isEmpty()):
                return self.measure(units, figures) if figures else None
        parts_df = updates_df.select(
            *self.key, "digest", posexplode_outer("parts").alias("part", "text")
        )
        written_df = self._commit(
            parts_df.select("season", _encode_json_line(*self.key).alias("value")),
            deletes_df,
            figures,
        )
        if commit_count >= self._max_batches:
            self.compact(self._max_batches)
        if not figures:
            return None
        return (
            written_df
            if unchanged_df is None
            else written_df.unionByName(self.measure(unchanged_df, figures))
        )

    def _commit(
        self,
        lines_df: DataFrame,
        withdrawn: DataFrame | None,
        figures: DocumentMetrics | None = None,
    ) -> DataFrame:
        """Write a batch and index the lines actually persisted. Return each line's key, ``part`` and metrics."""
        batch_id = f"b{uuid.uuid4().hex[:16]}"
        batch_path = f"{self._documents}/batch={batch_id}"
        lines_df.write.partitionBy("season").text(batch_path)
        stored_df = self._with_heads(
            self.spark.read.option("recursiveFileLookup", "true").text(batch_path),
            "value",
        )
        if figures:
            read_schema, document = _build_document_decoder(figures.fields)
            parsed_line = from_json(
                "value",
                read_schema,
                {"columnNameOfCorruptRecord": _FALLBACK_LINE_COLUMN},
            )
            decoded_df = stored_df.select("*", inline(array(parsed_line))).withColumn(
                "document", document
            )
            stored_df = materialize(
                decoded_df.select(*self.key, "part", "digest", *figures.columns)
            )
        self._index.upsert(
            stored_df.filter("part = 0").withColumn("batch", lit(batch_id)), withdrawn
        )
        return stored_df.drop("value", "digest")

    def _with_heads(self, lines_df: DataFrame, *columns: str) -> DataFrame:
        """Select ``columns`` plus each line's key, ``part`` and ``digest``, without parsing the document."""
        metadata_json = concat(substring_index("value", ',"document":', 1), lit("}"))
        metadata = from_json(
            metadata_json, f"{self._key_schema}, part INT, digest BIGINT"
        )
        return lines_df.select(*columns, inline(array(metadata)))


class Lake:
    """The document stores of all datasets under one root, accessed as ``Lake(spark, root)["laps"]``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def __getitem__(self, dataset: str) -> DocumentStore:
        if dataset not in DATASETS:
            raise KeyError(
                f"Unknown dataset {dataset!r}; choose from {', '.join(DATASETS)}"
            )
        key_schema = (
            "series_id BIGINT, season INT"
            if dataset == CALENDAR.dataset
            else UNIT_SCHEMA
        )
        return DocumentStore(self.spark, f"{self.root}/{dataset}", key_schema)
