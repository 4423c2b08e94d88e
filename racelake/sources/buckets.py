"""Read and write individual objects at ``<root>/<series_id>/<object_key>`` from within tasks.

Spark's built-in file source is unsuitable here: it lists all files on the driver, skips empty
files, which still count as ingested, and offers no control over output file names.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, split

from racelake.runtime import Row, flat_map_rows, materialize
from racelake.sources import files
from racelake.sources.stores import StorageLocation
from racelake.sources.tables import SCHEMAS, create_empty_df

# Object stores where an object becomes visible only once its upload completes.
_ATOMIC_UPLOAD_FILESYSTEMS = frozenset({"s3", "gcs", "abfs"})

_ENTRY_SCHEMA = "path STRING, is_file BOOLEAN, modified_at TIMESTAMP_NTZ"
_BUCKET_PATTERN = r"\A/-?[0-9]+\z"
# The root, bucket, layer and dataset levels are listed one at a time; the season level is listed recursively.
_LISTING_DEPTH = 5

_StorageOperation = Callable[[fs.FileSystem, str, Row], Iterator[Row]]


def _visit(
    rows: DataFrame, root: str, step: _StorageOperation, schema: str
) -> DataFrame:
    """Run ``step(store, root, row)`` for every row, with one storage connection per partition."""
    location = StorageLocation.at(rows.sparkSession, root)

    def process_partition(partition: Iterator[Row]) -> Iterator[Row]:
        store, root_path = location.open()
        for row in partition:
            yield from step(store, root_path, row)

    return flat_map_rows(rows, process_partition, schema)


def read_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Read all objects under ``root`` as rows of the ``lake_objects`` table."""
    return read_objects(list_buckets(spark, root), root)


def read_objects(keys: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column with the object identified by each row's ``series_id`` and ``object_key``."""
    return _visit(
        keys, root, _read_object, f"{keys.schema.toNullable().toDDL()}, content STRING"
    )


def list_buckets(spark: SparkSession, root: str) -> DataFrame:
    """List the ``series_id``, ``object_key`` and ``modified_at`` of objects under ``root`` without opening them.

    Directories are listed one level at a time and repartitioned after each, so even a single very large bucket
    is spread across all tasks. A missing root gives an empty result; any other storage error fails the job.
    """
    if not files.exists(spark, root):
        return create_empty_df(spark, SCHEMAS["lake_objects"]).drop("content")
    num_partitions = spark.sparkContext.defaultParallelism
    entries = spark.range(1, numPartitions=1).select(
        lit("").alias("path"), lit(False).alias("is_file")
    )
    for depth in range(1, _LISTING_DEPTH + 1):
        expand = partial(_expand_entry, recursive=depth == _LISTING_DEPTH)
        entries = _visit(entries, root, expand, _ENTRY_SCHEMA)
        if depth == 1:
            entries = entries.filter(
                ~col("is_file") & col("path").rlike(_BUCKET_PATTERN)
            )
        entries = entries.repartition(num_partitions, "path")
    parts = split("path", "/", 3)
    return entries.filter("is_file").select(
        get(parts, 1).try_cast("bigint").alias("series_id"),
        get(parts, 2).alias("object_key"),
        "modified_at",
    )


def _expand_entry(
    store: fs.FileSystem, root: str, entry: Row, recursive: bool
) -> Iterator[Row]:
    """Yield a file entry unchanged, or the contents of a directory entry."""
    if entry["is_file"]:
        yield entry
        return
    for child in store.get_file_info(
        fs.FileSelector(root + entry["path"], recursive=recursive)
    ):
        modified_at = child.mtime and child.mtime.replace(tzinfo=None)
        yield {
            "path": child.path.removeprefix(root),
            "is_file": child.is_file,
            "modified_at": modified_at,
        }


def _read_object(store: fs.FileSystem, root: str, row: Row) -> Iterator[Row]:
    # A truncated upload can end in the middle of a multi-byte character.
    content = _read(store, f"{root}/{row['series_id']}/{row['object_key']}").decode(
        "utf-8", errors="replace"
    )
    yield {**row, "content": content}


def publish_objects(objects: DataFrame, root: str) -> DataFrame:
    """Upload each row's ``content`` under its ``series_id`` and ``object_key``.

    Each task uploads its own partition, with no shuffle. Writes are atomic, so readers see either
    the old document or the new one, and task retries are idempotent. Returns each object's
    ``action``: 'created', 'replaced', 'unchanged', or 'refused' for a key that could allow
    path traversal.
    """
    rows = objects.select("series_id", "object_key", "content")
    return materialize(
        _visit(
            rows,
            root,
            _upload_object,
            "series_id BIGINT, object_key STRING, action STRING",
        )
    )


def _upload_object(store: fs.FileSystem, root: str, row: Row) -> Iterator[Row]:
    content = row.pop("content").encode()
    yield {
        **row,
        "action": put_object(
            store, f"{root}/{row['series_id']}", row["object_key"], content
        ),
    }


def put_object(store: fs.FileSystem, bucket: str, key: str, content: bytes) -> str:
    """Write one object atomically and return the action taken."""
    if {"", ".", ".."} & set(key.split("/")):
        return "refused"
    path = f"{bucket}/{key}"
    existing = store.get_file_info(path)
    if (
        existing.is_file
        and existing.size == len(content)
        and _read(store, path) == content
    ):
        return "unchanged"
    if store.type_name in _ATOMIC_UPLOAD_FILESYSTEMS:
        _write(store, path, content)
    else:
        parent_dir = posixpath.dirname(path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
        store.create_dir(parent_dir)
        _write(store, temp_path, content)
        store.move(temp_path, path)
    return "replaced" if existing.is_file else "created"


def _read(store: fs.FileSystem, path: str) -> bytes:
    with store.open_input_file(path) as input_file:
        return input_file.read()


def _write(store: fs.FileSystem, path: str, content: bytes) -> None:
    with store.open_output_stream(
        path, compression=None, metadata={"Content-Type": "application/json"}
    ) as out:
        out.write(content)
