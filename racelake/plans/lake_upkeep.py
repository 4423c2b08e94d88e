"""Lake maintenance queries that inspect, refresh, repair and migrate previously landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from racelake.analytics import quality
from racelake.jobs import maintenance
from racelake.operators.worklist import watched_units
from racelake.runtime import resolve_output_dir
from racelake.sources import objects
from racelake.sources.buckets import publish_objects, read_buckets
from racelake.sources.tables import Tables


def _load_landed_documents(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    return objects.filter_document_objects(
        Tables(spark, data_dir).or_empty("lake_objects"), dataset
    )


def landed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed documents, excluding temporary files, markers and checkpoints."""
    size_bytes = octet_length("content").cast("bigint").alias("size_bytes")
    documents = _load_landed_documents(spark, data_dir)
    return documents.select(
        "series_id",
        "object_key",
        "dataset",
        "season",
        "circuit_id",
        size_bytes,
        "modified_at",
    )


def bronze_scan(
    spark: SparkSession, data_dir: str, bucket_root: str | None = None
) -> DataFrame:
    """Validate each landed document's actual record count against its declared count.

    Reads the JSON files under ``bucket_root`` if set, otherwise the ``lake_objects`` table.
    """
    documents = (
        objects.filter_document_objects(read_buckets(spark, bucket_root))
        if bucket_root
        else _load_landed_documents(spark, data_dir)
    )
    scanned = objects.scan_bronze_documents(documents)
    return scanned.select(
        "series_id", "object_key", "dataset", "records", "declared", "verdict"
    )


def lake_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report watchlist coverage and the remaining backfill per dataset and season."""
    return quality.lake_coverage(
        watched_units(Tables(spark, data_dir)["watchlist"]),
        _load_landed_documents(spark, data_dir),
    )


def landed_lap_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the published laps documents and the service's latest responses."""
    return quality.detect_lap_drift(
        _load_landed_documents(spark, data_dir, "laps"),
        Tables(spark, data_dir)["lap_pages"],
    )


def refresh_landed_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly fetched results and pit stops into the lake."""
    source = Tables(spark, data_dir)
    units = watched_units(source["watchlist"])
    return maintenance.refresh_race_pages(
        units, source, resolve_output_dir(spark, out_dir, "lake")
    )


def repair_tyre_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild empty or unreadable tyre documents."""
    return maintenance.repair_tyre_documents(
        Tables(spark, data_dir), resolve_output_dir(spark, out_dir, "lake")
    )


def migrate_lake_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact single-document objects into JSON Lines and report whether each was migrated or quarantined."""
    return maintenance.migrate_objects(
        Tables(spark, data_dir)["lake_objects"],
        resolve_output_dir(spark, out_dir, "lake"),
    )


def publish_to_object_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish landed documents to the buckets under ``out_dir``, using one atomic write per document."""
    return publish_objects(
        _load_landed_documents(spark, data_dir),
        resolve_output_dir(spark, out_dir, "buckets"),
    )
