"""Backfill a legacy collector's buckets in place, without writing to an intermediate lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from racelake.functions.json_text import decode_json
from racelake.functions.reuse import evaluate_once
from racelake.jobs import ingest
from racelake.keys import UNIT_KEY
from racelake.operators import documents, laps
from racelake.operators.calendars import resolve_round
from racelake.operators.checkpoints import resolve_resume_state, decode_checkpoints
from racelake.operators.documents import WRITTEN
from racelake.operators.rows import union_all
from racelake.operators.worklist import has_session_data, skip_landed
from racelake.runtime import materialize, run_together
from racelake.sources.buckets import list_buckets, publish_objects, read_objects
from racelake.sources.objects import (
    DOCUMENT_SPECS,
    KeyLayout,
    render_key_template,
    match_key_template,
)
from racelake.sources.tables import Tables


def backfill_bucket(
    units: DataFrame, source: Tables, bucket_root: str, layout: KeyLayout = KeyLayout()
) -> DataFrame:
    """Publish missing laps and tyre documents for ``units``; return each unit's ``laps_status`` and ``tyres_status``.

    Landed documents are detected from object keys alone. A race resumes from its checkpoint if the checkpoint is valid.
    A race with a pending page gets a new checkpoint, and a stalled or invalid race gets an empty one.

    Objects are never deleted. A checkpoint is not read again once its document exists, and
    ``find_obsolete_checkpoints`` lists such checkpoints so the bucket owner can expire them.
    """
    spark, units = source.spark, materialize(units.select(*UNIT_KEY))
    source, keys = source.covering(units), materialize(list_buckets(spark, bucket_root))

    def build_lap_documents() -> DataFrame:
        pending = skip_landed(units, match_key_template(keys, layout.laps))
        checkpoints = read_objects(
            match_key_template(keys, layout.checkpoint).join(
                pending, UNIT_KEY, "left_semi"
            ),
            bucket_root,
        )
        start_offsets = pending.join(
            resolve_resume_state(checkpoints), UNIT_KEY, "left"
        ).fillna(0, ["start_offset"])
        targets = materialize(
            resolve_round(start_offsets, ingest.wanted_calendars(units, source))
        )
        return materialize(
            ingest.validate_laps(targets, source).withColumn(
                "status", ingest.laps_status("invalid")
            )
        )

    def build_tyre_documents() -> DataFrame:
        pending = skip_landed(
            units.filter(has_session_data()), match_key_template(keys, layout.tyres)
        )
        tyre_docs = documents.tyre_documents(
            pending,
            ingest.build_session_headers(source),
            source.as_exported("session_laps"),
        )
        return materialize(tyre_docs.drop("records"))

    laps_df, tyres_df = run_together(spark, build_lap_documents, build_tyre_documents)
    objects = union_all(
        df.select(
            "series_id",
            render_key_template(template).alias("object_key"),
            col(content_col).alias("content"),
        )
        for df, content_col, template in (
            (laps_df, "document", layout.laps),
            (laps_df, "checkpoint", layout.checkpoint),
            (tyres_df, "document", layout.tyres),
        )
    )
    publish_objects(objects.filter(col("content").isNotNull()), bucket_root)

    report = units
    for status_col, outcomes in (("laps_status", laps_df), ("tyres_status", tyres_df)):
        report = report.join(
            outcomes.select(*UNIT_KEY, col("status").alias(status_col)),
            UNIT_KEY,
            "left",
        )
    report = report.fillna(ingest.ALREADY_LANDED, ["laps_status", "tyres_status"])
    return report.withColumn(
        "tyres_status", when(has_session_data(), col("tyres_status"))
    )


def find_obsolete_checkpoints(
    keys: DataFrame, layout: KeyLayout = KeyLayout()
) -> DataFrame:
    """Return the checkpoints in the ``keys`` listing whose unit already has a laps document."""
    return match_key_template(keys, layout.checkpoint).join(
        match_key_template(keys, layout.laps), UNIT_KEY, "left_semi"
    )


def with_bucket_metrics(
    report: DataFrame, bucket_root: str, layout: KeyLayout = KeyLayout()
) -> DataFrame:
    """Add metrics read from the buckets: record counts of newly written documents and each unit's checkpoint progress."""
    keys = materialize(list_buckets(report.sparkSession, bucket_root))

    def read_unit_objects(template: str, units: DataFrame) -> DataFrame:
        return read_objects(
            match_key_template(keys, template).join(units, UNIT_KEY, "left_semi"),
            bucket_root,
        )

    def read_written_documents(dataset: str) -> DataFrame:
        objects = read_unit_objects(
            getattr(layout, dataset), report.filter(col(f"{dataset}_status") == WRITTEN)
        )
        return objects.withColumn(
            "document",
            evaluate_once(decode_json(col("content"), DOCUMENT_SPECS[dataset].fields)),
        )

    timing_counts = read_written_documents("laps").select(
        *UNIT_KEY, laps.timing_count(col("document.Laps")).alias("timings")
    )
    record_counts = read_written_documents("tyres").select(
        *UNIT_KEY,
        DOCUMENT_SPECS["tyres"].record_count(col("document")).alias("lap_records"),
    )
    progress = decode_checkpoints(read_unit_objects(layout.checkpoint, report)).select(
        *UNIT_KEY, "next_offset", "saved_timings"
    )
    return (
        report.join(timing_counts, UNIT_KEY, "left")
        .join(record_counts, UNIT_KEY, "left")
        .join(progress, UNIT_KEY, "left")
    )
