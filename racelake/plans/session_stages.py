"""Each stage between a session export and its document as a standalone query, for tracing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_distinct

from racelake.analytics.weather import MEASURES
from racelake.functions import json_text, values
from racelake.functions.racing import RACE_SESSION
from racelake.jobs.ingest import build_session_headers, was_written
from racelake.keys import SESSION_KEY, UNIT_KEY
from racelake.operators import documents, normalize, rows
from racelake.operators.documents import (
    HEADER_FIELDS,
    ROW_KEY,
    TYRE_FIELDS,
    deduplicate_export,
)
from racelake.operators.sessions import is_race_session
from racelake.operators.worklist import has_session_data, watched_units
from racelake.runtime import resolve_output_dir
from racelake.sources.lake import Lake
from racelake.sources.objects import DOCUMENT_SPECS
from racelake.sources.tables import Tables


def _load_session_units(source: Tables) -> DataFrame:
    return watched_units(source["watchlist"]).filter(has_session_data())


def _load_watched_rows(source: Tables, table_name: str) -> DataFrame:
    return documents.session_rows(
        source.as_exported(table_name), _load_session_units(source)
    )


def _load_tyre_rows(source: Tables) -> DataFrame:
    return documents.tyre_rows(source.as_exported("session_laps"))


def _row_counts_with_headers(
    source: Tables, export_df: DataFrame, name: str
) -> DataFrame:
    """Return each watched race with its header and its distinct row count in ``export_df`` as column ``name``."""
    units = _load_session_units(source)
    counts = (
        documents.session_scan(export_df, units)
        .groupBy(*UNIT_KEY)
        .agg(count_distinct("row_idx").alias(name))
    )
    return documents.attach_header(
        units, build_session_headers(source), counts, RACE_SESSION
    ).fillna(0, [name])


def session_weather_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported weather rows for the watched races."""
    return _load_watched_rows(Tables(spark, data_dir), "session_weather")


def session_laps_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported lap rows for the watched races."""
    return _load_watched_rows(Tables(spark, data_dir), "session_laps")


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provider's lap rows and weather rows for each watched race."""
    source = Tables(spark, data_dir)
    lap_counts = rows.add_record_counts(
        _load_session_units(source),
        _load_watched_rows(source, "session_laps"),
        UNIT_KEY,
        "lap_rows",
    )
    return rows.add_record_counts(
        lap_counts,
        _load_watched_rows(source, "session_weather"),
        UNIT_KEY,
        "weather_rows",
    )


def select_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tyre columns present in the lap export, before rows are filtered or converted."""
    export_df = Tables(spark, data_dir).as_exported("session_laps")
    return deduplicate_export(
        normalize.select_available(export_df, [*ROW_KEY, *TYRE_FIELDS])
    )


def drop_missing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lap rows without a lap number, which tyre documents require."""
    valid_laps = normalize.drop_missing_key(
        Tables(spark, data_dir)["session_laps"], "lap_number"
    )
    return deduplicate_export(
        valid_laps.select(*ROW_KEY, "driver_number", "lap_number")
    )


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values of each weather measure per session, treating NaN as null."""
    non_null_counts = (
        count(values.nan_to_null(col(name))).alias(name) for name in MEASURES
    )
    samples = deduplicate_export(Tables(spark, data_dir)["session_weather"])
    return samples.groupBy(*SESSION_KEY).agg(
        count("*").alias("samples"), *non_null_counts
    )


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each session's weather feed in seconds."""
    duration = values.duration_seconds(F.max("observed_at") - F.min("observed_at"))
    return (
        Tables(spark, data_dir)["session_weather"]
        .groupBy(*SESSION_KEY)
        .agg(duration.alias("feed_s"))
    )


def timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first and last lap start times in the document timestamp format."""
    first, last = (
        values.timestamp_text(agg_fn("lap_start_at")) for agg_fn in (F.min, F.max)
    )
    sessions = Tables(spark, data_dir)["session_laps"].groupBy(*SESSION_KEY)
    return sessions.agg(first.alias("first_lap_at"), last.alias("last_lap_at"))


def normalize_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the full lap export for JSON serialization, converting each column by data type."""
    return normalize.normalize_frame(
        deduplicate_export(Tables(spark, data_dir).as_exported("session_laps"))
    )


def distinct_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's distinct tyre compounds as a '|'-delimited string."""
    tyres = _load_tyre_rows(Tables(spark, data_dir))
    sessions = tyres.groupBy(*SESSION_KEY).agg(documents.distinct_compounds(tyres))
    return sessions.withColumn("compounds", array_join("compounds", "|"))


def nest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each session's tyre records into one JSON array, in export order."""
    nested = documents.nest_records(
        _load_tyre_rows(Tables(spark, data_dir)), SESSION_KEY, names=TYRE_FIELDS
    )
    return nested.select(
        *SESSION_KEY, json_text.to_json_array(col("records")).alias("records")
    )


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten tyre records of each session as JSON."""
    return documents.first_records(
        _load_tyre_rows(Tables(spark, data_dir)), names=TYRE_FIELDS
    )


def session_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document header for each session."""
    return build_session_headers(Tables(spark, data_dir))


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each session's header to its output JSON, keeping nulls and leaving accents unescaped."""
    header = json_text.encode_json({name: col(name) for name in HEADER_FIELDS})
    return build_session_headers(Tables(spark, data_dir)).select(
        *SESSION_KEY, header.alias("header")
    )


def attach_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched race with its header and tyre record count, including races with no data."""
    source = Tables(spark, data_dir)
    counts = _row_counts_with_headers(source, _load_tyre_rows(source), "lap_records")
    return counts.select(
        *UNIT_KEY, "has_session", "event_name", "event_date", "lap_records"
    )


def nonempty_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each watched race would get a weather document or be skipped, without writing any."""
    source = Tables(spark, data_dir)
    counts = _row_counts_with_headers(source, source["session_weather"], "records")
    return counts.select(
        *UNIT_KEY,
        documents.nonempty_status(col("records"), "no_weather").alias("status"),
    )


def document_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write weather documents for all races, watched or not, and return the stored record counts."""
    source = Tables(spark, data_dir)
    headers = build_session_headers(source)
    weather_docs = documents.weather_documents(
        headers.filter(is_race_session()),
        headers,
        source.as_exported("session_weather"),
    )
    store = Lake(spark, resolve_output_dir(spark, out_dir, "lake"))["weather"]
    spec = DOCUMENT_SPECS["weather"]
    store.put_documents(weather_docs.filter(was_written()))
    return store.read(spec.fields).select(
        *UNIT_KEY, spec.record_count(col("document")).alias("records")
    )
