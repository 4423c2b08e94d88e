"""Queries that normalize and validate the session provider's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from racelake.analytics import quality
from racelake.keys import SESSION_KEY
from racelake.operators.documents import PREVIEW_SIZE, ROW_KEY, tyre_rows
from racelake.operators.normalize import quoted_col, normalize_frame
from racelake.operators.rows import add_record_index
from racelake.sources.tables import Tables


def _index_in_export_order(rows: DataFrame) -> DataFrame:
    value_cols = (quoted_col(name) for name in rows.columns if name not in ROW_KEY)
    return add_record_index(rows, SESSION_KEY).select(
        *SESSION_KEY, "record_index", *value_cols
    )


def normalize_weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize weather rows for JSON serialization and add a record index within each session."""
    return normalize_frame(
        _index_in_export_order(Tables(spark, data_dir).as_exported("session_weather"))
    )


def tyre_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tyre columns from rows that have a lap number, and flag each session's preview rows."""
    records = _index_in_export_order(
        tyre_rows(Tables(spark, data_dir).as_exported("session_laps"))
    )
    return records.withColumn("in_preview", col("record_index") < PREVIEW_SIZE)


def session_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each session's empty tyre columns and the number of rows the tyre job would drop."""
    source = Tables(spark, data_dir)
    return quality.compute_column_coverage(
        source["session_meta"], source["session_laps"]
    )


def session_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions whose provider-reported location does not match the circuit they are stored under."""
    source = Tables(spark, data_dir)
    return quality.check_session_locations(source["session_meta"], source["circuits"])
