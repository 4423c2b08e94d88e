"""Ingest tyre and weather documents directly from the session provider's export files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, isnull, lit, map_values, size, when

from racelake.functions.arrays import count_of, array_sum
from racelake.jobs import ingest
from racelake.keys import SESSION_KEY, UNIT_KEY
from racelake.operators import documents
from racelake.operators.export_files import LAPS_KIND, WEATHER_KIND, parse_files
from racelake.operators.rows import first_per_key, flag_matches, shuffle_join, union_all
from racelake.operators.worklist import has_session_data
from racelake.runtime import materialize, run_together
from racelake.sources.lake import Lake
from racelake.sources.tables import Tables
from racelake.sources.warehouse import save_table


def ingest_provider_files(
    units: DataFrame, source: Tables, lake_root: str
) -> DataFrame:
    """Write a document for each race file of ``units`` in the ``session_files`` table; return one report row per file.

    Existing tyre documents are kept; weather documents are overwritten. Truncated files and files with inconsistent column
    counts go to the lake's ``quarantined_files`` table. To read a directory of files, see ``export_files.session_files``.
    """
    lake = Lake(source.spark, lake_root)
    units = materialize(units.select(*UNIT_KEY).filter(has_session_data()))
    source = source.covering(units)
    is_tyres = col("kind") == LAPS_KIND
    exports = documents.session_scan(source["session_files"], units).filter(
        col("kind").isin(LAPS_KIND, WEATHER_KIND)
    )
    exports = first_per_key(exports, [*SESSION_KEY, "kind"], "kind").join(
        units, UNIT_KEY
    )
    exports = flag_matches(exports, lake["tyres"].units(), UNIT_KEY, "has_tyres")
    status = (
        when(is_tyres & col("has_tyres"), ingest.ALREADY_LANDED)
        .when(col("session").isNull(), "no_session")
        .when(~col("readable"), "unreadable")
        .when(is_tyres & (size("fields") == 0), "no_tyre_columns")
        .when(~is_tyres & (size("records") == 0), "no_weather")
        .otherwise(documents.WRITTEN)
    )
    files_with_headers = shuffle_join(
        parse_files(exports), ingest.build_session_headers(source), SESSION_KEY, "left"
    )
    document = when(is_tyres, documents.tyre_document()).otherwise(
        documents.weather_document()
    )
    outcomes = materialize(
        files_with_headers.withColumn("status", status).select(
            when(is_tyres, "tyres").otherwise("weather").alias("dataset"),
            *SESSION_KEY,
            "kind",
            "status",
            when(ingest.was_written(), array_join("fields", ",")).alias("fields"),
            when(ingest.was_written(), col("last_time")).alias("last_time"),
            document.alias("document"),
            F.slice("records", 1, documents.PREVIEW_SIZE).alias("records"),
            when(~col("readable"), col("content")).alias("content"),
        )
    )
    written = outcomes.filter(ingest.was_written())
    unreadable = outcomes.filter(col("content").isNotNull()).select(
        *SESSION_KEY, "kind", "content"
    )
    run_together(
        source.spark,
        partial(ingest.land_tyres, written.filter(is_tyres), lake),
        partial(lake["weather"].put_documents, written.filter(~is_tyres)),
        partial(
            save_table, unreadable, lake_root, "quarantined_files", "season", units
        ),
    )

    metrics = union_all(
        _read_document_metrics(lake, *dataset_and_field, written)
        for dataset_and_field in (("tyres", "laps"), ("weather", "weather"))
    )
    report = outcomes.drop("records").join(
        metrics, ["dataset", *UNIT_KEY, "status"], "left"
    )
    return report.select(
        "dataset",
        *UNIT_KEY,
        "status",
        "fields",
        "records",
        "null_values",
        "compounds",
        "last_time",
    )


def _read_document_metrics(
    lake: Lake, dataset: str, array_field: str, written_units: DataFrame
) -> DataFrame:
    records = col(f"document.{array_field}")
    null_count = array_sum(
        records, lambda record: size(F.filter(map_values(record), isnull))
    )
    return (
        lake[dataset]
        .read(
            f"compounds ARRAY<STRING>, {array_field} ARRAY<MAP<STRING, STRING>>",
            written_units,
        )
        .select(
            lit(dataset).alias("dataset"),
            *UNIT_KEY,
            lit(documents.WRITTEN).alias("status"),
            count_of(records).alias("records"),
            null_count.alias("null_values"),
            array_join("document.compounds", "|").alias("compounds"),
        )
    )
