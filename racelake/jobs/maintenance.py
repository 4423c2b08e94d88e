"""Migrate legacy documents into the lake, refresh them and repair them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from racelake.functions.arrays import count_of
from racelake.functions.json_text import is_well_formed, quote_unless_json_object
from racelake.jobs import ingest
from racelake.keys import SEASON_KEY, UNIT_KEY
from racelake.operators.documents import tyre_documents
from racelake.operators.laps import timing_count
from racelake.operators.rows import flag_matches, union_all
from racelake.runtime import materialize, run_together
from racelake.sources.datasets import DATASETS, LAPS, PIT_STOPS, RESULTS, Endpoint
from racelake.sources.lake import Lake
from racelake.sources.objects import DOCUMENT_SPECS, filter_document_objects
from racelake.sources.scratch import ScratchDirectory
from racelake.sources.tables import Tables
from racelake.sources.warehouse import save_table


def _insert_new_documents(documents: DataFrame, lake: Lake, dataset: str) -> None:
    """Insert documents only for units missing from the lake, since lake data is newer than any legacy object."""
    store = lake[dataset]
    store.put_documents(documents.join(store.units(), store.key, "left_anti"))


def load_objects(objects: DataFrame, lake: Lake, dataset: str) -> None:
    """Copy one dataset's landed objects into the lake. Unreadable content is stored as a JSON string."""
    _insert_new_documents(
        filter_document_objects(objects, dataset).withColumn(
            "document", quote_unless_json_object(col("content"))
        ),
        lake,
        dataset,
    )


def _snapshot_record_counts(lake: Lake, dataset: str, count_col: str) -> DataFrame:
    """Return a snapshot of each unit's record count (null if unreadable) that is unaffected by later writes."""
    spec = DOCUMENT_SPECS[dataset]
    stored_docs = lake[dataset].read(spec.fields)
    return stored_docs.groupBy(*UNIT_KEY).agg(
        F.sum(spec.record_count(col("document"))).alias(count_col)
    )


def refresh_race_pages(units: DataFrame, source: Tables, lake_root: str) -> DataFrame:
    """Upsert the results and pit stops for ``units`` into the previously landed documents.

    A complete download replaces its unit's document; all other documents are unchanged. Returns
    every unit in the resulting lake with its ``action`` and its record counts before and after.
    """
    lake = Lake(source.spark, lake_root)
    calendars = ingest.wanted_calendars(units, source)

    def refresh_endpoint(endpoint: Endpoint) -> DataFrame:
        load_objects(source.or_empty("lake_objects"), lake, endpoint.dataset)
        counts_before = _snapshot_record_counts(
            lake, endpoint.dataset, "records_before"
        ).withColumn("existed", lit(True))
        outcomes, _ = ingest.land_race_pages(
            endpoint, units, source, lake_root, calendars
        )
        written_units = outcomes.filter(ingest.was_written())
        counts_after = flag_matches(
            _snapshot_record_counts(lake, endpoint.dataset, "records_after"),
            written_units,
            UNIT_KEY,
            "fresh",
        )
        action = (
            when(~col("fresh"), "kept")
            .when(col("existed"), "replaced")
            .otherwise("inserted")
        )
        return counts_after.join(counts_before, UNIT_KEY, "left").select(
            lit(endpoint.dataset).alias("dataset"),
            *UNIT_KEY,
            action.alias("action"),
            "records_before",
            "records_after",
        )

    return union_all(
        run_together(
            source.spark,
            partial(refresh_endpoint, RESULTS),
            partial(refresh_endpoint, PIT_STOPS),
        )
    )


def repair_tyre_documents(source: Tables, lake_root: str) -> DataFrame:
    """Rebuild empty or unreadable tyre documents, which regular runs always skip as already landed.

    A document is replaced only if the provider now has laps for it. Returns every tyre
    document's ``action`` and its record counts before and after.
    """
    lake = Lake(source.spark, lake_root)
    load_objects(source.or_empty("lake_objects"), lake, "tyres")
    counts_before = materialize(
        _snapshot_record_counts(lake, "tyres", "records_before")
    )
    needs_repair = zeroifnull("records_before") == 0

    rebuilt_docs = tyre_documents(
        counts_before.filter(needs_repair),
        ingest.build_session_headers(source),
        source.as_exported("session_laps"),
    )
    ingest.land_tyres(
        materialize(
            rebuilt_docs.filter(ingest.was_written() & (count_of(col("records")) > 0))
        ),
        lake,
    )

    action = (
        when(~needs_repair, "kept")
        .when(col("records_after") > 0, "repaired")
        .otherwise("unrepairable")
    )
    counts = counts_before.join(
        _snapshot_record_counts(lake, "tyres", "records_after"), UNIT_KEY
    )
    return counts.select(
        *UNIT_KEY, action.alias("action"), "records_before", "records_after"
    )


def migrate_objects(objects: DataFrame, lake_root: str) -> DataFrame:
    """Compact single-document objects into the lake's JSON Lines files and return a reconciliation report.

    Malformed documents are written to the lake's ``quarantined_objects`` table. The report has
    counts per dataset and season, read back from both destinations.
    """
    spark = objects.sparkSession
    lake = Lake(spark, lake_root)
    condition = when(is_well_formed(col("content")), "readable").otherwise("unreadable")
    # Partition the objects in a single pass, so that each write below reads only its own partitions.
    classified = filter_document_objects(objects).withColumn("condition", condition)
    staging_dir = ScratchDirectory(spark, "migration").path()
    classified.write.partitionBy("condition", "dataset").parquet(staging_dir)
    staged = spark.read.schema(classified.schema).parquet(staging_dir)
    readable = staged.filter("condition = 'readable'").withColumnRenamed(
        "content", "document"
    )
    unreadable = staged.filter("condition = 'unreadable'").drop("condition")

    quarantine, *_ = run_together(
        spark,
        partial(
            save_table, unreadable, lake_root, "quarantined_objects", "dataset", staged
        ),
        *(
            partial(
                _insert_new_documents,
                readable.filter(col("dataset") == name),
                lake,
                name,
            )
            for name in DATASETS
        ),
    )
    audit_df = union_all(
        [
            *(_summarise_migrated(lake, name) for name in DATASETS),
            quarantine.select("dataset", *SEASON_KEY),
        ]
    )
    return audit_df.groupBy("dataset", *SEASON_KEY).agg(
        count_if(col("part") == 0).alias("moved"),
        count_if(col("part").isNull()).alias("quarantined"),
        zeroifnull(F.sum("records")).alias("records"),
    )


def _summarise_migrated(lake: Lake, dataset: str) -> DataFrame:
    spec = DOCUMENT_SPECS[dataset]
    document = col("document")
    record_count = (
        timing_count(document["Laps"])
        if dataset == LAPS.dataset
        else spec.record_count(document)
    )
    stored_docs = lake[dataset].read(spec.fields).filter(document.isNotNull())
    return stored_docs.select(
        lit(dataset).alias("dataset"),
        *SEASON_KEY,
        "part",
        record_count.alias("records"),
    )
