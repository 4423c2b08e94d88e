"""The six ingestion jobs.

Each job takes a work list, the source tables and a lake root, writes the documents it can build and
returns a report with one status row per unit. A unit that cannot land is recorded in the report
instead of raising an error. Metrics for the units that did land are read back from the lake.

A lake stores one weather and one tyre document per unit, so each session type other than the race
needs its own lake root.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from racelake.functions.arrays import count_of
from racelake.functions.racing import RACE_SESSION
from racelake.jobs import reasons
from racelake.keys import RACE_KEY, SEASON_KEY, UNIT_KEY
from racelake.operators import documents, laps
from racelake.operators.calendars import (
    CALENDAR_RACE_FIELDS,
    resolve_round,
    season_calendars,
)
from racelake.operators.documents import WRITTEN
from racelake.operators.pages import FINISHED, current_pages, finished_chains
from racelake.operators.rows import (
    flag_matches,
    shuffle_join,
    prefilter_by_keys,
    union_all,
)
from racelake.operators.worklist import has_session_data, skip_landed
from racelake.runtime import materialize, run_together
from racelake.sources import datasets
from racelake.sources.datasets import Endpoint, build_response_schema, extract_races
from racelake.sources.keyed_table import KeyedTable
from racelake.sources.lake import DocumentMetrics, Lake
from racelake.sources.objects import DOCUMENT_SPECS, filter_document_objects
from racelake.sources.tables import UNIT_SCHEMA, Tables
from racelake.sources.warehouse import save_table

logger = logging.getLogger(__name__)

ALREADY_LANDED = "already_landed"
# Status assigned to every unit of a dataset whose job raised an exception.
JOB_FAILED = "job_failed"


def was_written() -> Column:
    """Return a predicate matching report rows for units written in this run."""
    return col("status") == WRITTEN


def wanted_calendars(units: DataFrame, source: Tables) -> DataFrame:
    """Return the calendars for the seasons in the work list, materialized so jobs can share one decoding pass."""
    calendars = season_calendars(source["calendar_pages"])
    return materialize(
        shuffle_join(calendars, units.select(*SEASON_KEY).distinct(), SEASON_KEY)
    )


def filter_responses_for_races(
    targets: DataFrame, source: Tables, endpoint: Endpoint
) -> DataFrame:
    """Prefilter the response log to rows that may match the races in ``targets``, to decode fewer unrelated bodies."""
    return prefilter_by_keys(source[endpoint.table], targets, RACE_KEY)


def get_landed_units(source: Tables, lake_root: str, dataset: str) -> DataFrame:
    """Return the units that have a ``dataset`` document in either the lake or the legacy objects."""
    legacy_units = filter_document_objects(
        source.or_empty("lake_objects"), dataset
    ).select(*UNIT_KEY)
    return legacy_units.unionByName(Lake(source.spark, lake_root)[dataset].units())


def with_metrics(outcomes: DataFrame, figures: DataFrame) -> DataFrame:
    """Join the lake metrics in ``figures`` to the units written in this run; other units get nulls."""
    written_metrics = figures.withColumn("status", lit(WRITTEN))
    return outcomes.join(written_metrics, [*UNIT_KEY, "status"], "left")


def _with_skipped_units(units: DataFrame, report: DataFrame) -> DataFrame:
    return (
        units.select(*UNIT_KEY)
        .join(report, UNIT_KEY, "left")
        .fillna(ALREADY_LANDED, ["status"])
    )


def ingest_calendar(
    units: DataFrame, source: Tables, lake_root: str, calendars: DataFrame | None = None
) -> DataFrame:
    """Ingest the full calendar of each requested season, whether or not it includes a tracked circuit.

    The report contains the season's ``pages`` and ``races`` counts and the unit's race, if any.
    """
    source = source.covering(units)
    calendars = wanted_calendars(units, source) if calendars is None else calendars
    metrics = DocumentMetrics(
        build_response_schema(CALENDAR_RACE_FIELDS),
        [extract_races(col("document")).alias("races")],
    )
    page = struct("part", "races")
    landed = (
        Lake(source.spark, lake_root)["calendar"]
        .put_pages(calendars, figures=metrics)
        .groupBy(*SEASON_KEY)
        .agg(
            F.count("*").alias("pages"),
            flatten(sort_array(collect_list(page))["races"]).alias("races"),
        )
    )
    unit_race = get(
        F.filter(
            "races", lambda race: race["Circuit"]["circuitId"] == col("circuit_id")
        ),
        0,
    )
    has_landed = col("pages").isNotNull()
    return units.join(landed, SEASON_KEY, "left").select(
        *UNIT_KEY,
        when(has_landed, WRITTEN).otherwise("failed").alias("status"),
        "pages",
        when(has_landed, count_of(col("races"))).alias("races"),
        unit_race["round"].alias("round"),
        unit_race["raceName"].alias("race_name"),
        unit_race["date"].alias("race_date"),
    )


def land_race_pages(
    endpoint: Endpoint,
    units: DataFrame,
    source: Tables,
    lake_root: str,
    calendars: DataFrame,
    figures: DocumentMetrics | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Write all pages of each unit's race, or none. Return each unit's ``status`` and ``round``, and the page metrics."""
    targets = resolve_round(units.select(*UNIT_KEY), calendars)
    pages = current_pages(
        filter_responses_for_races(targets, source, endpoint), endpoint
    )
    chains = finished_chains(pages, RACE_KEY, "has_race", "body")
    status = (
        when(~col("has_calendar"), "no_calendar")
        .when(col("round").isNull(), "no_round")
        .when(col("pages").isNull(), "fetch_failed")
        .when(~get("pages", 0)["has_race"], "no_race")
        .otherwise(WRITTEN)
    )
    downloads = shuffle_join(
        flag_matches(targets, calendars, SEASON_KEY, "has_calendar"),
        chains,
        RACE_KEY,
        "left",
    )
    outcomes = materialize(
        downloads.select(
            *UNIT_KEY,
            status.alias("status"),
            "round",
            col("pages.body").alias("bodies"),
        )
    )
    store = Lake(source.spark, lake_root)[endpoint.dataset]
    return outcomes.drop("bodies"), store.put_pages(
        outcomes.filter(was_written()), figures=figures
    )


def _ingest_race_pages(
    endpoint: Endpoint,
    units: DataFrame,
    source: Tables,
    lake_root: str,
    calendars: DataFrame | None,
) -> DataFrame:
    source = source.covering(units)
    calendars = wanted_calendars(units, source) if calendars is None else calendars
    page = col("document")
    metrics = DocumentMetrics(
        build_response_schema(
            f"raceName STRING, {datasets.get_record_count_schema(endpoint)}"
        ),
        [
            DOCUMENT_SPECS[endpoint.dataset].record_count(page).alias("records"),
            get(extract_races(page), 0)["raceName"].alias("race_name"),
        ],
    )
    outcomes, page_metrics = land_race_pages(
        endpoint, units, source, lake_root, calendars, metrics
    )
    totals = page_metrics.groupBy(*UNIT_KEY).agg(
        F.count("*").alias("pages"),
        F.sum("records").alias("records"),
        min_by("race_name", "part").alias("race_name"),
    )
    return with_metrics(outcomes, totals)


def ingest_results(
    units: DataFrame, source: Tables, lake_root: str, calendars: DataFrame | None = None
) -> DataFrame:
    """Ingest the raw results responses for each unit's race, overwriting existing ones."""
    return _ingest_race_pages(datasets.RESULTS, units, source, lake_root, calendars)


def ingest_pit_stops(
    units: DataFrame, source: Tables, lake_root: str, calendars: DataFrame | None = None
) -> DataFrame:
    """Ingest the raw pit stop responses for each unit's race, overwriting existing ones."""
    return _ingest_race_pages(datasets.PIT_STOPS, units, source, lake_root, calendars)


def laps_status(invalid_status: Column | str) -> Column:
    """Return the status of an ``assemble_laps`` row: 'written' or a rejection reason (``invalid_status`` for bad lap numbers)."""
    return (
        when(col("round").isNull(), "no_round")
        .when(col("total_laps").isNull(), "no_length")
        .when(col("state") != FINISHED, "interrupted")
        .when(col("verdict") != laps.COMPLETE, invalid_status)
        .otherwise(WRITTEN)
    )


def validate_laps(targets: DataFrame, source: Tables) -> DataFrame:
    """Run ``assemble_laps`` on the logged responses for ``targets``."""
    headers = laps.race_header(
        filter_responses_for_races(targets, source, datasets.RESULTS)
    )
    return laps.assemble_laps(
        targets, headers, filter_responses_for_races(targets, source, datasets.LAPS)
    )


def land_laps(targets: DataFrame, source: Tables, lake_root: str) -> DataFrame:
    """Assemble the laps of the races in ``targets`` and write the complete races to the lake.

    Returns each race's validation results and the number of ``timings`` in each written document.
    """
    validated = materialize(validate_laps(targets, source).drop("checkpoint"))
    metrics = DocumentMetrics(
        datasets.TIMINGS_COUNT_SCHEMA,
        [laps.timing_count(col("document.Laps")).alias("timings")],
    )
    landed = Lake(source.spark, lake_root)["laps"].put_documents(
        validated.filter("document IS NOT NULL"), figures=metrics
    )
    return validated.drop("document").join(landed.drop("part"), UNIT_KEY, "left")


def ingest_laps(
    units: DataFrame, source: Tables, lake_root: str, calendars: DataFrame | None = None
) -> DataFrame:
    """Ingest one complete, ordered laps document for each unit that does not have one yet.

    Published documents are immutable, so a race is written only once pagination has finished and its
    lap numbers run exactly from 1 to its total lap count.
    """
    source = source.covering(units)
    calendars = (
        season_calendars(source["calendar_pages"]) if calendars is None else calendars
    )
    pending = skip_landed(
        units.select(*UNIT_KEY), get_landed_units(source, lake_root, "laps")
    )
    validated = land_laps(
        materialize(resolve_round(pending, calendars)), source, lake_root
    )
    outcomes = validated.select(
        *UNIT_KEY,
        laps_status(col("verdict")).alias("status"),
        "round",
        "total_laps",
        "timings",
    )
    return _with_skipped_units(units, outcomes)


def build_session_headers(source: Tables) -> DataFrame:
    """Build the document header for every session in the provider's metadata."""
    return documents.session_header(source["session_meta"], source["circuits"])


def ingest_weather(
    units: DataFrame, source: Tables, lake_root: str, session_code: str = RACE_SESSION
) -> DataFrame:
    """Ingest one normalised weather document per unit, overwriting any existing one."""
    units = units.filter(has_session_data())
    source = source.covering(units)
    export = source.as_exported("session_weather")
    weather_docs = documents.weather_documents(
        units, build_session_headers(source), export, session_code
    )
    weather_docs = materialize(weather_docs.select(*UNIT_KEY, "status", "document"))

    header_fields = (
        "grand_prix",
        "circuit",
        "session_name",
        "event_name",
        "location",
        "event_date",
    )
    fields = [f"{name} STRING" for name in header_fields]
    fields += [
        "weather_records BIGINT",
        "weather ARRAY<STRUCT<elapsed DOUBLE, observed_at STRING>>",
    ]
    metric_columns = [
        *(f"document.{name}" for name in (*header_fields, "weather_records")),
        try_element_at("document.weather", lit(1))["observed_at"].alias(
            "first_observed_at"
        ),
        try_element_at("document.weather", lit(-1))["elapsed"].alias("last_elapsed"),
    ]
    store = Lake(source.spark, lake_root)["weather"]
    landed = store.put_documents(
        weather_docs.filter(was_written()),
        figures=DocumentMetrics(", ".join(fields), metric_columns),
    )
    return with_metrics(weather_docs.drop("document"), landed.drop("part"))


def tyre_previews(lake: Lake) -> KeyedTable:
    """Return the preview table, which holds the first records of each tyre document for inspecting provider data."""
    schema = f"{UNIT_SCHEMA}, record_index INT, record STRING"
    return KeyedTable(lake.spark, f"{lake.root}/tyre_previews", schema, UNIT_KEY)


def land_tyres(
    built: DataFrame, lake: Lake, figures: DocumentMetrics | None = None
) -> DataFrame | None:
    """Write ``tyre_documents`` rows to the lake. Previews are written first because landed units are never reprocessed."""
    if built.isEmpty():
        return lake["tyres"].measure(built, figures) if figures else None
    tyre_previews(lake).upsert(documents.preview_records(built, UNIT_KEY))
    return lake["tyres"].put_documents(built, figures=figures)


def ingest_tyres(
    units: DataFrame, source: Tables, lake_root: str, session_code: str = RACE_SESSION
) -> DataFrame:
    """Ingest one tyre document, with a record per car and lap, for each unit that does not have one yet."""
    lake = Lake(source.spark, lake_root)
    units = units.filter(has_session_data())
    source = source.covering(units)
    pending = materialize(
        skip_landed(
            units.select(*UNIT_KEY), get_landed_units(source, lake_root, "tyres")
        )
    )
    export = source.as_exported("session_laps")
    tyre_docs = documents.tyre_documents(
        pending, build_session_headers(source), export, session_code
    )
    # The document already contains every record, so keep only those needed for the preview.
    tyre_docs = materialize(
        tyre_docs.withColumn("records", F.slice("records", 1, documents.PREVIEW_SIZE))
    )

    fields = (
        "event_name STRING, circuit STRING, lap_records BIGINT, compounds ARRAY<STRING>, "
        "laps ARRAY<STRUCT<Driver STRING>>"
    )
    metric_columns = [
        *(f"document.{name}" for name in ("event_name", "circuit", "lap_records")),
        array_join("document.compounds", "|").alias("compounds"),
        try_element_at("document.laps", lit(-1))["Driver"].alias("last_driver"),
    ]
    landed = land_tyres(
        tyre_docs.filter(was_written()), lake, DocumentMetrics(fields, metric_columns)
    )
    return _with_skipped_units(
        units, with_metrics(tyre_docs.select(*UNIT_KEY, "status"), landed.drop("part"))
    )


@dataclass(frozen=True)
class _IngestJob:
    run: Callable[..., DataFrame]
    # Name of the report column that holds the number of records written.
    count: str


_INGEST_JOBS = {
    "calendar": _IngestJob(ingest_calendar, "races"),
    "results": _IngestJob(ingest_results, "records"),
    "pit_stops": _IngestJob(ingest_pit_stops, "records"),
    "laps": _IngestJob(ingest_laps, "timings"),
    "weather": _IngestJob(ingest_weather, "weather_records"),
    "tyres": _IngestJob(ingest_tyres, "lap_records"),
}


def ingest_report(dataset: str, report: DataFrame) -> DataFrame:
    """Project a job's report onto the common schema: ``dataset``, the unit key, ``status`` and ``records``."""
    return report.select(
        lit(dataset).alias("dataset"),
        *UNIT_KEY,
        "status",
        col(_INGEST_JOBS[dataset].count).alias("records"),
    )


def is_not_landed() -> Column:
    """Return a predicate matching report rows for units that were neither written nor already landed."""
    return ~col("status").isin(WRITTEN, ALREADY_LANDED)


def ingest_datasets(
    names: Sequence[str], units: DataFrame, source: Tables, lake_root: str
) -> DataFrame:
    """Run the ingestion jobs for several datasets concurrently and save their combined report in the lake.

    The jobs share one work list and the decoded calendars. If a job raises, the exception is logged,
    its units are reported as 'job_failed' with that ``error``, and the other jobs continue. Every unit that
    did not land has a ``reason``, with details from ``reasons.get_failure_details``.
    """
    unknown_datasets = set(names) - _INGEST_JOBS.keys()
    if unknown_datasets or not names:
        raise ValueError(
            f"Choose one or more datasets from {', '.join(_INGEST_JOBS)}; got {list(names)}"
        )
    units = materialize(units.select(*UNIT_KEY))
    source = source.covering(units)
    get_cached_calendars = cache(partial(wanted_calendars, units, source))
    calendars_lock = Lock()
    errors: dict[str, str] = {}

    def run_job(dataset: str) -> DataFrame:
        job = _INGEST_JOBS[dataset]
        is_session_dataset = dataset in datasets.SESSION_DATASETS
        try:
            if is_session_dataset:
                return job.run(units, source, lake_root)
            with calendars_lock:
                calendars = get_cached_calendars()
            return job.run(units, source, lake_root, calendars)
        except Exception as exc:
            logger.exception("Could not ingest %s", dataset)
            errors[dataset] = f"{type(exc).__name__}: {exc}".partition("\n\tat ")[0]
            failed_units = (
                units.filter(has_session_data()) if is_session_dataset else units
            )
            return failed_units.withColumns(
                {"status": lit(JOB_FAILED), job.count: lit(None).cast("bigint")}
            )

    selected_datasets = list(dict.fromkeys(names))
    reports = run_together(
        source.spark, *(partial(run_job, dataset) for dataset in selected_datasets)
    )
    report = materialize(union_all(map(ingest_report, selected_datasets, reports)))

    details = reasons.empty_failure_details(source)
    if (
        fetched_datasets := set(selected_datasets)
        - errors.keys()
        - set(datasets.SESSION_DATASETS)
    ):
        details = reasons.get_failure_details(
            report.filter(is_not_landed()),
            fetched_datasets,
            source,
            get_cached_calendars(),
        )
    error = coalesce(
        *(
            when(col("dataset") == dataset, message)
            for dataset, message in errors.items()
        ),
        "error",
    )
    detailed_report = report.join(details, reasons.REPORT_KEY, "left").withColumns(
        {"reason": when(is_not_landed(), coalesce("reason", "status")), "error": error}
    )
    return save_table(
        detailed_report, lake_root, "ingest_report", "dataset", selected_datasets
    ).filter(col("dataset").isin(selected_datasets))
