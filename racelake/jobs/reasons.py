"""Diagnose why units failed to land: the request blocking each one, or its invalid laps."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_element_at, when

from racelake.keys import RACE_KEY, UNIT_KEY
from racelake.operators import laps, pages
from racelake.operators.calendars import resolve_round
from racelake.operators.rows import first_per_key, prefilter_by_keys, union_all
from racelake.runtime import materialize
from racelake.sources.datasets import (
    CALENDAR,
    ENDPOINTS,
    LAPS,
    PIT_STOPS,
    RESULTS,
    Endpoint,
)
from racelake.sources.tables import UNIT_SCHEMA, Tables, create_empty_df

REPORT_KEY = ["dataset", *UNIT_KEY]
FAILURE_DETAILS_SCHEMA = "blocked_by STRING, page_offset INT, reason STRING, http_status INT, error STRING, lap_numbers STRING"

# Maps each endpoint to the datasets that cannot land until its download has finished.
_DEPENDENT_DATASETS = {
    CALENDAR: {endpoint.dataset for endpoint in ENDPOINTS},
    RESULTS: {RESULTS.dataset, LAPS.dataset},
    PIT_STOPS: {PIT_STOPS.dataset},
    LAPS: {LAPS.dataset},
}


def find_blocking_requests(
    downloads: DataFrame, responses: DataFrame, endpoint: Endpoint
) -> DataFrame:
    """Return the ``page_offset`` at which each unfinished download stopped, and the ``reason``.

    The reason is 'stalled', 'never_fetched' or the outcome of the last attempt, with its ``http_status`` and ``error``.
    """
    key = endpoint.download_key
    responses = prefilter_by_keys(responses, downloads, key)
    pagination_states = pages.resume_offsets(
        downloads.select(*key).distinct(), pages.current_pages(responses, endpoint), key
    )
    latest_attempts = pages.latest_attempts(
        pages.classify_responses(responses, endpoint), endpoint
    ).select(
        *key, col("page_offset").alias("waiting_at"), "outcome", "http_status", "error"
    )
    last_offset = try_element_at("pages.page_offset", lit(-1))
    fallback_reason = when(col("state") == pages.STALLED, pages.STALLED).otherwise(
        "never_fetched"
    )
    unfinished = pagination_states.filter(col("state") != pages.FINISHED).join(
        latest_attempts, [*key, "waiting_at"], "left"
    )
    return unfinished.select(
        *key,
        lit(endpoint.dataset).alias("blocked_by"),
        coalesce("waiting_at", last_offset).alias("page_offset"),
        coalesce("outcome", fallback_reason).alias("reason"),
        "http_status",
        "error",
    )


def get_failure_details(
    failed_units: DataFrame,
    dataset_names: Collection[str],
    source: Tables,
    calendars: DataFrame,
) -> DataFrame:
    """Return failure details for the failed report rows in ``dataset_names`` that the response logs explain."""
    failed_units = materialize(
        resolve_round(failed_units.select(*REPORT_KEY, "status"), calendars)
    )
    detail_dfs = [empty_failure_details(source)]
    for priority, (endpoint, dependents) in enumerate(_DEPENDENT_DATASETS.items()):
        if dependents := sorted(dependents.intersection(dataset_names)):
            dependent_units = failed_units.filter(
                col("dataset").isin(dependents)
            ).dropna(subset=endpoint.download_key)
            if endpoint is LAPS:
                dependent_units = dependent_units.filter("status != 'no_length'")
            blockers = find_blocking_requests(
                dependent_units, source[endpoint.table], endpoint
            )
            detail_dfs.append(
                dependent_units.join(blockers, endpoint.download_key).withColumn(
                    "turn", lit(priority)
                )
            )
    if LAPS.dataset in dataset_names:
        detail_dfs.append(
            _find_invalid_laps(
                failed_units.filter(
                    col("status").isin("missing_laps", "count_mismatch")
                ),
                source,
            )
        )
    return first_per_key(union_all(detail_dfs), REPORT_KEY, "turn").select(
        *detail_dfs[0].columns
    )


def empty_failure_details(source: Tables) -> DataFrame:
    """Return an empty DataFrame with the output schema of ``get_failure_details``."""
    return create_empty_df(
        source.spark, f"dataset STRING, {UNIT_SCHEMA}, {FAILURE_DETAILS_SCHEMA}"
    )


def _find_invalid_laps(invalid_units: DataFrame, source: Tables) -> DataFrame:
    expected_laps = laps.total_laps(
        prefilter_by_keys(source[RESULTS.table], invalid_units, RACE_KEY)
    )
    completeness = laps.lap_completeness(
        expected_laps,
        laps.collect_chained_lap_numbers(
            prefilter_by_keys(source[LAPS.table], invalid_units, RACE_KEY)
        ),
    )
    lap_numbers = when(col("missing") != "", col("missing")).otherwise(col("surplus"))
    return invalid_units.join(
        completeness.select(*RACE_KEY, lap_numbers.alias("lap_numbers")), RACE_KEY
    )
