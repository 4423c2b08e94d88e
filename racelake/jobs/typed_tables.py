"""Build typed tables from the response logs and quarantine invalid data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from racelake.keys import RACE_KEY
from racelake.operators import records
from racelake.operators.pages import classify_responses
from racelake.operators.records import RecordType
from racelake.operators.rows import first_per_key, union_all
from racelake.runtime import materialize, run_together
from racelake.sources.datasets import ENDPOINTS
from racelake.sources.tables import Tables
from racelake.sources.warehouse import save_table


def build_record_table(
    responses: DataFrame,
    record_type: RecordType,
    columns: Sequence[str],
    root: str,
    table_name: str,
) -> DataFrame:
    """Write deduplicated records to ``<root>/<table_name>``, partitioned by season, and return the stored table.

    Records with an incomplete key go to ``<root>/<table_name>_quarantine``, along with the raw key values
    and the ``response_id`` that traces them back to their raw page.
    """
    columns_with_raw_keys = (*record_type.key_texts(), *columns)
    pages = materialize(
        records.record_pages(responses, record_type, *columns_with_raw_keys)
    )
    missing_key_records = records.explode_records(
        pages, record_type, *columns_with_raw_keys
    ).filter(~records.has_key(record_type))
    rejected = missing_key_records.select(
        "response_id", *RACE_KEY, *record_type.key, *columns_with_raw_keys
    )

    deduplicated = records.deduplicate_records(pages, record_type, *columns)
    # High-precision decimals are only needed for exact sums; store individual values as doubles.
    decimal_columns = [
        column
        for column, sql_type in deduplicated.dtypes
        if sql_type.startswith("decimal")
    ]
    deduplicated = deduplicated.withColumns(
        {column: col(column).cast("double") for column in decimal_columns}
    )
    table, _ = run_together(
        responses.sparkSession,
        partial(save_table, deduplicated, root, table_name, "season", responses),
        partial(
            save_table, rejected, root, f"{table_name}_quarantine", "season", responses
        ),
    )
    return table


def quarantine_responses(source: Tables, root: str) -> DataFrame:
    """Classify every distinct logged response and quarantine the unusable ones with their raw bodies."""
    is_unusable = col("outcome") != "ok"
    classified = union_all(
        classify_responses(source[endpoint.table], endpoint).withColumn(
            "dataset", lit(endpoint.dataset)
        )
        for endpoint in ENDPOINTS
    )
    # Null out usable bodies: they make up nearly all of the data and are not needed downstream.
    pruned = classified.withColumn("body", when(is_unusable, col("body")))
    responses = materialize(
        first_per_key(pruned, ["response_id", "dataset"], "attempt")
    )
    save_table(
        responses.filter(is_unusable).drop("records"), root, "quarantined_responses"
    )
    return responses.select("dataset", "response_id", "outcome", "records")
