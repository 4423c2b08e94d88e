"""Data collection diagnostics: incomplete pagination, rate limiting and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    from_json,
    get,
    get_json_object,
    lag,
    lit,
    max_by,
    posexplode_outer,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from racelake.functions.arrays import concat_arrays, count_of, array_sum
from racelake.functions.values import seconds_interval, time_bucket
from racelake.keys import RACE_KEY
from racelake.operators.laps import timing_count
from racelake.operators.pages import (
    FINISHED,
    HTTP_OK,
    HTTP_TOO_MANY_REQUESTS,
    build_page_chains,
    decode_valid_pages,
    latest_attempts,
)
from racelake.runtime import materialize
from racelake.sources.datasets import (
    TIMINGS_COUNT_SCHEMA,
    LAPS,
    Endpoint,
    get_record_count_schema,
)

EPISODE_GAP_S = 300


def audit_pagination(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Compare the record count of each race's page chain with the total declared on its first page.

    ``first_page_records`` is the number of records a client would receive without paginating.
    """
    children = col("race")[endpoint.children]
    schema, count_fn = (
        (TIMINGS_COUNT_SCHEMA, timing_count)
        if endpoint is LAPS
        else (get_record_count_schema(endpoint), count_of)
    )
    pages = latest_attempts(
        decode_valid_pages(responses, endpoint, schema).withColumn(
            "records", count_fn(children)
        ),
        endpoint,
    )
    first_page = get("pages", 0)
    verdict = (
        when(col("state") != FINISHED, "unfinished")
        .when(col("records") < first_page["total"], "short")
        .when(col("records") > first_page["total"], "excess")
        .otherwise("ok")
    )
    return (
        build_page_chains(pages, RACE_KEY, "total", "records")
        .filter(first_page.isNotNull())
        .withColumn("records", array_sum(col("pages"), lambda page: page["records"]))
        .select(
            lit(endpoint.dataset).alias("dataset"),
            *RACE_KEY,
            count_of(col("pages")).alias("chain_pages"),
            "stray_pages",
            first_page["total"].alias("declared_total"),
            (array_min("pages.total") != array_max("pages.total")).alias(
                "total_changed"
            ),
            "records",
            first_page["records"].alias("first_page_records"),
            verdict.alias("verdict"),
        )
    )


def build_request_log(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Project a response log to a schema common to all endpoints, dropping the response bodies."""
    round_col = col("round") if endpoint.children else lit("")
    request = struct(
        lit(endpoint.dataset).alias("dataset"),
        "season",
        round_col.alias("round"),
        "page_offset",
    )
    return responses.select(
        "series_id",
        request.alias("request"),
        "response_id",
        "fetched_at",
        "http_status",
    )


def rate_limit_episodes(requests: DataFrame, gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Sessionize each series' HTTP 429s into episodes and report when the throttled requests succeeded.

    ``requests`` is the output of ``build_request_log``. An episode ends after a gap of more than ``gap_s``
    seconds. Responses are pre-aggregated into time buckets too short to contain such a gap, so the window
    functions process one row per bucket regardless of skew in any series or request.
    """
    bucket_key = ["series_id", "request", "slice"]
    bucketed = requests.withColumn("slice", time_bucket(col("fetched_at"), gap_s))
    throttled = materialize(
        bucketed.filter(col("http_status") == HTTP_TOO_MANY_REQUESTS)
        .groupBy(*bucket_key)
        .agg(
            count_distinct("response_id").alias("responses"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )
    successes = bucketed.filter(col("http_status") == HTTP_OK).select(
        *bucket_key, "fetched_at"
    )
    recovery_times = _find_recovery_times(throttled, successes, bucket_key)
    per_request = (
        throttled.join(recovery_times, bucket_key)
        .join(_assign_episode_numbers(throttled, gap_s), ["series_id", "slice"])
        .groupBy("series_id", "episode", "request")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("responses").alias("responses"),
            max_by("recovered_at", "slice").alias("recovered_at"),
        )
    )
    unrecovered_count = count_if(col("recovered_at").isNull())
    return (
        per_request.groupBy("series_id", "episode")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("responses").alias("responses"),
            count("*").alias("requests"),
            unrecovered_count.alias("unrecovered"),
            when(unrecovered_count == 0, F.max("recovered_at")).alias("recovered_at"),
        )
        .drop("episode")
    )


def _assign_episode_numbers(throttled: DataFrame, gap_s: int) -> DataFrame:
    series_window = Window.partitionBy("series_id").orderBy("slice")
    return (
        throttled.groupBy("series_id", "slice")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn(
            "after_pause",
            col("first_at")
            > lag("last_at").over(series_window) + seconds_interval(gap_s),
        )
        .select(
            "series_id",
            "slice",
            count_if("after_pause").over(series_window).alias("episode"),
        )
    )


def _find_recovery_times(
    throttled: DataFrame, successes: DataFrame, bucket_key: list[str]
) -> DataFrame:
    """Return ``recovered_at`` per request and time bucket: the first success after the bucket's last 429."""
    fetched_at = col("fetched_at")
    buckets = (
        successes.join(throttled.select(*bucket_key, "last_at"), bucket_key, "full")
        .groupBy(*bucket_key)
        .agg(
            F.min(fetched_at).alias("first_success"),
            F.min(when(fetched_at > col("last_at"), fetched_at)).alias("same_slice"),
        )
    )
    newest_first = Window.partitionBy("series_id", "request").orderBy(desc("slice"))
    next_success = F.min("first_success").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return buckets.select(
        *bucket_key, coalesce("same_slice", next_success).alias("recovered_at")
    )


def _json_type(value: Column) -> Column:
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type != "VOID", "number")
    )


def _extract_record_arrays(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the ``season`` and raw JSON record ``arrays`` from the latest version of each page."""
    if endpoint is LAPS:
        schema = "Laps ARRAY<STRUCT<Timings STRING>>"
        arrays = col("race.Laps.Timings")
    elif endpoint.children:
        schema = f"{endpoint.children} STRING"
        arrays = array(f"race.{endpoint.children}")
    else:
        schema = ""
        arrays = array(get_json_object("body", "$.MRData.RaceTable.Races"))
    pages = decode_valid_pages(responses, endpoint, schema).withColumn("arrays", arrays)
    return latest_attempts(pages, endpoint).select("season", "arrays")


def profile_fields(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Report the non-null count and JSON types of each top-level field in an endpoint's records, per season."""
    elements = concat_arrays(
        transform("arrays", lambda text: from_json(text, "ARRAY<MAP<STRING, VARIANT>>"))
    )
    field_values = (
        _extract_record_arrays(responses, endpoint)
        .select("season", explode(elements).alias("element"))
        .select("season", posexplode_outer("element").alias("slot", "field", "value"))
    )
    # Count each element once: on its first field, or on the null row emitted when it has no fields.
    type_counts = field_values.groupBy(
        "season", "field", _json_type(col("value")).alias("kind")
    ).agg(
        count("*").alias("values"), count_if(zeroifnull("slot") == 0).alias("elements")
    )
    return (
        type_counts.withColumn(
            "elements", F.sum("elements").over(Window.partitionBy("season"))
        )
        .filter(col("kind").isNotNull())
        .groupBy(lit(endpoint.dataset).alias("dataset"), "season", "field", "elements")
        .agg(
            F.sum("values").alias("filled"),
            array_join(sort_array(collect_set("kind")), ",").alias("kinds"),
        )
    )
