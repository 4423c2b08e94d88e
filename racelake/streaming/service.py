"""Streaming jobs over the responses of the timing service."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from racelake.functions.racing import total_points, win_count
from racelake.keys import RACE_KEY, SEASON_KEY
from racelake.operators import laps
from racelake.operators.pages import FINISHED, HTTP_OK, HTTP_TOO_MANY_REQUESTS
from racelake.operators.records import latest_results
from racelake.operators.rows import union_all
from racelake.runtime import materialize, run_together
from racelake.sources.datasets import ENDPOINTS, LAPS, RESULTS, LAP_TIMINGS_SCHEMA
from racelake.sources.keyed_table import KeyedTable
from racelake.sources.lake import DocumentStore
from racelake.sources.page_store import PageStore
from racelake.sources.tables import RACE_SCHEMA, Tables
from racelake.streaming.job import StreamJob, upsert_updates


class LapAssemblyJob(StreamJob):
    """Publish each race's laps document in the micro-batch that completes it.

    Received pages are persisted in a table. Each micro-batch revalidates only the races it has a page
    for, and overwrites or deletes their documents when a newer attempt changes them.
    """

    inputs = (LAPS.table,)

    def __init__(
        self, spark: SparkSession, folder: str, result_responses: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.documents = DocumentStore(spark, f"{folder}/laps", RACE_SCHEMA)
        self._headers = materialize(laps.race_header(result_responses))
        self._pages = PageStore(spark, f"{folder}/pages", LAPS)
        self._races = KeyedTable(
            spark,
            f"{folder}/races",
            f"{RACE_SCHEMA}, status STRING, pages BIGINT",
            RACE_KEY,
        )

    def writer(self, streams: Tables) -> DataStreamWriter:
        return streams[LAPS.table].writeStream.foreachBatch(
            lambda batch_df, _: self.absorb(batch_df)
        )

    def absorb(self, responses_df: DataFrame) -> None:
        """Process one micro-batch. Idempotent: a replay after a crash at any step gives the same state."""
        self._pages.merge(responses_df)
        affected_races = responses_df.select(*RACE_KEY).distinct()
        headers_df = self._headers.join(affected_races, RACE_KEY, "left_semi")
        assembled_df = materialize(
            laps.assemble_laps(
                affected_races, headers_df, self._pages.pages_of(affected_races)
            )
        )

        is_complete = col("document").isNotNull()
        status = (
            when(col("state") != FINISHED, "waiting")
            .when(col("total_laps").isNull(), "no_length")
            .when(~is_complete, "invalid")
            .otherwise("published")
        )
        run_together(
            self.spark,
            partial(
                self.documents.put_documents,
                assembled_df.filter(is_complete),
                withdrawn=assembled_df.filter(~is_complete),
            ),
            partial(
                self._races.upsert,
                assembled_df.withColumns(
                    {"status": status, "pages": col("chain_pages")}
                ),
            ),
        )

    def result(self) -> DataFrame:
        """Return each race's status and page chain length, with its timing count and total time if published."""
        stored_laps = col("document.Laps")
        timing_stats_df = self.documents.read(LAP_TIMINGS_SCHEMA).select(
            *RACE_KEY,
            laps.timing_count(stored_laps).alias("timings"),
            laps.total_time_ms(stored_laps).alias("time_ms"),
        )
        return self._races.read().join(timing_stats_df, RACE_KEY, "left")


class SeasonTotalsJob(StreamJob):
    """Maintain each driver's starts, wins and points per season as results are amended.

    An amended page can remove a driver from a race, so the seasons affected by a micro-batch are
    re-aggregated from their current pages, and all of their rows are replaced.
    """

    inputs = (RESULTS.table,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "series_id BIGINT, season INT, driver_id STRING, starts BIGINT, wins BIGINT, points DOUBLE"
        self._pages = PageStore(spark, f"{folder}/pages", RESULTS)
        self._totals = KeyedTable(spark, f"{folder}/totals", schema, SEASON_KEY)

    def writer(self, streams: Tables) -> DataStreamWriter:
        return streams[RESULTS.table].writeStream.foreachBatch(
            lambda batch_df, _: self.absorb(batch_df)
        )

    def absorb(self, responses_df: DataFrame) -> None:
        """Process one micro-batch. Idempotent: a replay after a crash at any step gives the same state."""
        self._pages.merge(responses_df)
        affected_seasons = responses_df.select(*SEASON_KEY).distinct()
        results_df = latest_results(
            self._pages.pages_of(affected_seasons), "position", "points"
        )
        totals_df = results_df.groupBy(*SEASON_KEY, "driver_id").agg(
            count("*").alias("starts"),
            win_count().alias("wins"),
            total_points().alias("points"),
        )
        self._totals.upsert(totals_df, withdrawn=affected_seasons)

    def result(self) -> DataFrame:
        return self._totals.read()


class FetchHealthJob(StreamJob):
    """Count responses, rate-limited requests, failures, retries and bytes per dataset and hour."""

    inputs = tuple(endpoint.table for endpoint in ENDPOINTS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "dataset STRING, hour_start TIMESTAMP_NTZ, responses BIGINT, rate_limited BIGINT, "
            "failed BIGINT, retries BIGINT, body_bytes BIGINT"
        )
        self._hours = KeyedTable(
            spark, f"{folder}/hours", schema, ["dataset", "hour_start"]
        )

    def writer(self, streams: Tables) -> DataStreamWriter:
        status = col("http_status")
        is_rate_limited = status.eqNullSafe(HTTP_TOO_MANY_REQUESTS)
        # Select only the body size so that response bodies are not shuffled.
        responses_df = union_all(
            streams[endpoint.table].select(
                lit(endpoint.dataset).alias("dataset"),
                "response_id",
                "fetched_at",
                is_rate_limited.alias("refused"),
                (
                    ~is_rate_limited
                    & (~status.eqNullSafe(HTTP_OK) | col("error").isNotNull())
                ).alias("failed"),
                (col("attempt") > 1).alias("retried"),
                zeroifnull(octet_length("body")).alias("body_bytes"),
            )
            for endpoint in ENDPOINTS
        )
        hourly_df = (
            responses_df.dropDuplicates(["dataset", "response_id"])
            .groupBy("dataset", window("fetched_at", "1 hour"))
            .agg(
                count("*").alias("responses"),
                count_if("refused").alias("rate_limited"),
                count_if("failed").alias("failed"),
                count_if("retried").alias("retries"),
                F.sum("body_bytes").alias("body_bytes"),
            )
        )
        return upsert_updates(
            hourly_df.withColumn("hour_start", col("window.start")), self._hours
        )

    def result(self) -> DataFrame:
        return self._hours.read()
