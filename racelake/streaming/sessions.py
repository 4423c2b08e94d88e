"""Streaming jobs over the session provider's laps and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    sort_array,
    struct,
    transform,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from racelake.functions.arrays import count_of, group_sorted
from racelake.functions.racing import DRY_COMPOUNDS
from racelake.functions.reuse import evaluate_once
from racelake.functions.values import finite, micros_interval, time_bucket
from racelake.keys import CAR_KEY, SESSION_KEY
from racelake.operators.documents import ROW_KEY
from racelake.operators.sessions import car_lap_rows
from racelake.sources import files
from racelake.operators.rows import explode_range
from racelake.sources.keyed_table import KeyedTable
from racelake.sources.tables import SESSION_SCHEMA, Tables, create_empty_df
from racelake.streaming.job import StreamJob, upsert_updates

_LAP_TIME_BUCKET_S = 900


class WeatherWindowsJob(StreamJob):
    """Aggregate each session's weather over ten-minute windows that slide every five minutes."""

    inputs = ("session_weather",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            f"{SESSION_SCHEMA}, window_start TIMESTAMP_NTZ, samples BIGINT, rain_samples BIGINT, "
            "mean_track_temp DOUBLE, max_wind_speed DOUBLE"
        )
        self._windows = KeyedTable(
            spark, f"{folder}/windows", schema, [*SESSION_KEY, "window_start"]
        )

    def writer(self, streams: Tables) -> DataStreamWriter:
        windowed_df = (
            streams["session_weather"]
            .filter(col("observed_at").isNotNull())
            .select(*ROW_KEY, "observed_at", "raining", "track_temp", "wind_speed")
            .dropDuplicates(ROW_KEY)
            .groupBy(*SESSION_KEY, window("observed_at", "10 minutes", "5 minutes"))
            .agg(
                count("*").alias("samples"),
                count_if("raining").alias("rain_samples"),
                avg(finite(col("track_temp"))).alias("mean_track_temp"),
                F.max(finite(col("wind_speed"))).alias("max_wind_speed"),
            )
        )
        return upsert_updates(
            windowed_df.withColumn("window_start", col("window.start")), self._windows
        )

    def result(self) -> DataFrame:
        return self._windows.read()


class SlicksInRainAlertJob(StreamJob):
    """Emit an alert whenever rain is measured while a car is on a lap with dry tyres.

    The stream-stream join is keyed on session and time bucket, so an incoming row is compared with
    15 minutes of the other stream rather than the whole session. Duplicate laps are handled by
    deduplicating the much smaller alert stream, which avoids storing every lap in state twice.
    """

    inputs = ("session_laps", "session_weather")

    _SCHEMA = (
        f"{SESSION_SCHEMA}, lap_row_idx BIGINT, weather_row_idx BIGINT, driver_number STRING, "
        "compound STRING, observed_at TIMESTAMP_NTZ"
    )

    def writer(self, streams: Tables) -> DataStreamWriter:
        start = col("lap_start_at")
        end = col("lap_end_at")
        observed_at = col("observed_at")
        slick_laps_df = (
            streams["session_laps"]
            .filter(col("compound").isin(*DRY_COMPOUNDS) & (col("lap_time_us") > 0))
            .withColumn("lap_end_at", start + micros_interval(col("lap_time_us")))
            .select(
                *SESSION_KEY,
                col("row_idx").alias("lap_row_idx"),
                "driver_number",
                "compound",
                start,
                end,
            )
        )
        lap_buckets_df = explode_range(
            slick_laps_df,
            time_bucket(start, _LAP_TIME_BUCKET_S),
            time_bucket(end, _LAP_TIME_BUCKET_S),
            "slice",
        )
        rain_df = (
            streams["session_weather"]
            .filter(col("raining") & observed_at.isNotNull())
            .withColumn("slice", time_bucket(observed_at, _LAP_TIME_BUCKET_S))
            .select(
                *SESSION_KEY,
                "slice",
                col("row_idx").alias("weather_row_idx"),
                observed_at,
            )
            .dropDuplicates([*SESSION_KEY, "slice", "weather_row_idx"])
        )
        alerts_df = (
            lap_buckets_df.join(rain_df, [*SESSION_KEY, "slice"])
            .filter((observed_at >= start) & (observed_at < end))
            .select(
                *SESSION_KEY,
                "lap_row_idx",
                "weather_row_idx",
                "driver_number",
                "compound",
                observed_at,
            )
            .dropDuplicates([*SESSION_KEY, "lap_row_idx", "weather_row_idx"])
        )
        # The file sink logs the files of each micro-batch, which gives exactly-once appends.
        return (
            alerts_df.writeStream.outputMode("append")
            .format("parquet")
            .option("path", f"{self.folder}/alerts")
        )

    def result(self) -> DataFrame:
        if not files.exists(self.spark, f"{self.folder}/alerts"):
            return create_empty_df(self.spark, self._SCHEMA)
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/alerts")


class TyreBoardJob(StreamJob):
    """Track each car's current tyres, lap count and best lap time.

    A correction can invalidate the best time, so the state holds each car's distinct lap rows (a few
    dozen) rather than running aggregates, and the car's output row is recomputed from them.
    """

    inputs = ("session_laps",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            f"{SESSION_SCHEMA}, driver_number STRING, laps BIGINT, stints BIGINT, last_lap INT, "
            "compound STRING, tyre_life INT, best_lap_us BIGINT"
        )
        self._board = KeyedTable(spark, f"{folder}/board", schema, CAR_KEY)

    def writer(self, streams: Tables) -> DataStreamWriter:
        lap_time = when(col("lap_time_us") > 0, col("lap_time_us")).alias("time_us")
        lap_struct = struct(
            "lap_number", "row_idx", "stint", "compound", "tyre_life", lap_time
        )
        cars_df = (
            car_lap_rows(streams["session_laps"])
            .groupBy(*CAR_KEY)
            .agg(collect_set(lap_struct).alias("rows"))
        )

        versions_by_lap = group_sorted(sort_array("rows"), "lap_number")
        latest_versions = transform(
            versions_by_lap, lambda versions: element_at(versions, -1)
        )
        last_lap = element_at("laps", -1)
        board_df = cars_df.select(
            *CAR_KEY, evaluate_once(latest_versions).alias("laps")
        ).select(
            *CAR_KEY,
            count_of(col("laps")).alias("laps"),
            count_of(array_distinct(array_compact("laps.stint"))).alias("stints"),
            last_lap["lap_number"].alias("last_lap"),
            last_lap["compound"].alias("compound"),
            last_lap["tyre_life"].alias("tyre_life"),
            array_min("laps.time_us").alias("best_lap_us"),
        )
        return upsert_updates(board_df, self._board)

    def result(self) -> DataFrame:
        return self._board.read()
