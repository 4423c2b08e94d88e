"""Deduplicate the session provider's laps and weather data, keeping the latest corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    last,
    lit,
    sequence,
    struct,
    when,
)

from racelake.functions.racing import RACE_SESSION
from racelake.functions.values import (
    SECONDS_PER_HOUR,
    seconds_interval,
    time_bucket,
    double_to_int,
)
from racelake.keys import CAR_KEY, SESSION_KEY, UNIT_KEY
from racelake.operators.normalize import drop_missing_key
from racelake.operators.rows import (
    first_per_key,
    deduplicate_within_groups,
    repartition_if_large,
    union_all,
)

# Maximum age, in seconds, at which a weather reading is still considered valid.
MAX_READING_AGE_S = 300


def car_lap_rows(session_laps: DataFrame) -> DataFrame:
    """Keep rows with a driver number and lap number, converting lap, stint and tyre age to nullable ints."""
    valid_laps = drop_missing_key(session_laps, "lap_number").filter(
        col("driver_number").isNotNull()
    )
    return valid_laps.withColumns(
        {
            name: double_to_int(col(name))
            for name in ("lap_number", "stint", "tyre_life")
        }
    )


def _with_clean_flag(laps: DataFrame) -> DataFrame:
    is_clean = (
        (col("lap_number") > 1)
        & (col("lap_time_us") > 0)
        & (col("track_status") == "1")
        & col("pit_in_us").isNull()
        & col("pit_out_us").isNull()
    )
    return laps.withColumn("clean", coalesce(is_clean, lit(False)))


def car_laps(session_laps: DataFrame) -> DataFrame:
    """Return one row per car and lap, partitioned by car, keeping the latest row for a retimed lap.

    ``clean`` flags laps at racing speed: timed, on a clear track, and not the opening lap, an in-lap or an out-lap.
    """
    return deduplicate_within_groups(
        _with_clean_flag(car_lap_rows(session_laps)),
        CAR_KEY,
        "lap_number",
        desc("row_idx"),
    )


def race_laps(session_laps: DataFrame) -> DataFrame:
    """Like ``car_laps``, but for race sessions only and partitioned for joins on unit, car number and lap."""
    laps = _with_clean_flag(car_lap_rows(session_laps.filter(is_race_session())))
    car_lap_key = [*UNIT_KEY, "driver_number", "lap_number"]
    return first_per_key(
        repartition_if_large(laps, car_lap_key, "row_idx"), car_lap_key, desc("row_idx")
    )


def session_lengths(session_laps: DataFrame) -> DataFrame:
    """Return the maximum lap number reached by any car in each session, as ``session_laps``."""
    return (
        car_lap_rows(session_laps)
        .groupBy(*SESSION_KEY)
        .agg(F.max("lap_number").alias("session_laps"))
    )


def is_race_session() -> Column:
    """Check whether a row belongs to the race rather than to qualifying or a sprint."""
    return col("session_code") == RACE_SESSION


def weather_readings(session_weather: DataFrame) -> DataFrame:
    """Deduplicate readings by session and ``observed_at``, keeping the row with the highest ``row_idx``."""
    readings = session_weather.filter(col("observed_at").isNotNull())
    return first_per_key(
        repartition_if_large(readings, SESSION_KEY, "row_idx"),
        [*SESSION_KEY, "observed_at"],
        desc("row_idx"),
    )


def with_weather(
    laps: DataFrame,
    readings: DataFrame,
    *value_cols: Column | str,
    max_age_s: int = MAX_READING_AGE_S,
) -> DataFrame:
    """As-of join each lap to the latest reading, adding a ``weather`` struct of ``observed_at`` and ``value_cols``.

    The struct is null if there is no reading at ``lap_start_at`` or up to ``max_age_s`` seconds before it.

    Laps and readings are unioned and sorted by time, so a lap never matches more than one reading.
    The window is partitioned into time buckets, and a reading near a boundary is also copied to the next bucket.
    """
    bucket_width_s = max(SECONDS_PER_HOUR, max_age_s)
    observed_at = col("observed_at")
    buckets = sequence(
        time_bucket(observed_at, bucket_width_s),
        time_bucket(observed_at + seconds_interval(max_age_s), bucket_width_s),
    )
    weather_events = readings.select(
        *SESSION_KEY,
        explode(buckets).alias("_slice"),
        observed_at.alias("_at"),
        lit(False).alias("_is_lap"),
        struct("observed_at", *value_cols).alias("weather"),
    )
    lap_start = col("lap_start_at")
    lap_events = laps.withColumns(
        {
            "_slice": time_bucket(lap_start, bucket_width_s),
            "_at": lap_start,
            "_is_lap": lit(True),
        }
    )
    as_of_window = (
        Window.partitionBy(*SESSION_KEY, "_slice")
        .orderBy("_at", "_is_lap")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_recent = col("weather.observed_at") + seconds_interval(max_age_s) >= col("_at")
    return (
        union_all([lap_events, weather_events])
        .withColumn("weather", last("weather", ignorenulls=True).over(as_of_window))
        .filter("_is_lap")
        .select(*laps.columns, when(is_recent, col("weather")).alias("weather"))
    )
