"""Pace, tyre and weather reports built from the session provider's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from racelake.analytics import pace, race_control, tyres, weather
from racelake.functions.racing import QUALIFYING_SESSION
from racelake.functions.values import nan_to_null
from racelake.keys import CAR_KEY
from racelake.operators.records import latest_results
from racelake.operators.sessions import (
    car_laps,
    race_laps,
    weather_readings,
    with_weather,
)
from racelake.plans.inputs import load_unit_rounds
from racelake.sources.tables import Tables


def _load_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return car_laps(Tables(spark, data_dir)["session_laps"])


def _load_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_readings(Tables(spark, data_dir)["session_weather"])


def circuit_fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten all-time fastest laps per circuit and session type."""
    return pace.find_fastest_laps(_load_laps(spark, data_dir))


def circuit_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progression of each circuit's lap record over time."""
    return pace.compute_lap_record_progression(_load_laps(spark, data_dir))


def lap_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean laps with outlier times for their session, indicating driver errors or timing faults."""
    return pace.lap_time_outliers(_load_laps(spark, data_dir))


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of clean lap times for each circuit."""
    return pace.estimate_lap_time_quantiles(_load_laps(spark, data_dir))


def fill_tyre_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each car lap's compound and impute missing tyre data from the same stint."""
    return tyres.fill_missing_tyre_data(_load_laps(spark, data_dir))


def tyre_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's stints (consecutive laps on one set of tyres)."""
    return tyres.build_stints(_load_laps(spark, data_dir))


def tyre_strategy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise finishing results for each compound sequence used at each circuit."""
    source = Tables(spark, data_dir)
    results = latest_results(source["result_pages"], "car_number", "position")
    return tyres.compute_strategy_outcomes(
        _load_laps(spark, data_dir), load_unit_rounds(source), results
    )


def tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate degradation, in seconds lost per lap of tyre age, for each circuit and compound."""
    return tyres.estimate_tyre_degradation(_load_laps(spark, data_dir))


def compound_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count laps and tyre sets per compound, with subtotals by circuit and season."""
    return tyres.compute_compound_usage(_load_laps(spark, data_dir))


def laps_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each car lap to the latest weather reading before the lap started."""
    temperature_cols = (
        nan_to_null(col(name)).alias(name) for name in ("air_temp", "track_temp")
    )
    laps = with_weather(
        _load_laps(spark, data_dir),
        _load_weather_readings(spark, data_dir),
        *temperature_cols,
        "raining",
    )
    return laps.select(*CAR_KEY, "lap_number", "weather.*")


def session_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's weather, including the longest gap in the weather feed."""
    return weather.session_summary(
        Tables(spark, data_dir)["session_meta"], _load_weather_readings(spark, data_dir)
    )


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period of rain, with the laps started during it and the tyres used."""
    return weather.rain_spells(
        _load_weather_readings(spark, data_dir), _load_laps(spark, data_dir)
    )


def qualifying_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each car's qualifying rank with its grid position to identify penalties and provider data errors."""
    source = Tables(spark, data_dir)
    qualifying_laps = car_laps(
        source["session_laps"].filter(col("session_code") == QUALIFYING_SESSION)
    )
    results = latest_results(source["result_pages"], "car_number", "grid")
    return race_control.qualifying_to_grid(
        qualifying_laps, results, load_unit_rounds(source)
    )


def neutralised_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive laps when the track was not clear, with the pit stops made during each."""
    return race_control.neutralised_periods(_load_laps(spark, data_dir))


def pit_stop_time_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time lost per pit stop at each circuit, under clear and neutralised track conditions."""
    return race_control.pit_stop_time_loss(
        race_laps(Tables(spark, data_dir)["session_laps"])
    )
