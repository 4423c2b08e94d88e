"""Predict a car's lap time from its first clean lap and the change in conditions since that lap.

Tyres, fuel and rain affect lap time multiplicatively, so the model is linear in the log ratio of
the two lap times, and its features are the differences between their conditions. Driver, car and
circuit effects cancel out, so the model generalises to ones not seen in training.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, struct, when

from racelake.functions.racing import COMPOUNDS, normalise_compound
from racelake.functions.values import MICROS_PER_SECOND, finite
from racelake.keys import CAR_KEY, SESSION_KEY, UNIT_KEY
from racelake.models.fitting import fit_regression, with_prediction
from racelake.operators.sessions import (
    car_laps,
    is_race_session,
    session_lengths,
    weather_readings,
    with_weather,
)

_WEATHER_MEASURES = ("track_temp", "humidity")


def build_examples(session_laps: DataFrame, session_weather: DataFrame) -> DataFrame:
    """Return each car's clean race laps after its first, with current (``now``) and baseline (``first``) conditions."""
    race_laps = session_laps.filter(is_race_session())
    measures = (finite(col(name)).alias(name) for name in _WEATHER_MEASURES)
    readings = weather_readings(session_weather.filter(is_race_session()))
    clean_laps = with_weather(
        car_laps(race_laps).filter("clean"), readings, "raining", *measures
    )
    conditions = struct(
        "lap_number",
        (col("lap_time_us") / MICROS_PER_SECOND).alias("time_s"),
        normalise_compound(col("compound")).alias("compound"),
        "tyre_life",
        *(f"weather.{name}" for name in ("raining", *_WEATHER_MEASURES)),
    )
    return (
        clean_laps.select(*CAR_KEY, "lap_number", conditions.alias("now"))
        .join(session_lengths(race_laps), SESSION_KEY)
        .withColumn(
            "first",
            F.first("now").over(Window.partitionBy(*CAR_KEY).orderBy("lap_number")),
        )
        .filter(col("lap_number") > col("first.lap_number"))
    )


def _condition_features(lap: Column) -> list[Column]:
    tyre_age = lap["tyre_life"]
    rain = lap["raining"].cast("int")
    terms = [
        lap["lap_number"] / greatest("session_laps", lit(1)),
        rain,
        *(lap[name] for name in _WEATHER_MEASURES),
    ]
    for compound in COMPOUNDS:
        is_compound = (lap["compound"] == compound).cast("int")
        terms += [is_compound, is_compound * tyre_age, is_compound * rain]
    return terms


def _feature_columns() -> list[Column]:
    return [
        now - first
        for now, first in zip(
            _condition_features(col("now")), _condition_features(col("first"))
        )
    ]


def fit(training: DataFrame) -> LinearRegressionModel:
    """Fit the model on rows from ``build_examples``."""
    return fit_regression(
        training, _feature_columns(), log(col("now.time_s") / col("first.time_s"))
    )


def predict(model: LinearRegressionModel, test_df: DataFrame) -> DataFrame:
    """Return the actual, reference and predicted lap times for rows from ``build_examples``.

    The reference is the car's first clean lap. It is also the fallback when a faulty sensor
    drives the prediction to zero or infinity.
    """
    predicted = finite(col("first.time_s") * exp("prediction"))
    return with_prediction(model, test_df, _feature_columns()).select(
        *UNIT_KEY,
        "driver_number",
        "lap_number",
        col("now.time_s").alias("actual_s"),
        col("first.time_s").alias("reference_s"),
        when(predicted > 0, predicted)
        .otherwise(col("first.time_s"))
        .alias("predicted_s"),
    )
