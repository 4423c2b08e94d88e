"""Queries that fit a model, save it as a new version under ``out_dir`` and run inference.

With ``refit=False``, they skip training and load the latest saved version.
"""

from __future__ import annotations

from functools import partial
from types import ModuleType

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.ml.util import MLReadable
from pyspark.sql import DataFrame, SparkSession

from racelake.models import lap_time, pit_lap, podium
from racelake.models.fitting import split_by_season
from racelake.models.regimes import RegimeModel, session_weather_means
from racelake.operators.records import latest_results
from racelake.operators.sessions import weather_readings
from racelake.runtime import materialize, resolve_output_dir
from racelake.sources.commits import CommitLog
from racelake.sources.tables import Tables


def _model_commit_log(spark: SparkSession, out_dir: str | None, name: str) -> CommitLog:
    return CommitLog(spark, f"{resolve_output_dir(spark, out_dir, 'models')}/{name}")


def _run_forecast(
    model_module: ModuleType,
    model_type: type[MLReadable],
    examples: DataFrame,
    commit_log: CommitLog,
    refit: bool,
) -> DataFrame:
    train_df, test_df = split_by_season(examples)
    if not refit:
        return model_module.predict(model_type.load(commit_log.latest()), test_df)
    model = model_module.fit(train_df)
    commit_log.add(model.save)
    return model_module.predict(model, test_df)


def lap_time_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, refit: bool = True
) -> DataFrame:
    """Fit a lap time regression on tyre, race progress and weather features, and score the holdout seasons."""
    source = Tables(spark, data_dir)
    examples = materialize(
        lap_time.build_examples(source["session_laps"], source["session_weather"])
    )
    return _run_forecast(
        lap_time,
        LinearRegressionModel,
        examples,
        _model_commit_log(spark, out_dir, "lap_time"),
        refit,
    )


def pit_lap_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, refit: bool = True
) -> DataFrame:
    """Fit a pit lap classifier on tyre state features, and score every lap in the holdout seasons."""
    examples = pit_lap.examples(Tables(spark, data_dir)["session_laps"])
    return _run_forecast(
        pit_lap,
        LogisticRegressionModel,
        examples,
        _model_commit_log(spark, out_dir, "pit_lap"),
        refit,
    )


def podium_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, refit: bool = True
) -> DataFrame:
    """Fit a podium probability model on grid position and prior form, and score the holdout seasons."""
    results = latest_results(
        Tables(spark, data_dir)["result_pages"], "constructor_id", "grid", "position"
    )
    examples = materialize(podium.examples(results))
    return _run_forecast(
        podium,
        LogisticRegressionModel,
        examples,
        _model_commit_log(spark, out_dir, "podium"),
        refit,
    )


def weather_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, refit: bool = True
) -> DataFrame:
    """Cluster sessions into four weather regimes."""
    weather_means = materialize(
        session_weather_means(
            weather_readings(Tables(spark, data_dir)["session_weather"])
        )
    )
    commit_log = _model_commit_log(spark, out_dir, "weather_regimes")
    if not refit:
        return RegimeModel.load(spark, commit_log.latest()).assign(weather_means)
    model = RegimeModel.fit(weather_means)
    commit_log.add(partial(model.save, spark))
    return model.assign(weather_means)
