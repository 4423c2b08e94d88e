"""Tests for model accuracy on holdout seasons, data leakage and reuse of saved models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, when

from racelake import Tables
from racelake.keys import CAR_KEY, ENTRANT_KEY
from racelake.models import lap_time, podium
from racelake.operators.records import latest_results
from racelake.operators.sessions import race_laps
from racelake.plans import forecasts
from racelake.sources.commits import CommitLog
from tests.builders import collect_sorted_rows


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def load_holdout_laps(spark, data_dir):
    return race_laps(Tables(spark, data_dir)["session_laps"]).where("season > 2023")


def test_lap_time_model_beats_first_clean_lap_baseline(spark, sample_dir, tmp_path):
    predictions = forecasts.lap_time_model(spark, sample_dir, str(tmp_path)).toPandas()
    clean_laps_df = load_holdout_laps(spark, sample_dir).where("clean")
    assert (
        len(predictions)
        == clean_laps_df.count() - clean_laps_df.select(*CAR_KEY).distinct().count()
    )
    model_mae, baseline_mae = (
        (predictions[column] - predictions.actual_s).abs().mean()
        for column in ("predicted_s", "reference_s")
    )
    assert model_mae <= 0.8 * baseline_mae

    sources = Tables(spark, sample_dir)
    train_df = lap_time.build_examples(
        sources["session_laps"].where("season <= 2023"), sources["session_weather"]
    )
    saved_model = LinearRegressionModel.load(
        CommitLog(spark, f"{tmp_path}/lap_time").latest()
    )
    assert saved_model.coefficients.toArray() == pytest.approx(
        lap_time.fit(train_df).coefficients.toArray(), abs=1e-6
    )


def test_pit_lap_classifier_meets_auc_threshold(spark, sample_dir, tmp_path):
    predictions = forecasts.pit_lap_classifier(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert len(predictions) == load_holdout_laps(spark, sample_dir).count()
    assert compute_roc_auc(predictions.probability, predictions.pitted) >= 0.78

    saved_model_predictions = forecasts.pit_lap_classifier(
        spark, sample_dir, str(tmp_path), refit=False
    ).toPandas()
    assert saved_model_predictions.probability.sum() == pytest.approx(
        predictions.probability.sum()
    )
    assert len(CommitLog(spark, f"{tmp_path}/pit_lap").folders()) == 1


def test_podium_forecast_meets_auc_threshold(spark, sample_dir):
    predictions = forecasts.podium_forecast(spark, sample_dir).toPandas()
    assert (
        len(predictions)
        == latest_results(Tables(spark, sample_dir)["result_pages"])
        .where("season > 2023")
        .count()
    )
    assert compute_roc_auc(predictions.probability, predictions.podium) >= 0.7


def test_podium_features_do_not_leak_current_or_future_results(spark, messy_dir):
    results_df = latest_results(
        Tables(spark, messy_dir)["result_pages"], "constructor_id", "grid", "position"
    )
    is_at_or_after_cutoff = (col("season") > 2023) | (
        (col("season") == 2023) & col("round").isin("9", "10", "final")
    )
    perturbed_df = results_df.withColumn(
        "position", when(is_at_or_after_cutoff, 1).otherwise(col("position"))
    )

    def collect_features(df, race_round):
        examples_df = podium.examples(df).where(
            (col("season") == 2023) & (col("round") == race_round)
        )
        return collect_sorted_rows(
            examples_df, *ENTRANT_KEY, "field", "slot", "driver_form", "team_form"
        )

    assert (
        collect_features(perturbed_df, "9") == collect_features(results_df, "9") != []
    )
    assert collect_features(perturbed_df, "10") != collect_features(results_df, "10")


def test_missing_and_outlier_inputs_produce_valid_predictions(spark, messy_dir):
    predicted_times = forecasts.lap_time_model(spark, messy_dir).toPandas().predicted_s
    assert (
        len(predicted_times)
        and np.isfinite(predicted_times).all()
        and (predicted_times > 0).all()
    )
    probabilities = (
        forecasts.pit_lap_classifier(spark, messy_dir).toPandas().probability
    )
    assert (
        len(probabilities) == load_holdout_laps(spark, messy_dir).count()
        and probabilities.between(0, 1).all()
    )
