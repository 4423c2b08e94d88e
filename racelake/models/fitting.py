"""Shared helpers for the supervised models: train/test split by season, feature vectors and linear model fitting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
)

from racelake.runtime import materialize

# Later seasons are held out: they are scored but never used for training.
LAST_TRAINING_SEASON = 2023


def split_by_season(
    examples: DataFrame, last_season: int = LAST_TRAINING_SEASON
) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set (through ``last_season``) and a holdout set (later seasons)."""
    return examples.filter(col("season") <= last_season), examples.filter(
        col("season") > last_season
    )


def feature_array(features: Iterable[Column]) -> Column:
    """Combine numeric or boolean features into an array of doubles. Nulls become 0, so no row is dropped."""
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))


def _add_prior_examples(
    training: DataFrame, num_features: int, *labels: float
) -> DataFrame:
    """Add a low-weight, all-zero example per label, so fitting works on empty or single-class data."""
    prior = training.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0.0), num_features).alias("features"),
        explode(lit(list(labels))).alias("label"),
        lit(0.01).alias("weight"),
    )
    return training.unionByName(prior).withColumn(
        "features", array_to_vector("features")
    )


def fit_regression(
    examples: DataFrame, features: list[Column], target: Column
) -> LinearRegressionModel:
    """Fit a ridge regression with the normal equation solver, which takes one pass over the examples."""
    training = examples.select(
        feature_array(features).alias("features"),
        target.alias("label"),
        lit(1.0).alias("weight"),
    )
    estimator = LinearRegression(solver="normal", regParam=1e-5, weightCol="weight")
    return estimator.fit(_add_prior_examples(training, len(features), 0.0))


def fit_classifier(
    examples: DataFrame, features: list[Column], label: Column
) -> LogisticRegressionModel:
    """Fit a logistic regression, first aggregating identical examples into one weighted row."""
    training = examples.groupBy(
        feature_array(features).alias("features"), label.cast("double").alias("label")
    ).agg(count("*").cast("double").alias("weight"))
    estimator = LogisticRegression(
        regParam=1e-3, maxIter=25, tol=1e-4, weightCol="weight"
    )
    return estimator.fit(
        _add_prior_examples(materialize(training), len(features), 0.0, 1.0)
    )


def with_prediction(
    model: LinearRegressionModel, examples: DataFrame, features: list[Column]
) -> DataFrame:
    """Add the regression model's ``prediction`` column."""
    return model.transform(
        examples.withColumn("features", array_to_vector(feature_array(features)))
    )


def with_probability(
    model: LogisticRegressionModel, examples: DataFrame, features: list[Column]
) -> DataFrame:
    """Add the ``probability`` of the positive class."""
    scored = model.transform(
        examples.withColumn("features", array_to_vector(feature_array(features)))
    )
    return scored.withColumn("probability", get(vector_to_array("probability"), 1))
