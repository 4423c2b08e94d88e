"""Cluster sessions into weather regimes, so that races in similar conditions can be compared."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    stddev_pop,
    struct,
    zeroifnull,
)

from racelake.analytics.weather import MEASURES
from racelake.functions.values import finite
from racelake.keys import SESSION_KEY
from racelake.runtime import run_together

NUM_REGIMES = 4
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def session_weather_means(readings: DataFrame) -> DataFrame:
    """Return the per-session mean of each weather measure, dropping sessions that lack any measure."""
    means = readings.groupBy(*SESSION_KEY).agg(
        *(avg(finite(col(name))).alias(name) for name in MEASURES)
    )
    return means.dropna(subset=list(MEASURES))


@dataclass(frozen=True)
class RegimeModel:
    """Standardisation parameters for each measure, and each regime's cluster centre in standardised units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, weather_means: DataFrame, num_regimes: int = NUM_REGIMES
    ) -> RegimeModel:
        """Fit on the output of ``session_weather_means``. Regimes are numbered by ascending air temperature."""
        means, stddevs = weather_means.agg(
            array(*(zeroifnull(avg(name)) for name in MEASURES)),
            array(*(zeroifnull(stddev_pop(name)) for name in MEASURES)),
        ).first()
        if not any(stddevs):
            return cls(means, stddevs, [[0.0] * len(MEASURES)])
        points = weather_means.select(
            array_to_vector(array(*_standardize_measures(means, stddevs))).alias(
                "features"
            )
        )
        fit_tasks = (
            partial(KMeans(k=num_regimes, seed=seed, maxIter=40, tol=5e-3).fit, points)
            for seed in _SEEDS
        )
        best = min(
            run_together(weather_means.sparkSession, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        return cls(
            means, stddevs, sorted(centre.tolist() for centre in best.clusterCenters())
        )

    def assign(self, weather_means: DataFrame) -> DataFrame:
        """Assign each session to the ``regime`` with the nearest cluster centre."""
        point = _standardize_measures(self.means, self.deviations)
        distances = (
            struct(
                sum((x - c) ** 2 for x, c in zip(point, centre)).alias("distance"),
                lit(regime).alias("regime"),
            )
            for regime, centre in enumerate(self.centres)
        )
        return weather_means.withColumn(
            "regime", array_min(array(*distances))["regime"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table at ``path``, which must not already exist."""
        columns = (lit(values).alias(name) for name, values in vars(self).items())
        spark.range(1, numPartitions=1).select(*columns).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RegimeModel:
        """Load a saved model from ``path``."""
        return cls(**spark.read.parquet(path).first().asDict())


def _standardize_measures(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(MEASURES, means, stddevs)
    ]
