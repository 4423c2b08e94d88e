"""Predict top-three finishes using only information available before the race starts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    least,
    lit,
    log,
    when,
)

from racelake.functions.racing import race_sort_key
from racelake.keys import ENTRANT_KEY, RACE_KEY
from racelake.models.fitting import fit_classifier, with_probability

# Form is averaged over the previous FORM_RACES races, smoothed with a prior of _PRIOR_RACES mid-field finishes.
FORM_RACES = 10
_PRIOR_RACES = 2


def _with_recent_form(rows: DataFrame, entity_col: str, name: str) -> DataFrame:
    """Add column ``name``: each entity's rolling average finish relative to mid-field in the series' previous races."""
    entity_window = Window.partitionBy("series_id", entity_col)
    form_window = entity_window.orderBy("start_no").rangeBetween(-FORM_RACES, -1)
    form = F.sum("finish").over(form_window) / (
        count("finish").over(form_window) + _PRIOR_RACES
    )
    ranked = rows.withColumn(
        "start_no", dense_rank().over(entity_window.orderBy(race_sort_key()))
    )
    return ranked.withColumn(name, when(col(entity_col).isNotNull(), F.round(form, 2)))


def examples(results: DataFrame) -> DataFrame:
    """Return each final result with its grid ``slot``, recent driver and team form, and the ``podium`` label."""
    field_size = col("field")
    position = col("position")
    starts = results.withColumn(
        "field", count("*").over(Window.partitionBy(*RACE_KEY))
    ).withColumns(
        {
            # Grid 0 means a pit lane start, which ranks behind the whole field.
            "slot": when(col("grid") >= 1, least("grid", field_size)).when(
                col("grid") == 0, field_size + 1
            ),
            "finish": when(
                position >= 1, (least(position, field_size) - 0.5) / field_size - 0.5
            ),
            "podium": coalesce(position.between(1, 3), lit(False)),
        }
    )
    with_form = _with_recent_form(
        _with_recent_form(starts, "driver_id", "driver_form"),
        "constructor_id",
        "team_form",
    )
    return with_form.select(
        *ENTRANT_KEY, "field", "slot", "driver_form", "team_form", "podium"
    )


def _feature_columns() -> list[Column]:
    slot, field = col("slot"), col("field")
    return [
        log(slot),
        slot / field,
        slot <= 3,
        slot.isNull(),
        log(field),
        col("driver_form"),
        col("team_form"),
    ]


def fit(training: DataFrame) -> LogisticRegressionModel:
    """Fit the model on rows from ``examples``."""
    return fit_classifier(training, _feature_columns(), col("podium"))


def predict(model: LogisticRegressionModel, test_df: DataFrame) -> DataFrame:
    """Return the podium ``probability`` for rows from ``examples``."""
    return with_probability(model, test_df, _feature_columns()).select(
        *ENTRANT_KEY, "podium", "probability"
    )
