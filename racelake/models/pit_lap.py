"""Predict whether a car pits at the end of a lap from the state of its tyres.

Each compound has its own curve over tyre age, and stops in the closing laps are rare. Lap times
are deliberately excluded: an in-lap's time would leak the label.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from racelake.functions.racing import COMPOUNDS, normalise_compound
from racelake.keys import SESSION_KEY, UNIT_KEY
from racelake.models.fitting import fit_classifier, with_probability
from racelake.operators.sessions import car_laps, is_race_session, session_lengths

_CLOSING_LAPS = 3


def examples(session_laps: DataFrame) -> DataFrame:
    """Return one row per car and race lap, with tyre state, ``laps_left`` and the ``pitted`` label."""
    race_laps = session_laps.filter(is_race_session())
    return (
        car_laps(race_laps)
        .join(session_lengths(race_laps), SESSION_KEY)
        .select(
            *UNIT_KEY,
            "driver_number",
            "lap_number",
            coalesce(normalise_compound(col("compound")), lit("OTHER")).alias(
                "compound"
            ),
            "tyre_life",
            (col("session_laps") - col("lap_number")).alias("laps_left"),
            col("pit_in_us").isNotNull().alias("pitted"),
        )
    )


def _feature_columns() -> list[Column]:
    tyre_age = col("tyre_life")
    terms = [
        tyre_age.isNull(),
        *(col("laps_left") == laps_left for laps_left in range(_CLOSING_LAPS)),
    ]
    for compound in (*COMPOUNDS, "OTHER"):
        is_compound = col("compound") == compound
        terms += [is_compound, when(is_compound, tyre_age)]
    return terms


def fit(training: DataFrame) -> LogisticRegressionModel:
    """Fit the model on rows from ``examples``."""
    return fit_classifier(training, _feature_columns(), col("pitted"))


def predict(model: LogisticRegressionModel, test_df: DataFrame) -> DataFrame:
    """Return the pit stop ``probability`` for rows from ``examples``."""
    scored = with_probability(model, test_df, _feature_columns())
    return scored.select(
        *UNIT_KEY, "driver_number", "lap_number", "pitted", "probability"
    )
