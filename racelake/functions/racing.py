"""Racing domain constants and expressions shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    struct,
    trim,
    upper,
    when,
)

from racelake.functions.parsing import canonical_int

RACE_SESSION = "R"
QUALIFYING_SESSION = "Q"

DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
WET_COMPOUNDS = ("INTERMEDIATE", "WET")
COMPOUNDS = DRY_COMPOUNDS + WET_COMPOUNDS


def normalise_compound(text: Column) -> Column:
    """Return the canonical compound name, ignoring case and surrounding spaces, or null if unrecognised."""
    cleaned = upper(trim(text))
    return when(text.isin(*COMPOUNDS), text).when(cleaned.isin(*COMPOUNDS), cleaned)


def race_sort_key() -> Column:
    """Return a sort key over ``season`` and ``round``: '10' follows '9' and non-numeric rounds sort last."""
    round_number = canonical_int(col("round"))
    return struct(
        "season",
        round_number.isNull().alias("unnumbered"),
        round_number.alias("number"),
        "round",
    )


def total_points() -> Column:
    """Aggregate function: return the exact sum of the non-null ``points``, or 0 if there are none."""
    return coalesce(F.sum("points"), lit(0))


def win_count() -> Column:
    """Aggregate function: count the rows with ``position`` 1."""
    return count_if(col("position") == 1)
