"""Find the inversions between two orderings without comparing every pair."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    flatten,
    inline,
    sort_array,
    struct,
    transform,
)

from racelake.functions.reuse import evaluate_once


def find_inversions(
    df: DataFrame, group_cols: Sequence[str], item: str, before: str, after: str
) -> DataFrame:
    """Return one row per inversion within each group, where ``passer`` was behind ``passed`` and is now ahead.

    Both are structs of ``item`` and its ``after`` value. A tie in either ordering is not an inversion.

    Each item is compared only with those in the positions it moved across. Total displacement is
    at most twice the number of inversions (Diaconis and Graham, 1977), so the cost scales with the
    output size rather than quadratically with the group size.
    """
    # Break ties in each ordering by the other, so that only strict inversions remain.
    by_before = sort_array(collect_list(struct(before, after, item)))
    groups = df.groupBy(*group_cols).agg(by_before.alias("line"))
    changed = groups.filter(col("line")[after] != sort_array(col("line")[after]))

    by_after = sort_array(
        transform(
            "line",
            lambda x, i: struct(
                x[after].alias(after), i.alias("was"), x[item].alias(item)
            ),
        )
    )
    new_order = transform(by_after, lambda x, i: x.withField("now", i))
    old_order = sort_array(
        transform("new", lambda x: struct(x["was"], x.alias("entry")))
    )["entry"]

    def make_pair(passer: Column, passed: Column) -> Column:
        return struct(passer.alias("passer"), passed.alias("passed"))

    def find_passes_by(passer: Column) -> Column:
        """Return the inversions with items that started in the positions ``passer`` moved up through."""
        candidates = F.slice("old", passer["now"] + 1, passer["was"] - passer["now"])
        return transform(
            F.filter(candidates, lambda x: x["now"] > passer["now"]),
            lambda x: make_pair(passer, x),
        )

    def find_passes_on(passed: Column) -> Column:
        """Return the remaining inversions: ``passed`` started ahead of the passer's new position and ended behind it."""
        candidates = F.slice(
            "new", passed["was"] + 2, passed["now"] - passed["was"] - 1
        )
        return transform(
            F.filter(candidates, lambda x: x["was"] > passed["was"]),
            lambda x: make_pair(x, passed),
        )

    def flat_map(
        predicate: Callable[[Column], Column], find_passes: Callable[[Column], Column]
    ) -> Column:
        return flatten(transform(F.filter("new", predicate), find_passes))

    inversions = concat(
        flat_map(lambda x: x["now"] < x["was"], find_passes_by),
        flat_map(lambda x: x["now"] > x["was"], find_passes_on),
    )
    ranked = changed.select(
        *group_cols, evaluate_once(new_order).alias("new")
    ).withColumn("old", evaluate_once(old_order))
    return ranked.select(*group_cols, inline(inversions)).select(
        *group_cols,
        *(
            col(role).dropFields("was", "now").alias(role)
            for role in ("passer", "passed")
        ),
    )
