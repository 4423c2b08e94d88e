"""Array expressions that are not built into Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    flatten,
    get,
    lit,
    transform,
    when,
)

from racelake.functions.reuse import bind_once


def or_empty(items: Column) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(items, array())


def count_of(items: Column) -> Column:
    """Return the array size as a bigint, or 0 for a null array."""
    return coalesce(array_size(items), lit(0)).cast("bigint")


def concat_arrays(arrays: Column) -> Column:
    """Concatenate an array of arrays in order. Unlike ``flatten``, this treats null arrays as empty."""
    return or_empty(flatten(array_compact(arrays)))


def array_sum(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum ``value_fn`` over the elements as a bigint, skipping nulls."""
    zero = lit(0).cast("bigint")
    return aggregate(
        or_empty(items), zero, lambda acc, item: acc + coalesce(value_fn(item), zero)
    )


def join_with_commas(items: Column) -> Column:
    """Join the elements with commas, using '?' for null elements and '' for a null or empty array."""
    return array_join(or_empty(items).cast("array<string>"), ",", "?")


def group_sorted(items: Column, field: str) -> Column:
    """Split an array of structs, already sorted by ``field``, into one array per value in a single pass."""

    def build_groups(sorted_items: Column) -> Column:
        def get_end_offset(item: Column, index: Column) -> Column:
            return when(
                ~item[field].eqNullSafe(get(sorted_items, index + 1)[field]), index + 1
            )

        def split_at(end_offsets: Column) -> Column:
            def slice_group(end: Column, index: Column) -> Column:
                start = coalesce(get(end_offsets, index - 1), lit(0))
                return F.slice(sorted_items, start + 1, end - start)

            return transform(end_offsets, slice_group)

        return bind_once(
            array_compact(transform(sorted_items, get_end_offset)), split_at
        )

    return bind_once(items, build_groups)
