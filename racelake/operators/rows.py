"""General-purpose DataFrame operators that tolerate data skew."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from racelake.runtime import TASK_INPUT_BYTES, materialize, input_size_bytes

# bitmap_construct_agg takes bit positions below 2 ** 15.
_BLOCK_BITS = 15

# A key is hot above this row count. Only the largest hot keys are broadcast, to bound the broadcast size; any
# other key holds less than 1/10,000 of the table and gives the same result through the regular path.
HOT_KEY_MIN_ROWS = 100_000
_MAX_HOT_KEYS = 10_000

# Number of hash buckets in the key prefilter, which bounds its broadcast size.
_PREFILTER_BUCKETS = 1 << 20
_RANGE_BLOCK_SIZE = 1 << 16

# Target rows per partition when sorting or aggregating a large table, and hash buckets for estimating group sizes.
PART_ROWS = 250_000
_COUNT_BUCKETS = 1 << 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prefilter_by_keys(
    rows: DataFrame, lookup_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``key`` is in ``lookup_keys`` without shuffling them. False positives are possible.

    An exact semi-join would shuffle by key once ``lookup_keys`` is large, sending every duplicate of a
    hot key to one task. Apply this filter before deduplication and the exact join after it.
    """

    def add_hash_bucket(df: DataFrame) -> DataFrame:
        hash_args = ", ".join(f"CAST({name} AS STRING)" for name in key)
        return df.selectExpr(
            "*", f"pmod(hash({hash_args}), {_PREFILTER_BUCKETS}) AS _slot"
        )

    buckets = broadcast(add_hash_bucket(lookup_keys).select("_slot").distinct())
    return add_hash_bucket(rows).join(buckets, "_slot", "left_semi").drop("_slot")


def explode_range(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Return one row per integer from ``first`` to ``last`` inclusive, generated in blocks to limit array size."""
    block_starts = rows.withColumn(
        "_from",
        explode(when(first <= last, sequence(first, last, lit(_RANGE_BLOCK_SIZE)))),
    )
    block_values = sequence(
        "_from", col("_from") + least(last - col("_from"), lit(_RANGE_BLOCK_SIZE - 1))
    )
    return block_starts.withColumn(name, explode(block_values)).drop("_from")


def exact_median(
    rows: DataFrame, key: Sequence[str], column: str, bin_width: int
) -> DataFrame:
    """Compute the exact ``median`` of ``column`` per key without sending all of a key's values to one task.

    Values are first counted in bins of ``bin_width``. Only the bins that contain a middle value are then sorted.
    """
    value_counts = rows.groupBy(
        *key, column, floor(col(column) / bin_width).alias("_band")
    ).count()
    bin_size, total = col("_size"), col("_total")
    median_ranks = (floor((total + 1) / 2), floor(total / 2) + 1)
    bins = value_counts.groupBy(*key, "_band").agg(F.sum("count").alias("_size"))
    bins = bins.withColumns(
        {
            "_total": F.sum(bin_size).over(Window.partitionBy(*key)),
            "_before": F.sum(bin_size).over(Window.partitionBy(*key).orderBy("_band"))
            - bin_size,
        }
    )
    median_bins = bins.filter(
        (col("_before") < median_ranks[1])
        & (col("_before") + bin_size >= median_ranks[0])
    )
    cumulative_count = col("_before") + F.sum("count").over(
        Window.partitionBy(*key, "_band").orderBy(column)
    )
    lower, upper = (
        F.min(when(col("_reached") >= rank, col(column))) for rank in median_ranks
    )
    ranked = value_counts.join(median_bins, [*key, "_band"]).withColumn(
        "_reached", cumulative_count
    )
    return ranked.groupBy(*key).agg(((lower + upper) / 2).alias("median"))


def _is_large(rows: DataFrame) -> bool:
    return input_size_bytes(rows) > TASK_INPUT_BYTES


def _max_and_total_counts(rows: DataFrame, bucket: Column) -> tuple[int, int]:
    bucket_counts = rows.groupBy(bucket).count()
    return bucket_counts.agg(
        zeroifnull(F.max("count")), zeroifnull(F.sum("count"))
    ).first()


def _choose_partition_count(rows: DataFrame, total: int) -> int:
    sc = rows.sparkSession.sparkContext
    num_partitions = max(math.ceil(total / PART_ROWS), sc.defaultParallelism)
    # Up to this many partitions, tasks stream their shuffle output. Above it they buffer and sort, which may cost more than it saves.
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if num_partitions <= bypass_threshold:
        return num_partitions
    max_task_rows, _ = _max_and_total_counts(rows, spark_partition_id())
    return (
        bypass_threshold if max_task_rows * bypass_threshold > total else num_partitions
    )


def repartition_if_large(
    rows: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Repartition a large stored table by ``group_cols``, scaling the partition count with the row count.

    A sort or aggregate directly after a scan buffers its task's entire input, which no split size can reduce below
    one Parquet row group. After this step it buffers one partition, and per-group operations need no further shuffle.
    The rows are counted first. If a group would not fit in one partition, ``column`` and the input partition ID are
    added to the partitioning key, which spreads both oversized groups and duplicates of a single row.
    """
    if not _is_large(rows):
        return rows
    max_bucket_rows, total = _max_and_total_counts(
        rows, pmod(F.hash(*group_cols), lit(_COUNT_BUCKETS))
    )
    groups_fit = max_bucket_rows <= total / _COUNT_BUCKETS + PART_ROWS
    partition_cols = (
        group_cols if groups_fit else [*group_cols, column, spark_partition_id()]
    )
    return rows.repartition(_choose_partition_count(rows, total), *partition_cols)


def first_per_key(
    rows: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row for each key, ordered by ``order_by``.

    Spark runs this as a top-1 both before and after the shuffle, so each input partition emits
    one row per key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate_sorted(
    rows: DataFrame, group_cols: Sequence[str], column: str, *order_by: Column | str
) -> DataFrame:
    """Sort each group by ``column``, which must be non-null, and keep the first row per value by ``order_by``."""
    previous_value = lag(column).over(
        Window.partitionBy(*group_cols).orderBy(column, *order_by)
    )
    return (
        rows.withColumn("_repeat", previous_value.eqNullSafe(col(column)))
        .filter("NOT _repeat")
        .drop("_repeat")
    )


def deduplicate_within_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    column: str,
    *order_by: Column | str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Like ``first_per_key`` on ``group_cols`` and ``column``, but leave the output partitioned by group and sorted.

    This saves downstream per-group operations a second shuffle. It suits groups with few distinct values
    of ``column``. Only duplicates can make such a group large, so hot groups are detected by row count
    and deduplicated before the shuffle by group. A caller that already has the ``count`` of the
    large groups can pass it as ``counts``.
    """
    hashed = rows.withColumn("_group", xxhash64(*group_cols))
    group_counts = (
        hashed.groupBy("_group").count()
        if counts is None
        else counts.withColumn("_group", xxhash64(*group_cols))
    )
    large_groups = group_counts.filter(col("count") > HOT_KEY_MIN_ROWS).orderBy(
        desc("count"), "_group"
    )
    hot_keys = broadcast(large_groups.limit(_MAX_HOT_KEYS))
    deduplicated_hot_rows = first_per_key(
        hashed.join(hot_keys, "_group", "left_semi"),
        [*group_cols, column],
        column,
        *order_by,
    )
    regular_rows = hashed.join(hot_keys, "_group", "left_anti")
    combined = regular_rows.unionByName(deduplicated_hot_rows).drop("_group")
    if _is_large(rows):
        # Spark would size these partitions by compressed bytes, which packs too many narrow rows into each.
        combined = combined.repartition(
            _choose_partition_count(rows, rows.count()), *group_cols
        )
    return deduplicate_sorted(combined, group_cols, column, *order_by)


def add_record_index(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate rows and add ``record_index``, the zero-based position within ``key`` ordered by ``row_idx``.

    Each key is ranked in blocks of ``row_idx`` rather than in a single task. Block sizes come from
    bitmaps, which count distinct rows before the shuffle. Only blocks after a key's first need an
    offset, so the join is a no-op for exports of typical length.
    """
    block_key = [*key, "_block"]
    rows_with_block = rows.withColumn("_block", shiftright("row_idx", _BLOCK_BITS))
    bit_position = col("row_idx").bitwiseAND((1 << _BLOCK_BITS) - 1)
    preceding_blocks = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_or_hot_blocks = materialize(
        rows_with_block.groupBy(*block_key)
        .agg(
            bitmap_count(bitmap_construct_agg(bit_position)).alias("size"),
            count("*").alias("count"),
        )
        .select(
            *block_key, "count", F.sum("size").over(preceding_blocks).alias("_offset")
        )
        .filter((col("_offset") > 0) | (col("count") > HOT_KEY_MIN_ROWS))
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy(*block_key).orderBy("row_idx")) - 1
    )
    return (
        deduplicate_within_groups(
            rows_with_block, block_key, "row_idx", counts=offset_or_hot_blocks
        )
        .withColumn("record_index", index_in_block)
        .join(offset_or_hot_blocks.drop("count"), block_key, "left")
        .select(
            *rows.columns,
            (col("record_index") + zeroifnull("_offset")).alias("record_index"),
        )
    )


def add_record_counts(
    units: DataFrame, rows: DataFrame, key: Sequence[str], name: str = "records"
) -> DataFrame:
    """Add the number of ``rows`` matching each unit's key, or 0 if there are none."""
    counts = rows.groupBy(*key).agg(count("*").alias(name))
    return units.join(counts, list(key), "left").fillna(0, [name])


def flag_matches(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` for whether the row's key is in ``lookup``, which must be unique on ``key``."""
    match_flags = lookup.select(*key, lit(True).alias(name))
    return rows.join(match_flags, list(key), "left").fillna(False, [name])


def skew_join(
    rows: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate on ``key`` so that Spark can split a hot key across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. An
    aggregate would retain its own partitioning, so its key is wrapped in a no-op expression to force a reshuffle.
    """
    return rows.join(aggregated.withColumn(key, greatest(key, key)), key, how)


def shuffle_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a sort-merge hint to prevent a broadcast.

    Spark estimates table size from file size, and decoded JSON is about 100x larger than that estimate.
    """
    return left.join(right.hint("merge"), list(key), how)
