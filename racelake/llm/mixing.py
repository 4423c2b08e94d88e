"""Mix sources according to target weights, meeting each source's word budget by solving a subset-sum problem.

Each source is first repeated in full as many times as its budget allows. To fill the remainder, its documents are
counted by exact length, a bounded knapsack decides how many of each length to select, and a seeded hash decides
which ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    explode,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from racelake.llm.frames import deduplicate_documents, document_key, with_row_index
from racelake.llm.texts import ColumnBatch, map_batches, word_count
from racelake.sources.scratch import ScratchDirectory

MAX_REPEATS = 3

# Approximate knapsack capacities, in words, for the tail of a budget. Tried in order until the fit is exact.
_KNAPSACK_WORDS = (1 << 12, 1 << 16, 1 << 20)
# Documents with the same source and length are split into 2 ** _CELL_BITS hash buckets, each ranked independently.
_CELL_BITS = 12

SourceWeights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    *,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document needed for a mix of ``share`` times the corpus word count.

    ``weights`` maps each ``source`` to its weight, defaulting to 0. If it is a sequence, weights are assigned
    round-robin to the sources in sorted order, nulls last. Each source's ``target`` is capped at ``max_repeats``
    times its ``source_size``, and the excess is redistributed to the other sources by weight. A null source is
    treated as a regular source.

    The result also has ``doc_id``, ``source``, ``size`` in words and the document ``key``. Rows are deduplicated by
    id, text and source. A document with no words gets one copy per full pass over its source. The plan depends
    only on the rows and ``seed``, which breaks ties between documents of equal length. Null text has no words,
    empty input gives empty output, and other columns are not read.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_repeats < 1:
        raise ValueError(
            "There must be weights, none of them nor share negative, and max_repeats at least 1"
        )
    spark = docs.sparkSession
    scratch = ScratchDirectory(spark, "mixing")

    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("name")).alias("origin")
    doc_sizes = scratch.table(
        docs.select(
            document_key("source"), source_key, word_count(spark).alias("size")
        ).distinct()
    )
    hashed_docs = doc_sizes.withColumn("draw", xxhash64(lit(seed), "key"))
    hashed_docs = hashed_docs.withColumn("cell", shiftright("draw", 64 - _CELL_BITS))
    bucket_counts = scratch.table(hashed_docs.groupBy("origin", "size", "cell").count())

    # A source with N words has at most sqrt(2 N) distinct lengths, which bounds the collected list.
    length_counts = bucket_counts.groupBy("origin", "size").agg(
        F.sum("count").alias("count")
    )
    sources = length_counts.groupBy("origin").agg(
        F.sum(col("size") * col("count")).alias("source_size"),
        sort_array(collect_list(struct("size", "count"))).alias("lengths"),
    )
    quotas = _compute_quotas(
        _with_targets(_with_weights(sources, weights, scratch), share, max_repeats),
        seed,
    )

    preceding_buckets = (
        Window.partitionBy("origin", "size")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_quota = col("quota") - zeroifnull(F.sum("count").over(preceding_buckets))
    bucket_quotas = bucket_counts.join(quotas, ["origin", "size"]).withColumn(
        "quota", remaining_quota
    )
    rank = row_number().over(
        Window.partitionBy("origin", "size", "cell").orderBy("draw", "key")
    )
    copies = col("passes") + (rank <= col("quota")).cast("int")
    plan = hashed_docs.join(bucket_quotas, ["origin", "size", "cell"]).withColumn(
        "source", col("origin.name")
    )
    return plan.select(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "key",
    )


def mix(
    docs: DataFrame,
    weights: SourceWeights,
    *,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` with all their columns, each repeated as many times as ``plan_mix`` specifies."""
    plan = plan_mix(
        docs, weights, share=share, max_repeats=max_repeats, seed=seed
    ).filter("copies > 0")
    selected = deduplicate_documents(docs, document_key("source")).join(
        plan.select("key", "copies"), "key"
    )
    return selected.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _with_weights(
    sources: DataFrame, weights: SourceWeights, scratch: ScratchDirectory
) -> DataFrame:
    sources = scratch.table(sources)
    if isinstance(weights, Mapping):
        weights_table = pa.table(
            {
                "name": pa.array(weights, pa.string()),
                "weight": pa.array(weights.values(), pa.float64()),
            }
        )
        weights_df = sources.sparkSession.createDataFrame(weights_table).select(
            struct("name").alias("origin"), "weight"
        )
        return sources.join(weights_df, "origin", "left").fillna({"weight": 0.0})
    weight_array = array(*(lit(float(weight)) for weight in weights))
    indexed = with_row_index(sources, scratch, "place", asc_nulls_last("origin.name"))
    return indexed.withColumn(
        "weight", weight_array[(col("place") % len(weights)).cast("int")]
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap < weight * words_per_weight)
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = max(
            words_per_weight,
            (share * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_capped_count = capped_count


def _compute_quotas(sources: DataFrame, seed: int) -> DataFrame:
    """For each source and ``size``, compute the full ``passes`` and the ``quota`` of documents given an extra copy."""

    def allocate_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            passes, quotas = [], []
            for lengths, target in zip(batch["lengths"], batch["target"].tolist()):
                sizes, counts = (
                    column.to_numpy() for column in lengths.values.flatten()
                )
                full_passes, remainder = divmod(round(target), int(sizes @ counts) or 1)
                passes.append(full_passes)
                quotas.append(fit_budget(sizes, counts, remainder, seed))
            source_idx = batch["lengths"].value_parent_indices()
            yield {
                **{
                    name: batch[name].take(source_idx)
                    for name in ("origin", "source_size", "target")
                },
                "size": batch["lengths"].flatten().field("size"),
                "passes": np.array(passes)[source_idx],
                "quota": np.concatenate(quotas),
            }

    schema = "origin STRUCT<name: STRING>, source_size BIGINT, target DOUBLE, size BIGINT, passes INT, quota BIGINT"
    return map_batches(sources, allocate_quotas, schema)


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to select, up to ``counts``, to get closest to ``budget``.

    ``sizes`` must be ascending. The budget is first allocated proportionally, which preserves the source's length
    distribution. Some documents are then deselected and a knapsack fills the gap. The result is optimal for budgets
    up to a million words; above that, it is the best achievable by deselecting at most a million words.
    """
    total_words = int(sizes @ counts)
    if 2 * budget > total_words:
        return (
            counts - fit_budget(sizes, counts, max(total_words - budget, 0), seed)
        ) * (sizes > 0)

    nonzero_idx = np.flatnonzero(sizes)
    selected, carry = np.zeros_like(counts), 0
    for i, size, count in zip(
        nonzero_idx[::-1],
        sizes[nonzero_idx[::-1]].tolist(),
        counts[nonzero_idx[::-1]].tolist(),
    ):
        carry += size * count * budget
        selected[i] = allocated = min(count, carry // (size * total_words))
        carry -= allocated * size * total_words

    shuffled_idx = np.random.default_rng(seed % (1 << 64)).permutation(nonzero_idx)
    size_gcd = math.gcd(*sizes.tolist()) or 1
    target = (budget + (size_gcd - 1) // 2) // size_gcd * size_gcd
    best = selected.copy()
    for capacity in _KNAPSACK_WORDS:
        spare_capacity = capacity - (target - int(sizes @ selected))
        for i in shuffled_idx:
            deselected = min(selected[i], max(spare_capacity, 0) // sizes[i])
            selected[i] -= deselected
            spare_capacity -= deselected * sizes[i]
        gap = target - int(sizes @ selected)
        best[shuffled_idx] = selected[shuffled_idx] + bounded_knapsack(
            sizes[shuffled_idx] // size_gcd,
            (counts - selected)[shuffled_idx],
            gap // size_gcd,
        )
        if sizes @ best == target or not selected.any():
            break
    return best


def bounded_knapsack(sizes: np.ndarray, counts: np.ndarray, target: int) -> np.ndarray:
    """Return how many of each size, up to its count, sum closest to ``target``. Ties go to the smaller sum.

    Each count is binary-split into chunks of 1, 2, 4 and so on, and the DP table records the chunk that first
    reached each sum. The table stops at twice the target, since no larger sum is closer than selecting nothing.
    """
    reachable = np.zeros(2 * target + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    chunks = []
    for i, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        remaining_count = min(count, 2 * target // size)
        chunk_count = 1
        while remaining_count and not reachable[target]:
            chunk_count = min(chunk_count, remaining_count)
            weight = chunk_count * size
            new_sums = weight + np.flatnonzero(reachable[:-weight] > reachable[weight:])
            reachable[new_sums], backpointers[new_sums] = True, len(chunks)
            chunks.append((i, chunk_count))
            remaining_count = remaining_count - chunk_count
            chunk_count = 2 * chunk_count

    sums = np.flatnonzero(reachable)
    remaining_sum = sums[np.abs(sums - target).argmin()]
    selected = np.zeros_like(counts)
    while remaining_sum:
        i, chunk_count = chunks[backpointers[remaining_sum]]
        selected[i] += chunk_count
        remaining_sum -= chunk_count * sizes[i]
    return selected
