"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from racelake.functions.reuse import evaluate_once
from racelake.llm.arrays import concat_ranges
from racelake.runtime import materialize, register_pickle_by_value

_SCORE_SENTINEL = np.iinfo(np.int64).min
# Scores and thresholds fit in a long if each vector's dimension times its largest squared component is below this.
_MAX_SQUARED_NORM = 2.0**61


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if the result is not finite or overflows a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer array ``vector``. A candidate with the same id as the query is
    excluded, ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them.
    Shorter vectors are zero-padded. A row is dropped if its id, its vector or any component is null, or if its
    values could overflow a score. Duplicate ids are resolved by keeping the lexicographically smallest vector.
    If either input is empty, the result is empty. Other columns are not read.

    Candidates are hash-partitioned by id into shards of about ``shard_rows``, so duplicate vectors do not cause skew.
    Each shard is searched once per block of about ``block_rows`` queries and emits up to ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    register_pickle_by_value()
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_blocks = math.ceil(queries.count() / block_rows) or 1
    n_shards = math.ceil(candidates.count() / shard_rows) or 1

    def partition_and_replicate(
        df: DataFrame, hash_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        bucketed = df.withColumn(hash_col, pmod(F.hash("vec_id"), lit(n_buckets)))
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k)

    shard_results = (
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .groupBy("block", "shard")
        .cogroup(
            partition_and_replicate(
                candidates, "shard", n_shards, "block", n_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"),
        evaluate_once(col("vector").cast("array<long>")).alias("vector"),
    )
    in_range = forall(
        "vector",
        lambda component: F.pow(component, 2) * size("vector") < _MAX_SQUARED_NORM,
    )
    valid_df = typed_df.filter(col("vec_id").isNotNull() & in_range)
    return materialize(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, query_batch_size: int = 256
) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(
        pa.chunked_array(
            block["vector"].chunks + shard["vector"].chunks, pa.list_(pa.int64())
        )
    )
    queries = vectors[: len(block)]
    index = SortedListIndex(candidate_ids, vectors[len(block) :])
    result_ids, scores = np.zeros((2, len(block), k), np.int64)
    for start in range(0, len(block), query_batch_size):
        batch = slice(start, start + query_batch_size)
        result_ids[batch], scores[batch], _ = index.search(
            query_ids[batch], queries[batch], k
        )
    is_valid = scores != _SCORE_SENTINEL
    return pa.table(
        {
            "query_id": query_ids[is_valid.nonzero()[0]],
            "vec_id": result_ids[is_valid],
            "score": scores[is_valid],
        }
    )


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right``, using much faster floating point when it is exact (sums below 2 ** 53)."""
    if (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * len(right)
        < 1 << 53
    ):
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left @ right


class SortedListIndex:
    """An index over a shard's vectors, with one list of rows per dimension sorted by descending value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._rows = np.argsort(-vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of each query's top ``k`` rows, and the number of rows scored.

        Each list is scanned from the top for a positive weight and from the bottom for a negative one, and every
        row encountered is fully scored. The weighted sum of the last values read is an upper bound for unseen rows,
        so a query stops once this threshold is strictly below its k-th score; on a tie, an unseen row could still
        win with a smaller id. All queries share one scan, whose step size doubles on each iteration.
        """
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), _SCORE_SENTINEL)
        seen = np.zeros(len(self._ids), bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and not seen.all():
            weights = queries[active]
            scan_range = slice(depth, min(2 * depth + 1, len(seen)))
            top_rows = self._rows[scan_range, (weights >= 0).any(axis=0)]
            bottom_rows = self._rows[::-1][scan_range, (weights < 0).any(axis=0)]
            new_rows = np.union1d(top_rows, bottom_rows)
            new_rows = new_rows[~seen[new_rows]]
            seen[new_rows] = True

            new_scores = _exact_matmul(weights, self._vectors[new_rows].T)
            new_ids = np.broadcast_to(self._ids[new_rows], new_scores.shape)
            new_scores[new_ids == query_ids[active, None]] = _SCORE_SENTINEL
            ids[active], scores[active] = _select_top_k(
                np.hstack([ids[active], new_ids]),
                np.hstack([scores[active], new_scores]),
                k,
            )

            depth = scan_range.stop
            threshold = (
                weights.clip(min=0) @ self._values[depth - 1]
                + weights.clip(max=0) @ self._values[-depth]
            )
            active = active[threshold >= scores[active, -1]]
        return ids, scores, int(seen.sum())


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores of each row, ordered by descending score, then ascending id."""
    row_idx, col_idx = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    )
    row_starts = np.searchsorted(row_idx, np.arange(len(scores)))
    ids = ids[row_idx, col_idx]
    scores = scores[row_idx, col_idx]
    top_idx = np.lexsort((ids, ~scores, row_idx))[
        concat_ranges(row_starts, np.full(len(row_starts), k))
    ]
    return ids[top_idx].reshape(-1, k), scores[top_idx].reshape(-1, k)
