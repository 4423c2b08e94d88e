"""Near-duplicate detection using SimHash and the pigeonhole blocking of Manku, Jain and Das Sarma (2007)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from racelake.llm.arrays import run_offsets, rebatch_by_key
from racelake.llm.frames import deduplicate_documents, document_key
from racelake.llm.texts import ColumnBatch, ByteStringArray, map_batches, apply_text_udf
from racelake.operators.graphs import connected_components
from racelake.operators.rows import skew_join, union_all
from racelake.sources.scratch import ScratchDirectory

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 1024

_SEED = 42
# Blocking keys are sized so that random collisions put at most this many fingerprints in a bucket.
_TARGET_BUCKET_SIZE = 128
_MAX_KEY_BLOCKS = 4


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed long: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` is a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its group.

    Groups are the connected components of documents whose fingerprints are within Hamming distance ``max_distance``.
    Null texts and texts with no words have fingerprint 0 and are matched like any other. ``component_id`` is null if
    all ids in a group are null. Duplicate rows are preserved, empty input gives empty output, and other columns are
    not read.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns, choosing the minimum id (nulls last)."""
    representatives = _assign_groups(docs, shingle_words, max_distance).filter(
        "key = leader"
    )
    return (
        deduplicate_documents(docs, document_key())
        .join(representatives, "key", "left_semi")
        .select("row.*")
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its group's representative as ``leader``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    scratch = ScratchDirectory(docs.sparkSession, "simhash")

    def compute_fingerprints(texts: ByteStringArray) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = apply_text_udf(docs.sparkSession, compute_fingerprints, "BIGINT")
    fingerprints = scratch.table(
        docs.select(document_key(), fingerprint_col.alias("fingerprint"))
    )

    # Deduplicate by fingerprint so that all copies of a text are processed once.
    sort_key = struct(isnull("key.doc_id").alias("nameless"), "key")
    distinct = scratch.table(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        build_similarity_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct.join(components, "fingerprint", "left").withColumn(
        "hub", coalesce("hub", "fingerprint")
    )
    representatives = members.groupBy("hub").agg(F.min("first")["key"].alias("leader"))
    return fingerprints.join(
        skew_join(members, representatives, "hub").select("fingerprint", "leader"),
        "fingerprint",
    )


def build_key_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two values within ``max_distance`` are equal under at least one mask.

    When split into ``max_distance + m`` blocks, two such values match on at least ``m`` blocks, so each combination
    of ``m`` blocks is a mask. ``m`` grows with ``n_fingerprints`` to limit collisions between unrelated values.
    """
    if not 0 <= max_distance <= 64 - _MAX_KEY_BLOCKS:
        raise ValueError(f"max_distance must be between 0 and {64 - _MAX_KEY_BLOCKS}")
    key_blocks = 1
    while key_blocks < _MAX_KEY_BLOCKS and n_fingerprints > _TARGET_BUCKET_SIZE * 2 ** (
        64 * key_blocks / (max_distance + key_blocks)
    ):
        key_blocks += 1
    boundaries = [
        64 * block // (max_distance + key_blocks)
        for block in range(max_distance + key_blocks + 1)
    ]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def bucket_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return one row per ``fingerprint`` and ``bucket``. Any two values within ``max_distance`` share a bucket.

    The input fingerprints are distinct. ``count`` is the bucket size if it exceeds ``tile_rows``, otherwise null.
    The pigeonhole principle also holds within a bucket, so very large buckets are split again on blocks of the bits
    in which their members differ. Splitting repeats while it at least halves the number of candidate pairs, which
    avoids an all-pairs comparison of unrelated texts that share a hot key.
    """
    scratch = ScratchDirectory(fingerprints.sparkSession, "simhash-buckets")
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_key_masks(fingerprints.count(), max_distance)
        )
    )
    bucketed = _split_buckets(fingerprints.withColumn("bucket", lit(0)), masks).drop(
        "parent"
    )
    finalized_dfs = []
    while True:
        large_buckets = scratch.table(
            bucketed.groupBy("bucket").count().filter(col("count") > tile_rows)
        )
        with_counts = bucketed.join(large_buckets, "bucket", "left")
        # Above this size, tiling replicates each value at least four times as often as splitting does.
        hot_buckets = large_buckets.filter(
            col("count") > 2 * (max_distance + 1) * tile_rows
        )
        if hot_buckets.isEmpty():
            return union_all([*finalized_dfs, with_counts])

        members = bucketed.join(hot_buckets, "bucket", "left_semi")
        sub_buckets = scratch.table(
            _split_buckets(
                skew_join(
                    members, _build_bucket_masks(members, max_distance), "bucket"
                ),
                col("masks"),
            )
        )
        pair_counts = (
            sub_buckets.groupBy("parent", "bucket")
            .count()
            .groupBy("parent")
            .agg(F.sum(F.pow("count", 2)).alias("pairs"))
        )
        split_parents = (
            hot_buckets.withColumnRenamed("bucket", "parent")
            .join(pair_counts, "parent")
            .filter("2 * pairs <= pow(count, 2)")
        )
        split_parents = scratch.table(split_parents.select("parent"))
        finalized_dfs.append(
            with_counts.join(split_parents.toDF("bucket"), "bucket", "left_anti")
        )
        bucketed = sub_buckets.join(split_parents, "parent", "left_semi").drop("parent")


def _split_buckets(members: DataFrame, masks: Column) -> DataFrame:
    """Assign each member to one new ``bucket`` per mask by its masked bits, keeping the old bucket as ``parent``."""
    child_bucket = xxhash64(
        "bucket", "mask", col("fingerprint").bitwiseAND(col("mask"))
    )
    exploded = members.select("fingerprint", "bucket", explode(masks).alias("mask"))
    return exploded.select(
        "fingerprint", col("bucket").alias("parent"), child_bucket.alias("bucket")
    )


def _build_bucket_masks(members: DataFrame, max_distance: int) -> DataFrame:
    """Build each ``bucket``'s block ``masks`` by assigning bits to blocks round-robin, most balanced bits first."""
    sorted_bits = expr(
        "array_sort(transform(ones, (set, bit) -> struct(abs(2 * set - size) AS lean, shiftleft(1L, bit) AS value)))"
    )
    bit_counts = array(*(F.sum(getbit("fingerprint", lit(bit))) for bit in range(64)))
    return (
        members.groupBy("bucket")
        .agg(count("*").alias("size"), bit_counts.alias("ones"))
        .select("bucket", posexplode(sorted_bits["value"]).alias("place", "value"))
        .groupBy("bucket", col("place") % (max_distance + 1))
        .agg(bit_or("value").alias("mask"))
        .groupBy("bucket")
        .agg(collect_list("mask").alias("masks"))
    )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance``.

    Distinct ``fingerprint`` values are bucketed by blocking key, and Hamming distances are checked within each
    bucket. A bucket that would need many tiles is first split using its own masks. Any bucket still larger than
    ``tile_rows`` is divided into slices, and each pair of slices is compared in one tile. A tile emits at most one
    edge per value, regardless of how many of its pairs match.
    """
    n_slices = greatest(ceil(2 * col("count") / tile_rows), lit(2))
    tiles = (
        bucket_fingerprints(fingerprints, max_distance, tile_rows)
        .withColumn("slices", n_slices)
        .withColumn("own", pmod(xxhash64("fingerprint"), "slices"))
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .filter("own != other")
        .select(
            "fingerprint",
            xxhash64("bucket", least("own", "other"), greatest("own", "other")).alias(
                "tile"
            ),
        )
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            values = batch["fingerprint"].to_numpy()
            roots = _find_tile_components(
                run_offsets(batch["tile"].to_numpy()),
                values.view(np.uint64),
                max_distance,
            )
            has_edge = values != values[roots]
            yield {"a": values[has_edge], "b": values[roots[has_edge]]}

    return map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile", "fingerprint"),
        emit_edges,
        "a LONG, b LONG",
    )


def _find_tile_components(
    tile_offsets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Run union-find within each tile and return, for each row, the lowest row index in its component."""
    roots = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))
    remaining_in_tile = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - left - 1
    for gap in range(1, remaining_in_tile.max() + 1):
        left = left[remaining_in_tile[left] >= gap]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + gap])
            <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + gap]]):
            left_roots = roots[matches]
            right_roots = roots[matches + gap]
            np.minimum.at(
                roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots
