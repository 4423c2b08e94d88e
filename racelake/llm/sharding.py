"""Partition documents into size-bounded shards using extendible hashing (Fagin et al., 1979).

A shard contains all documents that share a hash prefix. Starting from a single shard, only shards that exceed the
size limit are split on the next bit. Shard ids use binary heap numbering: 1 is the whole corpus, and ``s`` splits
into ``2 s`` and ``2 s + 1``. When the corpus grows, a document stays in its shard or moves to a descendant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from racelake.llm.frames import document_key, with_join_hint, with_row_index
from racelake.operators.rows import union_all
from racelake.sources.scratch import ScratchDirectory

SHARD_BYTES = 16 << 20

_HASH_BITS = 62
# Each pass over the document sizes resolves this many more levels than a uniform distribution would need.
_LEVELS_PER_PASS = 4
_SHARD_COLUMNS = ("shard", "shard_depth", "shard_bytes")


def _document_hash() -> Column:
    """Return the document hash with a leading 1 bit, so that each of its prefixes is a valid shard id."""
    return (
        shiftrightunsigned(xxhash64(document_key()), 64 - _HASH_BITS)
        + (1 << _HASH_BITS)
    ).alias("hash")


def plan_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return each non-empty ``shard`` with its ``shard_depth`` in bits, ``shard_bytes`` of text and ``n_docs``.

    A shard exceeds ``max_bytes`` only if all its rows have the same hash because they share an id and text.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    scratch = ScratchDirectory(docs.sparkSession, "sharding")
    sizes = scratch.table(
        docs.select(_document_hash(), zeroifnull(octet_length("text")).alias("size"))
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0

    shard_dfs, pending, min_depth = [], sizes, 0
    max_depth = min(
        (total_bytes // max_bytes).bit_length() + _LEVELS_PER_PASS, _HASH_BITS
    )
    while True:
        buckets = scratch.table(
            _split_buckets(pending, min_depth, max_depth, max_bytes)
        )
        shard_dfs.append(buckets.filter("NOT oversized").drop("oversized"))
        oversized = buckets.filter("oversized")
        if oversized.isEmpty():
            break
        pending = sizes.withColumn("shard", shiftright("hash", _HASH_BITS - max_depth))
        pending = pending.join(oversized, "shard", "left_semi")
        min_depth = max_depth
        max_depth = min(max_depth + 2 * _LEVELS_PER_PASS, _HASH_BITS)
    scratch.drop(sizes)
    return union_all(shard_dfs)


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split the buckets at ``min_depth`` until they fit or reach ``max_depth``, and return the leaf buckets."""
    max_depth_buckets = sizes.groupBy(shiftright("hash", _HASH_BITS - max_depth)).agg(
        F.sum("size").alias("size"),
        count("*").alias("rows"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    buckets = (
        max_depth_buckets.withColumn(
            "shard_depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        .groupBy(
            expr(f"shiftright(low, {_HASH_BITS} - shard_depth)").alias("shard"),
            "shard_depth",
        )
        .agg(
            F.sum("size").alias("shard_bytes"),
            F.sum("rows").alias("n_docs"),
            (F.min("low") < F.max("high")).alias("divisible"),
        )
    )
    parent_window = Window.partitionBy(shiftright("shard", 1))
    is_parent_divisible = (count("*").over(parent_window) > 1) | col("divisible")
    is_parent_split = (
        F.sum("shard_bytes").over(parent_window) > max_bytes
    ) & is_parent_divisible
    return (
        buckets.withColumn(
            "oversized", (col("shard_bytes") > max_bytes) & col("divisible")
        )
        .withColumn("reached", is_parent_split | (col("shard_depth") == min_depth))
        .filter(
            col("reached") & (~col("oversized") | (col("shard_depth") == max_depth))
        )
        .drop("divisible", "reached")
    )


def directory(shards: DataFrame, depth: int) -> DataFrame:
    """Build the hash directory that indexes ``shards`` by ``slot``, the first ``depth`` bits of a hash.

    A shallower shard is replicated to every slot it covers. Deeper shards share a slot and are distinguished by their
    full prefix, so two very large documents with similar hashes cannot make the directory grow exponentially.
    """
    depth_diff = f"({depth} - shard_depth)"
    slots_sql = (
        f"CASE WHEN {depth_diff} < 0 THEN array(shiftright(shard, -{depth_diff})) "
        f"ELSE sequence(shiftleft(shard, {depth_diff}), shiftleft(shard + 1, {depth_diff}) - 1) END"
    )
    return shards.withColumn("slot", explode(expr(slots_sql)))


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard``, ``shard_depth`` and ``shard_bytes`` to every row, replacing existing columns with those names.

    Only a single-row shard can exceed ``max_bytes``. Null text counts as zero bytes, and each duplicate row counts
    separately. Null ids are hashed like any other id, empty input gives empty output, and all other columns are
    preserved. Each shard's rows are co-located in one partition and sorted by hash, which randomizes the corpus order.
    """
    shards = plan_shards(docs, max_bytes)
    is_oversized = (col("shard_bytes") > max_bytes) & (col("n_docs") > 1)
    n_shards, n_oversized = shards.agg(count("*"), count_if(is_oversized)).first()
    depth = n_shards.bit_length()
    hashed = docs.drop(*_SHARD_COLUMNS).select(
        _document_hash(), struct("*").alias("row")
    )
    in_slot = shiftright("hash", _HASH_BITS - depth) == col("slot")
    in_shard = expr(f"shiftright(hash, {_HASH_BITS} - shard_depth) = shard")
    sharded = hashed.join(
        with_join_hint(directory(shards, depth), n_shards + (1 << depth)),
        in_slot & in_shard,
        "left",
    )
    if n_oversized:
        sharded = sharded.filter(~is_oversized).unionByName(
            _split_duplicate_rows(sharded.filter(is_oversized), max_bytes)
        )
    return (
        sharded.repartition("shard")
        .sortWithinPartitions("shard", "hash")
        .select("row.*", *_SHARD_COLUMNS)
    )


def _split_duplicate_rows(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Split shards of duplicate rows on the bits of a row index, since their hashes are identical."""
    salted = duplicates.withColumn("salt", monotonically_increasing_id())
    indexed = with_row_index(
        salted,
        ScratchDirectory(duplicates.sparkSession, "sharding"),
        "copy",
        "shard",
        "salt",
    )
    extra_bits = f"CAST(ceil(log2(n_docs / greatest({max_bytes:d} DIV (shard_bytes DIV n_docs), 1))) AS INT)"
    subshard_columns = {
        "shard": expr(
            f"shiftleft(shard, {extra_bits}) + copy % shiftleft(1L, {extra_bits})"
        ),
        "shard_depth": expr(f"shard_depth + {extra_bits}"),
    }
    shard_bytes = F.sum(expr("shard_bytes DIV n_docs")).over(
        Window.partitionBy("shard")
    )
    return (
        indexed.withColumns(subshard_columns)
        .withColumn("shard_bytes", shard_bytes)
        .select(*duplicates.columns)
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write each shard as one Parquet file under ``<output_dir>/shard=<number>`` and return the written dataset."""
    sharded = assign_shards(docs, max_bytes)
    sharded.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)
