"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from racelake.llm.arrays import lengths_to_offsets
from racelake.operators.rows import first_per_key
from racelake.sources.scratch import ScratchDirectory

KEY_TYPE = "STRUCT<doc_id: BIGINT, content: BIGINT>"

# Row limit for broadcasting narrow lookup tables (tens of megabytes).
MAX_BROADCAST_ROWS = 1_000_000

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key(*extra_columns: str) -> Column:
    """Build a key from the id and a hash of the text and ``extra_columns``, since ids may be duplicated or null."""
    content_hash = xxhash64(*(xxhash64(name) for name in ("text", *extra_columns)))
    # Stored keys have nullable fields. Cast to the same type, as any mismatch would add a shuffle to joins.
    return struct(doc_id(), content_hash).cast(KEY_TYPE).alias("key")


def deduplicate_documents(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one ``row`` (a struct of all columns) per ``key``, chosen independently of the input order."""
    keyed_docs = docs.select(key, struct("*").alias("row"))
    return first_per_key(keyed_docs, ["key"], xxhash64(col("row").cast("string")))


def with_join_hint(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df``, of at most ``max_rows`` rows, as a join's build side: broadcast if small, else shuffle hash."""
    return df.hint("broadcast" if max_rows <= MAX_BROADCAST_ROWS else "shuffle_hash")


def with_partition_offsets(df: DataFrame, amount: Column) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over all preceding partitions. ``task`` must hold the partition id."""
    totals = (
        df.groupBy("task").agg(F.sum(amount).alias("total")).toArrow().sort_by("task")
    )
    offsets = pa.table(
        {
            "task": totals["task"],
            "before": lengths_to_offsets(totals["total"].to_numpy())[:-1],
        }
    )
    return df.join(
        with_join_hint(df.sparkSession.createDataFrame(offsets), len(offsets)), "task"
    )


def with_row_index(
    df: DataFrame, scratch: ScratchDirectory, index_column: str, *order_by: Column | str
) -> DataFrame:
    """Add a zero-based ``index_column`` ordered by ``order_by``, without moving all rows to a single partition."""
    indexed = scratch.table(
        df.orderBy(*order_by).withColumn(index_column, monotonically_increasing_id())
    )
    indexed = with_partition_offsets(
        indexed.withColumn("task", shiftright(index_column, _ROW_BITS)), lit(1)
    )
    return indexed.select(
        *df.columns,
        (col("before") + col(index_column) % (1 << _ROW_BITS)).alias(index_column),
    )
