"""Pack thousands of integer rows into each Spark row, for tables with one row per corpus token.

Stored as individual Spark rows, n-grams would take several times the space of their source text. Within a task,
rows are held in a column-major matrix of shape (columns, rows). Between tasks, they are shuffled as *packed blocks*:
a compressed ``payload`` and its destination ``shard``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from racelake.llm.arrays import run_offsets, splitmix64
from racelake.llm.texts import ColumnBatch, map_batches
from racelake.runtime import Row

PAYLOAD_SCHEMA = "shard BIGINT, payload BINARY"

_ROWS_PER_BATCH = 1 << 20


def pack_columns(columns: np.ndarray) -> bytes:
    """Compress int64 columns. Values are split into byte planes, since bytes of equal significance tend to repeat."""
    mins = columns.min(axis=1)
    maxes = columns.max(axis=1)
    byte_widths = [
        (int(value_range).bit_length() + 7) // 8 for value_range in maxes - mins
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(byte_widths) * columns.shape[1]
    )
    chunks = [np.array([*columns.shape, *mins, *byte_widths], "<i8").tobytes()]
    for column, min_value, width in zip(columns, mins, byte_widths):
        for plane in (
            (column - min_value)
            .astype("<i8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)
            .T[:width]
        ):
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack_columns(payload: bytes) -> np.ndarray:
    """Decompress a payload produced by ``pack_columns``."""
    num_columns, num_rows = np.frombuffer(payload, "<i8", 2)
    mins, byte_widths = np.frombuffer(payload, "<i8", 2 * num_columns, 16).reshape(
        2, num_columns
    )
    decompressed = zstandard.decompress(payload[16 + 16 * num_columns :])
    planes = iter(
        np.frombuffer(decompressed, np.uint8).reshape(byte_widths.sum(), num_rows)
    )
    value_bytes = np.zeros((num_columns, num_rows, 8), np.uint8)
    for column_index, width in enumerate(byte_widths):
        for byte_index in range(width):
            value_bytes[column_index, :, byte_index] = next(planes)
    return value_bytes.view("<i8")[:, :, 0] + mins[:, None]


def iter_unpacked_batches(blocks: Iterable[Row]) -> Iterator[np.ndarray]:
    """Unpack blocks and yield their contents in batches of about a million rows."""
    buffered, num_rows = [], 0
    for block in blocks:
        buffered.append(unpack_columns(block["payload"]))
        num_rows += buffered[-1].shape[1]
        if num_rows >= _ROWS_PER_BATCH:
            batch = np.hstack(buffered)
            buffered = []
            num_rows = 0
            yield batch
    if buffered:
        yield np.hstack(buffered)


def group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Row]]]:
    """Group rows by shard. The batches must already be sorted by ``shard``."""
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
    )


def sort_deterministically(packed_df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort each partition by ``sort_cols`` and then by payload hash.

    Blocks are partitioned by payload hash, so a task retried after executor loss must produce exactly the same
    blocks as its first attempt, regardless of input order.
    """
    return packed_df.withColumn("content", xxhash64("payload")).sortWithinPartitions(
        *sort_cols, "content"
    )


def hash_rows(columns: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each row."""
    hashes = np.zeros(columns.shape[1], np.int64)
    for column in columns:
        hashes = (splitmix64(hashes + column + 1) >> 2).view(np.int64)
    return hashes


def encode_row_keys(columns: np.ndarray) -> np.ndarray:
    """Encode each row as a single int64 key that preserves row ordering and equality."""
    keys = columns[0]
    for column in columns[1:]:
        bits = int(column.max(initial=0)).bit_length()
        if int(keys.max(initial=0)).bit_length() + bits > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << bits | column
    return keys


def sum_by_key(columns: np.ndarray, num_key_columns: int) -> np.ndarray:
    """Group by the leading key columns and sum the others, returning one row per key in sorted order."""
    keys = encode_row_keys(columns[:num_key_columns])
    order = np.argsort(keys)
    group_starts = run_offsets(keys[order])[:-1]
    sums = np.add.reduceat(
        columns[num_key_columns:].take(order, axis=1), group_starts, axis=1
    )
    return np.vstack(
        [columns[:num_key_columns].take(order[group_starts], axis=1), sums]
    )


def find_rows(table: np.ndarray, query_rows: np.ndarray) -> np.ndarray:
    """Return the index of each query row in ``table``, or -1 if it is not found."""
    table_keys, query_keys = np.split(
        encode_row_keys(np.hstack([table, query_rows])), [table.shape[1]]
    )
    return pc.index_in(query_keys, pa.array(table_keys)).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class ShardRouter:
    """Routes each row to the shard assigned by ``shard_of``.

    A task splits each batch into at most ``fan_out`` blocks. With more shards than that, the shuffle takes multiple
    hops: rows are routed to a range of shards and repacked there, so blocks stay large at any corpus size.
    """

    shards: int
    shard_of: Callable[[np.ndarray], np.ndarray]
    fan_out: int = 1024

    def _spans(self) -> list[int]:
        """Return the number of shards covered by one destination at each hop."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def parcels(self, columns: np.ndarray, hop: int = 0) -> ColumnBatch:
        """Pack rows into one block per destination for the given hop. Runs inside a task."""
        destinations = self.shard_of(columns) // self._spans()[hop]
        order = np.argsort(
            (destinations % self.fan_out).astype(np.uint16), kind="stable"
        )
        offsets = run_offsets(destinations[order])
        payloads = [
            pack_columns(columns.take(indices, axis=1))
            for indices in np.split(order, offsets[1:])[:-1]
        ]
        return {"shard": destinations[order[offsets[:-1]]], "payload": payloads}

    def deliver(self, packed_df: DataFrame) -> DataFrame:
        """Shuffle and repack the blocks produced by ``parcels`` until each targets a single shard."""
        for hop, span in enumerate(self._spans()[:-1], 1):
            salted_df = packed_df.repartition(
                "shard", pmod(xxhash64("payload"), lit(span))
            )
            packed_df = map_batches(
                sort_deterministically(salted_df, "shard"),
                partial(self._forward, hop),
                PAYLOAD_SCHEMA,
            )
        return packed_df

    def _forward(
        self, hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[ColumnBatch]:
        for _, blocks in group_by_shard(batches):
            for columns in iter_unpacked_batches(blocks):
                yield self.parcels(columns, hop)

    def sum_up(
        self,
        packed_df: DataFrame,
        num_key_columns: int,
        finalize: Callable[[int, np.ndarray], ColumnBatch],
        schema: str,
    ) -> DataFrame:
        """Sum each shard's rows by their leading key columns and return the output of ``finalize(shard, sums)``."""

        def aggregate_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[ColumnBatch]:
            for shard, blocks in group_by_shard(batches):
                running_sums: list[np.ndarray] = []
                for columns in iter_unpacked_batches(blocks):
                    running_sums = [
                        sum_by_key(np.hstack([*running_sums, columns]), num_key_columns)
                    ]
                yield finalize(shard, *running_sums)

        return map_batches(
            self.deliver(packed_df).repartition("shard").sortWithinPartitions("shard"),
            aggregate_shards,
            schema,
        )
