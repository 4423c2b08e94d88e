"""Utilities for processing text in Spark tasks as UTF-8 bytes, in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from racelake.llm.arrays import lengths_to_offsets, iter_batch_slices
from racelake.runtime import BATCH_BYTES, configure_python_tasks

WHITESPACE = b" \t\n\x0b\x0c\r"

ColumnBatch = dict[str, pa.Array | np.ndarray | list]


@dataclass(frozen=True)
class ByteStringArray:
    """Byte strings stored in one contiguous buffer: element ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> ByteStringArray:
        """Create an instance from an Arrow binary array that contains no nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, rows: slice) -> ByteStringArray:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return ByteStringArray(
            self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
        )

    @property
    def codes(self) -> np.ndarray:
        """The data buffer as a ``uint8`` array."""
        return np.frombuffer(self.data, np.uint8)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow ``large_binary`` array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> ByteStringArray:
        """Return a copy with ASCII letters lowercased."""
        return ByteStringArray(self.data.lower(), self.offsets)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.data.translate(bytes(code in byte_values for code in range(256))), bool
        )

    def words(
        self, separators: bytes = WHITESPACE, cuts: np.ndarray | None = None
    ) -> tuple[ByteStringArray, np.ndarray]:
        """Split the texts into words, returning a flat array of words and each text's offset into it.

        A word is a run of bytes not in ``separators``. Words are also split at each byte position in ``cuts``.
        """
        in_word = ~self.among(separators)
        is_boundary = np.ones(len(in_word) + 1, bool)
        np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        if cuts is not None:
            is_boundary[cuts] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word)
        words = ByteStringArray(
            self.data.translate(None, separators), lengths_to_offsets(ends - starts + 1)
        )
        return words, np.searchsorted(starts, self.offsets)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, replacing nulls with empty values."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[ByteStringArray], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF returning ``return_type``, in batches of about ``batch_bytes``."""
    configure_python_tasks(spark)

    def apply(column: pa.Array) -> pa.Array:
        texts = ByteStringArray.of(column)
        return pa.concat_arrays(
            [
                func(texts[rows])
                for rows in iter_batch_slices(texts.offsets, batch_bytes)
            ]
        )

    return arrow_udf(apply, return_type)(text_bytes())


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition's non-empty Arrow batches through ``func``, which yields dicts of columns by name."""
    configure_python_tasks(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(filter(len, batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def word_count(spark: SparkSession) -> Column:
    """Return the number of words in ``text``, split on ASCII whitespace."""
    return apply_text_udf(
        spark, lambda texts: pa.array(np.diff(texts.words()[1])), "BIGINT", 1 << 20
    )
