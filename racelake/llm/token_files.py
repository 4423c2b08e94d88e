"""Write a corpus as binary files of token ids that support random access to any token.

A dataset is a directory of ``tokens/*.dac`` files and a Parquet ``manifest``. Each file is a sequence of segments.
A segment consists of little-endian 64-bit words: a magic number, the document count, the document ids, a null flag
per id, the token offsets, and the tokens as directly addressable codes. The manifest records each segment's
location and the global position of its first token.

Each task attempt writes to a unique file name, and readers only use files listed in the manifest. Spark commits
the manifest last, so executor loss or job failure cannot leave a corrupt dataset.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    sequence,
    spark_partition_id,
    xxhash64,
)

from racelake.llm import addressable_codes
from racelake.llm.arrays import run_offsets, iter_batch_slices
from racelake.llm.frames import doc_id, with_partition_offsets
from racelake.llm.texts import ColumnBatch, ByteStringArray, map_batches, text_bytes
from racelake.llm.tokenizing import ID_TYPE, TextEncoder
from racelake.sources import files
from racelake.sources.scratch import ScratchDirectory, write_table
from racelake.sources.stores import StorageLocation

SEGMENT_BYTES = 4 << 20

_MAGIC = b"TOKDAC01"
_SEGMENTS_PER_TASK = 8
_TOKENS_PER_BATCH = 1 << 16
# Positions are matched to segments with an equi-join on chunks of this many tokens.
_CHUNK_SIZE = 1 << 20
_SEGMENT_METADATA_SCHEMA = "task INT, file STRING, offset BIGINT, size BIGINT, start BIGINT, n_docs BIGINT, n_tokens BIGINT"


@dataclass(frozen=True)
class Segment:
    """A batch of documents and their tokens, which a training data loader can read without Spark."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: addressable_codes.DirectlyAddressableCodes

    @staticmethod
    def encode(doc_ids: pa.Array, offsets: np.ndarray, tokens: np.ndarray) -> bytes:
        """Serialize a segment to bytes."""
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        header = np.concatenate(
            [[len(doc_ids)], doc_ids.fill_null(0).to_numpy(), null_mask, offsets],
            dtype="<i8",
        )
        return _MAGIC + header.tobytes() + addressable_codes.encode(tokens)

    @classmethod
    def open(
        cls, filesystem: fs.FileSystem, path: str, offset: int, size: int
    ) -> Segment:
        """Open a segment without decoding it. Local files are memory-mapped, so only accessed pages are read."""
        with (
            pa.memory_map(path)
            if filesystem.type_name == "local"
            else filesystem.open_input_file(path)
        ) as file:
            file.seek(offset)
            buffer = memoryview(file.read_buffer(size))
        if len(buffer) != size or bytes(buffer[:8]) != _MAGIC:
            raise ValueError(
                f"{path} holds no whole segment of tokens at byte {offset}"
            )
        words = np.frombuffer(buffer, "<i8")
        n_docs = words[1]
        ids, null_mask, offsets, codes = np.split(
            words[2:], [n_docs, 2 * n_docs, 3 * n_docs + 1]
        )
        return cls(
            pa.array(ids, mask=null_mask > 0),
            offsets,
            addressable_codes.DirectlyAddressableCodes(codes.data),
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    eos_id: int,
    *,
    segment_bytes: int = SEGMENT_BYTES,
) -> TokenFiles:
    """Tokenize each text, append ``eos_id`` and write a new dataset to ``folder``, sorted by ``doc_id``.

    Null ids sort last. Rows with duplicate ids are all written, ordered by text hash. Null or empty text produces
    only ``eos_id``, empty input gives an empty dataset, and other columns are not read. Each segment holds about
    ``segment_bytes`` of text, and documents are never split across segments.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token dataset")
    location = StorageLocation.at(spark, f"{folder}/tokens")

    def encode_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, int, int]]:
        for batch in batches:
            texts = ByteStringArray.of(batch["text"])
            for rows in iter_batch_slices(texts.offsets, segment_bytes):
                tokens, offsets = encoder.encode(texts[rows])
                tokens = np.insert(tokens, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                yield Segment.encode(batch["doc_id"][rows], offsets, tokens), len(
                    offsets
                ) - 1, len(tokens)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:07d}-{uuid.uuid4().hex}.dac"
        start = 0
        filesystem, root = location.open()
        with filesystem.open_output_stream(
            f"{root}/{file_name}", compression=None
        ) as file:
            for payload, n_docs, n_tokens in encode_segments(batches):
                entry = {
                    "task": partition_id,
                    "file": file_name,
                    "offset": file.tell(),
                    "size": len(payload),
                }
                entry |= {"start": start, "n_docs": n_docs, "n_tokens": n_tokens}
                file.write(payload)
                start += n_tokens
                yield {column: [value] for column, value in entry.items()}

    # The last sort key only reduces skew: it spreads identical rows, whose order does not matter, across tasks.
    keyed = docs.select(doc_id(), text_bytes(), spark_partition_id().alias("origin"))
    keyed = keyed.withColumn("content", xxhash64("text"))
    sorted_docs = keyed.orderBy(asc_nulls_last("doc_id"), "content", "origin").select(
        "doc_id", "text"
    )

    files.ensure_directory(spark, f"{folder}/tokens")
    metadata = ScratchDirectory(spark, "token-files").table(
        map_batches(sorted_docs, write_partition, _SEGMENT_METADATA_SCHEMA)
    )
    manifest = with_partition_offsets(metadata, col("n_tokens")).withColumn(
        "start", col("start") + col("before")
    )
    write_table(manifest.drop("task", "before"), f"{folder}/manifest")
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for a dataset written by ``write_tokens``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.manifest = spark.read.parquet(f"{folder}/manifest")
        self._address = StorageLocation.at(spark, f"{folder}/tokens")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
        location = self._address

        def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            filesystem, root = location.open()
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                segment = Segment.open(
                    filesystem,
                    f"{root}/{entry['file']}",
                    entry["offset"],
                    entry["size"],
                )
                for rows in iter_batch_slices(segment.offsets, _TOKENS_PER_BATCH):
                    offsets = segment.offsets[rows.start : rows.stop + 1]
                    ids = segment.tokens.run(offsets[0], offsets[-1]).astype(
                        ID_TYPE, copy=False
                    )
                    yield {
                        "doc_id": segment.doc_ids[rows],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ByteStringArray(
                            ids.tobytes(), ids.itemsize * (offsets - offsets[0])
                        ).to_arrow(),
                    }

        n_partitions = math.ceil(self.manifest.count() / _SEGMENTS_PER_TASK) or 1
        schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        return map_batches(
            self.manifest.repartitionByRange(n_partitions, "start"),
            read_documents,
            schema,
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` and ``doc_id`` at each distinct ``position``, dropping out-of-range positions."""
        location = self._address

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            filesystem, root = location.open()
            for batch in batches:
                boundaries = run_offsets(batch["start"].to_numpy())
                for entry, global_positions in zip(
                    batch.take(boundaries[:-1]).to_pylist(),
                    np.split(batch["position"], boundaries[1:]),
                ):
                    segment = Segment.open(
                        filesystem,
                        f"{root}/{entry['file']}",
                        entry["offset"],
                        entry["size"],
                    )
                    local_positions = global_positions - entry["start"]
                    yield {
                        "position": global_positions,
                        "token": segment.tokens.take(local_positions),
                        "doc_id": segment.doc_ids.take(
                            np.searchsorted(
                                segment.offsets, local_positions, side="right"
                            )
                            - 1
                        ),
                    }

        position = col("position")
        start = col("start")
        end = col("start") + col("n_tokens") - 1
        chunk_ids = explode(
            sequence(floor(start / _CHUNK_SIZE), floor(end / _CHUNK_SIZE))
        )
        lookups = (
            positions.select(position.cast("long"))
            .distinct()
            .withColumn("stretch", floor(position / _CHUNK_SIZE))
        )
        matched = lookups.repartition("stretch").join(
            self.manifest.withColumn("stretch", chunk_ids), "stretch"
        )
        matched = matched.filter(position.between(start, end)).sortWithinPartitions(
            "position"
        )
        return map_batches(
            matched, read_tokens, "position BIGINT, token BIGINT, doc_id BIGINT"
        )
