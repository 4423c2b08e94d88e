"""Build a frequency-ranked vocabulary and encode a corpus as token ids.

Text is split on ASCII whitespace with A-Z lowercased, and followed by one end-of-document token,
represented as the empty string. The vocabulary is joined as a table and never broadcast.
Documents are processed in blocks of a few megabytes, and each block looks up each distinct word only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    shiftleft,
)

from racelake.llm.arrays import lengths_to_offsets, iter_batch_slices
from racelake.llm.frames import doc_id, with_row_index
from racelake.llm.packed_rows import pack_columns, unpack_columns
from racelake.llm.texts import (
    BATCH_BYTES,
    ColumnBatch,
    ByteStringArray,
    map_batches,
    text_bytes,
)
from racelake.sources.scratch import WIDE_ROW_PARQUET_OPTIONS, ScratchDirectory

# A word's vocabulary id and block-local code are packed into one long, with the code in this many low bits.
_CODE_BITS = 28
_DOCUMENT_FIELDS = "first_doc BIGINT, doc_id ARRAY<BIGINT>, training ARRAY<BOOLEAN>, n_tokens ARRAY<BIGINT>"


@dataclass(frozen=True)
class TokenFrequencies:
    """Run-length encoded training counts per token id. Ids are ordered by descending frequency.

    Run ``i`` covers ``sizes[i]`` ids with count ``counts[i]``. The last run has count 0 and is for unknown words.
    A corpus of N tokens produces at most sqrt(2 N) runs.
    """

    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> TokenFrequencies:
        """Build the frequencies from the output of ``learn_vocabulary``."""
        runs = (
            vocabulary.groupBy("count")
            .agg(count("*").alias("size"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        return cls(
            np.append(runs["count"].to_numpy(), 0),
            np.append(runs["size"].to_numpy(), 0),
        )

    @property
    def words(self) -> int:
        """The vocabulary size, which is also the id assigned to unknown tokens."""
        return int(self.sizes.sum())

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts @ self.sizes)

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[
            np.searchsorted(lengths_to_offsets(self.sizes[:-1]), ids, side="right") - 1
        ]


def split_into_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize and dictionary-encode documents, returning one row per block.

    Each row holds the block's documents, each distinct ``word`` with its training ``count``, and the token ``codes``.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            texts = ByteStringArray.of(batch["text"])
            for rows in iter_batch_slices(texts.offsets, BATCH_BYTES * 5 // 4):
                words, offsets = texts[rows].lower().words()
                tokens = ByteStringArray(
                    words.data,
                    np.insert(words.offsets, offsets[1:], words.offsets[offsets[1:]]),
                )
                encoded = tokens.to_arrow().dictionary_encode()
                lengths = np.diff(offsets) + 1
                codes = encoded.indices.to_numpy().astype(np.int64)
                train_mask = batch["training"][rows].to_numpy(zero_copy_only=False)
                yield {
                    "first_doc": batch["doc"][rows][:1],
                    "doc_id": _to_single_list_array(batch["doc_id"][rows]),
                    "training": [train_mask],
                    "n_tokens": [lengths],
                    "word": _to_single_list_array(encoded.dictionary.cast(pa.binary())),
                    "count": [
                        np.bincount(
                            codes[np.repeat(train_mask, lengths)],
                            minlength=len(encoded.dictionary),
                        )
                    ],
                    "codes": [pack_columns(codes[None])],
                }

    training_flag = coalesce(is_training, lit(False)).alias("training")
    rows = docs.select(
        doc_id(),
        text_bytes(),
        training_flag,
        monotonically_increasing_id().alias("doc"),
    )
    return map_batches(
        rows,
        tokenize,
        f"{_DOCUMENT_FIELDS}, word ARRAY<BINARY>, count ARRAY<BIGINT>, codes BINARY",
    )


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def learn_vocabulary(blocks: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return each training ``word`` with its ``count`` and ``id``, starting at 0 for the most frequent."""
    counts = blocks.select(inline(arrays_zip("word", "count"))).filter("count > 0")
    totals = scratch.table(counts.groupBy("word").agg(F.sum("count").alias("count")))
    vocabulary = with_row_index(totals, scratch, "id", desc("count"), "word")
    scratch.drop(totals)
    return vocabulary


def encode_blocks(
    blocks: DataFrame,
    vocabulary: DataFrame,
    frequencies: TokenFrequencies,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Map each block's local codes to vocabulary ids in ``tokens``, and add per-document unigram statistics.

    ``n_known`` counts the in-vocabulary tokens, and ``base_score`` is the log10 probability under a unigram
    model with add-one smoothing and one extra entry shared by all unknown words.
    """
    block_words = blocks.select(
        "first_doc", posexplode_outer("word").alias("code", "word")
    )
    entry = shiftleft("id", _CODE_BITS) + col("code")
    matched = block_words.join(vocabulary.hint("shuffle_hash"), "word")
    id_lookup = scratch.table(
        matched.groupBy("first_doc").agg(collect_list(entry).alias("ids")),
        WIDE_ROW_PARQUET_OPTIONS,
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for block in iter_blocks(batches):
            (codes,), entries = (
                unpack_columns(block["codes"][0].as_py()),
                block["ids"].flatten().to_numpy(),
            )
            ids = np.full(codes.max() + 1, frequencies.words)
            ids[entries % (1 << _CODE_BITS)] = entries >> _CODE_BITS
            counts = frequencies[ids]
            doc_starts = lengths_to_offsets(block["n_tokens"].flatten().to_numpy())[:-1]
            log_probs = np.log10(
                (counts + 1) / (frequencies.tokens + frequencies.words + 1)
            )
            yield {
                **{name: block[name] for name in block.schema.names},
                "n_known": [
                    np.add.reduceat((counts > 0)[codes], doc_starts, dtype=np.int64)
                ],
                "base_score": [np.add.reduceat(log_probs[codes], doc_starts)],
                "tokens": [pack_columns(ids[codes][None])],
            }

    blocks_with_ids = blocks.drop("word", "count").join(
        id_lookup.hint("merge"), "first_doc", "left"
    )
    schema = f"{_DOCUMENT_FIELDS}, n_known ARRAY<BIGINT>, base_score ARRAY<DOUBLE>, tokens BINARY"
    encoded = scratch.table(
        map_batches(blocks_with_ids, encode, schema), WIDE_ROW_PARQUET_OPTIONS
    )
    scratch.drop(id_lookup)
    return encoded


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block as a single-row record batch."""
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))
