"""Detect benchmark contamination in training documents using suffix arrays over the training text.

Each corpus partition is processed in shards of a few megabytes. A word-level suffix array is built per shard,
and every suffix of every benchmark item is looked up in it by binary search. Corpus text is never shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``benchmark``
has ``item_id`` and ``text`` columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    col,
    concat,
    floor,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from racelake.llm.arrays import (
    SPANS_TYPE,
    merge_spans,
    concat_ranges,
    run_start_mask,
    iter_batch_slices,
    to_span_lists,
)
from racelake.llm.frames import doc_id, with_partition_offsets
from racelake.llm.texts import (
    ColumnBatch,
    ByteStringArray,
    map_batches,
    apply_text_udf,
    text_bytes,
)
from racelake.operators.rows import union_all
from racelake.runtime import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NO_SYMBOL = -1
_CONTAMINATION_SCHEMA = f"n_words BIGINT, spans {SPANS_TYPE}, item_ids ARRAY<STRING>, longest BIGINT, longest_at BIGINT"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the benchmark overlap for each row of ``docs``.

    A match is ``window`` or more consecutive words of an item, or all words of a shorter item. The result has
    ``doc_id``, ``n_words``, the matched word ``spans`` and their total length ``n_hit``, the sorted ``item_ids``
    as strings, and the length and start position of the ``longest`` match (0 and null if there is none; ties go
    to the earliest). Items without words never match. Items with a null id match but are omitted from ``item_ids``.

    Null text has no words, duplicate documents each get an output row, and duplicate items count once. Empty ``docs``
    produces no rows, an empty benchmark produces no matches, and other columns are not read.
    """
    annotated = _with_contamination(
        docs.select(doc_id(), "text"), benchmark, window, shard_bytes, block_bytes
    )
    n_hit = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return annotated.select("doc_id", "found.*", n_hit.alias("n_hit"))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` finds no match, preserving all columns."""
    annotated = _with_contamination(
        docs.select("text", struct("*").alias("row")),
        benchmark,
        window,
        shard_bytes,
        block_bytes,
    )
    return annotated.filter(col("found.longest").eqNullSafe(0)).select("row.*")


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the longest exact match in ``docs`` for each suffix of each benchmark item.

    ``item_id`` and ``item_start`` identify the suffix; ``length``, ``doc_id`` and ``doc_start`` describe the match.
    Positions and lengths are in words. Ties are broken by lowest id (nulls first), then earliest start. Suffixes
    whose first word is not in the corpus are omitted, so null texts add no rows and the result is empty if either
    input is. Duplicate rows count once, and other columns are not read.
    """
    block_matches = []
    for block in split_benchmark(benchmark, block_bytes):
        broadcast_items = _broadcast_block(block)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
            broadcast_items: Broadcast = broadcast_items,
        ) -> Iterator[ColumnBatch]:
            for batch in batches:
                batch = batch.sort_by("doc_id", null_placement="at_start")
                texts = ByteStringArray.of(batch["text"])
                for shard_slice in iter_batch_slices(texts.offsets, shard_bytes):
                    yield _find_longest_in_shard(
                        texts[shard_slice],
                        batch["doc_id"][shard_slice],
                        _BenchmarkBlock(*broadcast_items.value),
                    )

        schema = "item_id STRING, item_start BIGINT, length BIGINT, doc_id BIGINT, doc_start BIGINT"
        block_matches.append(
            materialize(
                _keep_longest_match(
                    map_batches(
                        docs.select(doc_id(), text_bytes()), search_partition, schema
                    )
                )
            )
        )
        broadcast_items.destroy()
    return _keep_longest_match(union_all(block_matches))


def _keep_longest_match(matches: DataFrame) -> DataFrame:
    match = struct("length", "doc_id", "doc_start")
    best_match = min_by(match, struct(-col("length"), "doc_id", "doc_start"))
    return (
        matches.groupBy("item_id", "item_start")
        .agg(best_match.alias("best"))
        .select("item_id", "item_start", "best.*")
    )


def split_benchmark(
    benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> list[DataFrame]:
    """Split the distinct benchmark items into one or more blocks, which are broadcast one at a time.

    Items are assigned to blocks by their cumulative start offset, so even with skewed item sizes,
    a block holds less than ``block_bytes`` excluding its last item.
    """
    items = benchmark.select(col("item_id").cast("string"), text_bytes()).distinct()
    items = materialize(items.withColumn("task", spark_partition_id()))
    item_bytes = F.length("text").cast("long") + zeroifnull(octet_length("item_id"))
    start_offset = (
        col("before")
        + F.sum(item_bytes).over(Window.partitionBy("task").orderBy("item_id", "text"))
        - item_bytes
    )
    assigned_items = materialize(
        with_partition_offsets(items, item_bytes).withColumn(
            "block", floor(start_offset / block_bytes)
        )
    )
    block_ids = sorted(
        block_id for (block_id,) in assigned_items.select("block").distinct().collect()
    ) or [0]
    return [
        assigned_items.filter(col("block") == block_id).select("item_id", "text")
        for block_id in block_ids
    ]


def _broadcast_block(block: DataFrame) -> Broadcast:
    items = block.toArrow()
    words, offsets = (
        ByteStringArray.of(items["text"].combine_chunks()).lower().words(_SEPARATORS)
    )
    fields = (
        items["item_id"].combine_chunks(),
        words.to_arrow().dictionary_encode(),
        offsets,
    )
    return block.sparkSession.sparkContext.broadcast(fields)


def _with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Add the struct column ``found``, making one pass over the documents per benchmark block."""
    if window < 1:
        raise ValueError("window must be at least 1")

    def search_block(broadcast_items: Broadcast) -> Column:
        def search_shard(texts: ByteStringArray) -> pa.Array:
            return _find_contamination_in_shard(
                texts, _BenchmarkBlock(*broadcast_items.value), window
            )

        return apply_text_udf(
            docs.sparkSession, search_shard, _CONTAMINATION_SCHEMA, shard_bytes
        )

    first_block, *remaining_blocks = split_benchmark(benchmark, block_bytes)
    broadcast_items = _broadcast_block(first_block)
    docs = docs.withColumn("found", search_block(broadcast_items))
    for block in remaining_blocks:
        docs = materialize(docs)
        broadcast_items.destroy()
        broadcast_items = _broadcast_block(block)
        docs = docs.withColumn("more", search_block(broadcast_items)).withColumn(
            "found", _merge_contamination(col("found"), col("more"))
        )
    return docs


def _merge_contamination(left: Column, right: Column) -> Column:
    """Merge the contamination structs from two passes."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span.withField("stop", greatest(last_span.stop, span.stop))
        merged_spans = array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return when(span.start <= last_span.stop, merged_spans).otherwise(
            array_append(acc, span)
        )

    best_match = least(
        *(
            struct((-side.longest).alias("minus"), side.longest_at.alias("at"))
            for side in (left, right)
        )
    )
    return struct(
        left.n_words.alias("n_words"),
        aggregate(
            array_sort(concat(left.spans, right.spans)),
            array().cast(SPANS_TYPE),
            merge_span,
        ).alias("spans"),
        array_sort(array_union(left.item_ids, right.item_ids)).alias("item_ids"),
        (-best_match.minus).alias("longest"),
        best_match.at.alias("longest_at"),
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A tokenized benchmark block: item ids, the flattened words, and each item's offset into them."""

    ids: pa.Array
    words: pa.DictionaryArray
    offsets: np.ndarray

    def holding(self, suffixes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, suffixes, side="right") - 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols`` by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]

    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied[key_order]]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class _ShardIndex:
    """Suffix array over a shard of documents. Each ends with a unique sentinel, so matches never span documents."""

    def __init__(self, texts: ByteStringArray) -> None:
        words, offsets = texts.lower().words(_SEPARATORS)
        encoded = words.to_arrow().dictionary_encode()
        self._vocabulary = encoded.dictionary
        sentinels = len(self._vocabulary) + np.arange(len(texts))
        self._symbols = np.insert(encoded.indices.to_numpy(), offsets[1:], sentinels)
        self.offsets = offsets + np.arange(len(offsets))
        self.order = build_suffix_array(self._symbols)

    def holding(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def matches(
        self, items: _BenchmarkBlock
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match length from 1, with the item suffixes that still match and their suffix array ranges."""
        word_to_symbol = (
            pc.index_in(items.words.dictionary, self._vocabulary)
            .fill_null(_NO_SYMBOL)
            .to_numpy()
        )
        pattern = word_to_symbol[items.words.indices.to_numpy()]
        item_stops = np.repeat(items.offsets[1:], np.diff(items.offsets))
        suffixes = np.flatnonzero(pattern != _NO_SYMBOL)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        length = 0
        while len(suffixes):
            target_symbols = pattern[suffixes + length]
            low = self._bisect(low, high, length, target_symbols)
            high = self._bisect(low, high, length, target_symbols + 1)
            length += 1
            matched = low < high
            yield length, suffixes[matched], low[matched], high[matched]
            matched &= suffixes + length < item_stops[suffixes]
            suffixes = suffixes[matched]
            low = low[matched]
            high = high[matched]

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, target_symbols: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each range whose suffix has a symbol >= the target at ``depth``."""
        low, high = low.copy(), high.copy()
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) >> 1
            is_less = self._symbols[self.order[middle] + depth] < target_symbols[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low


def _find_contamination_in_shard(
    texts: ByteStringArray, items: _BenchmarkBlock, window: int
) -> pa.Array:
    shard = _ShardIndex(texts)
    item_lengths = np.diff(items.offsets)
    min_lengths = np.full(len(items.words), window)
    min_lengths[items.offsets[:-1][item_lengths > 0]] = np.minimum(
        item_lengths[item_lengths > 0], window
    )

    # Track the longest match starting at each position, and the items matching each suffix array range.
    match_lengths = np.zeros(len(shard.order), np.int64)
    item_ids_by_range: dict[tuple[int, int], set[str]] = defaultdict(set)
    for length, suffixes, low, high in shard.matches(items):
        meets_min_length = min_lengths[suffixes] <= length
        unique_lows, first_indices = np.unique(low[meets_min_length], return_index=True)
        match_lengths[
            shard.order[
                concat_ranges(
                    unique_lows, high[meets_min_length][first_indices] - unique_lows
                )
            ]
        ] = length
        is_new_match = min_lengths[suffixes] == length
        ids = items.ids.take(items.holding(suffixes[is_new_match])).to_pylist()
        for match_range, item_id in zip(
            zip(low[is_new_match].tolist(), high[is_new_match].tolist()), ids
        ):
            item_ids_by_range[match_range].add(item_id)

    item_ids_by_doc: list[set[str]] = [set() for _ in range(len(texts))]
    for (low, high), ids in item_ids_by_range.items():
        for doc_index in set(shard.holding(shard.order[low:high]).tolist()):
            item_ids_by_doc[doc_index] |= ids

    starts = np.flatnonzero(match_lengths)
    longest = np.maximum.reduceat(match_lengths, shard.offsets[:-1])
    longest_starts = np.append(
        starts[match_lengths[starts] == longest[shard.holding(starts)]],
        len(match_lengths),
    )
    longest_at = (
        longest_starts[np.searchsorted(longest_starts, shard.offsets[:-1])]
        - shard.offsets[:-1]
    )
    fields = {
        "n_words": pa.array(np.diff(shard.offsets) - 1),
        "spans": to_span_lists(
            *merge_spans(starts, starts + match_lengths[starts]), shard.offsets
        ),
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids_by_doc], pa.list_(pa.string())
        ),
        "longest": pa.array(longest),
        "longest_at": pa.array(longest_at, mask=longest == 0),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _find_longest_in_shard(
    texts: ByteStringArray, doc_ids: pa.Array, items: _BenchmarkBlock
) -> ColumnBatch:
    shard = _ShardIndex(texts)
    lengths, lows, highs = np.zeros((3, len(items.words)), np.int64)
    for length, suffixes, low, high in shard.matches(items):
        lengths[suffixes], lows[suffixes], highs[suffixes] = length, low, high
    suffixes = np.flatnonzero(lengths)
    unique_ranges, range_indices = np.unique(
        np.column_stack([lows, highs])[suffixes], axis=0, return_inverse=True
    )
    positions = np.minimum.reduceat(np.append(shard.order, 0), unique_ranges.ravel())[
        ::2
    ][range_indices]
    item_indices = items.holding(suffixes)
    doc_indices = shard.holding(positions)
    return {
        "item_id": items.ids.take(item_indices),
        "item_start": suffixes - items.offsets[item_indices],
        "length": lengths[suffixes],
        "doc_id": doc_ids.take(doc_indices),
        "doc_start": positions - shard.offsets[doc_indices],
    }
