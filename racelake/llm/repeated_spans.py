"""Exact substring deduplication: remove every repeated span in a corpus using a sparse, partitioned suffix array.

A *window* is any ``min_length`` consecutive bytes of a document. Its *anchor* is its minimizer: the substring of a
fixed, shorter length with the smallest hash. The anchor depends only on the window's bytes, so equal windows have the
same anchor at the same offset. Adjacent windows usually share an anchor, and together they form a *segment* (the
``piece`` column).

1. Scan the texts once. A text with an exact duplicate is repeated in full, and only one copy is searched.
2. Shuffle only the anchor hashes and positions at first, as packed blocks. A segment whose anchor is unique cannot
   contain a repeat. The other segments are extracted, partitioned by anchor and deduplicated.
3. Sort the suffixes that start at the anchors, and the reversed prefixes that end at them. Two segments share a
   window if their combined forward and backward match is long enough.
4. Salt skewed anchors, which have too many segments for one task, across several tasks, then search their distinct
   segments again. If an anchor is still skewed, lengthen it to split its segments into smaller groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from racelake.llm.arrays import (
    SPANS_TYPE,
    merge_spans,
    lengths_to_offsets,
    run_start_mask,
    run_offsets,
    to_span_lists,
    rebatch_by_key,
)
from racelake.llm.frames import KEY_TYPE, document_key, with_join_hint
from racelake.llm.hashed_suffixes import (
    HASH_BASE,
    compute_powers,
    compute_prefix_hashes,
    sort_suffixes,
)
from racelake.llm.packed_rows import (
    PAYLOAD_SCHEMA,
    ShardRouter,
    group_by_shard,
    iter_unpacked_batches,
    hash_rows,
)
from racelake.llm.texts import ColumnBatch, ByteStringArray, map_batches, text_bytes
from racelake.operators.rows import skew_join, union_all
from racelake.sources.scratch import ScratchDirectory

MIN_LENGTH = 200
SKEW_THRESHOLD = 16_384

# Number of windows scanned per chunk, small enough to keep the hashes in the CPU cache.
_SCAN_CHUNK_SIZE = 1 << 15
# Each time an anchor is lengthened, its number of possible offsets within a window is divided by this factor.
_NARROWING_FACTOR = 4
_SEGMENTS_PER_BATCH = 10_000
_ANCHORS_PER_SHARD = 1 << 19

# A document's segment metadata is serialised into a single binary value, as records of these dtypes.
_LOCATION_FIELDS = [("start", "<i4"), ("size", "<i4"), ("lead", "<i4")]
_SEGMENT_DTYPE = np.dtype([("anchor", "<i8"), *_LOCATION_FIELDS])
_SHARED_SEGMENT_DTYPE = np.dtype(
    [("anchor", "<i8"), *_LOCATION_FIELDS, ("crowded", "?")]
)
_SPAN_DTYPE = np.dtype([("start", "<i4"), ("stop", "<i4")])
_SHARED_SEGMENT_SCHEMA = (
    "owner BIGINT, anchor BIGINT, start INT, size INT, lead INT, crowded BOOLEAN"
)


def remove_repeated_spans(
    docs_df: DataFrame,
    min_length: int = MIN_LENGTH,
    *,
    crowded_pieces: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs elsewhere, in any document.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets, and the ``kept``
    bytes, which may start or end mid-character. All occurrences are removed, including overlapping ones, so a
    duplicated row loses its entire text unless it is shorter than ``min_length``. Matches never cross document
    boundaries. Null text is treated as empty, null ids are preserved, empty input gives empty output, and other
    columns are not read.

    ``crowded_pieces`` is the skew threshold: roughly the most segments that one task sorts for a single anchor. It
    does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    scratch = ScratchDirectory(docs_df.sparkSession, "repeated-spans")
    texts_df = docs_df.select(document_key(), text_bytes())
    selector = _AnchorSelector(min_length)

    scanned_df = scratch.table(_scan(texts_df, selector))
    unique_texts_df, duplicate_spans_df = _deduplicate_texts(scanned_df, scratch)

    def join_records_to_texts(rows: DataFrame, dtype: np.dtype, how: str) -> DataFrame:
        keyed_df = _collect_records_by_owner(rows, dtype).join(
            scanned_df.select("owner", "key").hint("shuffle_hash"), "owner"
        )
        return texts_df.join(scratch.table(keyed_df).hint("shuffle_hash"), "key", how)

    shared_df = join_records_to_texts(
        _find_shared_segments(unique_texts_df, crowded_pieces),
        _SHARED_SEGMENT_DTYPE,
        "inner",
    )
    matched_df = scratch.table(_match_by_anchor(_extract_segments(shared_df), selector))
    span_dfs = [duplicate_spans_df, unique_texts_df.select("owner", inline("periodic"))]
    span_dfs.append(
        matched_df.filter("stop IS NOT NULL").select("owner", "start", "stop")
    )
    unresolved_df = matched_df.filter("stop IS NULL").drop("stop")
    segments_df = None if unresolved_df.isEmpty() else unresolved_df
    num_offsets = selector.offsets
    while segments_df is not None:
        spans_df, segments_df = _match_segments(
            segments_df, min_length, num_offsets, crowded_pieces, scratch
        )
        span_dfs.append(spans_df)
        num_offsets = math.ceil(num_offsets / _NARROWING_FACTOR)

    annotated_df = join_records_to_texts(
        union_all(span_dfs), _SPAN_DTYPE, "left"
    ).select("key.doc_id", "text", "records")
    scratch.drop(scanned_df, matched_df)
    return map_batches(
        annotated_df,
        _remove_spans,
        f"doc_id BIGINT, n_bytes BIGINT, spans {SPANS_TYPE}, kept BINARY",
    )


class _AnchorSelector:
    """Selects each window's anchor (minimizer). ``offsets`` is the number of possible anchor positions per window."""

    def __init__(self, window_size: int) -> None:
        self.window = window_size
        self.offsets = 1 << max(3 * window_size // 4, 1).bit_length() - 1

    def pieces(self, texts: ByteStringArray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of each segment's row index, anchor hash, start, window count and anchor position, in order."""
        anchor_length = self.window - self.offsets + 1
        buffer_size = _SCAN_CHUNK_SIZE + self.window
        powers = compute_powers(HASH_BASE, buffer_size)
        inverse_powers = compute_powers(
            pow(HASH_BASE, -1, 1 << 64), buffer_size
        ) * np.uint64(HASH_BASE)
        positions = np.arange(buffer_size, dtype=np.uint64)
        position_mask = np.uint64((1 << buffer_size.bit_length()) - 1)
        # Windows that start near the end of a text would cross into the next text.
        start_limits = np.maximum(
            texts.offsets[1:] - self.window + 1, texts.offsets[:-1]
        )
        boundaries = np.union1d(texts.offsets, start_limits)

        chunk_results = []
        for chunk_start in range(
            0, len(texts.data) - self.window + 1, _SCAN_CHUNK_SIZE
        ):
            prefix_hashes = compute_prefix_hashes(
                texts.codes[chunk_start : chunk_start + buffer_size - 1], powers
            )
            hashes = prefix_hashes[anchor_length:] - prefix_hashes[:-anchor_length]
            hashes *= inverse_powers[: len(hashes)]
            minimizers = hashes & ~position_mask | positions[: len(hashes)]
            for level in range(self.offsets.bit_length() - 1):
                minimizers = np.minimum(
                    minimizers[: -(1 << level)], minimizers[1 << level :]
                )
            is_start = run_start_mask(minimizers)
            is_start[
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, [chunk_start, chunk_start + len(minimizers)]
                        )
                    )
                ]
                - chunk_start
            ] = True
            starts = np.flatnonzero(is_start)
            anchor_positions = (minimizers[starts] & position_mask).astype(np.int64)
            chunk_results.append(
                (
                    hashes[anchor_positions].view(np.int64),
                    chunk_start + starts,
                    chunk_start + anchor_positions,
                )
            )
        if chunk_results:
            hashes, starts, anchor_positions = map(np.concatenate, zip(*chunk_results))
            is_distinct = run_start_mask(anchor_positions) | np.isin(starts, boundaries)
            hashes = hashes[is_distinct]
            starts = starts[is_distinct]
            anchor_positions = anchor_positions[is_distinct]
            window_counts = np.diff(starts, append=len(texts.data) - self.window + 1)
            rows = np.searchsorted(texts.offsets, starts, side="right") - 1
            in_bounds = starts < start_limits[rows]
            yield rows[in_bounds], hashes[in_bounds], starts[in_bounds], window_counts[
                in_bounds
            ], anchor_positions[in_bounds]


def _encode_records(
    columns: ColumnBatch, dtype: np.dtype, offsets: np.ndarray
) -> pa.Array:
    """Serialise ``columns`` as records, producing one binary value per row range between consecutive ``offsets``."""
    records = np.empty(offsets[-1], dtype)
    for name in dtype.names:
        records[name] = columns[name]
    return ByteStringArray(records.tobytes(), offsets * dtype.itemsize).to_arrow()


def _decode_records(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise a binary column, returning each record's row index and the records. Nulls contain no records."""
    packed = ByteStringArray.of(column.fill_null(b""))
    rows = np.repeat(np.arange(len(packed)), np.diff(packed.offsets) // dtype.itemsize)
    return rows, np.frombuffer(packed.data, dtype)


def _collect_records_by_owner(rows: DataFrame, dtype: np.dtype) -> DataFrame:
    """Group rows by ``owner`` and serialise each group into a binary ``records`` value."""

    def encode_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in rebatch_by_key(batches, "owner"):
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.column_names
            }
            offsets = run_offsets(columns["owner"])
            yield {
                "owner": columns["owner"][offsets[:-1]],
                "records": _encode_records(columns, dtype, offsets),
            }

    partitioned_df = (
        rows.select("owner", *dtype.names)
        .repartition("owner")
        .sortWithinPartitions("owner")
    )
    return map_batches(partitioned_df, encode_groups, "owner BIGINT, records BINARY")


def _iter_substrings(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[bytes]:
    return map(data.__getitem__, map(slice, starts.tolist(), (starts + sizes).tolist()))


def _scan(texts_df: DataFrame, selector: _AnchorSelector) -> DataFrame:
    """Return a surrogate key (``owner``), ``digest`` and segment ``records`` for each text at least one window long.

    Consecutive identical segments are recorded once. The whole range they cover is repeated, and is returned in
    ``periodic``.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            texts = ByteStringArray.of(batch["text"])
            for (
                rows,
                hashes,
                starts,
                window_counts,
                anchor_positions,
            ) in selector.pieces(texts):
                sizes, is_run_start = (
                    window_counts + selector.window - 1,
                    run_start_mask(hashes) | run_start_mask(rows),
                )
                candidates = np.flatnonzero(~is_run_start)
                for chunk_start in range(0, len(candidates), _SEGMENTS_PER_BATCH):
                    chunk = candidates[chunk_start : chunk_start + _SEGMENTS_PER_BATCH]
                    pairs = (
                        _iter_substrings(texts.data, starts[indices], sizes[indices])
                        for indices in (chunk - 1, chunk)
                    )
                    is_run_start[chunk] = np.fromiter(map(bytes.__ne__, *pairs), bool)
                run_firsts = np.flatnonzero(is_run_start)
                run_lasts = np.flatnonzero(np.roll(is_run_start, -1))
                offsets = np.searchsorted(starts[run_firsts], texts.offsets)
                is_periodic = run_firsts < run_lasts
                segments = {
                    "anchor": hashes[run_firsts],
                    "start": starts[run_firsts] - texts.offsets[rows[run_firsts]],
                    "size": sizes[run_firsts],
                    "lead": anchor_positions[run_firsts] - starts[run_firsts],
                }
                yield {
                    "key": batch["key"],
                    "digest": batch["digest"],
                    "n_bytes": np.diff(texts.offsets),
                    "n_pieces": np.diff(offsets),
                    "records": _encode_records(segments, _SEGMENT_DTYPE, offsets),
                    "periodic": to_span_lists(
                        starts[run_firsts[is_periodic]],
                        (starts + sizes)[run_lasts[is_periodic]],
                        texts.offsets,
                    ),
                }

    eligible_df = texts_df.filter(F.length("text") >= selector.window).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    schema = f"key {KEY_TYPE}, digest BINARY, n_bytes BIGINT, n_pieces BIGINT, records BINARY, periodic {SPANS_TYPE}"
    return map_batches(eligible_df, scan_batches, schema).withColumn(
        "owner", monotonically_increasing_id()
    )


def _deduplicate_texts(
    scanned_df: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return one scanned row per distinct text, and a full-length span for each document with a duplicated text."""
    groups_df = scanned_df.groupBy("digest").agg(
        F.min("owner").alias("original"), count("*").alias("count")
    )
    members_df = skew_join(scanned_df, groups_df.filter("count > 1"), "digest")
    members_df = scratch.table(members_df.select("owner", "key", "n_bytes", "original"))
    duplicates_df = members_df.filter("owner != original").select("owner")
    # Spans are joined back to documents on key, so among fully duplicated rows only the first may have spans.
    full_spans_df = members_df.groupBy("key").agg(
        F.min("owner").alias("owner"), F.min("n_bytes").alias("stop")
    )
    unique_texts_df = scanned_df.join(
        with_join_hint(duplicates_df, duplicates_df.count()), "owner", "left_anti"
    )
    return unique_texts_df, full_spans_df.select("owner", lit(0).alias("start"), "stop")


def _find_shared_segments(scanned_df: DataFrame, crowded_pieces: int) -> DataFrame:
    """Locate the segments whose anchor occurs more than once. Those with the same ``anchor`` are later sorted together.

    Skewed anchors are salted into several such groups and flagged as ``crowded``. A hash collision only causes a
    false positive, which the suffix sort then finds to be unique.
    """
    total = scanned_df.agg(F.sum("n_pieces")).first()[0] or 0
    num_shards = max(
        math.ceil(total / _ANCHORS_PER_SHARD),
        scanned_df.sparkSession.sparkContext.defaultParallelism,
    )
    router = ShardRouter(
        num_shards, lambda columns: hash_rows(columns[:1]) % num_shards
    )

    def route_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            rows, segments = _decode_records(batch["records"], _SEGMENT_DTYPE)
            owners = batch["owner"].to_numpy()[rows]
            hashes = segments["anchor"]
            is_hot = np.isin(hashes, hot_anchors)
            hashes = hashes + is_hot * (
                hash_rows(np.vstack([owners, segments["start"]])) % num_shards
            )
            yield router.parcels(
                np.vstack(
                    [
                        hashes,
                        owners,
                        segments["start"],
                        segments["size"],
                        segments["lead"],
                        is_hot,
                    ]
                )
            )

    def filter_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for _, blocks in group_by_shard(batches):
            columns = np.hstack(list(iter_unpacked_batches(blocks)))
            _, anchor_ids, counts = np.unique(
                columns[0], return_inverse=True, return_counts=True
            )
            shared_indices = np.flatnonzero(counts[anchor_ids] + columns[-1] > 1)
            columns = columns.take(shared_indices, axis=1)
            num_salts = -(-counts[anchor_ids[shared_indices]] // max(crowded_pieces, 1))
            hashes, owners, starts, sizes, leads, is_hot = columns
            yield {
                "owner": owners,
                "anchor": hashes + hash_rows(columns[:3]) % num_salts * num_shards,
                "start": starts,
                "size": sizes,
                "lead": leads,
                "crowded": (num_salts > 1) | (is_hot > 0),
            }

    hot_anchors = _find_hot_anchors(scanned_df, total)
    records_df = scanned_df.select("owner", "records")
    if num_shards > router.fan_out:
        # A multi-hop shuffle partitions blocks by payload hash, so a retried task must produce identical blocks.
        records_df = records_df.sortWithinPartitions("owner")
    packed_df = router.deliver(map_batches(records_df, route_segments, PAYLOAD_SCHEMA))
    return map_batches(
        packed_df.repartition("shard").sortWithinPartitions("shard"),
        filter_shared,
        _SHARED_SEGMENT_SCHEMA,
    )


def _find_hot_anchors(scanned_df: DataFrame, total: int) -> np.ndarray:
    """Return the anchors frequent enough to fill a shard on their own, which are then salted across all shards.

    There are fewer hot anchors than shards. Each batch reports only the anchors that exceed one shard's fraction of
    that batch, so an anchor that is not returned has at most two shards' worth of segments.
    """

    def count_frequent_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        for batch in batches:
            hashes, counts = np.unique(
                _decode_records(batch["records"], _SEGMENT_DTYPE)[1]["anchor"],
                return_counts=True,
            )
            is_frequent = counts > counts.sum() * _ANCHORS_PER_SHARD / total
            yield {"anchor": hashes[is_frequent], "count": counts[is_frequent]}

    if total <= _ANCHORS_PER_SHARD:
        return np.empty(0, np.int64)
    partial_counts_df = map_batches(
        scanned_df.select("records"),
        count_frequent_anchors,
        "anchor BIGINT, count BIGINT",
    )
    counts_df = partial_counts_df.groupBy("anchor").agg(F.sum("count").alias("count"))
    return (
        counts_df.filter(col("count") > _ANCHORS_PER_SHARD)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _extract_segments(shared_df: DataFrame) -> DataFrame:
    """Explode ``records`` into one row per segment, with its bytes sliced from ``text`` into the ``piece`` column."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            owners, first_indices = np.unique(
                batch["owner"].to_numpy(), return_index=True
            )
            texts = ByteStringArray.of(batch["text"])
            rows, records = _decode_records(
                batch["records"].take(first_indices), _SHARED_SEGMENT_DTYPE
            )
            starts = texts.offsets[first_indices[rows]] + records["start"]
            for chunk_start in range(0, len(records), _SEGMENTS_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + _SEGMENTS_PER_BATCH)
                sizes = records["size"][chunk]
                segments = ByteStringArray(
                    b"".join(_iter_substrings(texts.data, starts[chunk], sizes)),
                    lengths_to_offsets(sizes),
                )
                columns = {
                    name: records[name][chunk].copy()
                    for name in _SHARED_SEGMENT_DTYPE.names
                }
                yield {
                    "owner": owners[rows[chunk]],
                    **columns,
                    "piece": segments.to_arrow(),
                }

    return map_batches(
        shared_df.select("owner", "text", "records"),
        slice_segments,
        f"{_SHARED_SEGMENT_SCHEMA}, piece BINARY",
    ).drop("size")


def _match_by_anchor(segments_df: DataFrame, selector: _AnchorSelector) -> DataFrame:
    """Return the repeated spans within each ``anchor`` group, plus the segments that need another pass.

    The latter have a null ``stop``. They are the distinct segments of skewed anchors, which may still match a
    segment in another salted group.
    """

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            segment_ids = batch["piece"].dictionary_encode().indices.to_numpy()
            _, first_indices, counts = np.unique(
                segment_ids, return_index=True, return_counts=True
            )
            distinct_batch = batch.take(first_indices).append_column(
                "count", pa.array(counts)
            )
            range_starts, range_stops = (
                bounds[segment_ids]
                for bounds in _find_repeated_ranges(
                    distinct_batch, selector.window, selector.offsets
                )
            )
            repeated_indices = np.flatnonzero(range_starts < range_stops)
            starts = batch["start"].to_numpy()
            yield {
                "owner": batch["owner"].take(repeated_indices),
                "start": (starts + range_starts)[repeated_indices],
                "stop": (starts + range_stops)[repeated_indices],
                **dict.fromkeys(("lead", "piece"), pa.nulls(len(repeated_indices))),
            }
            if unresolved := distinct_batch.filter(distinct_batch["crowded"]):
                yield {"stop": pa.nulls(len(unresolved))} | dict(
                    zip(unresolved.column_names, unresolved.columns)
                )

    partitioned_df = segments_df.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(
        partitioned_df,
        match_batches,
        "owner BIGINT, start BIGINT, stop BIGINT, lead INT, piece BINARY",
    )


def _match_segments(
    segments_df: DataFrame,
    window_size: int,
    num_offsets: int,
    crowded_pieces: int,
    scratch: ScratchDirectory,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the repeated spans for non-skewed anchors, and any segments left to search with longer anchors."""
    segments_df = segments_df.withColumn(
        "anchor",
        xxhash64(substring("piece", col("lead") + 1, window_size - num_offsets + 1)),
    )
    distinct_df = scratch.table(segments_df.groupBy("anchor", "lead", "piece").count())
    anchor_counts_df = distinct_df.groupBy("anchor").count()
    skewed_anchors_df = scratch.table(
        anchor_counts_df.filter(
            (col("count") > crowded_pieces) & lit(num_offsets > 1)
        ).select("anchor")
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            range_starts, range_stops = _find_repeated_ranges(
                batch, window_size, num_offsets
            )
            repeated_indices = np.flatnonzero(range_starts < range_stops)
            yield {
                "digest": batch["digest"].take(repeated_indices),
                "first": range_starts[repeated_indices],
                "stop": range_stops[repeated_indices],
            }

    digest = unhex(
        sha2(concat(col("lead").cast("string").cast("binary"), lit(b":"), "piece"), 256)
    )
    non_skewed_df = (
        distinct_df.join(skewed_anchors_df, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    ranges_df = map_batches(
        non_skewed_df.withColumn("digest", digest),
        match_batches,
        "digest BINARY, first BIGINT, stop BIGINT",
    )
    spans_df = scratch.table(
        segments_df.withColumn("digest", digest)
        .join(ranges_df.hint("merge"), "digest")
        .selectExpr("owner", "start + first AS start", "start + stop AS stop")
    )
    scratch.drop(distinct_df)
    if skewed_anchors_df.isEmpty():
        return spans_df, None
    unresolved_df = segments_df.join(skewed_anchors_df, "anchor", "left_semi")
    return spans_df, scratch.table(
        _lengthen_anchors(
            unresolved_df, window_size, math.ceil(num_offsets / _NARROWING_FACTOR)
        )
    )


def _lengthen_anchors(
    segments_df: DataFrame, window_size: int, num_offsets: int
) -> DataFrame:
    """Bucket each segment's windows by anchor offset, into bands of ``num_offsets`` consecutive offsets.

    Equal windows fall in the same band, and the bytes common to all windows in a band become their new anchor.
    """
    lead = col("lead")
    last_window = F.length("piece") - window_size
    bands = sequence(
        floor((lead - last_window) / num_offsets), floor(lead / num_offsets)
    )
    anchor_start = (lead - col("band") * num_offsets).cast("int")
    band_first = greatest(anchor_start - num_offsets + 1, lit(0))
    band_last = least(anchor_start, last_window)
    return segments_df.withColumn("band", explode(bands)).select(
        "owner",
        (col("start") + band_first).alias("start"),
        (anchor_start - band_first).alias("lead"),
        substring("piece", band_first + 1, band_last - band_first + window_size).alias(
            "piece"
        ),
    )


def _find_repeated_ranges(
    batch: pa.RecordBatch, window_size: int, num_offsets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each segment's first repeated window and the end of its last.

    One range per segment is enough because all of its windows overlap.
    """
    sizes = pc.binary_length(batch["piece"]).to_numpy().astype(np.int64)
    has_duplicate = batch["count"].to_numpy() > 1
    range_starts = sizes.copy()
    range_stops = np.zeros_like(sizes)
    group_offsets = run_offsets(batch["anchor"].to_numpy())
    # Skip the suffix sort for groups with a single segment, or in which every segment has an exact duplicate.
    needs_sort = (np.diff(group_offsets) > 1) & ~np.logical_and.reduceat(
        has_duplicate, group_offsets[:-1]
    )
    if len(candidates := np.flatnonzero(np.repeat(needs_sort, np.diff(group_offsets)))):
        range_starts[candidates], range_stops[candidates] = _find_shared_ranges(
            batch.take(candidates), window_size, num_offsets
        )
    return np.where(has_duplicate, 0, range_starts), np.where(
        has_duplicate, sizes, range_stops
    )


def _find_shared_ranges(
    batch: pa.RecordBatch, window_size: int, num_offsets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range covering the windows that each segment shares with a different segment in its anchor group."""
    segments = ByteStringArray.of(batch["piece"])
    group_offsets = run_offsets(batch["anchor"].to_numpy())
    leads = batch["lead"].to_numpy().astype(np.int64)
    sizes = np.diff(segments.offsets)
    anchor_positions = segments.offsets[:-1] + leads
    forward = _SuffixArray(
        *sort_suffixes(segments.codes, anchor_positions, sizes - leads, group_offsets)
    )
    backward = _SuffixArray(
        *sort_suffixes(
            segments.codes[::-1],
            len(segments.data) - anchor_positions,
            leads,
            group_offsets,
        )
    )

    range_starts = sizes.copy()
    range_stops = np.zeros_like(sizes)
    for anchor_offset in range(num_offsets):
        candidates = np.flatnonzero(
            (backward.longest >= anchor_offset)
            & (forward.longest >= window_size - anchor_offset)
        )
        window_keys = backward.classes(candidates, anchor_offset) * len(
            segments
        ) + forward.classes(candidates, window_size - anchor_offset)
        _, key_ids, key_counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        matches = candidates[key_counts[key_ids] > 1]
        range_starts[matches] = np.minimum(
            range_starts[matches], leads[matches] - anchor_offset
        )
        range_stops[matches] = np.maximum(
            range_stops[matches], leads[matches] - anchor_offset + window_size
        )
    return range_starts, range_stops


class _SuffixArray:
    """A suffix array with its longest common prefix (LCP) array. ``longest`` is each suffix's maximum LCP."""

    def __init__(self, order: np.ndarray, lcp: np.ndarray) -> None:
        self._ranks, self._shared = np.argsort(order), lcp
        self.longest = np.maximum(lcp, np.roll(lcp, -1))[self._ranks]

    def classes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return equivalence class ids, equal exactly for suffixes in a group with the same first ``length`` bytes."""
        return np.cumsum(self._shared < length)[self._ranks[suffixes]] - 1


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        texts, (rows, spans) = ByteStringArray.of(batch["text"]), _decode_records(
            batch["records"], _SPAN_DTYPE
        )
        # Pad each text by one position so that spans from adjacent texts are not merged.
        padded_offsets = texts.offsets + np.arange(len(texts) + 1)
        starts = padded_offsets[rows] + spans["start"]
        stops = padded_offsets[rows] + spans["stop"]
        order = np.argsort(starts)
        starts, stops = merge_spans(starts[order], stops[order])

        rows = np.searchsorted(padded_offsets, starts, side="right") - 1
        retained_slices = map(
            slice, [0, *(stops - rows).tolist()], [*(starts - rows).tolist(), None]
        )
        removed_before = lengths_to_offsets(stops - starts)[
            np.searchsorted(starts, padded_offsets)
        ]
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(texts.offsets),
            "spans": to_span_lists(starts, stops, padded_offsets),
            "kept": ByteStringArray(
                b"".join(map(texts.data.__getitem__, retained_slices)),
                texts.offsets - removed_before,
            ).to_arrow(),
        }
