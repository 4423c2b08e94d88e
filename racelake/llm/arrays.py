"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def iter_batch_slices(offsets: np.ndarray, max_length: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most ``max_length``. An oversized segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_length, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans. The input must be sorted by start."""
    running_max_stop = np.maximum.accumulate(stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > running_max_stop[:-1]
    return starts[is_new_span], running_max_stop[np.roll(is_new_span, -1)]


def to_span_lists(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted spans by the segments that ``offsets`` delimits, with positions relative to each segment's start."""
    list_offsets = np.searchsorted(starts, offsets)
    segment_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - segment_starts, stops - segment_starts], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(list_offsets, spans)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash that distributes 64-bit values uniformly."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that no key spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
