"""Sort suffixes with merge sort, using polynomial prefix hashes for comparisons."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Base of the polynomial hash, which is computed modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15

_LcpFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def compute_powers(base: int, count: int) -> np.ndarray:
    """Return ``base ** 1`` through ``base ** count``, modulo ``2 ** 64``."""
    return np.cumprod(np.full(count, base, np.uint64))


def compute_prefix_hashes(data: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the position-weighted byte sum of every prefix of ``data``, starting with the empty prefix."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * weights[: len(data)], out=hashes[1:])
    return hashes


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_offsets: np.ndarray,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[start:start + length]`` within each group delimited by ``group_offsets``.

    Returns the sort order and each string's longest common prefix (LCP) length with its predecessor, or -1 for
    the first in a group. The order is verified by comparing adjacent strings byte by byte. If a hash collision
    corrupted it, the sort is rerun without hashes, so the result is always exact.
    """
    weights = compute_powers(base, len(data) + 1)
    hash_lcp = partial(_lcp_by_hash, compute_prefix_hashes(data, weights), weights)
    window_size = int(lengths.max(initial=0)) + 1
    padded = np.pad(data, (0, window_size))
    exact_lcp = partial(_lcp_by_scan, sliding_window_view(padded, window_size))

    def compare(
        lcp_fn: _LcpFunction, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each ``left`` string is <= its ``right`` string, and their LCP length."""
        left_starts = starts[left]
        right_starts = starts[right]
        limit = np.minimum(lengths[left], lengths[right])
        lcp = lcp_fn(left_starts, right_starts, limit)
        next_byte_is_less = padded[left_starts + lcp] < padded[right_starts + lcp]
        return (
            np.where(lcp == limit, lengths[left] <= lengths[right], next_byte_is_less),
            lcp,
        )

    index_in_group = np.arange(len(starts)) - np.repeat(
        group_offsets[:-1], np.diff(group_offsets)
    )
    non_first_indices = np.flatnonzero(index_in_group)
    lcp_array = np.full(len(starts), -1)
    for lcp_fn in (hash_lcp, exact_lcp):
        order = _merge_sort(index_in_group, partial(compare, lcp_fn))
        is_ordered, lcp_array[non_first_indices] = compare(
            exact_lcp, order[non_first_indices - 1], order[non_first_indices]
        )
        if is_ordered.all():
            break
    return order, lcp_array


def _lcp_by_hash(
    hashes: np.ndarray,
    weights: np.ndarray,
    here: np.ndarray,
    there: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """Binary search for the greatest length, up to ``limit``, at which two substrings have equal hashes."""
    # A substring's hash is scaled by the weight of its start position, so cross-multiply before comparing.
    left_scale = weights[there]
    right_scale = weights[here]
    start_diff = hashes[here] * left_scale - hashes[there] * right_scale
    lcp = np.zeros_like(limit)
    for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
        candidate = np.minimum(lcp + (1 << bit), limit)
        hashes_match = (
            hashes[here + candidate] * left_scale
            - hashes[there + candidate] * right_scale
            == start_diff
        )
        lcp = np.where(hashes_match, candidate, lcp)
    return lcp


def _lcp_by_scan(
    windows: np.ndarray, here: np.ndarray, there: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the exact LCP length of two substrings, up to ``limit``, by comparing their bytes."""
    mismatches = windows[here] != windows[there]
    mismatches[np.arange(len(limit)), limit] = True
    return mismatches.argmax(axis=1)


def _merge_sort(
    index_in_group: np.ndarray, compare: Callable[..., tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run a bottom-up merge sort on all groups at once. ``index_in_group`` is zero-based.

    Two runs are merged by binary searching the left run for each element of the right run, so the
    comparisons in each step are vectorised.
    """
    order = np.arange(len(index_in_group))
    for level in range(int(index_in_group.max(initial=0)).bit_length()):
        width = 1 << level
        in_right_run = index_in_group & width > 0
        right_indices = np.flatnonzero(in_right_run)
        left_run_starts = right_indices - index_in_group[right_indices] % (2 * width)
        low = np.zeros_like(right_indices)
        high = np.full_like(right_indices, width)
        active = np.arange(len(right_indices))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) >> 1
            left_precedes, _ = compare(
                order[left_run_starts[active] + middle], order[right_indices[active]]
            )
            low[active[left_precedes]] = middle[left_precedes] + 1
            high[active[~left_precedes]] = middle[~left_precedes]
        # Hash collisions can make comparisons inconsistent; force monotonic positions so the result is a permutation.
        low = np.maximum.accumulate(left_run_starts + low) - left_run_starts
        merged = np.full_like(order, -1)
        merged[right_indices - width + low] = order[right_indices]
        merged[merged < 0] = order[~in_right_run]
        order = merged
    return order
