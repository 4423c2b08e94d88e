"""Directly addressable codes (DACs), following Brisaboa, Ladra and Navarro (2013).

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of every value,
level 1 the second chunk of the values that need one, and so on. Each level has a bitmap of continuation bits,
and a value's rank (the number of set bits before it) is its index in the next level. A rank directory
makes that lookup constant time, which allows random access without decoding neighbouring values.

The format is a sequence of little-endian 64-bit words: the number of levels, the width and count of each, and
then each level's packed chunks, bitmap and rank directory. The last level has no bitmap or directory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
# Number of bitmap words per rank directory entry.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


def choose_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk width for each level that minimises the encoded size of ``values``."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {}
    for low in reversed(range(max_bits)):
        num_values = np.count_nonzero(values >= 1 << low) if low else len(values)
        splits = [
            (
                num_values * (high - low + 1 + 1 / _BLOCK_WORDS) + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits)
        ]
        best[low] = min([(num_values * (max_bits - low), [max_bits - low]), *splits])
    return best[0][1]


def _count_chunk_words(width: int, count: int) -> int:
    """Return the words needed for the chunks, plus one of padding so an 8-byte read at any chunk stays in bounds."""
    return (width * count + 63) // 64 + 1


def _count_blocks(count: int) -> int:
    return count // _BLOCK_BITS + 1


def _pack_bits(bits: np.ndarray, num_words: int) -> np.ndarray:
    return np.frombuffer(
        np.packbits(bits, bitorder="little").tobytes().ljust(8 * num_words, b"\0"),
        _WORD_DTYPE,
    )


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers as directly addressable codes."""
    values = np.ascontiguousarray(values, "<u4")
    widths = choose_chunk_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little"
        )
        sections.append(_pack_bits(bits, _count_chunk_words(width, len(values))))
        if level < len(widths):
            values = values >> width
            has_next_chunk = values > 0
            bitmap = _pack_bits(
                has_next_chunk, _BLOCK_WORDS * _count_blocks(len(values))
            )
            block_popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1, dtype=_WORD_DTYPE)
            )
            sections += [bitmap, np.cumsum(block_popcounts) - block_popcounts]
            values = values.compress(has_next_chunk)
    return np.concatenate(
        [np.array(header, _WORD_DTYPE), *sections], dtype=_WORD_DTYPE
    ).tobytes()


@dataclass(frozen=True)
class _Level:
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            self.chunks.nbytes - 7, "<i8", self.chunks, strides=1
        )
        bit_offsets = indices * self.width
        return (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)).astype(
            np.uint32
        ) & (1 << self.width) - 1

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7) & 1).astype(
            bool
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(indices, _BLOCK_BITS)
        mask_widths = (
            (bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS))
            .clip(0, 64)
            .astype(np.uint64)
        )
        preceding_bits = self.bitmap.reshape(-1, _BLOCK_WORDS)[blocks] & (
            np.uint64(1) << mask_widths
        ) - np.uint64(1)
        return (
            self.directory[blocks] + np.bitwise_count(preceding_bits).sum(axis=1)
        ).astype(np.int64)


class DirectlyAddressableCodes:
    """Zero-copy view over the output of ``encode``. ``buffer`` may be memory-mapped."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        words = np.frombuffer(buffer, _WORD_DTYPE)
        offset = 1 + 2 * int(words[0])
        level_shapes = words[1:offset].reshape(-1, 2).tolist()
        self._size = level_shapes[0][1]
        self._levels = []
        for level, (width, count) in enumerate(level_shapes, 1):
            num_blocks = _count_blocks(count) if level < len(level_shapes) else 0
            section_ends = np.cumsum(
                [
                    _count_chunk_words(width, count),
                    _BLOCK_WORDS * num_blocks,
                    num_blocks,
                ]
            )
            self._levels.append(
                _Level(width, *np.split(words[offset:], section_ends)[:-1])
            )
            offset += section_ends[-1]

    def __len__(self) -> int:
        return self._size

    def take(self, indices: np.ndarray, depth: int = 0) -> np.ndarray:
        """Decode the values at ``indices``. Each costs one chunk read and one rank query per level."""
        level = self._levels[depth]
        values = level.chunks_at(indices)
        if depth + 1 < len(self._levels):
            continued = np.flatnonzero(level.goes_on(indices))
            values[continued] |= (
                self.take(level.rank(indices[continued]), depth + 1) << level.width
            )
        return values

    def run(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """Decode the values in ``[start, stop)``. They are contiguous, so each level needs only one rank query."""
        level = self._levels[depth]
        values = level.chunks_at(np.arange(start, stop))
        if depth + 1 < len(self._levels):
            continuation_bits = np.unpackbits(
                level.bitmap.view(np.uint8)[start // 8 : stop // 8 + 1],
                bitorder="little",
            )
            continued = np.flatnonzero(
                continuation_bits[start % 8 :][: stop - start].view(bool)
            )
            next_start = int(level.rank(np.array([start]))[0])
            values[continued] |= (
                self.run(next_start, next_start + len(continued), depth + 1)
                << level.width
            )
        return values
