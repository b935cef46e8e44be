"""Words of whole texts as 64-bit hashes, computed on the bytes of Arrow columns.

Texts stay in the buffers Spark hands over; words are found and hashed with
numpy over all texts of a block at once, so no Python string is made per word.
A block holds a few megabytes of text, or one longer text on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class TextBlock:
    """Consecutive rows of a text column: row ``i`` has ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, most_rows: int | None = None) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``block_bytes``, and ``most_rows`` at most; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        end = min(max(end, start + 1), len(column), start + (most_rows or len(column)))
        yield TextBlock(start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
        start = end


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_powers = {}


def power_table(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.ones(1, np.uint64)
        while len(table) < n:
            step = np.uint64(pow(base, len(table), 1 << 64))
            table = np.concatenate([table, table * step])
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = table
    return table


def word_spans(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per row the index of its first word (rows + 1 values)."""
    solid = ~_IS_SPACE[block.data]
    edge = np.empty(len(solid) + 1, bool)
    edge[0], edge[-1] = bool(len(solid)) and solid[0], bool(len(solid)) and solid[-1]
    np.not_equal(solid[1:], solid[:-1], out=edge[1:-1])
    # A text that ends without a space must not run into the next one.
    cuts = np.unique(block.offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(solid))]
    joined = cuts[solid[cuts] & solid[cuts - 1]]
    marks = np.flatnonzero(edge)
    if len(joined):
        marks = np.sort(np.concatenate([marks, joined, joined]))
    starts, ends = marks[0::2], marks[1::2]
    return starts, ends, np.searchsorted(starts, block.offsets)


def word_hashes(block: TextBlock, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and per row the index of its first word.

    Words are runs of bytes other than space and the five control characters
    from tab to carriage return; ``lower`` maps A-Z to a-z first.
    """
    starts, ends, first = word_spans(block)
    if not len(starts):
        return np.empty(0, np.uint64), first
    n = len(block.data)
    letters = (LOWER[block.data] if lower else block.data).astype(np.uint64)
    letters += np.uint64(1)
    letters *= power_table(_BASE, n)[:n]
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(letters, out=total[1:])
    inverse = power_table(pow(_BASE, -1, 1 << 64), n)
    return mix((total[ends] - total[starts]) * inverse[starts]), first
