"""Vectorised word hashing over Arrow string columns.

All text work runs on the UTF-8 bytes of many rows at once.  Words are maximal
runs of the bytes a *word class* allows, so classes that only separate on ASCII
characters never cut a multi-byte character.  A word's 64-bit hash depends on
its bytes alone, so equal words hash equally in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
_SEED = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUE = _SEED.integers(1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_class(separators: str) -> np.ndarray:
    """A table of the bytes that belong to words: all but the given ASCII characters."""
    table = np.ones(256, dtype=bool)
    table[list(separators.encode("ascii"))] = False
    return table


#: Words separated by white space only.
SPACED = word_class(" \t\n\x0b\x0c\r")
#: Words of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = word_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


class Words(NamedTuple):
    """Words of some rows: row r has words ``offsets[r]`` to ``offsets[r + 1]``."""

    first_row: int
    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    lowered: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word, counted from ``first_row``."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def byte_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole rows in chunks of about ``CHUNK_BYTES``: first row, bytes, row offsets. NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _word_hashes(low: np.ndarray, inside: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The hash of each word, summed up over slices of a long text; a word may span several."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    if not len(starts):
        return hashes
    power = powers(int(lengths.max()) + 1)
    for begin in range(int(starts[0]), len(low), CHUNK_BYTES):
        end = min(len(low), begin + CHUNK_BYTES)
        first, last = np.searchsorted(starts, begin, side="right") - 1, np.searchsorted(starts, end)
        own = np.append(begin, starts[first + 1:last])
        place = np.arange(begin, end) - np.repeat(starts[first:last], np.diff(np.append(own, end)))
        outside = ~inside[begin:end]
        place[outside] = 0
        value = _BYTE_VALUE[low[begin:end]] * power[place]
        value[outside] = 0
        hashes[first:last] += np.add.reduceat(value, own - begin)
    return mix(hashes)


def words_of(texts: pa.Array, allowed: np.ndarray) -> Iterator[Words]:
    """Hashed words of every row, A-Z read as a-z."""
    for row, data, offsets in byte_chunks(texts):
        low = LOWER[data]
        inside = allowed[low]
        edge = np.zeros(len(low) + 1, dtype=bool)
        edge[offsets] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        starts = np.flatnonzero(begins)
        lengths = np.flatnonzero(ends) + 1 - starts
        yield Words(row, _word_hashes(low, inside, starts, lengths), np.searchsorted(starts, offsets), starts, lengths, low)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive words from each position on (fewer positions than words by n - 1)."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i, p in enumerate(powers(n)):
        out += hashes[i:i + count] * (p + np.uint64(2 * n))
    return mix(out)


def valid_grams(offsets: np.ndarray, n: int) -> np.ndarray:
    """Word positions where ``n`` words follow within the same row."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(np.arange(offsets[0], offsets[-1]) + n <= ends)
