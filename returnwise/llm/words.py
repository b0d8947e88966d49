"""Hashing of the words in Arrow text columns, a few vectorised passes per slice of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_MIX = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Bytes that separate words: the ASCII blanks, or every ASCII byte but letters and digits.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
MARKS = np.zeros(256, bool)
MARKS[:128] = [not chr(c).isalnum() for c in range(128)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the offsets of the texts in it; a null text is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    buf = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return buf, at - at[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def scramble(h: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, so that every bit depends on all."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(buf: np.ndarray, offsets: np.ndarray, separators: np.ndarray,
               head: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, with A-Z lower-cased, and how many words each text has.

    With ``head``, only the first so many bytes of each word count.
    """
    n = len(offsets) - 1
    inside = ~separators[buf]
    if not inside.any():
        return np.zeros(0, np.uint64), np.zeros(n, np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    place = np.cumsum(inside) - 1
    starts = np.flatnonzero(begins)
    first = place[starts]
    chars = LOWER[buf[inside]]
    lengths = np.diff(np.append(first, len(chars)))
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    step = np.arange(len(chars)) - np.repeat(first, lengths)
    values = _MIX[chars] * powers[step]
    if head:
        values[step >= head] = 0
    hashes = scramble(np.add.reduceat(values, first))
    return hashes, np.diff(np.searchsorted(starts, offsets))
