"""Words, hashed words and word shingles of whole Arrow text columns, as numpy arrays.

Text is handled as the UTF-8 buffer that Arrow already holds, so no Python string is made per word: a word's
hash is a difference of prefix sums of a polynomial over its bytes, modulo 2**64, then mixed.  All operators
that need words share these functions, and so agree on what a word is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE = 1 << 20  # bytes hashed at once, to keep the 8-byte intermediates in cache
SHINGLE = 5
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Bytes that separate words: ASCII white space, or (for LETTERS) everything in ASCII but letters and digits.
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Powers of the base and of its inverse, grown when a single word needs more than a piece."""

    power = inverse = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.power) < n:
            cls.power, cls.inverse = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        return cls.power, cls.inverse


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows in them; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES):
    """Start and end byte of every word, and for each row (plus one) the index of its first word."""
    solid = ~separators[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]  # a row's edge also parts words
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return starts, stops, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, letters: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of each word; ``letters`` maps bytes first, by default A-Z to a-z."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, origin + PIECE)))
        size = int(stops[last - 1] - origin)
        power, inverse = _Tables.upto(max(size, PIECE) + 1)
        terms = letters[data[origin:origin + size]].astype(np.uint64)
        terms += np.uint64(1)
        terms *= power[:size]
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(terms, out=sums[1:])
        at = starts[first:last] - origin
        out[first:last] = (sums[stops[first:last] - origin] - sums[at]) * inverse[at]
        first = last
    return mix(out)


def hashed_words(column: pa.Array, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a text column and, for each row (plus one), the index of its first word."""
    data, offsets = text_buffer(column)
    starts, stops, first = word_bounds(data, offsets, separators)
    return word_hashes(data, starts, stops), first


def shingles(words: np.ndarray, first: np.ndarray, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, row by row; a shorter text is one shingle, an empty one none."""
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):  # fill up with a word that no text has
        lacking = width - count[short]
        words = np.insert(words, np.repeat(first[short + 1], lacking), np.uint64(0))
        count = count.copy()
        count[short] = width
        first = np.concatenate([[0], np.cumsum(count)])
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(first), dtype=np.int64)
    n = len(words) - width + 1
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        runs *= np.uint64(_BASE)
        runs += words[k:k + n]
    keep = np.ones(n, dtype=bool)
    for k in range(1, width):  # runs that would reach into the next row
        edge = first[1:-1] - k
        keep[edge[(edge >= 0) & (edge < n)]] = False
    per_row = np.maximum(count - width + 1, 0)
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(per_row)])


def distinct_per_row(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values of each row, how often each occurs, and the rows' new first indexes."""
    if not len(values):
        return values, np.zeros(0, dtype=np.int64), np.zeros(len(first), dtype=np.int64)
    out = values.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        out[a:b].sort()
    new = np.ones(len(out), dtype=bool)
    new[1:] = out[1:] != out[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    at = np.flatnonzero(new)
    return out[at], np.diff(np.append(at, len(out))), np.searchsorted(at, first)


def portions(batch: pa.RecordBatch, column: str = "text", size: int = 4 << 20):
    """Cut a batch into runs of rows with about ``size`` bytes of text, at least one row each, to bound memory."""
    if not batch.num_rows:
        return
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto
