"""Split and hash the words of many texts at once with numpy.

A text is handled as its UTF-8 bytes.  All word classes used here treat every
byte of a non-ASCII character alike, so splitting bytes and splitting
characters give the same words.  Hashes are 64-bit: two different words or
n-grams share one with a chance of about n^2 / 2^65 over n distinct values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Everything but space, tab, newline, vertical tab, form feed and carriage return.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Digits, lower-case ASCII letters and all non-ASCII characters.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

_BASE = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the input moves every bit of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64, for exponents below ``n``."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * PIECE_BYTES)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = tuple(made)
    return _powers[0][:n], _powers[1][:n]


def rolling(data: np.ndarray) -> np.ndarray:
    """Running hash sums: ``span_hash(rolling(data), s, e)`` identifies the bytes from s to e."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of consecutive texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are those from ``first[i]`` to ``first[i + 1]``; ``hashes`` has one
    value for each word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kept: np.ndarray):
        self.data, self.offsets = LOWER[data], offsets
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kept[self.data]
        starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        starts[filled] = inside[1:-1][filled]  # a word never runs on into the next text
        before = filled[filled > 0] - 1
        ends[before] = inside[1:-1][before]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(self.starts):  # a hash does not depend on the place, so a long text needs no sums over all of it
            begin = self.starts[at]
            last = max(at + 1, int(np.searchsorted(self.ends, begin + PIECE_BYTES, "right")))
            sums = rolling(self.data[begin:self.ends[last - 1]])
            self.hashes[at:last] = span_hash(sums, self.starts[at:last] - begin, self.ends[at:last] - begin)
            at = last

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about ``size`` bytes.

    Yields the first and last-plus-one row, the bytes, and the offsets of the
    texts in them.  Null texts count as empty.  A text longer than ``size``
    comes alone and whole.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        last = min(last, len(texts))
        yield row, last, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the number of the word each starts at."""
    h = words.hashes
    if len(h) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(len(h) - n + 1, np.uint64)
    for k in range(n):
        value = value * np.uint64(_BASE) + h[k:len(h) - n + 1 + k]
    room = np.repeat(words.first[1:], words.counts)[:len(value)]  # where the text of each word ends
    at = np.flatnonzero(np.arange(len(value)) + n <= room)
    return mix(value[at]), at


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; much faster on 64-bit hashes than ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and for each value its place among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.diff(ordered, prepend=~ordered[:1]) != 0
    index = np.empty(len(values), np.int64)
    index[order] = np.cumsum(new) - 1
    return ordered[new], index


def tally(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``keys`` is among ``values``."""
    values = np.sort(values)
    return np.searchsorted(values, keys, "right") - np.searchsorted(values, keys)
