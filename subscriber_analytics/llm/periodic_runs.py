"""Find stretches of a text in which the same words repeat again and again.

A run is a stretch of words in which every word equals the one ``period`` words
earlier, that no neighbouring word extends.  A run that is long enough holds two
words of a coarse grid for its period.  So it suffices to look at equal words on
these grids and to ask how far the text agrees around both, backwards and
forwards.  Such an extension compares a few words, until both places lie in a
difference cover.  From there it is a range minimum over the sorted suffixes of
the cover, and these are the only suffixes that are ever sorted.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import NOT_SPACE, Words, numbered, pieces, rolling, span_hash

#: Every difference modulo 31 is that of two of these numbers.
COVER_SIZE, COVER = 31, np.array([1, 5, 11, 24, 25, 27])
#: Pairs of words that are looked at together.
PAIRS = 1 << 20
#: Grids up to this period are laid over many texts at once.
SHARED_PERIODS = 256

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_residues = np.arange(COVER_SIZE)
_in_cover = np.isin(_residues, COVER)
_place = np.cumsum(_in_cover) - 1
_both = _in_cover[(_residues[:, None, None] + _residues) % COVER_SIZE] & _in_cover[(_residues[:, None] + _residues) % COVER_SIZE][None]
#: How many words after two places, given by their remainders, both lie in the cover.
_to_cover = _both.argmax(axis=2)


def agreeing(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, each pair up to ``most``, by comparing them."""
    most = np.broadcast_to(most, len(a))
    found = np.zeros(len(a), np.int64)
    going = np.flatnonzero(most > 0)
    while len(going):
        at = found[going]
        going = going[words[a[going] + at] == words[b[going] + at]]
        found[going] += 1
        going = going[found[going] < most[going]]
    return found


class Extensions:
    """Tells how far a sequence of words agrees with itself from two places on.

    ``words`` must end with a value that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.arange(1, COVER_SIZE + 1, dtype=np.uint64) << np.uint64(40)])
        at = np.flatnonzero(_in_cover[np.arange(len(words)) % COVER_SIZE])
        block = np.zeros(len(at), np.uint64)
        for k in range(COVER_SIZE):
            block = block * _FACTOR + self.words[at + k]
        # The sample after as many more entries as the cover has is one block further on, so ranks of twice the length come from pairs.
        ranks = [numbered(block)[1]]
        while len(at) and ranks[-1].max() < len(at) - 1:
            step, rank = len(COVER) << (len(ranks) - 1), ranks[-1]
            after = np.zeros(len(at), np.int64)
            after[:len(at) - step] = rank[step:] + 1
            ranks.append(numbered(rank * (len(at) + 1) + after)[1])
        self.rank = ranks.pop()
        order = np.empty(len(at), np.int64)
        order[self.rank] = np.arange(len(at))
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int32)
        for level in range(len(ranks) - 1, -1, -1):
            same = np.flatnonzero(ranks[level][a] == ranks[level][b])
            common[same] += 1 << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        #: Row k holds the least common blocks of 2^k neighbours in order.
        self.least = np.zeros((max(1, len(common)).bit_length(), len(common)), np.int32)
        self.least[0] = common
        for k in range(1, len(self.least)):
            half, room = 1 << (k - 1), len(common) + 1 - (1 << k)
            self.least[k, :room] = np.minimum(self.least[k - 1, :room], self.least[k - 1, half:half + room])

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        near = _to_cover[a % COVER_SIZE, b % COVER_SIZE]
        found = agreeing(self.words, a, b, near)
        far = np.flatnonzero(found == near)
        x, y = a[far] + found[far], b[far] + found[far]
        x, y = (self.rank[p // COVER_SIZE * len(COVER) + _place[p % COVER_SIZE]] for p in (x, y))
        low, high = np.minimum(x, y), np.maximum(x, y)
        k = np.frexp((high - low).astype(float))[1] - 1
        found[far] += COVER_SIZE * np.minimum(self.least[k, low], self.least[k, high - (1 << k)]).astype(np.int64)
        found[far] += agreeing(self.words, a[far] + found[far], b[far] + found[far], COVER_SIZE)
        return found


def _grid_pairs(words: np.ndarray, first: np.ndarray, sizes: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places on the grids of all periods whose word returns one period later, with the periods."""
    longest = int(sizes.max(initial=0)) // 2
    places, periods, held = [], [], 0
    for period in range(1, min(longest, SHARED_PERIODS) + 1):
        step = max(period, shortest - period)
        at = np.flatnonzero(words[:-period:step] == words[period::step]) * step
        places.append(at)
        periods.append(np.full(len(at), period))
        held += len(at)
        if held > PAIRS:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    for text in np.flatnonzero(sizes // 2 > SHARED_PERIODS):
        own = np.arange(SHARED_PERIODS + 1, sizes[text] // 2 + 1)
        counts = (sizes[text] - 1) // own
        ends = np.cumsum(counts)
        cuts = np.searchsorted(ends, np.arange(0, ends[-1] + PAIRS, PAIRS), "right")
        for low, high in zip(cuts[:-1], cuts[1:]):
            period = np.repeat(own[low:high], counts[low:high])
            before = np.repeat(np.cumsum(counts[low:high]) - counts[low:high], counts[low:high])
            at = first[text] + period * (np.arange(len(period)) - before)
            equal = words[at] == words[at + period]
            places.append(at[equal])
            periods.append(period[equal])
            held += int(equal.sum())
            if held > PAIRS:
                yield np.concatenate(places), np.concatenate(periods)
                places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(hashes: np.ndarray, first: np.ndarray, shortest: int = 12) -> np.ndarray:
    """All runs of at least ``shortest`` words and two periods.

    The words of text ``i`` are those from ``first[i]`` to ``first[i + 1]``.
    Returns rows of start, end and smallest period, sorted, where start and end
    are numbers in ``hashes``.
    """
    sizes, texts = np.diff(first), len(first) - 1
    # A value of its own before and after each text ends every extension there.
    words = np.empty(len(hashes) + texts + 1, np.uint64)
    borders = first + np.arange(texts + 1)
    inner = np.ones(len(words), bool)
    inner[borders] = False
    words[inner], words[borders] = hashes, np.arange(texts + 1, dtype=np.uint64)
    back = words[::-1].copy()
    deep: list[Extensions] = []
    found = [np.zeros((0, 3), np.int64)]
    for at, period in _grid_pairs(words, borders[:-1] + 1, sizes, shortest):
        need = np.maximum(period, shortest - period)
        ahead = agreeing(words, at, at + period, COVER_SIZE)
        behind = agreeing(back, len(back) - at, len(back) - at - period, COVER_SIZE)
        far = np.flatnonzero((ahead == COVER_SIZE) | (behind == COVER_SIZE))
        if len(far):
            deep = deep or [Extensions(words), Extensions(back)]
            ahead[far] = deep[0](at[far], at[far] + period[far])
            behind[far] = deep[1](len(back) - at[far], len(back) - at[far] - period[far])
        long = np.flatnonzero(ahead + behind >= need)
        found.append(np.unique(np.stack([at - behind, at + period + ahead, period], 1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also shows under multiples of its period; the smallest comes first.
    runs = runs[np.diff(runs[:, 0] * len(words) + runs[:, 1], prepend=-1) != 0]
    runs[:, :2] -= np.searchsorted(borders, runs[:, :1])
    return runs


FOUND = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.large_string())])


def _collapsed(words: Words, raw: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, of each run only its first period, and where each text begins."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    inside = np.zeros(len(raw) + 1, np.int8)
    inside[words.starts[kept]] = 1
    inside[words.ends[kept]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    text = np.searchsorted(words.first, kept, "right")
    spaces = words.ends[kept[:-1][text[:-1] == text[1:]]]  # a kept word that another follows in its text
    raw = raw.copy()
    raw[spaces], inside[spaces] = 0x20, True
    return raw[inside], np.concatenate([[0], np.cumsum(inside)])[words.offsets]


def periodic_runs(text: Column, shortest: int = 12) -> Column:
    """The runs of a text, and the text with each run cut down to its first period.

    ``runs`` has ``start``, the number of the first word, ``length`` and the
    smallest ``period`` in words, sorted by start and period.  Only runs of at
    least ``shortest`` words and two periods count.  Words are separated by ASCII
    white space and compared exactly.  ``collapsed`` joins the words that stay by
    single spaces.  A null, empty or blank text has no run and becomes empty.  A
    text is always handled whole, so memory grows with the longest one.
    """

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, raw, offsets in pieces(texts):
            words = Words(raw, offsets, NOT_SPACE)
            runs = find_runs(span_hash(rolling(raw), words.starts, words.ends), words.first, shortest)
            text_of = np.searchsorted(words.first, runs[:, 0], "right") - 1
            items = pa.StructArray.from_arrays([pa.array(x) for x in (runs[:, 0] - words.first[text_of], runs[:, 1] - runs[:, 0], runs[:, 2])],
                                               ["start", "length", "period"])
            ends = np.searchsorted(text_of, np.arange(len(offsets))).astype(np.int32)
            data, at = _collapsed(words, raw, runs)
            kept = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
            parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, items), kept.cast(pa.string())], ["runs", "collapsed"]))
        return pa.concat_arrays(parts)

    return found(text)
