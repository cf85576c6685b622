"""Find all bytes of a corpus that lie in a string of 200 bytes which occurs elsewhere too.

1. Every window of 200 bytes has an anchor, the 100-byte string in it with the
   smallest hash.  Equal windows have equal anchors, so a window whose anchor
   occurs once is unique.
2. If all that a window can reach around its anchor also occurs elsewhere, the
   window is repeated.  This settles the inside of copies.
3. Only windows at the edges of copies are left, and those are counted one by one.

Both countings go through ``exchange``, so no group of copies meets in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .exchange import answers, corpus_counts, in_blocks, leading, pack, unpack
from .tables import likely_members, store
from .words import distinct, mix, numbered, pieces, rolling, span_hash, tally

ANCHOR, CONTEXT = 0, 1
#: Bytes of text handled at once; their windows take about 150 times as much memory.
PIECE = 1 << 18


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, by doubling."""
    least, done = values, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return least


class _Anchors:
    """The windows of one run of texts, and the anchor of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int):
        self.size, half = size, size // 2
        self.sums = rolling(data)
        last = np.arange(len(data) - size + 1)
        text = np.searchsorted(offsets, last, "right") - 1
        self.windows = last[last + size <= offsets[text + 1]] if len(last) else last
        self.text = text[self.windows] if len(last) else text
        if not len(self.windows):
            self.at = self.hashes = self.contexts = self.anchor = self.windows
            return
        halves = np.arange(len(data) - half + 1)
        # The place in the low bits makes the leftmost of equal strings the anchor and gives its place at once.
        hashes = span_hash(self.sums, halves, halves + half)
        width = size - half + 1
        bits = np.uint64(len(halves)).item().bit_length()
        keyed = (hashes >> np.uint64(bits) << np.uint64(bits)) | halves.astype(np.uint64)
        chosen = (_smallest(keyed, width)[self.windows] & np.uint64((1 << bits) - 1)).astype(np.int64)
        self.at, self.anchor = np.unique(chosen, return_inverse=True)
        self.hashes = hashes[self.at]
        own = np.searchsorted(offsets, self.at, "right") - 1
        low, high = np.maximum(self.at - half, offsets[own]), np.minimum(self.at + size, offsets[own + 1])
        self.contexts = mix(span_hash(self.sums, low, high) + (self.at - low).astype(np.uint64))

    def hashed(self, windows: np.ndarray) -> np.ndarray:
        return span_hash(self.sums, windows, windows + self.size)


def _ranges(starts: np.ndarray, size: int) -> list[dict[str, int]]:
    """Join the windows at the sorted ``starts`` to spans."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.diff(starts, prepend=starts[0] - size - 1) > size)
    return [{"start": int(a), "end": int(b) + size} for a, b in zip(starts[new], starts[np.append(new[1:], len(starts)) - 1])]


def repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 200) -> DataFrame:
    """Find the bytes covered by strings of ``size`` bytes that also start anywhere else.

    Returns for each row its id, the UTF-8 bytes of its text as ``data``, and
    ``spans``: the first and last-plus-one byte of each maximal run.  A null text
    counts as empty.  Repeated rows count as repeating each other.  Matches never
    cross texts.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    blocks = in_blocks(texts)

    def anchors(table: pa.Table) -> Iterator[tuple[_Anchors, np.ndarray]]:
        """One piece of the texts at a time: its windows take many times the memory of its bytes."""
        return ((_Anchors(data, offsets, size), offsets) for _, _, data, offsets in pieces(table["text"], PIECE))

    def hashes(table: pa.Table) -> dict[int, np.ndarray]:
        found = [(x.hashes.astype(np.uint64), x.contexts.astype(np.uint64)) for x, _ in anchors(table)]
        return dict(zip((ANCHOR, CONTEXT), map(np.concatenate, zip(*found))))

    def lists(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        return {kind: (own := distinct(values), tally(own, values)) for kind, values in hashes(table).items()}

    def settle(table: pa.Table, counts: pa.Table) -> pa.Table:
        """Per text, windows known to be repeated, and those to count with their hashes."""
        index = {kind: numbered(values)[1] for kind, values in hashes(table).items()}
        often = {kind: answers(counts, kind)[0][own] for kind, own in index.items()}
        leads = np.zeros(len(index[CONTEXT]), bool)  # one anchor stands for all with the same surroundings
        held, first = np.unique(index[CONTEXT], return_index=True)
        leads[first] = leading(counts, CONTEXT)[held]
        known, open_starts, open_hashes, at = [], [], [], 0
        for x, offsets in anchors(table):
            alike, contexts = (often[k][at:at + len(x.at)] for k in (ANCHOR, CONTEXT))
            # Where the surroundings of an anchor differ, windows of all of them take part in the count.
            sure, unsure = (contexts > 1)[x.anchor], ((alike > contexts) & leads[at:at + len(x.at)])[x.anchor]
            at += len(x.at)
            for flags, starts in ((sure, known), (unsure, open_starts)):
                chosen = x.windows[flags]
                cuts = np.searchsorted(x.text[flags], np.arange(len(offsets)))
                starts += [(chosen[a:b] - o).astype(np.int32) for a, b, o in zip(cuts, cuts[1:], offsets)]
            hashed, cuts = x.hashed(x.windows[unsure]), np.searchsorted(x.text[unsure], np.arange(len(offsets)))
            open_hashes += [hashed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        rows = [bool(len(a) or len(b)) for a, b in zip(known, open_starts)]
        result = pa.table([table["row"], pa.array([_ranges(x, size) for x in known], spans), pa.array([pack(np.diff(x, prepend=np.int32(0))) for x in open_starts], pa.binary()),
                           pa.array(open_hashes, pa.binary()), table["block"], table["blocks"]],
                          names=["row", "spans", "starts", "hashes", "block", "blocks"])
        return result.filter(pa.array(rows))

    def open_lists(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        values = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
        own = distinct(values)
        return {0: (own, tally(own, values))}

    def finish(table: pa.Table, counts: pa.Table) -> pa.Table:
        held = table["hashes"].to_pylist()
        often = answers(counts, 0)[0][numbered(np.frombuffer(b"".join(held), np.uint64))[1]]
        cuts = np.cumsum([0, *(len(x) // 8 for x in held)])
        merged = []
        for ranges, starts, a, b in zip(table["spans"].to_pylist(), table["starts"].to_pylist(), cuts, cuts[1:]):
            found = []
            more = _ranges(np.cumsum(unpack(starts, np.int32))[often[a:b] > 1], size)
            for span in sorted(ranges + more, key=lambda s: s["start"]):
                if found and span["start"] <= found[-1]["end"]:
                    found[-1]["end"] = max(found[-1]["end"], span["end"])
                else:
                    found.append(span)
            merged.append(found)
        return pa.table([table["row"], pa.array(merged, spans)], names=["row", "spans"])

    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    span_type = "array<struct<start: bigint, end: bigint>>"
    blocks = blocks.withColumn("row", F.xxhash64("key", "text"))
    settled = store(blocks.groupBy("block").cogroup(corpus_counts(blocks, lists).groupBy("block")).applyInArrow(
        settle, f"row long, spans {span_type}, starts binary, hashes binary, block int, blocks int"), "settled")
    edges = settled.repartition("block")
    found = store(edges.groupBy("block").cogroup(corpus_counts(edges, open_lists).groupBy("block")).applyInArrow(
        finish, f"row long, spans {span_type}").where(F.size("spans") > 0).dropDuplicates(["row"]), "repeats")
    rows = texts.select("key", F.xxhash64("key", "text").alias("row"), F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("data"))
    nothing = F.array().cast(span_type)
    likely, others = likely_members(rows, found, "row")
    return (likely.join(found, "row", "left").select("key", "data", F.coalesce("spans", nothing).alias("spans"))
            .union(others.select("key", "data", nothing)).toDF(id_col, "data", "spans"))
