"""Corpus-wide counts of n-gram hashes for blocks of documents.

The texts are dealt once into blocks of bounded size.  Each block sends the
sorted list of its distinct hashes, cut into hash ranges.  One task for each
range adds the counts of all blocks and answers every block with the totals in
the order of its own list, so answers need no keys.  A frequent hash is one
entry in each block, however often it occurs, and no task sees more than its
block or its range.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import give_back_memory
from .words import numbered

BLOCK_BYTES = 8 << 20

Lists = Mapping[int, tuple[np.ndarray, np.ndarray]]


def in_blocks(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add column ``block`` and deal the rows of ``(id, text, ...)`` into blocks of about ``block_bytes``."""
    key, text = texts.columns[:2]
    total = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    return (texts.withColumn("block", F.pmod(F.xxhash64(key, text), F.lit(blocks)).cast("int"))
            .withColumn("blocks", F.lit(blocks)).repartition("block"))


def pack(values: np.ndarray) -> bytes:
    """Fixed-width numbers byte plane by byte plane: the planes of zeros vanish in the shuffle's compression."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def _packed(totals: np.ndarray) -> bytes:
    """Totals with their width in front: four bytes each, or eight where one needs them."""
    dtype = np.uint32 if totals.max(initial=0) < 1 << 32 else np.uint64
    return bytes([np.dtype(dtype).itemsize]) + pack(totals.astype(dtype))


def _unpacked(data: bytes) -> np.ndarray:
    return unpack(data[1:], np.dtype(f"u{data[0]}"))


def context_starts(keys: np.ndarray, follower_bits: int) -> np.ndarray:
    """Where each context begins in the sorted ``keys``."""
    held = keys >> np.uint64(follower_bits)
    return np.flatnonzero(np.diff(held, prepend=~held[:1]) != 0)


def _ranges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where the hash ranges 0 to ``parts`` begin in the sorted ``keys``."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return np.searchsorted(part, np.arange(parts + 1))


def _then_give_back(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        found = work(table)
        give_back_memory()
        return found
    return run


def corpus_counts(blocks: DataFrame, lists: Callable[[pa.Table], Lists], follower_bits: Mapping[int, int] | None = None) -> DataFrame:
    """Answer each block of ``blocks`` with the corpus totals of its hashes.

    ``lists`` maps the rows of a block to ``{kind: (sorted distinct hashes,
    counts)}``.  Every kind is counted by itself.  The result has a row for
    each block, hash range and kind; :func:`answers` reads the rows of a block.

    The hashes of a kind in ``follower_bits`` consist of a context, and of what
    follows it in that many low bits (at most 32).  :func:`contexts` reads what
    the whole corpus has of each context.
    """
    follower_bits = follower_bits or {}

    def send(table: pa.Table) -> pa.Table:
        block, parts = table["block"][0].as_py(), table["blocks"][0].as_py()
        rows = []
        for kind, (keys, counts) in lists(table).items():
            at = _ranges(keys, parts)
            for part in range(parts):
                own = slice(at[part], at[part + 1])
                rows.append((part, block, kind, pack(np.diff(keys[own], prepend=np.uint64(0))),
                             pack(counts[own].astype(np.uint32))))
        return pa.table(dict(zip(("part", "block", "kind", "keys", "counts"), zip(*rows))), sent)

    def add(table: pa.Table) -> pa.Table:
        rows = []
        kinds = table["kind"].to_numpy()
        for kind in np.unique(kinds):
            own = table.filter(pa.array(kinds == kind))
            keys = [np.cumsum(unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in own["keys"]]
            counts = np.concatenate([unpack(x.as_py(), np.uint32) for x in own["counts"]])
            distinct, index = numbered(np.concatenate(keys))
            totals = np.bincount(index, counts, len(distinct)).astype(np.uint64)
            known = (int(totals.sum(dtype=np.uint64)), int((totals > 0).sum()), int((totals == 1).sum()))
            holder = np.repeat(own["block"].to_numpy(), [len(k) for k in keys]).astype(np.int32)
            first = np.full(len(distinct), np.iinfo(np.int32).max, np.int32)
            np.minimum.at(first, index, holder)
            leads = (first[index] == holder).astype(np.uint8)
            ends = np.cumsum([len(k) for k in keys])
            if kind in follower_bits:
                begins = context_starts(distinct, follower_bits[kind])
                context = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(distinct)))
                sums = [np.bincount(context, x, len(begins)).astype(np.uint64) for x in (totals, totals > 0)]
            for block, k, end in zip(own["block"].to_pylist(), keys, ends):
                mine = slice(end - len(k), end)
                held = [None, None]
                if kind in follower_bits:
                    places = context[index[mine][context_starts(k, follower_bits[kind])]]
                    held = [_packed(x[places]) for x in sums]
                rows.append((block, table["part"][0].as_py(), int(kind), _packed(totals[index[mine]]), np.packbits(leads[mine]).tobytes(), *known, *held))
        return pa.table(dict(zip(answered.names, zip(*rows))), answered)

    sent = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("kind", pa.int32()),
                      ("keys", pa.binary()), ("counts", pa.binary())])
    answered = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("kind", pa.int32()), ("totals", pa.binary()), ("leads", pa.binary()),
                          ("mass", pa.int64()), ("distinct", pa.int64()), ("once", pa.int64()), ("followed", pa.binary()), ("followers", pa.binary())])
    return (blocks.groupBy("block")
            .applyInArrow(_then_give_back(send), "part int, block int, kind int, keys binary, counts binary")
            .groupBy("part")
            .applyInArrow(_then_give_back(add), "block int, part int, kind int, totals binary, leads binary, mass long, distinct long, once long, "
                                                   "followed binary, followers binary"))


def leading(table: pa.Table, kind: int) -> np.ndarray:
    """Whether the block is the first of all blocks that hold the hash, for each hash of its list of ``kind``."""
    own = table.filter(pa.array(table["kind"].to_numpy() == kind)).sort_by("part")
    return np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=len(_unpacked(totals.as_py()))).astype(bool)
                                                for bits, totals in zip(own["leads"], own["totals"]))])


def answers(table: pa.Table, kind: int) -> tuple[np.ndarray, int, int, int]:
    """Totals aligned with the block's own list of ``kind``; and of the whole corpus the sum of all
    counts, the number of hashes with a count, and of those counted once."""
    own = table.filter(pa.array(table["kind"].to_numpy() == kind)).sort_by("part")
    totals = [_unpacked(x.as_py()) for x in own["totals"]]
    return (np.concatenate([np.zeros(0, np.uint32), *totals]),
            *(int(own[c].to_numpy().sum()) for c in ("mass", "distinct", "once")))


def contexts(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """For each context in the block's own list of ``kind``: how often anything follows it, and how many different things do."""
    own = table.filter(pa.array(table["kind"].to_numpy() == kind)).sort_by("part")
    return tuple(np.concatenate([np.zeros(0, np.uint32), *(_unpacked(x.as_py()) for x in own[c])]) for c in ("followed", "followers"))
