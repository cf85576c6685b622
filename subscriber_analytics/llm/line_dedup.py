"""Drop lines that many documents share, such as menus and licence notes.

Each line becomes a hash.  The hashes are ranged over the tasks and sorted by
line, document and position, so one pass sees the documents of a line one after
another, and a line of very many documents spreads over several tasks.  Texts
stay where they are: what comes back is a compressed bitmap for each document
that loses lines.

Lines are compared by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import store
from .words import LOWER, NOT_SPACE, pieces, rolling, span_hash

DOCUMENT = ["id_hash", "text_hash"]


def _line_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the lines of all texts start and end, and the number of the first line of each text."""
    breaks = np.flatnonzero(raw == 0x0A)
    before = np.searchsorted(breaks, offsets)
    texts = np.arange(len(offsets))
    first = before + texts
    line = np.arange(len(breaks)) + np.repeat(texts[:-1], np.diff(before))  # the line that each break ends
    starts, ends = np.empty((2, first[-1]), np.int64)
    starts[first[:-1]], starts[line + 1] = offsets[:-1], breaks + 1
    ends[first[1:] - 1], ends[line] = offsets[1:], breaks
    return starts, ends, first


def line_hashes(raw: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and position of every line that has ``min_chars`` characters without the white space around it."""
    starts, ends, first = _line_spans(raw, offsets)
    filled = np.flatnonzero(NOT_SPACE[raw])
    low, high = np.searchsorted(filled, starts), np.searchsorted(filled, ends)
    line = np.flatnonzero(low < high)
    starts, ends = filled[low[line]], filled[high[line] - 1] + 1
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    long = chars[ends] - chars[starts] >= min_chars
    text = np.searchsorted(first, line[long], "right") - 1
    return span_hash(rolling(LOWER[raw]), starts[long], ends[long]).view(np.int64), text, line[long] - first[text]


def _whole_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, bool]]:
    """Regroup a task's sorted rows so that none of its lines is cut, and tell which group is the last."""
    held = []
    for batch in batches:
        rows = np.stack([column.to_numpy() for column in batch.columns]).astype(np.int64)
        cut = int(np.searchsorted(rows[0], rows[0, -1])) if batch.num_rows else 0
        if cut:
            yield np.concatenate([*held, rows[:, :cut]], axis=1), False
            held = []
        held.append(rows[:, cut:])
    if held:
        yield np.concatenate(held, axis=1), True


def shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Bitmaps of the lines that stand in at least ``min_documents`` documents.

    Has a row with ``id_hash``, ``text_hash``, ``n_dropped`` and ``bitmap`` for
    each document with such a line.  White space around a line and the case of
    ASCII letters don't count, and lines of fewer than ``min_chars`` characters
    never do.  Rows with the same key and text are one document; a null key is a
    key like others.  A null text has no line to drop.
    """

    def hashed(batches):
        for batch in batches:
            for row, _, raw, offsets in pieces(batch["text"]):
                line, at, position = line_hashes(raw, offsets, min_chars)
                owner = [batch[c].to_numpy()[row + at] for c in DOCUMENT]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (line, *owner, position.astype(np.int32))], ["line", *DOCUMENT, "position"])

    def marked(batches):
        first = True
        for rows, last in _whole_lines(batches):
            if not rows.shape[1]:
                continue
            change = np.diff(rows[:3], axis=1, prepend=~rows[:3, :1]) != 0
            line, values = np.cumsum(change[0]) - 1, rows[0, change[0]]
            documents = np.bincount(line, change.any(axis=0)).astype(np.int64)
            # The task's first and last line can go on in its neighbours.
            edge = np.zeros(len(values), bool)
            edge[0] |= first
            edge[-1] |= last
            first = False
            common = documents >= min_documents
            own = (common | edge)[line]
            at = line[own]
            yield pa.RecordBatch.from_arrays([*(pa.array(x[own]) for x in rows[1:]), pa.array(values[at], mask=common[at]), pa.nulls(len(at), pa.int64())], names)
            totals = [pa.array(values[edge]), pa.array(documents[edge])]
            yield pa.RecordBatch.from_arrays([*(pa.nulls(len(totals[0]), pa.int64()) for _ in rows[1:]), *totals], names)

    names = [*DOCUMENT, "position", "edge", "documents"]
    texts = docs.select(F.xxhash64(F.col(f"`{key}`")).alias("id_hash"), F.xxhash64(F.col(f"`{text}`")).alias("text_hash"), F.col(f"`{text}`").alias("text"))
    lines = store(texts.mapInArrow(hashed, "line long, id_hash long, text_hash long, position int"), "lines")
    ordered = lines.repartitionByRange("line", *DOCUMENT).sortWithinPartitions("line", *DOCUMENT, "position")
    found = store(ordered.mapInArrow(marked, "id_hash long, text_hash long, position long, edge long, documents long"), "shared_lines")
    # At most two lines for each task, so this table stays small.
    common_edges = found.where("documents is not null").groupBy("edge").agg(F.sum("documents").alias("all")).where(F.col("all") >= min_documents)
    dropped = found.where("documents is null")
    dropped = dropped.where("edge is null").unionByName(dropped.join(F.broadcast(common_edges.select("edge")), "edge", "left_semi").select(dropped.columns))
    places = dropped.groupBy(DOCUMENT).agg(F.collect_set("position").alias("places"))  # repeated rows give each place again
    return places.select(*DOCUMENT, F.size("places").cast("long").alias("n_dropped"), bitmap("places").alias("bitmap"))


@F.arrow_udf(T.BinaryType())
def bitmap(positions: pa.Array) -> pa.Array:
    """A compressed bitmap in which the bits of the given positions are set."""
    packed = []
    for own in positions:
        bits = np.zeros(max(own.values.to_numpy()) + 1 if len(own) else 0, bool)
        bits[own.values.to_numpy()] = True
        packed.append(zlib.compress(np.packbits(bits)))
    return pa.array(packed, pa.binary())


@F.arrow_udf(T.StringType())
def without_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """The texts without the lines whose bits are set; a null bitmap drops none, and a null text becomes empty."""
    kept = []
    for text, packed in zip(texts.to_pylist(), bitmaps.to_pylist()):
        text = text or ""
        if packed is not None:
            gone = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8)).tolist()
            lines = text.split("\n")
            text = "\n".join([line for line, drop in zip(lines, gone) if not drop] + lines[len(gone):])
        kept.append(text)
    return pa.array(kept, pa.string())


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """The key and text of every row without :func:`shared_lines`, ``n_lines`` before and ``n_dropped``.

    An empty or null text is one empty line.
    """
    found = shared_lines(docs, key, text, min_documents, min_chars)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
                       F.xxhash64(F.col(f"`{key}`")).alias("id_hash"), F.xxhash64(F.col(f"`{text}`")).alias("text_hash"))
    lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))), F.lit(0)) + 1
    return rows.join(found, DOCUMENT, "left").select(
        F.col("key").alias(key), without_lines("text", "bitmap").alias(text), lines.cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"))
