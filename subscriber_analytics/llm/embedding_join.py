"""Link vectors of almost the same direction with a subspace pigeonhole join.

Unit vectors with a cosine of at least c lie within a squared distance of
2 - 2c.  The vectors are rotated, which spreads their variance, and split into
blocks of coordinates.  The squared distances of the blocks add up to that of
the vectors, so in at least one block a linked pair stays within an equal share
of it.  Every block is joined by that range on a grid, and each pair found is
verified with the whole vectors.

A pair may be near in several blocks; it counts in the first of them, which
every task can tell from the two vectors.  So tasks return sums and labels, and
no table of pairs is ever made.  Equal vectors are represented by one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import in_block_pairs, store

BLOCKS = 8
#: Vectors that meet in one task.
CELL_VECTORS = 8192
#: The side of a cell, in ranges: a vector is copied to a neighbour cell if it lies within a range of it.
CELL_RANGES = 3.0
#: Room for the rounding of distances; verification is exact.
SLACK = 1e-9
_ROWS = 512


def rotation(size: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Rotated unit vectors; each row's result depends on that row alone, so tasks agree on every bit."""
    unit = vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))
    return np.einsum("nd,kd->nk", unit, rotation(vectors.shape[1]))


def _blocks(size: int) -> list[slice]:
    cuts = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def similar_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    cosine: float = 0.98) -> DataFrame:
    """Link vectors with equal labels and a cosine of at least ``cosine``, computed in double precision.

    Returns for each row its id, ``n_links`` (other rows linked directly) and
    ``component_id`` (the smallest id that links lead to, its own included).
    Rows whose label or vector is null, and vectors that are empty, zero or hold
    null or non-finite values, link with nothing; so do vectors of different
    lengths.  Ids must be whole numbers; rows that share an id count as one
    row each.  Other columns are ignored.
    """
    budget = 2 - 2 * cosine
    values = F.col(vector_col)
    finite = ~F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(values, lambda v: v != 0)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), values.cast("array<double>").alias("vector"),
                        F.coalesce(F.col(label_col).isNotNull() & finite & F.col(id_col).isNotNull(), F.lit(False)).alias("valid"))
    rows = rows.withColumn("same", F.when(F.col("valid"), F.xxhash64("label", "vector")))
    classes = store(rows.where("valid").groupBy("same").agg(
        F.min("id").alias("id"), F.count("id").alias("copies"), F.first(F.struct("label", "vector")).alias("of"))
        .select("same", "id", "copies", F.xxhash64("of.label", F.size("of.vector")).alias("space"), "of.vector"), "vectors")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each vector to its own grid cell in every block, and to the cells within the block's range."""
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                rotated, spaces = _rotated(_vectors(part["vector"])), part["space"].to_numpy()
                blocks = _blocks(length)
                reach = np.sqrt(budget / len(blocks)) + SLACK
                for number, block in enumerate(blocks):
                    at = rotated[:, block][:, :2] / (reach * CELL_RANGES)
                    home = np.floor(at).astype(np.int64)
                    for shift in np.ndindex(*(3,) * at.shape[1]):
                        step = np.array(shift) - 1
                        near = np.where(step == 0, 0, np.where(step < 0, at - home, home + 1 - at)).max(1) <= 1 / CELL_RANGES
                        cell = home[near] + step
                        key = np.stack([spaces[near], np.full(len(cell), number), *cell.T])
                        hashed = np.zeros(len(cell), np.int64)
                        for row in key:
                            hashed = (hashed ^ row) * np.int64(0x5851F42D4C957F2D) + np.int64(0x14057B7EF767814F)
                        kept = part.filter(pa.array(near))
                        yield pa.record_batch([pa.array(hashed), pa.array(np.full(len(cell), number)), pa.array(np.full(len(cell), not step.any())),
                                               *(kept[c] for c in ("space", "id", "copies", "vector"))],
                                              names=["cell", "block", "home", "space", "id", "copies", "vector"])

    def link(table: pa.Table) -> pa.Table:
        """Sum up the links of each vector, and connect it to a vector that it is linked with, over one cell."""
        number, low, high = (table[c][0].as_py() for c in ("block", "low", "high"))
        ids, copies, own, space = (table[c].to_numpy() for c in ("id", "copies", "own", "space"))
        vectors = _vectors(table["vector"])
        rotated, norms, blocks = _rotated(vectors), np.sqrt((vectors ** 2).sum(1)), _blocks(vectors.shape[1])
        share, mine = budget / len(blocks) + SLACK, rotated[:, blocks[number]]
        length = (mine ** 2).sum(1)
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        homes = np.flatnonzero(table["home"].to_numpy())
        for at in range(0, len(homes), _ROWS):
            some = homes[at:at + _ROWS]
            close = length[some, None] + length - 2 * mine[some] @ mine.T <= share + SLACK
            close &= (ids[some, None] < ids) & (space[some, None] == space)
            if low != high:
                close &= own[some, None] != own
            a, b = np.nonzero(close)
            for begin in range(0, len(a), 1 << 16):
                x, y = some[a[begin:begin + (1 << 16)]], b[begin:begin + (1 << 16)]
                squares = (rotated[x] - rotated[y]) ** 2
                near = np.stack([squares[:, block].sum(1) <= share for block in blocks])
                found = near[number] & ~near[:number].any(0)
                x, y = x[found], y[found]
                found = (vectors[x] * vectors[y]).sum(1) / (norms[x] * norms[y]) >= cosine
                x, y = x[found], y[found]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                while (label[x] != label[y]).any():  # take the lowest label over all links until none changes
                    lowest = np.minimum(label[x], label[y])
                    np.minimum.at(label, label[x], lowest)
                    np.minimum.at(label, label[y], lowest)
                    label = label[label]
        while (label[label] != label).any():
            label = label[label]
        linked = links > 0
        return pa.table([ids[linked], ids[label][linked], links[linked]], names=["a", "b", "links"])

    dealt = classes.select("space", "id", "copies", "vector").mapInArrow(
        deal, "cell long, block long, home boolean, space long, id long, copies long, vector array<double>")
    cells = dealt.groupBy("cell").agg(F.count("id").alias("members"))
    found = store(in_block_pairs(dealt, cells, "cell", "id", CELL_VECTORS).groupBy("cell", "low", "high")
                  .applyInArrow(link, "a long, b long, links long"), "links")
    others = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "id")
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    classes = classes.select("same", "id", "copies").join(others, "id", "left").join(groups, "id", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component"))
    return (rows.where("valid").select("id", "same").join(classes, "same").select("id", "links", "component")
            .union(rows.where("not valid").select("id", F.lit(0).cast("long"), "id"))
            .toDF(id_col, "n_links", "component_id"))
