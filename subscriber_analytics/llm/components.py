"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import join_counted, store


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one task by a star for each component they form."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    edges = [(x, root(x)) for x in list(parent) if root(x) != x]
    for at in range(0, len(edges), 100_000):
        a, b = zip(*edges[at:at + 100_000])
        yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours; hot nodes combine before the shuffle."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count("b").alias("uses"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of the edges ``(a, b)``, two longs.

    ``component`` is the smallest node that can be reached.  Rounds of linking
    each node's larger neighbours, and then its smaller ones, to the smallest of
    them turn every component into a star; their number grows with the logarithm
    of the longest path.  The driver sees two figures of a round, never edges.
    """
    edges = store(edges.where("a != b").mapInArrow(_contract, "a long, b long"), "edges")
    before = now = (edges.count(),)
    while True:
        both = edges.union(edges.select("b", "a"))
        down = join_counted(both.where("b > a"), _lowest(both), "a", 2 * now[0]).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = store(down, "down")  # the next step reads it several times, and its plan would repeat all joins each time
        up = join_counted(down, _lowest(down), "a", now[0])
        stars = up.select(F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        stars = stars.where("a != b").distinct()
        edges = store(stars, "edges")
        now = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
