"""Joins that stay balanced when one key owns a large share of the rows.

The revenue facts contain corporate lines with a big share of all rows.  A
plain shuffle join sends every row of such a key to one reducer.  The
hot-key split below finds the keys that each hold more than ``1 /
max_hot_keys`` of the rows - by construction there are at most
``max_hot_keys`` of them - and joins their rows with a broadcast hash join
against the (at most ``max_hot_keys``) matching dimension rows, while the rest
goes through the ordinary shuffle join.  The broadcast side therefore has a
proven size bound that does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT_KEYS = 1000


def hot_keys(df: DataFrame, key: str, max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """Non-null keys holding more than ``1 / max_hot_keys`` of ``df``'s rows.

    At most ``max_hot_keys`` keys can qualify.  The per-key counts combine
    map-side, so only one small row per key and partition is shuffled.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col(key).isNotNull() & (F.col("_rows") * F.lit(max_hot_keys) > total)).select(key)


def left_join_unique(facts: DataFrame, dims: DataFrame | list[DataFrame], key: str,
                     max_hot_keys: int | None = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """``facts LEFT JOIN d1 USING (key) LEFT JOIN d2 ...`` where each ``d`` has one row per key.

    Every fact row is kept exactly once.  With ``max_hot_keys`` set, rows of
    hot keys take a broadcast path and the rest a shuffle path; ``None``
    leaves the choice to Spark (and adaptive skew handling).  On the shuffle
    path the facts are shuffled once and then meet every dimension table on
    the same hash partitioning, so dimensions that already come out of an
    aggregation on ``key`` are not shuffled again.
    """
    tables = dims if isinstance(dims, list) else [dims]

    def chain(left: DataFrame, rights: list[DataFrame]) -> DataFrame:
        for right in rights:
            left = left.join(right, key, "left")
        return left

    if not max_hot_keys:
        return chain(facts, tables)
    hot = F.broadcast(hot_keys(facts, key, max_hot_keys))
    hot_part = chain(facts.join(hot, key, "left_semi"),
                     [F.broadcast(t.join(hot, key, "left_semi")) for t in tables])
    cold_part = chain(facts.where(F.col(key).isNotNull()).join(hot, key, "left_anti"), tables)
    # Null keys match nothing; joined by a shuffle they would all meet in one task.
    nothing = {f.name: F.lit(None).cast(f.dataType) for t in tables for f in t.schema if f.name != key}
    null_part = facts.where(F.col(key).isNull()).withColumns(nothing)
    return hot_part.unionByName(cold_part).unionByName(null_part)
