"""Intermediate tables in shared storage, and joins of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.membership import BUCKET_BITS, FILTER_BITS, likely_members, membership_bits
from ..session import new_work_dir

#: Keys that hold more than one row in this many are joined by a broadcast; there can't be more of them than this.
HOT_KEYS = 1000


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, and the rows outlive a lost executor.  The table
    stays for as long as the cluster keeps its checkpoint folder.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``row_key``, a number for each row that stays the same in every use.

    For a table as read from files, the file and the row's place in it give a
    64-bit hash, and nothing is stored.  Any other table is stored with its keys.
    """
    try:
        return df.withColumn("row_key", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return store(df.withColumn("row_key", F.monotonically_increasing_id()), "rows")


_kept: dict[tuple[str, ...], Any] = {}


def kept(name: tuple[str, ...], make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once for many tasks of a Python worker.

    A worker keeps one thing at a time, until a task that does not use it gives
    back its memory.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def give_back_memory(used: tuple[str, ...] | None = None) -> None:
    """Return freed memory to the machine, and drop what is kept under another name than ``used``.

    Python workers stay for later tasks, and numpy and Arrow would keep what
    the largest task needed.
    """
    if used not in _kept:
        _kept.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def membership_array(bits: DataFrame) -> np.ndarray:
    """The same bits as one array of bytes, for tests with numpy."""
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in membership_bits(bits).collect():
        at = row.bucket * BUCKET_BITS // 8
        found[at:at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return found


def without(df: DataFrame, gone: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among the values of ``gone``; null values stay."""
    likely, others = likely_members(df, gone, column)
    return others.unionByName(likely.join(gone.select(column).distinct(), column, "left_anti").select(df.columns))


def join_counted(rows: DataFrame, values: DataFrame, key: str, total: Column | int) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has one row per ``key`` and counts the key's rows in ``uses``.

    ``total`` is the number of all rows.  The values of frequent keys, at most
    ``HOT_KEYS``, go to every task, so the rows of such a key stay where they are.
    """
    held = F.struct(*[c for c in values.columns if c != key]).alias("_held")
    hot = F.broadcast(values.where(F.col("uses") * HOT_KEYS > total).select(key, held))
    marked = rows.join(hot, key, "left")
    shuffled = marked.where("_held is null").select(rows.columns).join(values, key)
    return shuffled.unionByName(marked.where("_held is not null").select(*rows.columns, "_held.*")).drop("uses")


def in_block_pairs(rows: DataFrame, groups: DataFrame, group: str, member: str, limit: int) -> DataFrame:
    """Deal the rows of each group so that any two of them meet in a task of bounded size.

    ``groups`` has ``group`` and its ``members``, their number or their size in
    all.  A group of up to ``limit`` / 2 is one block.  A larger one is cut into more by the hash
    of ``member``, and its rows are repeated for every pair of blocks.  Adds
    ``own``, the row's block, and ``low`` and ``high``, the pair it is dealt to.
    """
    blocks = groups.select(group, F.ceil(F.col("members") * 2 / limit).cast("int").alias("blocks"))
    return (rows.join(blocks, group).withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other"))
