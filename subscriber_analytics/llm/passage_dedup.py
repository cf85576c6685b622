"""Find passages that repeat an earlier one, by hashing lines and their sentences.

Units are whole lines and their sentences, with case and spacing normalised.
Each distinct unit keeps its earliest occurrence, by document id and place.
Every line that repeats an earlier line is reported, however short.  Single
short sentences inside other lines repeat by chance, so they are reported only
in runs of repeated units with ``MIN_WORDS`` words or more.  In scripts without
spaces, each character counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import join_counted, store

MIN_WORDS = 20
_LINES = re.compile(r"(?<=\n)")
_ENDS = re.compile(r"(?<=[.!?])(?=\s)|(?<=[\u3002\uFF01\uFF0E\uFF1F\uFF61])(?=.)")
#: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile(r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]")
_UNIT = "struct<number: int, last: int, line: boolean, digest: bigint, start: int, end: int, words: int>"


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _length(words: list[str], spaced: bool) -> int:
    if spaced:
        return len(words)
    count = 0
    for word in words:
        rest = _UNSPACED.sub("", word)
        count += len(word) - len(rest) + (rest == word or any(map(str.isalnum, rest)))
    return count


def _cut(text: str) -> list[tuple]:
    """The sentences of ``text``, numbered, and before those of a line with several, a unit for the whole line."""
    units, number, at, spaced = [], 0, 0, not _UNSPACED.search(text)
    for line in _LINES.split(text):
        own = []
        for part in _ENDS.split(line):
            words = part.lower().split()
            if words:
                own.append((number + len(own), _digest(" ".join(words)), at, at + len(part), _length(words, spaced)))
            at += len(part)
        if len(own) > 1:
            whole = _digest(" ".join(str(unit[1]) for unit in own))
            units.append((number, number + len(own) - 1, True, whole, own[0][2], own[-1][3], 0))
        units.extend((n, n, len(own) == 1, *rest) for n, *rest in own)
        number += len(own)
    return units


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("number", "last", "line", "digest", "start", "end", "words")
    kind = pa.list_(pa.struct(list(zip(names, (pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.int32(), pa.int32())))))
    for batch in batches:
        texts = [text.as_py() or "" for text in batch["text"]]
        found = [[dict(zip(names, unit)) for unit in _cut(text)] for text in texts]
        yield pa.record_batch([batch["key"], pa.array(map(_digest, texts), pa.int64()), batch["copy"], pa.array(found, kind)],
                              names=["key", "row", "copy", "units"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Return a row for each passage to remove: the document's id, ``start`` and ``end`` in code points of its
    original text, ``n_words``, and ``first_ids``, the documents that keep the earliest occurrences.

    Documents that repeat nothing have no row; the first occurrence stays.  A
    null or empty text has no units.  Rows that share an id count as documents
    of their own, so of repeated rows all but one are reported.  Rows without an
    id come first in the ranking.  Other columns are ignored.
    """
    key_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("copy"))
    units = store(texts.mapInArrow(_units, f"key {key_type}, row long, copy long, units array<{_UNIT}>"), "units")
    total = units.select(F.sum(F.size("units"))).scalar()
    units = units.select("row", "key", "copy", F.inline("units"))
    place = F.struct("key", "row", "copy", "start")
    first = units.groupBy("digest").agg(F.min(place).alias("first"), F.min(F.when(F.col("line"), place)).alias("first_line"),
                                        F.count("digest").alias("uses")).where("uses > 1")
    repeats = join_counted(units, first, "digest", total).where(~place.eqNullSafe(F.col("first")))

    # A repeated line reaches from its first sentence to its last; all of these repeat earlier ones.
    document = Window.partitionBy("copy")
    repeated_line = F.col("line") & ~place.eqNullSafe(F.col("first_line"))
    reach = F.max(F.when(repeated_line, F.col("last"))).over(document.orderBy("number"))
    repeats = repeats.withColumn("in_line", F.coalesce(reach >= F.col("number"), F.lit(False))).where("words > 0")
    # Consecutive repeats of a document differ from their rank by the same number.
    run = F.col("number") - F.row_number().over(document.orderBy("number"))
    long = F.sum("words").over(Window.partitionBy("copy", "run")) >= min_words
    repeats = repeats.withColumn("run", run).withColumn("long", long).where("long or in_line").withColumn("run", run)
    runs = repeats.groupBy("copy", "key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
        F.array_sort(F.collect_set("first.key")).alias("first_ids"))
    return runs.select(F.col("key").alias(id_col), "start", "end", "n_words", "first_ids")


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut ``passages``, as :func:`repeated_passages` returns them, from the texts of ``docs``.

    Ids must be unique here, since a passage is cut from every row of its id.
    """
    spans = passages.groupBy(id_col).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    text = F.col(text_col)
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    cut = F.aggregate("_spans", start, lambda a, s: F.struct(
        F.concat(a["kept"], F.substring(text, a["at"] + 1, s["start"] - a["at"])).alias("kept"), s["end"].alias("at")),
        lambda a: F.concat(a["kept"], F.substring(text, a["at"] + 1, F.length(text))))
    return docs.join(spans, id_col, "left").withColumn(text_col, F.when(F.col("_spans").isNull(), text).otherwise(cut)).select(docs.columns)
