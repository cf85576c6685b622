"""Find passages of benchmark items in texts by winnowing.

Of every 6 consecutive 5-grams of words, the one with the smallest hash is a
fingerprint.  A run of 10 words contains such a window, so each run of 10
words that a text shares with an item has a fingerprint in common with it.
Texts and items are joined on fingerprints, and each meeting is extended word
by word, which also discards hash collisions.  An item of fewer words has one
fingerprint, its whole word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import FILTER_BITS, give_back_memory, membership_array, store
from .words import ALPHANUMERIC, Words, ngrams, pieces

SPAN = 10
GRAM = 5
WINDOW = SPAN - GRAM + 1
#: Fingerprints of an item that are spelt out at a time.
_PRINTS = 4096


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The 5-gram hashes that are smallest in one of their windows, and their first words."""
    hashes, at = ngrams(words, GRAM)
    if len(hashes) < WINDOW:
        return hashes[:0], at[:0]
    last = len(hashes) - WINDOW + 1
    least = np.min([hashes[k:last + k] for k in range(WINDOW)], axis=0)
    least[at[WINDOW - 1:] - at[:last] != WINDOW - 1] = 0  # the window would reach into the next text
    padded = np.pad(least, WINDOW - 1)
    highest = np.max([padded[k:k + len(hashes)] for k in range(WINDOW)], axis=0)
    chosen = hashes == highest
    return hashes[chosen], at[chosen]


def _text(words: Words, first: int, last: int) -> list[str]:
    return [words.data[words.starts[i]:words.ends[i]].tobytes().decode() for i in range(first, last)]


def _around(words: Words, at: int, first: int, last: int) -> tuple[int, list[str]]:
    """The words that a window of ``SPAN`` words with a fingerprint at word ``at`` can hold, and how many of them precede it."""
    low = max(first, at - WINDOW + 1)
    return at - low, _text(words, low, min(last, at + SPAN))


def _item_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of items, each with the words around it, so their size grows with that of the items."""
    for batch in batches:
        types = pa.int64(), batch["item"].type, pa.int32(), pa.int32(), pa.list_(pa.string())
        for row, _, data, offsets in pieces(batch["text"], 1):  # one item at a time
            words = Words(data, offsets, ALPHANUMERIC)
            count = int(words.counts[0])
            if not count:
                continue
            prints, places = winnow(words) if count >= SPAN else ngrams(words, count)
            item, needed = batch["item"][row].as_py(), min(SPAN, count)
            for at in range(0, len(prints), _PRINTS):
                rows = [(p, item, needed, *_around(words, a, 0, count))
                        for p, a in zip(prints[at:at + _PRINTS].view(np.int64).tolist(), places[at:at + _PRINTS].tolist())]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["print", "item", "needed", "item_lead", "item_near"])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grow each meeting of fingerprints as far as the words agree; keep what covers a window."""
    for batch in batches:
        rows = []
        for row, item, at, lead, near, needed, item_lead, words in zip(*(batch[c].to_pylist() for c in (
                "row", "item", "at", "lead", "near", "needed", "item_lead", "item_near"))):
            left = right = 0
            while left < min(lead, item_lead) and near[lead - left - 1] == words[item_lead - left - 1]:
                left += 1
            while lead + right < len(near) and item_lead + right < len(words) and near[lead + right] == words[item_lead + right]:
                right += 1
            if left + right >= needed:
                rows.append((row, item, at - left, at + right))
        if rows:
            types = pa.int64(), batch["item"].type, pa.int64(), pa.int64()
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["row", "item", "start", "end"])


def benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find every run of 10 words that a text shares with an item, or a whole shorter item.

    Words are lower-cased (A-Z) runs of letters, digits and non-ASCII characters.
    Returns for each row of ``docs`` its id, ``n_words``, ``n_hit`` (words inside
    such runs), ``items`` (the ids of the items, distinct and sorted as strings)
    and ``spans`` (first and last-plus-one word of each run, overlaps joined by
    no rule: several items may cover the same words).  Null texts and items have
    no words.  Repeated rows give repeated results.  Items without an id count
    as hits but are not named.  Other columns are ignored.
    """
    item_type = items.schema[item_col].dataType.simpleString()
    prints = store(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
                   .mapInArrow(_item_prints, f"print long, item {item_type}, needed int, item_lead int, item_near array<string>"), "prints")
    known = membership_array(prints.select(F.pmod("print", F.lit(FILTER_BITS))))
    short = sorted(r[0] for r in prints.select("needed").where(F.col("needed") < SPAN).distinct().collect())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch["text"]):
                words = Words(data, offsets, ALPHANUMERIC)
                met: list[list[dict]] = [[] for _ in range(last - first)]
                for size, (hashes, at) in [(SPAN, winnow(words)), *((n, ngrams(words, n)) for n in short)]:
                    bit = hashes & np.uint64(FILTER_BITS - 1)
                    likely = np.flatnonzero(known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    text = np.searchsorted(words.first, at[likely], "right") - 1
                    for i, k in zip(text.tolist(), likely.tolist()):
                        word, begin, end = int(at[k]), int(words.first[i]), int(words.first[i + 1])
                        lead, near = _around(words, word, begin, end) if size == SPAN else (0, _text(words, word, word + size))
                        met[i].append({"print": int(hashes[k].view(np.int64)), "at": word - begin, "lead": lead, "near": near})
                yield pa.record_batch([batch["row"][first:last], batch["key"][first:last], pa.array(words.counts), pa.array(met, found_type)],
                                      names=["row", "key", "n_words", "met"])
            give_back_memory()

    found_type = pa.list_(pa.struct([("print", pa.int64()), ("at", pa.int64()), ("lead", pa.int32()), ("near", pa.list_(pa.string()))]))
    texts = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    key_type = docs.schema[id_col].dataType.simpleString()
    scanned = store(texts.mapInArrow(scan, f"row long, key {key_type}, n_words long, "
                                           "met array<struct<print: long, at: long, lead: int, near: array<string>>>"), "scanned")

    meetings = (scanned.where(F.size("met") > 0).dropDuplicates(["row"]).select("row", F.inline("met")).join(prints, "print"))
    hits = meetings.mapInArrow(_extend, f"row long, item {item_type}, start long, end long")
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    hits = hits.groupBy("row").agg(spans.alias("spans"), F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reached")),
        lambda a, s: F.struct((a.words + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.reached))).alias("words"),
                              F.greatest(a.reached, s.end).alias("reached")), lambda a: a.words)
    nothing = F.array().cast("array<string>")
    return (scanned.join(hits, "row", "left")
            .select(F.col("key").alias(id_col), "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", nothing).alias("items"), F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans")))
