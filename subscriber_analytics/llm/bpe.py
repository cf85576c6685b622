"""Encode and decode text with a byte-level BPE vocabulary.

The frequent words of a corpus are compiled into a minimal acyclic transducer
that gives their token ids: words share the states of their prefixes and of
their suffixes, and the number of words that each arc passes over adds up to
the word's place in the table of outputs.  Every executor maps the same file
into memory.  Words that it lacks are merged pair by pair, so the lexicon
changes the speed and never the result.
"""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import give_back_memory, kept, store

LEXICON_WORDS = 1 << 16
#: Distinct chunks that a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Chunks that a worker counts at a time, and whose token ids it keeps from task to task, about 30 MB.
KNOWN_CHUNKS = 160_000
#: Texts that are handled at a time within a batch.
TEXTS = 500
#: Merge rules are found through a table of so many bits.
_SLOT_BITS = 20
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    shown = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}
    return [shown[b] for b in range(256)]


class Merges:
    """The merge rules of a vocabulary, applied to many words at once."""

    def __init__(self, path: str, word_end: str = ""):
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        self.vocabulary: dict[str, int] = held["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in held["added_tokens"]}
        pairs = [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in held["model"]["merges"]]
        ids = self.vocabulary
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.rank = keys[order], order.astype(np.int64)
        self.made = np.array([ids[a + b] for a, b in pairs], np.int64)
        places, slots = np.arange(len(keys), dtype=np.int32), self._slots(self.keys)
        self.table = np.zeros(1 << _SLOT_BITS, np.int32)  # the rule of each slot, or -1 where several rules fall
        self.table[slots] = places
        self.table[slots[self.table[slots] != places]] = -1
        letters = byte_letters()
        self.first = np.array([ids[x] for x in letters], np.int64)
        self.last = np.array([ids[x + word_end] for x in letters], np.int64)

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in the sorted ``self.keys`` if it is there, and any place if not."""
        at = self.table[self._slots(keys)]
        shared = np.flatnonzero(at < 0)
        at[shared] = np.minimum(np.searchsorted(self.keys, keys[shared]), len(self.keys) - 1)
        return at

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty word, as packed 32-bit numbers.

        In every round, each word merges all places of its lowest-ranked pair
        from left to right; words without a pair to merge drop out.
        """
        none = len(self.made)
        sizes = np.array([len(w) for w in words], np.int64)
        tokens = self.first[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.cumsum(sizes)
        tokens[ends - 1] = self.last[np.frombuffer(b"".join(w[-1:] for w in words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        finished = [(word[:0], tokens[:0])]
        while len(tokens):
            key = tokens[:-1] << 32 | tokens[1:]
            at = self._find(key)
            rank = np.full(len(tokens), none)
            rank[:-1] = np.where((self.keys[at] == key) & (word[:-1] == word[1:]), self.rank[at], none)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(rank, begins)
            sizes = np.diff(begins, append=len(word))
            done = lowest == none
            lowest, stays = np.repeat(lowest, sizes), np.repeat(~done, sizes)
            finished.append((word[~stays], tokens[~stays]))
            merged = (rank == lowest) & stays
            places = np.arange(len(tokens))
            before = np.maximum.accumulate(np.where(merged, -1, places))
            merged &= (places - before) % 2 == 1  # of overlapping pairs, as in "aaa", the left one merges
            tokens[merged] = self.made[rank[merged]]
            stays[1:] &= ~merged[:-1]
            tokens, word = tokens[stays], word[stays]
        word, tokens = map(np.concatenate, zip(*finished))
        ids = tokens[np.argsort(word, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


def compile_lexicon(words: dict[bytes, bytes], path: str) -> None:
    """Write the minimal transducer of ``words`` with their packed token ids to ``path``.

    Words are added in order; the states behind the last word's common prefix
    are final and merge with an equal state that exists already.
    """
    ordered = sorted(words)
    arcs: list[tuple] = []  # of each finished state: whether a word ends there, then (byte, target, words below)
    below: list[int] = []
    known: dict[tuple, int] = {}
    path_states: list[list] = [[False]]
    last = b""

    def finish(depth: int) -> None:
        while len(path_states) > depth + 1:
            state = tuple(path_states.pop())
            if state not in known:
                known[state] = len(arcs)
                arcs.append(state)
                below.append(state[0] + sum(below[target] for _, target in state[1:]))
            path_states[-1].append((last[len(path_states) - 1], known[state]))

    for word in ordered:
        common = len(os.path.commonprefix([word, last]))
        finish(common)
        path_states += [[False] for _ in word[common:]]
        path_states[-1][0] = True
        last = word
    finish(0)
    arcs.append(tuple(path_states[0]))
    table = []
    for number, state in enumerate(arcs):
        passed = int(state[0])
        for byte, target in state[1:]:
            table.append((number << 8 | byte, target, passed))
            passed += below[target]
    ids = [words[w] for w in ordered]
    with open(path, "wb") as file:
        for array in (sorted(table) or np.zeros((0, 3)), [s[0] for s in arcs], np.cumsum([0, *map(len, ids)])):
            np.save(file, np.asarray(array, np.int64))
        np.save(file, np.frombuffer(b"".join(ids), np.uint8))


class Lexicon:
    """A compiled lexicon, read through a memory map."""

    def __init__(self, path: str):
        held = np.asarray(np.memmap(path, np.uint8, "r"))
        arrays, at = [], 0
        with open(path, "rb") as file:
            while at < len(held):
                np.lib.format.read_magic(file)
                shape, _, dtype = np.lib.format.read_array_header_1_0(file)
                begin, size = file.tell(), int(np.prod(shape)) * dtype.itemsize
                arrays.append(held[begin:begin + size].view(dtype).reshape(shape))
                at = begin + size
                file.seek(at)
        self.arcs, self.final, self.cuts, self.ids = arrays

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The packed token ids of each word, or None; all words walk the transducer together."""
        state = np.full(len(words), len(self.final) - 1)
        place = np.zeros(len(words), np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(sizes) - sizes
        keys = self.arcs[:, 0]
        active = np.arange(len(words))
        for step in range(int(sizes.max(initial=0)) if len(keys) else 0):
            active = active[sizes[active] > step]
            if not len(active):
                break
            key = state[active] << 8 | data[begins[active] + step]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            there = keys[at] == key
            state[active[~there]] = -1
            active, at = active[there], at[there]
            place[active] += self.arcs[at, 2]
            state[active] = self.arcs[at, 1]
        hit = (state >= 0) & (self.final[state] == 1) & (len(keys) > 0)
        place = np.where(hit, place, 0)
        begins, ends = self.cuts[place].tolist(), self.cuts[np.minimum(place + 1, len(self.cuts) - 1)].tolist()
        return [self.ids[a:b].tobytes() if h else None for a, b, h in zip(begins, ends, hit.tolist())]


def chunks(text: str) -> list[str]:
    """Cut ``text`` before each space; far fewer distinct pieces than texts need the slow pattern."""
    return text.replace(" ", "\0 ").split("\0")


def _stands_alone(chunk: str) -> bool:
    """Whether the pattern splits ``chunk`` as it does within a text: no run of white space reaches its ends."""
    return not (chunk[-1:].isspace() or chunk[:1] == " " and chunk[1:2].isspace())


def _is_word(chunk: str) -> bool:
    """Whether ``chunk`` is one word of letters, as most are; the pattern leaves it whole."""
    return chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha())


class Codec:
    """Encodes and decodes in one Python worker, remembering the chunks it met."""

    def __init__(self, vocabulary: str, lexicon: str):
        self.merges, self.lexicon = Merges(vocabulary), Lexicon(lexicon)
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes | None] = {}
        letters = {x: b for b, x in enumerate(byte_letters())}
        spelt = {i: bytes(letters[c] for c in x) for x, i in self.merges.vocabulary.items() if x not in self.merges.special}
        spelt |= {i: x.encode() for x, i in self.merges.special.items()}
        ordered = [spelt.get(i, b"") for i in range(max(spelt) + 1)]
        self.spelling = np.frombuffer(b"".join(ordered), np.uint8)
        self.widths = np.array([len(x) for x in ordered], np.int64)
        self.begins = np.cumsum(self.widths) - self.widths

    def _ids(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, from the lexicon, and by merges for the words that it lacks."""
        spelt = [w.encode("utf-8", "replace") for w in words]
        ids = self.lexicon.find(spelt)
        unseen = [k for k, found in enumerate(ids) if found is None]
        for k, found in zip(unseen, self.merges.encode([spelt[k] for k in unseen])):
            ids[k] = found
        return ids

    def _split_ids(self, texts: list[str], special: dict[str, int]) -> list[bytes]:
        """Token ids of each text, which the pattern splits into words."""
        split = [special_split(text, special, self.split) for text in texts] if special else list(map(self.split, texts))
        words = list(set().union(*split))
        known = dict(zip(words, self._ids(words))) | {x: np.int32(i).tobytes() for x, i in special.items()}
        return [b"".join(map(known.__getitem__, own)) for own in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as packed 32-bit numbers."""
        special = {x: i for x, i in self.merges.special.items() if any(x in text for text in texts)}
        cut = [chunks(text) for text in texts]
        if len(self.known) > KNOWN_CHUNKS:  # those met first are the most frequent
            self.known = dict(islice(self.known.items(), KNOWN_CHUNKS // 2))
        new = set().union(*cut).difference(self.known)
        words = list(filter(_is_word, new))
        self.known |= zip(words, self._ids(words))
        new.difference_update(words)
        alone = list(filter(_stands_alone, new))
        self.known |= dict.fromkeys(new)
        self.known |= zip(alone, self._split_ids(alone, special))
        found: list[bytes] = []
        for text, own in zip(texts, cut):
            ids = list(map(self.known.__getitem__, own))
            found.append(self._split_ids([text], special)[0] if None in ids or "\0" in text else b"".join(ids))
        return found

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts whose token ids follow one another in ``ids``, with ``sizes`` of them each."""
        widths = self.widths[ids]
        ends = np.cumsum(widths)
        data = self.spelling[np.arange(widths.sum()) + np.repeat(self.begins[ids] - ends + widths, widths)].tobytes()
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *sizes])].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def special_split(text: str, special: dict[str, int], split: Callable[[str], list[str]]) -> list[str]:
    """Split ``text`` into words, leaving the special tokens in it whole."""
    if not any(x in text for x in special):
        return split(text)
    parts = regex.split("(" + "|".join(map(regex.escape, special)) + ")", text)
    return list(chain.from_iterable([part] if part in special else split(part) for part in parts))


def frequent_words(docs: DataFrame, text_col: str = "text", count: int = LEXICON_WORDS) -> list[str]:
    """Up to ``count`` of the most frequent words of all texts, as the vocabulary's pattern splits them.

    Words that are about as frequent (within 1%) are taken together or not at
    all, and words that occur once are left out.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch[0]:
                seen.update(chunks(text.as_py() or ""))
                if len(seen) > KNOWN_CHUNKS:
                    yield counted(seen)
                    seen.clear()
            give_back_memory()
        yield counted(seen)

    def counted(chunks_seen: Counter) -> pa.RecordBatch:
        split, seen = regex.compile(PATTERN).findall, Counter()
        for chunk, n in chunks_seen.items():
            for word in (chunk,) if _is_word(chunk) else split(chunk):
                seen[word] += n
        return pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    words = store(docs.select(F.col(text_col)).mapInArrow(tally, "word string, n long").where(F.length("word") < 64)
                  .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").withColumn("step", F.floor(F.log2("n") * 64)), "words")
    chosen, least = 0, None  # a histogram finds the cut, so no more words than asked for reach the driver
    for step, n in sorted(words.groupBy("step").count().collect(), reverse=True):
        chosen += n
        if chosen > count:
            break
        least = step
    return [] if least is None else [row.word for row in words.where(F.col("step") >= least).select("word").collect()]


class Coding(NamedTuple):
    """Column functions between text and its token ids."""

    encode: Callable[[Column], Column]
    decode: Callable[[Column], Column]
    #: From text to ``(ids, text)``, the ids and what they decode to; encodes each text once where both are wanted.
    round_trip: Callable[[Column], Column]


def byte_bpe(docs: DataFrame, vocabulary: str, text_col: str = "text") -> Coding:
    """Prepare encoding and decoding with a vocabulary for the texts of ``docs``.

    ``vocabulary`` is the path of a tokenizer file on the machine of the driver,
    which ships it to the executors.  ``docs`` supplies the frequent words of
    the lexicon.  Special tokens in a text get their own ids.  A null text
    counts as empty, and null ids decode to an empty text.
    """
    words = [w.encode() for w in frequent_words(docs, text_col)]
    folder = tempfile.mkdtemp(prefix="lexicon-")
    lexicon = os.path.join(folder, os.path.basename(folder) + ".bin")
    compile_lexicon(dict(zip(words, Merges(vocabulary).encode(words))) if words else {}, lexicon)
    context = docs.sparkSession.sparkContext
    context.addFile(vocabulary)
    context.addFile(lexicon)
    names = os.path.basename(vocabulary), os.path.basename(lexicon)

    # Results leave the worker a few texts at a time, as those of a whole batch would take several times its size.
    def encoded(codec: Codec, texts: pa.Array) -> pa.Array:
        found = codec.encode([text or "" for text in texts.to_pylist()])
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def decoded(codec: Codec, ids: pa.Array) -> pa.Array:
        return pa.array(codec.decode(ids.flatten().to_numpy(), ids.value_lengths().fill_null(0).to_numpy()), pa.string())

    def in_parts(work: Callable[[Codec, pa.Array], pa.Array], batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = kept(names, lambda: Codec(*map(SparkFiles.get, names)))
        for values in batches:
            for at in range(0, max(1, len(values)), TEXTS):
                yield work(codec, values[at:at + TEXTS])
            give_back_memory(names)

    def both(codec: Codec, texts: pa.Array) -> pa.Array:
        ids = encoded(codec, texts)
        return pa.StructArray.from_arrays([ids, decoded(codec, ids)], names=["ids", "text"])

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_parts(encoded, texts)

    @F.arrow_udf("string")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_parts(decoded, ids)

    @F.arrow_udf("ids array<int>, text string")
    def round_trip(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_parts(both, texts)

    return Coding(encode, decode, round_trip)
