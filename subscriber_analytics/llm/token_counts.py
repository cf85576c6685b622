"""Count the tokens that texts have under a BPE vocabulary with word ends.

Most words of a text are one token.  Which ones is settled beforehand: every
vocabulary string that ends a word is merged once, and those that come out as a
single token form a list.  A word on the list counts as one; only the others
are merged, once for each distinct word that a worker meets.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bpe import REMEMBERED, Merges, byte_letters, special_split

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
_NO_LETTER = "\ue000"


def newer_characters(vocabulary: str) -> tuple[dict[int, str], str]:
    """Characters that the tokenizer library knows otherwise than Python and ``regex`` do.

    Each of them comes with a Unicode version of its own, which differ in
    characters that Python does not know yet.  Returns those that the library lower-cases,
    with what they become, and those that ``regex`` alone takes for letters or digits.
    """
    library = Tokenizer.from_file(vocabulary)
    unknown = "".join(c for c in map(chr, chain(range(0xD800), range(0xE000, 0x110000))) if unicodedata.category(c) == "Cn")
    lowered = library.normalizer.normalize_str(unknown)
    lower = {ord(a): b for a, b in zip(unknown, lowered) if a != b} if len(lowered) == len(unknown) else {}
    letters = regex.findall(r"[\p{L}\p{N}]", unknown)
    return lower, "".join(c for c in letters if len(library.pre_tokenizer.pre_tokenize_str(f"!{c}")) == 1)


def whole_tokens(merges: Merges) -> set[bytes]:
    """The words that the merge rules turn into one token."""
    letters = {x: b for b, x in enumerate(byte_letters())}
    ending = [x.removesuffix(WORD_END) for x in merges.vocabulary if x.endswith(WORD_END) and x != WORD_END]
    words = [bytes(letters[c] for c in x) for x in ending]
    return {word for word, ids in zip(words, merges.encode(words)) if len(ids) == 4}


class Counter:
    """Counts tokens in one Python worker, remembering the chunks between spaces that it met."""

    def __init__(self, vocabulary: str, lower: dict[int, str], no_letters: str):
        """``lower`` and ``no_letters`` are what :func:`newer_characters` found."""
        self.merges = Merges(vocabulary, WORD_END)
        self.lower = lower
        self.no_letters = frozenset(no_letters)
        self.whole = whole_tokens(self.merges)
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, int] = {}

    def _words(self, part: str) -> list[str]:
        # Letters are lowered one by one: a final sigma gets no form of its own.
        part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        if part.isascii():
            return self.split(part)
        part = part.translate(self.lower)
        if self.no_letters.isdisjoint(part):
            return self.split(part)
        # For the split alone, a private character, which is no letter, stands in for each of them.
        words = self.split("".join(_NO_LETTER if c in self.no_letters else c for c in part))
        stood_in = iter([c for c in part if c in self.no_letters or c == _NO_LETTER])
        return ["".join(next(stood_in) if c == _NO_LETTER else c for c in word) for word in words]

    def _learn(self, chunks: list[str], special: dict[str, int]) -> None:
        split = [special_split(chunk, special, self._words) for chunk in chunks] if special else list(map(self._words, chunks))
        spelt = {word: word.encode("utf-8", "replace") for word in set().union(*split)}
        rest = [word for word, data in spelt.items() if data not in self.whole and word not in special]
        sizes = dict.fromkeys(spelt, 1) | {
            word: len(ids) // 4 for word, ids in zip(rest, self.merges.encode([spelt[word] for word in rest]))}
        self.known |= {chunk: sum(map(sizes.__getitem__, words)) for chunk, words in zip(chunks, split)}

    def count(self, texts: list[str]) -> list[int]:
        cut = [text.split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        special = {x: i for x, i in self.merges.special.items() if any(x in text for text in texts)}
        self._learn(list(set().union(*cut).difference(self.known)), special)
        return [sum(map(self.known.__getitem__, own)) for own in cut]


_counters: dict[str, Counter] = {}


def token_count(spark: SparkSession, vocabulary: str) -> Callable[[Column], Column]:
    """A column function from text to its number of tokens.

    ``vocabulary`` is the path of a tokenizer file on the machine of the driver,
    which ships it to the executors.  No begin or end token is counted; special
    tokens inside a text count as one each.  A null text has none.
    """
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    newer = newer_characters(vocabulary)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        if name not in _counters:
            _counters[name] = Counter(SparkFiles.get(name), *newer)
        counter = _counters[name]
        found = np.zeros(len(texts), np.int64)
        for at in range(0, len(texts), 500):
            found[at:at + 500] = counter.count([text or "" for text in texts[at:at + 500].to_pylist()])
        return pa.array(found)

    return counted
