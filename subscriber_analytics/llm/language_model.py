"""Score texts with a backoff language model held as a weighted automaton.

A word is predicted from the two words before it, or from fewer:

    P(w)      = c(w) / (N + u)                        u = words seen once, plus one; it goes to all unknown words
    P(w | b)  = (c(b w) + p P(w)) / (c(b) + p)        p = a prior weight
    P(w | ab) = (c(a b w) + n P(w | b)) / (c(a b) + n)    n = different words seen after "a b"

Every pair of words and every word seen in training is a state, and so is the
empty context, the root.  A state has an arc for each word seen after it, with
the word's log-probability, and a failure arc to the state without its first
word, with the share of probability that unseen words get there.  The root has
an arc for every word.  A text is read once from left to right: each word takes
failure arcs until a state knows it, and leads to the longest state that the last
words form.

The automaton of a large corpus fits in no single task.  Each block of texts
gets the states and arcs that its own words can reach, with counts over all
training texts (see ``exchange``).  Triples of words travel as 64 bits, 44 for
the pair and 20 for the word, so among 10^10 pairs about one in 2,000 shares its
counts with another; counts of single words are kept apart by all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .exchange import answers, context_starts, contexts, corpus_counts, in_blocks
from .tables import give_back_memory
from .words import NOT_SPACE, Words, distinct, mix, numbered, pieces, tally

END, START, STOP = (np.uint64(x) for x in (0x5BF0_3635_DCE7_9C61, 0x1F83_D9AB_FB41_BD6B, 0x9B05_688C_2B3E_6C1F))
PRIOR = 1000.0
WORD, TRIPLE = 0, 1
WORD_BITS = 20
#: Words that are read in a row; longer texts are read from several places at once.
STRETCH = 256


class Automaton:
    """States with weighted arcs for words, and a failure arc each.

    ``arcs`` are the sorted numbers ``state * words + word``.  The last state
    is the root, which has an arc for every word.
    """

    def __init__(self, words: int, arcs: np.ndarray, weights: np.ndarray, targets: np.ndarray, fail: np.ndarray, fail_weights: np.ndarray):
        self.words, self.arcs, self.weights, self.targets = words, arcs, weights, targets
        self.fail, self.fail_weights = fail, fail_weights

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word from each state; returns the next states and the weights of all arcs taken."""
        states, gained, left = states.copy(), np.zeros(len(states)), np.arange(len(states))
        while len(left):
            wanted = states[left] * self.words + words[left]
            at = np.searchsorted(self.arcs, wanted)
            known = self.arcs[at] == wanted
            done, left, at = left[known], left[~known], at[known]
            gained[done] += self.weights[at]
            states[done] = self.targets[at]
            gained[left] += self.fail_weights[states[left]]
            states[left] = self.fail[states[left]]
        return states, gained

    def read(self, words: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
        """The weight of each text; text ``i`` has the words from ``first[i]`` to ``first[i + 1]`` and begins in state ``start``.

        A state holds two words at most, so reading the two words before a place finds the state there.
        """
        counts = -(-np.diff(first) // STRETCH)
        text = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = first[text] + inside * STRETCH
        length = np.minimum(first[text + 1] - begin, STRETCH)
        order = np.argsort(-length, kind="stable")
        text, inside, begin, length = text[order], inside[order], begin[order], length[order]
        states = np.full(len(text), start)
        later = np.flatnonzero(inside)
        states[later] = len(self.fail) - 1
        for back in (2, 1):
            states[later], _ = self.step(states[later], words[begin[later] - back])
        total = np.zeros(len(text))
        for k in range(length.max(initial=0)):
            going = int(np.searchsorted(-length, -k))
            states[:going], gained = self.step(states[:going], words[begin[:going] + k])
            total[:going] += gained
        return np.bincount(text, total, len(counts))


def _sequence(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by the end token, and where each text begins."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, data, offsets in pieces(texts):
        words = Words(data, offsets, NOT_SPACE)
        hashes.append(np.insert(words.hashes, words.first[1:], END))
        counts.append(words.counts + 1)
    return np.concatenate(hashes), np.cumsum(np.concatenate([[0], *counts]))


def _triples(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each word's key together with the two before it, and one more for each text, whose context is its last two words.

    So every pair of words is the context of the triple that comes next.  A text follows an end token.
    """
    begin = first[:-1] + np.arange(len(first) - 1)
    words = np.insert(words, first[1:], STOP)
    one = np.roll(words, 1)
    one[begin] = END
    two = np.roll(one, 1)
    two[begin] = START
    context = mix(two * np.uint64(0x9E3779B97F4A7C15) + one) >> np.uint64(WORD_BITS)
    return context << np.uint64(WORD_BITS) | words >> np.uint64(64 - WORD_BITS)


def _lists(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    words, first = _sequence(table["text"])
    train, found = table["train"].to_numpy(), {}
    for kind, keys, more in ((WORD, words, 0), (TRIPLE, _triples(words, first), 1)):
        own = distinct(keys)
        found[kind] = own, tally(own, keys[np.repeat(train, np.diff(first) + more)])
    return found


def _automaton(word: np.ndarray, first: np.ndarray, end: int, triples: np.ndarray, triple: np.ndarray, counts: pa.Table,
               count: np.ndarray, root: np.ndarray, prior: float) -> tuple[Automaton, int]:
    """The part of the automaton that the given texts can reach, and the state in which they begin.

    ``word`` numbers the words of the texts, ``end`` is the number of the end
    token, ``triple`` numbers their keys ``triples``; ``count`` and ``root`` are the training count
    and probability of each number.
    """
    seen = answers(counts, TRIPLE)[0].astype(np.float64)
    followed, followers = (x.astype(np.float64) for x in contexts(counts, TRIPLE))
    begins = context_starts(triples, WORD_BITS)
    context = np.repeat(np.arange(len(begins), dtype=np.int32), np.diff(begins, append=len(triples)))[triple]
    at = np.arange(len(word)) + np.repeat(np.arange(len(first) - 1), np.diff(first))  # each text has one triple more than words
    pair, after, seen = context[at], context[at + 1], seen[triple[at]]
    before = np.roll(word, 1)
    before[first[:-1]] = end

    pairs, words = len(begins), len(count)
    top = pairs + words
    by_one = (followed[after] + prior * root[word]) / (count[before] + prior)
    by_two = (seen + followers[pair] * by_one) / np.maximum(followed[pair] + followers[pair], 1)
    parts = []
    for known, state, chance in ((seen > 0, pair, by_two), (followed[after] > 0, pairs + before, by_one)):
        known = np.flatnonzero(known)
        arcs, places = np.unique(state[known].astype(np.int64) * words + word[known], return_index=True)
        parts.append((arcs, np.log10(chance[known[places]]), after[known[places]]))
    parts.append((top * words + np.arange(words), np.log10(root), np.where(count > 0, pairs + np.arange(words), top)))
    arcs, weights, targets = (np.concatenate(x) for x in zip(*parts))

    fail = np.full(top + 1, top)
    fail[pair] = pairs + before
    lost = np.zeros(top + 1)
    used = followed > 0
    lost[:pairs][used] = np.log10(followers[used] / (followed[used] + followers[used]))
    lost[pairs:top] = np.log10(prior / (count + prior))
    start = pair[0] if followed[pair[0]] else top
    return Automaton(words, arcs, weights, targets, fail, lost), int(start)


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                prior: float = PRIOR) -> DataFrame:
    """Train on the rows of ``docs`` where ``train`` holds, and score every row.

    Returns for each row its id, ``n_tokens`` (words, and one end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (the log10
    probability under add-one smoothed single words) and ``score`` (that of the
    model).  A null text counts as empty and has the end token alone.  A null
    ``train`` counts as false.  Repeated rows give repeated results.  Other
    columns are ignored.  Without any training text all words are unknown.
    """
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"),
                        F.coalesce(train, F.lit(False)).alias("train"))
    blocks = in_blocks(texts)

    def walk(table: pa.Table, counts: pa.Table) -> pa.Table:
        words, first = _sequence(table["text"])
        names, word = numbered(words)
        count, tokens, known, once = answers(counts, WORD)
        count = count.astype(np.float64)
        root = np.where(count > 0, count, once + 1) / (tokens + once + 1)
        triples = numbered(_triples(words, first))
        del words
        automaton, start = _automaton(word, first, int(np.searchsorted(names, END)), *triples, counts, count, root, prior)
        del triples
        give_back_memory()
        single = np.log10((count + 1) / (tokens + known + 1))[word]
        total = lambda x: np.add.reduceat(x, first[:-1])
        scores = automaton.read(word, first, start)
        del automaton
        give_back_memory()
        return pa.table([table["key"], np.diff(first), total((count[word] > 0).astype(np.int64)),
                         np.full(len(table), tokens), total(single), scores],
                        names=[id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    key_type = docs.schema[id_col].dataType.simpleString()
    return (blocks.groupBy("block").cogroup(corpus_counts(blocks, _lists, {TRIPLE: WORD_BITS}).groupBy("block"))
            .applyInArrow(walk, f"`{id_col}` {key_type}, n_tokens long, n_known long, train_tokens long, "
                                "base_score double, score double"))
