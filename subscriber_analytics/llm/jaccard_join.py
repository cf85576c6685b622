"""Link texts whose sets of word n-grams are similar, with a prefix-tree join.

1. Every n-gram gets its number of documents in the whole corpus, which orders
   all n-grams from rare to frequent.  An n-gram of one document matches
   nothing, so a document with too many of them is done: it has no partner.
2. Two similar sets share one of their few rarest n-grams.  These connect the
   remaining sets to groups, and no link leaves a group.  A large group is split
   by the single n-grams where that saves comparisons.
3. The sets of one or more groups meet in a task, where a trie finds all links.
   Large groups are cut into blocks, and every pair of blocks meets.

Equal sets are represented by one of them throughout, so exact copies cost
nothing after the first step, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .exchange import answers, corpus_counts, in_blocks
from .tables import give_back_memory, in_block_pairs, store
from .words import NOT_SPACE, Words, distinct, mix, ngrams, numbered, pieces, tally

#: N-grams of all sets that meet in one task of the trie join, two blocks of a large group together.
TRIE_NGRAMS = 3 << 19


def shingle_sets(texts: pa.ChunkedArray, n: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text; a text of fewer words is one n-gram, without words none."""
    found = []
    for _, _, data, offsets in pieces(texts):
        words = Words(data, offsets, NOT_SPACE)
        hashes, at = ngrams(words, n)
        cuts = np.searchsorted(at, words.first)
        short = {}
        for k in range(1, n):
            few = np.flatnonzero(words.counts == k)
            own, starts = ngrams(words, k)
            short.update(zip(few, own[np.searchsorted(starts, words.first[few])]))
        found += [np.array([short[i]], np.uint64) if i in short else distinct(hashes[cuts[i]:cuts[i + 1]])
                  for i in range(len(offsets) - 1)]
    return found


def trie_links(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Label the given sets so that linked ones share a label.

    ``sizes`` are the full sizes; n-grams that no other set has may be left out
    of ``sets``.  The sets are walked in the order of a trie that has frequent
    n-grams near its root.  The overlap of a path with every set is counted
    once for all sets below it, and a walk ends when even a full match of what
    remains could not make a link to a set that is not connected yet.
    """
    count = len(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    tokens, index = numbered(np.concatenate(sets))
    rank = np.empty(len(tokens), np.int64)
    rank[np.argsort(-np.bincount(index), kind="stable")] = np.arange(len(tokens))
    index = rank[index]
    holders = owner[np.argsort(index, kind="stable")]
    begins = np.concatenate([[0], np.cumsum(np.bincount(index, minlength=len(tokens)))])
    cuts = np.cumsum([0, *(len(s) for s in sets)])
    paths = [np.sort(index[a:b]) for a, b in zip(cuts, cuts[1:])]
    order = sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes())

    def shared(a: np.ndarray, b: np.ndarray) -> int:
        k = min(len(a), len(b))
        differs = np.flatnonzero(a[:k] != b[:k])
        return int(differs[0]) if len(differs) else k

    def met(path: np.ndarray) -> np.ndarray:
        if not len(path):
            return np.zeros(count, np.int64)
        return np.bincount(np.concatenate([holders[begins[t]:begins[t + 1]] for t in path]), minlength=count)

    similar = lambda overlap, i: 100 * overlap >= percent * (sizes + sizes[i] - overlap)
    label = np.arange(count)
    branches = [0, *(shared(paths[a], paths[b]) for a, b in zip(order, order[1:])), 0]
    stack = [(0, np.zeros(count, np.int64))]
    for k, i in enumerate(order):
        path, fork = paths[i], branches[k + 1]
        while stack[-1][0] > branches[k]:
            stack.pop()
        depth, overlap = stack[-1]
        while True:
            hopeful = similar(np.minimum(overlap + len(path) - depth, np.minimum(sizes, sizes[i])), i)
            if not (hopeful & (label != label[i])).any():  # nothing to link, or all of it is connected already
                break
            if depth == len(path):
                hopeful[i] = True
                own = np.unique(label[hopeful])
                label[np.isin(label, own)] = own[0]
                break
            end = fork if fork > depth else min(len(path), depth + max(32, (len(path) - depth) // 2))
            overlap, depth = overlap + met(path[depth:end]), end
            if depth == fork:
                stack.append((depth, overlap))
    return label


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      n: int = 5, percent: int = 80) -> DataFrame:
    """Group texts by links: ``100 * intersection >= percent * union`` of their sets of ``n`` words in a row.

    Words are lower-cased (A-Z) and separated by white space.  Returns for each
    row its id, ``n_shingles`` (the size of its set) and ``component_id`` (the
    smallest id that links lead to, its own included).  Equal sets are linked;
    a null text and a text without words have an empty set, which links with
    nothing.  Repeated rows give repeated results.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    blocks = in_blocks(texts)

    def lists(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        give_back_memory()
        hashes = np.concatenate(shingle_sets(table["text"], n))
        own = distinct(hashes)
        return {0: (own, tally(own, hashes))}

    def rare_first(table: pa.Table, counts: pa.Table) -> pa.Table:
        found = rarest_ngrams(table, counts)
        give_back_memory()
        return found

    def rarest_ngrams(table: pa.Table, counts: pa.Table) -> pa.Table:
        sets = shingle_sets(table["text"], n)
        documents = answers(counts, 0)[0][numbered(np.concatenate(sets))[1]]
        ends = np.cumsum([len(own) for own in sets])
        whole, rarest, common = [], [], []
        for own, end in zip(sets, ends):
            many = documents[end - len(own):end]
            alone = int((many == 1).sum())
            if not len(own) or 100 * (len(own) - alone) < percent * len(own):
                whole.append(None), rarest.append(None), common.append(None)
                continue
            spare = len(own) - -(-percent * len(own) // 100) + 1
            order = np.lexsort((own, many))[alone:]
            whole.append(int(mix(own.sum(keepdims=True) + np.uint64(len(own))).view(np.int64)[0]))
            rarest.append(own[order[:spare - alone]].view(np.int64))
            common.append(own[order].tobytes())
        return pa.table([table["key"], pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.int64()),
                         pa.array(rarest, pa.list_(pa.int64())), pa.array(common, pa.binary())],
                        names=["key", "size", "set", "rarest", "common"])

    key_type = docs.schema[id_col].dataType.simpleString()
    found = store(blocks.groupBy("block").cogroup(corpus_counts(blocks, lists).groupBy("block")).applyInArrow(
        rare_first, f"key {key_type}, size long, set long, rarest array<long>, common binary"), "sets")
    paired = found.where("set is not null")
    sets = paired.dropDuplicates(["set"])

    # Stored, so that no task needs a Python worker for the trie and another for the components at the same time.
    edges = store(_trie_join(sets.select("set", "size", "common"), _meetings(sets), percent), "links")
    links = connected_components(edges)
    classes = paired.select("key", "set").join(links.withColumnRenamed("node", "set"), "set", "left")
    classes = classes.select("set", "key", F.coalesce("component", "set").alias("component"))
    lowest = classes.groupBy("component").agg(F.min("key").alias("component_id"))
    named = classes.select("set", "component").distinct().join(lowest, "component").select("set", "component_id")
    return (paired.join(named, "set").select("key", "size", "component_id")
            .union(found.where("set is null").select("key", "size", "key"))
            .toDF(id_col, "n_shingles", "component_id"))


def _meetings(sets: DataFrame) -> DataFrame:
    """Who must be compared with whom: ``(component, set)``, where linked sets are in a component together.

    Sets that chains of shared rare n-grams connect are one component.  Texts made
    of common paragraphs can chain up without being alike.  So a component too
    large for a block becomes one for each shared n-gram, wherever that
    leaves fewer pairs.
    """
    held = sets.select("set", F.explode("rarest").alias("ngram"))
    hubs = held.groupBy("ngram").agg(F.min("set").alias("hub"), F.count("set").alias("sets")).where("sets > 1")
    chained = connected_components(held.join(hubs, "ngram").select(F.col("set").alias("a"), F.col("hub").alias("b")))
    chained = chained.withColumnRenamed("node", "set")
    large = store(chained.join(sets.select("set", "size"), "set").groupBy("component").agg(F.sum("size").alias("total"))
                  .where(F.col("total") * 2 > TRIE_NGRAMS), "large")
    if large.isEmpty():
        return chained
    crowded = sets.select("set", "size", "rarest").join(chained.join(large, "component"), "set")
    crowded = store(crowded.select("component", "total", "set", "size", F.explode("rarest").alias("ngram")), "crowded")
    # N-grams of a passage mostly have the same holders, who need to meet only once.
    holders = crowded.groupBy("component", "total", "ngram").agg(
        F.count("set").alias("sets"), F.sum("size").alias("members"), F.bit_xor(F.xxhash64("set")).alias("who")).where("sets > 1")
    passages = holders.groupBy("component", "total", "sets", "members", "who").agg(F.min("ngram").alias("ngram"))
    pairs = passages.groupBy("component", "total").agg(F.sum(F.col("members").cast("double") ** 2).alias("pairs"))
    split = store(pairs.where(F.col("pairs") < F.col("total").cast("double") ** 2).select("component"), "split")
    met = passages.join(split, "component", "left_semi").select("ngram")
    finer = crowded.join(split, "component", "left_semi").join(met, "ngram").select("set", F.xxhash64("component", "ngram").alias("component"))
    return store(chained.join(split, "component", "left_anti").select("set", "component").unionByName(finer), "meetings")


def _trie_join(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Edges ``(a, b)`` that connect the linked sets of every group."""
    sizes = store(groups.join(sets.select("set", "size"), "set").groupBy("component").agg(F.sum("size").alias("members")), "groups")
    bins = int((sizes.agg(F.sum("members")).first()[0] or 0) * 2 // TRIE_NGRAMS) + 1
    dealt = in_block_pairs(sets.join(groups, "set"), sizes, "component", "set", TRIE_NGRAMS)
    shared = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component"))
    dealt = dealt.select(shared.alias("task"), "blocks", "low", "high", "set", "size", "common")

    def link(table: pa.Table) -> pa.Table:
        names = table["set"].to_numpy()
        label = trie_links([np.frombuffer(x.as_py(), np.uint64) for x in table["common"]], table["size"].to_numpy(), percent)
        give_back_memory()
        return pa.table([names, names[label]], names=["a", "b"]).filter(pa.array(label != np.arange(len(label))))

    return dealt.groupBy("task", "blocks", "low", "high").applyInArrow(link, "a long, b long")
