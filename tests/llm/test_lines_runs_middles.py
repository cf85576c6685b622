"""Shared lines, periodic runs and filling in a middle, each against a plain version on made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriber_analytics.llm import fill_in_middle, line_dedup, periodic_runs, queries

SCHEMA = "doc_id long, text string, key string, line int, position int, runs int, n int"


def _table(spark, texts, first=0):
    """Columns beside the id and text have names that the operators use themselves."""
    return spark.createDataFrame([(first + i, t, "k", 1, 2, 3, 4) for i, t in enumerate(texts)], SCHEMA)


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def _without_common(texts, least, min_chars=1):
    owners = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            owners[_key(line)].add((i, text))
    stays = lambda line: len(_key(line)) < min_chars or len(owners[_key(line)]) < least
    kept = [[line for line in (text or "").split("\n") if stays(line)] for _, text in texts]
    return [(i, "\n".join(k), (text or "").count("\n") + 1, (text or "").count("\n") + 1 - len(k)) for (i, text), k in zip(texts, kept)]


def _plain(rows):
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in rows), key=str)


@pytest.mark.parametrize("least, min_chars", [(1, 1), (3, 1), (10, 4)])
def test_shared_lines(spark, least, min_chars):
    rng = random.Random(least)
    lines = ["", " ", "\t", "Home | About", " home | ABOUT\r", "é", "É", "漢字 漢字", "x", "end.", *(f"line {i}" for i in range(30))]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 12)) + ["Every text has this"] * (i % 5 > 0))) for i in range(200)]
    rows += [(500, None), (501, ""), (502, "\n\n"), (None, "home | about\nown"), (None, None), rows[3], rows[3], (3, "another text of 3\nend.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit(1)).repartition(5)
    assert _plain(line_dedup.drop_shared_lines(docs, min_documents=least, min_chars=min_chars).collect()) == sorted(
        _without_common(rows, least, min_chars), key=str)


def test_line_of_most_documents_spreads_over_tasks(spark):
    """A line in all documents is cut by the borders of the tasks, and so are lines that just reach the minimum."""
    rows = [(i, f"all\nown {i}\nten {i // 10}\nnine {i // 9}\nall") for i in range(900)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert _plain(found) == sorted(_without_common(rows, 10), key=str)
    assert {r.n_dropped for r in found} == {3}


def test_shared_lines_of_an_empty_table(spark):
    assert line_dedup.drop_shared_lines(_table(spark, [])).count() == 0


def _all_runs(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(shortest, 2 * period) and at > start:
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _repetitive_words(rng):
    fibonacci = "a", "ab"
    while len(fibonacci[1]) < 250:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    unit = [str(rng.randint(0, 40)) for _ in range(rng.randint(1, 90))]
    return rng.choice([list(fibonacci[1]), ["a"] * rng.randint(0, 400), rng.choices("ab", k=rng.randint(0, 300)), ["B", *unit * rng.randint(1, 9), "b"]])


def test_difference_cover():
    cover = periodic_runs.COVER
    assert {(a - b) % periodic_runs.COVER_SIZE for a in cover for b in cover} == set(range(periodic_runs.COVER_SIZE))


@pytest.mark.parametrize("shared_periods, pairs", [(256, 1 << 20), (3, 50)])
def test_periodic_runs(monkeypatch, shared_periods, pairs):
    monkeypatch.setattr(periodic_runs, "SHARED_PERIODS", shared_periods)
    monkeypatch.setattr(periodic_runs, "PAIRS", pairs)
    rng = random.Random(pairs)
    for _ in range(40):
        texts = [_repetitive_words(rng) for _ in range(rng.randint(0, 5))]
        first = np.cumsum([0, *map(len, texts)])
        hashes = np.array([int(hashlib.md5(w.encode()).hexdigest()[:16], 16) for words in texts for w in words], np.uint64)
        want = [(start + at, start + at + length, period) for at, words in zip(first, texts) for start, length, period in _all_runs(words)]
        assert [tuple(run) for run in periodic_runs.find_runs(hashes, first).tolist()] == want


def test_texts_without_their_repeats(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "a " * 12, "a " * 11, "  Ab\tab \n" * 9 + "ab", "漢字 é " * 20 + "end", *(" ".join(_repetitive_words(rng)) for _ in range(20))]
    docs = _table(spark, texts).repartition(3)
    for row in docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = _all_runs(words)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs and row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
    assert _table(spark, []).select(periodic_runs.periodic_runs(F.col("text"))).count() == 0


def test_runs_of_a_long_text(spark):
    """200,000 words, half of them one word, then a stretch that returns once."""
    unit = " ".join(f"w{i}" for i in range(50_000))
    row = spark.createDataFrame([("a " * 100_000 + f"{unit} {unit}",)], "text string").select(periodic_runs.periodic_runs(F.col("text")).alias("f")).first().f
    assert [tuple(r) for r in row.runs] == [(0, 100_000, 1), (100_000, 100_000, 50_000)] and row.collapsed == "a " + unit


def test_longest_run(spark):
    docs = _table(spark, ["x " + "a b " * 10 + "c d e " * 7 + "z", "none", None])
    rows = {r.doc_id: r for r in queries.repeating_stretches(docs).collect()}
    assert tuple(rows[0])[1:6] == (2, 21, 21, 3, 7000)
    assert rows[0].runs_sha256 == hashlib.sha256(b"1,20,2\n21,21,3\n").hexdigest()
    assert tuple(rows[2])[1:] == (0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)


def test_fill_in_middle(spark):
    texts = [None, "", "a", "漢", "word", "two words", "has <M> inside", "$1 \\ {2}", "line\nbreak\r\n", "é1 2,3 " * 40, "ab c " * 700, "x" * 5000, *(f"Text {i} of many." for i in range(300))]
    found = fill_in_middle.fill_in_middle(_table(spark, texts).repartition(4))
    forms = defaultdict(int)
    for row in found.withColumn("back", fill_in_middle.restore(F.col("output"), F.col("form"))).collect():
        text = texts[row.doc_id] or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        first, second, plain, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        form = "plain" if not text or "<M>" in text or plain % 100 >= 90 else "spm" if order % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        lengths = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (row.n, row.form, row.output, row.prefix_chars, row.middle_chars, row.back) == (len(units), form, output, *lengths, text)
        forms[form] += 1
    assert len(forms) == 3
    assert fill_in_middle.fill_in_middle(_table(spark, [])).count() == 0


def test_fill_in_middle_without_an_id(spark):
    rows = spark.createDataFrame([(None, "one two three"), (None, "one two three")], "doc_id long, text string")
    assert fill_in_middle.fill_in_middle(rows).distinct().count() == 1
