"""Texts and benchmark items far longer than usual, and texts with very many findings, against plain versions."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from subscriber_analytics.llm import decontamination, queries, secret_scan
from subscriber_analytics.llm.words import NOT_SPACE, Words


def test_words_of_a_long_text_hash_like_those_of_short_ones():
    rng = random.Random(1)
    text = " ".join("".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(120_000)) + " " + "x" * 600_000 + " end"
    hashes = lambda t: Words(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]), NOT_SPACE).hashes
    words = text.split(" ")
    alone = {w: hashes(w)[0] for w in set(words)}
    assert len(set(alone.values())) == len(alone) and hashes(text).tolist() == [alone[w] for w in words]


def test_long_benchmark_item(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(50_000)}" for _ in range(100_000)]
    texts = [" ".join(words[at:at + size]) for at, size in [(0, 10), (70_000, 9), (99_980, 20), (5_000, 3_000)]]
    texts.append("before " + texts[0] + " after")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit) for r in decontamination.benchmark_passages(docs, items).collect()}
    assert found == {0: (10, 10), 1: (9, 0), 2: (20, 20), 3: (3_000, 3_000), 4: (12, 10)}


def test_text_with_many_secrets(spark):
    """The credentials are made up for the test."""
    rng = random.Random(3)
    draw = lambda alphabet, n: "".join(rng.choices(alphabet, k=n))
    kinds = [lambda: f"token={draw('abcxyz019', rng.randint(3, 12))}", lambda: "AKIA" + draw("ABC123", rng.randint(10, 20)),
             lambda: draw("0123456789abcdef", rng.randint(20, 40)), lambda: "é plain words", lambda: f"secret: {draw('0123456789abcdef', 30)}"]
    texts = [" ".join(rng.choice(kinds)() for _ in range(n)) for n in (1, 127, 128, 129, 400, 8_000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(rows)
    both = rows.join(found, "doc_id").select("doc_id", "spans", secret_scan.redact(F.col("text"), F.col("spans")).alias("clean"))
    patterns = [(re.compile(secret_scan.ASSIGN), 2, 6), (re.compile(secret_scan.ACCESS), 0, 20), (re.compile(r"[0-9a-f]+"), 0, 24)]
    for row in both.collect():
        text, at, clean = texts[row.doc_id], 0, ""
        known = sorted((m.start(), kind, m.end()) for kind, (p, group, least) in enumerate(patterns) for m in p.finditer(text) if len(m[group]) >= least)
        assert [tuple(s) for s in row.spans if s.kind < 3] == known
        for start, _, end in row.spans:
            if start >= at:
                clean += text[at:start] + "[SECRET]"
            at = max(at, end)
        assert row.clean == clean + text[at:]


def test_remaining_bytes_are_digested_as_they_are(spark, tmp_path):
    """Repeats may begin or end inside a character."""
    rng = random.Random(4)
    shared = "".join(rng.choices("漢字éüab", k=300))
    texts = ["甲" + shared + "乙 end", "由" + shared + "丸 other end", "alone", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    data = [(t or "").encode() for t in texts]
    uses = {}
    for d in data:
        for i in range(len(d) - 199):
            uses[d[i:i + 200]] = uses.get(d[i:i + 200], 0) + 1
    for row in queries.repeated_substrings(spark, str(tmp_path)).collect():
        own, gone = data[row.doc_id], set()
        for i in range(len(own) - 199):
            if uses[own[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        kept = bytes(b for i, b in enumerate(own) if i not in gone)
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(own), len(gone), hashlib.sha256(kept).hexdigest())
