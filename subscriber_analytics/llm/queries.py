"""Runnable jobs over the corpus tables ``documents``, ``benchmark`` and ``embeddings`` of one folder.

Each job takes ``(spark, base_dir)``, applies one operator to its whole table
and returns a row for each document or vector.  Long results, such as token
ids, are returned as digests; the operators themselves return them in full.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import (bpe, decontamination, embedding_join, fill_in_middle, jaccard_join, language_id, language_model, line_dedup, passage_dedup, periodic_runs,
               secret_scan, substring_dedup, token_counts)


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed split of documents by their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _digest(items: Column) -> Column:
    return F.sha2(F.concat_ws(",", items), 256)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a backoff model of up to three words, with a seventh of the documents held out."""
    docs = corpus_table(spark, base_dir, "documents")
    scores = language_model.score_texts(docs, _fold(7) != 2)
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = decontamination.benchmark_passages(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents that share 85% of their runs of four words."""
    return jaccard_join.similar_documents(corpus_table(spark, base_dir, "documents"), n=4, percent=85)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from a sample of two thirds of them."""
    docs = corpus_table(spark, base_dir, "documents")
    language = language_id.language_of(language_id.sample_dictionaries(docs, _fold(3) != 1))
    return (docs.select("doc_id", language(F.col("text")).alias("found"))
            .select("doc_id", (_fold(3) == 1).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again."""
    docs = corpus_table(spark, base_dir, "documents")
    coding = bpe.byte_bpe(docs, vocabulary_path("byte_bpe_50k.json"))
    coded = docs.select("doc_id", coding.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.ids", "coded.text")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of 2,048."""
    docs = corpus_table(spark, base_dir, "documents")
    count = token_counts.token_count(spark, vocabulary_path("word_bpe_49k.json"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def credential_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of credentials in every document."""
    found = secret_scan.find_secrets(corpus_table(spark, base_dir, "documents"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(secret_scan.spell(known), 256).alias("base_sha256"),
                        secret_scan.spell(F.col("spans")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group embeddings of one label with a cosine of 0.98 or more, and keep one of each group."""
    found = embedding_join.similar_vectors(corpus_table(spark, base_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of documents that repeat an earlier one, with their places."""
    return passage_dedup.repeated_passages(corpus_table(spark, base_dir, "documents"))


def repeated_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document lies in strings of 200 bytes that occur more than once, and what remains."""
    found = substring_dedup.repeated_bytes(corpus_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["end"]))
    ends = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.octet_length("data").cast("long")))
    kept = F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")),
                       lambda x: F.substring("data", x["a"].cast("int") + 1, (x["b"] - x["a"]).cast("int")))
    whole = F.array_join(F.transform(kept, lambda part: part.cast("string")), "").cast("binary")  # the cast keeps every byte as it is
    return found.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2(F.when(F.size("spans") == 0, F.col("data")).otherwise(whole), 256).alias("kept_sha256"))


def repeating_stretches(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in every document, the longest of them, and what is left of the text without the repeats."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")
    rank = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    longest = found.withColumn("longest", F.array_max(rank))
    length, period = F.col("longest.length"), -F.col("longest.period")
    spelt = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return longest.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"),
                          period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                          F.sha2(F.concat_ws("", F.transform(spelt, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
                          F.sha2("collapsed", 256).alias("collapsed_sha256"))


def texts_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without the lines that ten or more documents have."""
    found = line_dedup.drop_shared_lines(corpus_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def filled_in_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged to train filling in a middle, and the text restored from that."""
    made = fill_in_middle.fill_in_middle(corpus_table(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
