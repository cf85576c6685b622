"""Clean a corpus for training: each stage works on what the stages before it kept.

``run(spark, base_dir)`` reads the table ``documents`` of a folder and applies
``STAGES`` in order.  A stage takes ``(spark, docs, base_dir)``.  Every result is
written to shared storage and read back, so a stage never repeats earlier work.
All stages but the last return the columns of ``documents``.

Ids may be missing or repeated, so decisions about rows go by a key of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm import bpe, decontamination, jaccard_join, language_id, secret_scan
from subscriber_analytics.llm.queries import corpus_table, vocabulary_path
from subscriber_analytics.llm.tables import likely_members, store, with_row_key, without


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; the dictionaries come from all labelled documents."""
    language = language_id.language_of(language_id.sample_dictionaries(docs, F.lit(True)))
    return docs.where(~language(F.col("text")).getField("rejected"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the first with the smallest id, or without any id the first."""
    rows = with_row_key(docs)
    groups = store(jaccard_join.similar_documents(rows, "row_key").select("row_key", "component_id"), "groups")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min(rank)["row_key"].alias("row_key"))
    copies = store(groups.join(kept, "row_key", "left_anti").select("row_key"), "copies")
    return without(rows, copies, "row_key").select(docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = with_row_key(docs)
    found = decontamination.benchmark_passages(rows, corpus_table(spark, base_dir, "benchmark"), "row_key")
    leaks = store(found.where("n_hit > 0").select("row_key"), "leaks")
    return without(rows, leaks, "row_key").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; all documents stay."""
    rows = with_row_key(docs)
    found = store(secret_scan.find_secrets(rows, "row_key").where(F.size("spans") > 0), "redactions")
    likely, _ = likely_members(rows, found, "row_key")
    hit = likely.join(found, "row_key").withColumn("text", secret_scan.redact(F.col("text"), F.col("spans")))
    hit = hit.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return without(rows, found.select("row_key"), "row_key").select(docs.columns).unionByName(hit.select(docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the token ids of each text, and whether they decode to the same text."""
    coding = bpe.byte_bpe(docs, vocabulary_path("byte_bpe_50k.json"))
    coded = docs.withColumn("coded", coding.round_trip(F.col("text")))
    return coded.select(*docs.columns, "coded.ids", (F.col("coded.text") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``base_dir``."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base_dir), name)
    return docs
