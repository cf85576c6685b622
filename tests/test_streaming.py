"""The topic stream equals the batch tables, and restarts lose or double nothing."""

import glob
import json
import os

from pyspark.sql import functions as F
from subscriber_analytics.operators.master import enrich_facts
from subscriber_analytics.plans.inputs import Extracts
from subscriber_analytics.streaming import publish


def _drop_file(spark, df, source_dir, name, scratch):
    """Add ``df`` to the watched folder as one file, atomically."""
    staging = os.path.join(scratch, f"stage-{name}")
    df.coalesce(1).write.parquet(staging)
    part = glob.glob(os.path.join(staging, "part-*.parquet"))[0]
    os.rename(part, os.path.join(source_dir, f"{name}.parquet"))


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_weekly_feed_resumes_without_loss_or_duplicates(spark, sf_small, tmp_path):
    revenue = Extracts(spark, sf_small).revenue
    out = str(tmp_path / "delivered")
    cursor = str(tmp_path / "cursor")
    assert [publish.deliver_next_week(revenue, out, publish.WeekLog(spark, cursor)) for _ in range(3)] == [22, 23, 24]
    # A run for week 25 that wrote its rows but stopped before moving the cursor.
    partial = revenue.where(F.col("week_number") == 25).select(F.lit(4).alias("step"), "msisdn", "week_number", "revenue_usd")
    partial.write.mode("append").partitionBy("week_number").parquet(out)
    log = publish.WeekLog(spark, cursor)
    delivered = []
    while (week := publish.deliver_next_week(revenue, out, log)) is not None:
        delivered.append(week)
    assert delivered == list(range(25, 36))
    assert publish.deliver_next_week(revenue, out, log) is None
    got = spark.read.parquet(out).select("step", "msisdn", "week_number", "revenue_usd")
    want = revenue.where(F.col("week_number").between(22, 35)).select(
        (F.col("week_number") - 21).alias("step"), "msisdn", "week_number", "revenue_usd")
    assert _sorted_rows(got) == _sorted_rows(want)


def test_publish_week_keeps_nulls_and_logs_after_commit(spark, sf_small, tmp_path):
    revenue = Extracts(spark, sf_small).revenue
    log = publish.WeekLog(spark, str(tmp_path / "published"))
    sink = publish.TopicSink("text", str(tmp_path / "topic"))
    assert log.last() is None
    publish.publish_week(revenue, 23, sink, log)
    assert log.last() == 23
    messages = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "topic" / "week_number=23")).collect()]
    assert len(messages) == revenue.where("week_number = 23").count()
    assert all(set(m) == {"msisdn", "week_number", "revenue_usd"} for m in messages)
    publish.publish_week(revenue, 23, sink, log)  # a rerun replaces, it does not duplicate
    assert spark.read.text(str(tmp_path / "topic" / "week_number=23")).count() == len(messages)
