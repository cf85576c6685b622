"""Cases that small or unusual inputs bring: empty tables, withdrawn weeks, line breaks, a second stream."""

import os

import pytest
from pyspark.sql import functions as F

from subscriber_analytics import schemas
from subscriber_analytics.functions.age import customer_age
from subscriber_analytics.operators.skew import left_join_unique
from subscriber_analytics.plans import io_jobs, stream_jobs, views
from subscriber_analytics.plans.inputs import Extracts
from subscriber_analytics.sources import csv, tables


@pytest.fixture(scope="module")
def without_revenue(spark, sf_small, tmp_path_factory):
    """The small extracts with an empty revenue table and a topic without a valid message."""
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("crm_raw", "device_raw", "revenue_raw", "revenue_feed"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        table = table.limit(0) if name == "revenue_raw" else table.withColumn("value", F.lit("broken")) if name == "revenue_feed" else table
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [io_jobs.master_table, io_jobs.revenue_ingest, io_jobs.master_week_refresh, stream_jobs.weekly_incremental_feed,
                                 stream_jobs.stream_enrich_master, stream_jobs.stream_weekly_revenue_totals, stream_jobs.stream_weekly_customers])
def test_jobs_without_rows(spark, without_revenue, job):
    assert job(spark, without_revenue).collect() == []


def test_views_without_rows(spark, without_revenue):
    views.report_views(spark, without_revenue).collect()


def test_refreshed_week_can_become_empty(spark, sf_small, tmp_path):
    x, path = Extracts(spark, sf_small), str(tmp_path / "master")
    io_jobs.store_master_table(x, path)
    rows = tables.read_stored(spark, path, schemas.MASTER).count()
    gone = x.revenue.where("week_number = 22").count()
    assert gone > 0
    tables.replace_week(tables.read_stored(spark, path, schemas.MASTER).limit(0), path, 22)
    assert tables.read_stored(spark, path, schemas.MASTER).count() == rows - gone


def test_csv_keeps_line_breaks(spark, tmp_path):
    rows = [("a", "two\nlines"), ("b", 'quote " and, comma'), ("c", "back\\slash\r\nend")]
    path = os.path.join(str(tmp_path), "csv")
    csv.write_csv(spark.createDataFrame(rows, "k string, v string"), path)
    assert sorted(tuple(r) for r in csv.read_csv_strings(spark, path).collect()) == rows


def test_null_keys_join_nothing(spark):
    facts = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3), (None, 4)], "k string, n int")
    names = spark.createDataFrame([("a", "x"), (None, "never")], "k string, name string")
    got = {(r.k, r.n, r.name) for r in left_join_unique(facts, names, "k").collect()}
    assert got == {(None, 1, None), ("a", 2, "x"), ("b", 3, None), (None, 4, None)}


def test_age_beyond_32_bits_is_null(spark):
    years = spark.createDataFrame([(-(1 << 31),), (2000,)], "year int")
    assert [r[0] for r in years.select(customer_age(F.col("year"), 2023)).collect()] == [None, 23]
