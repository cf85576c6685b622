"""CSV files, document collections and atomic exports, in a fresh folder per test."""

import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from subscriber_analytics import schemas
from subscriber_analytics.plans import io_jobs
from subscriber_analytics.sources import csv, documents, export

CRM_CLEAN_DDL = "MSISDN string, GENDER string, YEAR_OF_BIRTH int, SYSTEM_STATUS string, MOBILE_TYPE string, VALUE_SEGMENT string"
ROWS = [("a1", " MALE ", 1980, 'say "hi"', None, ""), ("a2", "FEMALE", 0, "ACTIVE", "PREPAID", "TIER_1"),
        (None, "OTHERS", 1999, None, "POSTPAID", "TIER_2")]


def _visible(folder):
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def _parts(folder):
    return sorted(n for n in os.listdir(folder) if n.startswith("part-"))


def test_csv_round_trip_keeps_spaces_and_quotes(spark, tmp_path):
    df = spark.createDataFrame(ROWS, CRM_CLEAN_DDL).repartition(3)
    path = str(tmp_path / "crm")
    csv.write_csv(df, path)
    for part in _parts(path):
        with open(os.path.join(path, part)) as f:
            assert f.readline().strip() == ",".join(df.columns)
    back = {r.MSISDN: r for r in csv.read_csv_strings(spark, path).collect()}
    assert back["a1"].GENDER == " MALE " and back["a1"].SYSTEM_STATUS == 'say "hi"'
    assert back["a1"].VALUE_SEGMENT is None and back["a1"].MOBILE_TYPE is None
    assert back["a2"].YEAR_OF_BIRTH == "0"
    csv.write_csv(df.limit(1), path, mode="overwrite")
    assert csv.read_csv_strings(spark, path).count() == 1


def test_single_file_csv(spark, tmp_path):
    path = str(tmp_path / "one")
    csv.write_csv(spark.createDataFrame(ROWS, CRM_CLEAN_DDL).repartition(4), path, single_file=True)
    assert len(_parts(path)) == 1


def test_revenue_csv_columns_by_name(spark, tmp_path):
    path = str(tmp_path / "rev")
    spark.createDataFrame([("1.5", "22", "00123"), ("", "23", None)], "REVENUE_USD string, Week_Number string, msisdn string") \
        .write.options(**csv.WRITE_OPTIONS).csv(path)
    rows = csv.read_revenue_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [("00123", 22, Decimal("1.500000")), (None, 23, None)]
    missing = str(tmp_path / "missing_col")
    spark.createDataFrame([("1", "2")], "revenue_usd string, msisdn string").write.options(**csv.WRITE_OPTIONS).csv(missing)
    with pytest.raises(ValueError, match="week_number"):
        csv.read_revenue_csv(spark, missing)


def test_large_csv_file_is_split_among_tasks(spark, tmp_path):
    path = str(tmp_path / "large")
    csv.write_csv(spark.range(200_000).selectExpr("id", "concat(' v', id) AS name"), path, single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        whole, split = csv.read_csv_inferred(spark, path), csv.read_csv_inferred(spark, path, multiline=False)
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 4
        assert split.schema == whole.schema and split.count() == 200_000 and split.exceptAll(whole).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_inferred_scan_fails_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException):
        csv.read_csv_inferred(spark, str(tmp_path / "absent.csv"))


def test_export_is_atomic_and_skips_or_replaces(spark, tmp_path):
    folder = str(tmp_path / "exports")
    good = spark.createDataFrame(ROWS, CRM_CLEAN_DDL)
    target = export.csv_export_named(good, folder, "crm")
    assert _visible(folder) == ["crm.csv"]
    with open(target, "rb") as f:
        before = f.read()
    assert before.startswith(b"MSISDN,GENDER,")
    failing = spark.range(5).select(
        F.when(F.col("id") == 3, F.raise_error(F.lit("injected failure"))).otherwise(F.col("id").cast("string")).alias("x"))
    with pytest.raises(Exception):
        export.csv_export_named(failing, folder, "crm")
    with pytest.raises(Exception):
        export.csv_export_named(failing, folder, "other")
    assert _visible(folder) == ["crm.csv"]
    with open(target, "rb") as f:
        assert f.read() == before
    assert export.export_if_absent(good.limit(1), folder, "crm") is False
    with open(target, "rb") as f:
        assert f.read() == before
    assert export.export_if_absent(good.limit(1), folder, "crm", replace=True) is True
    assert csv.read_csv_strings(spark, target).count() == 1


def test_document_sink_refuses_existing_collection(spark, tmp_path):
    path = str(tmp_path / "crm")
    df = spark.createDataFrame(ROWS, CRM_CLEAN_DDL)
    documents.document_sink(df, path)
    with pytest.raises(AnalysisException):
        documents.document_sink(df, path)
    back = documents.document_scan(spark, path, schemas.CRM_CLEAN)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    lines = [line for part in _parts(path) for line in open(os.path.join(path, part))]
    assert all('"_id"' in line for line in lines)
    assert not any('"MOBILE_TYPE":null' in line for line in lines)


def test_json_bulk_load_appends(spark, tmp_path):
    path = str(tmp_path / "bulk")
    df = spark.createDataFrame(ROWS, CRM_CLEAN_DDL)
    documents.json_bulk_load(df, path)
    assert documents.document_scan(spark, path, schemas.CRM_CLEAN).count() == 3
    documents.json_bulk_load(df, path)
    assert documents.document_scan(spark, path, schemas.CRM_CLEAN).count() == 6


@pytest.mark.parametrize("value", ["one\ntwo", "one\r\ntwo", "one\rtwo", 'say "hi"\n', '"', '""', 'a "b" c', ",", "", None])
def test_line_breaks_in_values_are_found(spark, tmp_path, value):
    path = str(tmp_path / "values")
    csv.write_csv(spark.createDataFrame([("a", value, "z"), ("b", "plain", "z")], "k string, v string, w string"), path, single_file=True)
    broken = csv.has_line_breaks(spark, path)
    assert broken == any(c in (value or "") for c in "\r\n")
    rows = {r.k: r for r in csv.read_csv_strings(spark, path, multiline=broken).collect()}
    assert len(rows) == 2 and rows["a"].w == "z" and (rows["a"].v or "").split() == (value or "").split()


def test_single_file_is_written_from_compact_rows(spark, tmp_path):
    """The task that writes the file reads fewer bytes than it writes, and leaves nothing but the file."""
    table = spark.range(50_000).select(F.sha2(F.col("id").cast("string"), 256).alias("key"), F.lit("the same long text in every row").alias("text"))
    read = []
    write = csv.fs.delete

    def measured(session, path):
        read.append(sum(os.path.getsize(os.path.join(path, part)) for part in _parts(path)))
        write(session, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv.fs, "delete", measured)
        csv.write_csv(table, str(tmp_path / "one"), single_file=True)
    part, = _parts(tmp_path / "one")
    assert os.listdir(tmp_path) == ["one"] and 0 < read[0] < os.path.getsize(tmp_path / "one" / part) / 2
    assert csv.read_csv_strings(spark, str(tmp_path / "one")).exceptAll(table).isEmpty()


def _parts_read(spark, monkeypatch, job, folder):
    """Runs ``job`` with small splits; in how many parts it reads each CSV back."""
    read, parts = io_jobs.csv.read_csv_strings, []

    def counted(*args, **kwargs):
        table = read(*args, **kwargs)
        parts.append(table.rdd.getNumPartitions())
        return table

    monkeypatch.setattr(io_jobs.csv, "read_csv_strings", counted)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        assert job(spark, folder).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    return parts


@pytest.mark.parametrize("job", [io_jobs.clean_and_publish, io_jobs.csv_export_named, io_jobs.csv_sink_single_part])
def test_exported_files_are_read_in_parts(spark, sf_small, monkeypatch, job):
    parts = _parts_read(spark, monkeypatch, job, sf_small)
    assert parts and min(parts) > 1
