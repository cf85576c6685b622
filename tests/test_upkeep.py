"""Corrections, erasure and the weekly cycle, each stopped between its steps and run again."""

import pytest
from pyspark.sql import functions as F

from subscriber_analytics import schemas
from subscriber_analytics.operators import churn
from subscriber_analytics.operators.master import crm_dimension, master_table, subscriber_dimensions
from subscriber_analytics.plans import subscriber_jobs, upkeep_jobs
from subscriber_analytics.plans.inputs import Extracts
from subscriber_analytics.plans.pipelines import crm_clean, device_clean
from subscriber_analytics.sources import tables
from subscriber_analytics.sources.changes import WeeklyTable


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(a.columns)).isEmpty()


@pytest.fixture(scope="module")
def stored(spark, sf_small, tmp_path_factory):
    """Extracts, and stored dimension and master tables to start from."""
    x, root = Extracts(spark, sf_small), str(tmp_path_factory.mktemp("stored"))
    tables.store_table(subscriber_dimensions(x.crm_clean, x.device_clean), f"{root}/dims")
    tables.store_table(x.master, f"{root}/master")
    return x, spark.read.parquet(f"{root}/dims"), spark.read.parquet(f"{root}/master")


class Stop(Exception):
    pass


def _stop_at(monkeypatch, owner, name, call):
    """Let ``owner.name`` fail once, at its call number ``call``; returns how to tell whether it did."""
    real, calls = getattr(owner, name), []

    def stopping(*args, **kwargs):
        calls.append(name)
        if len(calls) == call:
            raise Stop
        return real(*args, **kwargs)

    monkeypatch.setattr(owner, name, stopping)
    return calls


def test_restated_weeks(spark, stored, tmp_path):
    x, dims, master = stored
    table = WeeklyTable(spark, str(tmp_path / "master"), schemas.MASTER)
    table.change(master)
    corrected = x.revenue.where("week_number IN (30, 31)").withColumn("week_number", F.lit(31))
    with pytest.raises(Exception):
        upkeep_jobs.restate_weeks(table, corrected.withColumn("revenue_usd", F.raise_error(F.lit("broken extract")).cast(schemas.MONEY)), [30, 31], dims)
    assert _same(table.rows(), master)
    folders = table.folders()
    for _ in range(2):
        report = {r.week_number: r for r in upkeep_jobs.restate_weeks(table, corrected, [30, 31], dims).collect()}
        assert _same(table.rows(), master.withColumn("week_number", F.when(F.col("week_number") == 30, 31).otherwise(F.col("week_number"))))
    assert all(table.folders()[w] == folders[w] for w in folders if w not in ("week_number=30", "week_number=31"))
    assert 30 not in report and report[31].restated and report[31].rows_before == report[31].rows_after == corrected.count()


@pytest.mark.parametrize("step", [3, 4, 6, 8, 11])
def test_erasure_resumes(spark, stored, tmp_path, monkeypatch, step):
    x, _, master = stored
    paths = {name: str(tmp_path / name) for name in ("crm_raw", "device_raw", "revenue_raw", "master_table")}
    for name, table in zip(paths, (x.crm_raw, x.device_raw, x.revenue, master)):
        tables.store_table(table, paths[name], partition_by=["week_number"] if name == "master_table" else None)
    gone = [r.MSISDN for r in x.crm_clean.where("SYSTEM_STATUS = 'DEACTIVE' AND MSISDN IS NOT NULL").collect()]
    requests = spark.createDataFrame([(k,) for k in [*gone, None]], "msisdn string")
    calls = _stop_at(monkeypatch, upkeep_jobs.fs, "create_marker", step)
    with pytest.raises(Stop):
        erasure = upkeep_jobs.Erasure(spark, str(tmp_path / "work"))
        erasure.request(requests)
        erasure.run(paths)
    assert len(calls) == step
    erasure = upkeep_jobs.Erasure(spark, str(tmp_path / "work"))
    erasure.request(requests.limit(0))  # the saved requests count
    report = {r.table_name: r for r in erasure.run(paths).collect()}
    hit = F.coalesce(F.col("msisdn").isin(gone), F.lit(False))
    after = {name: spark.read.parquet(path) for name, path in paths.items()}
    for name, table in zip(paths, (x.crm_raw, x.device_raw, x.revenue, master)):
        affected = table.where(hit).count()
        assert affected and tuple(report[name])[1:] == (table.count(), after[name].count(), affected, 0)
        assert _same(after[name].where("msisdn is not null"), table.where(~hit & F.col("msisdn").isNotNull()))
    assert _same(after["master_table"].select(*schemas.MASTER_COLUMNS), master_table(
        after["revenue_raw"], crm_clean(after["crm_raw"]), device_clean(after["device_raw"])))
    assert spark.read.schema("msisdn string").parquet(str(tmp_path / "work/requests")).count() == 0


@pytest.mark.parametrize("owner, name, call", [(upkeep_jobs.fs, "create_marker", 2), (upkeep_jobs.fs, "write_text", 3), (upkeep_jobs.fs, "write_text", 4),
                                               (upkeep_jobs, "register_report_views", 2)])
def test_cycle_resumes(spark, stored, tmp_path, monkeypatch, owner, name, call):
    x, dims, master = stored
    cycle = lambda: upkeep_jobs.ReportingCycle(spark, str(tmp_path), x.revenue, dims)
    _stop_at(monkeypatch, owner, name, call)
    with pytest.raises(Stop):
        cycle().run(33, 35)
    log = cycle().run(33, 35).collect()
    kept = master.where("week_number >= 33")
    assert _same(cycle().master.rows(), kept)
    sizes = dict(kept.groupBy("week_number").count().collect())
    assert [tuple(r)[:5] for r in log] == [(33, sizes[33], sizes[33], sizes[33], None), (34, sizes[34], sizes[34], sizes[33] + sizes[34], 33),
                                           (35, sizes[35], sizes[35], sum(sizes.values()), 35)]
    assert log[0].closed_revenue is None and log[2].closed_revenue == kept.where("brand_name <> 'NA'").agg(F.sum("revenue_usd")).first()[0]


def test_cycle_decodes_messages_once(spark, stored, tmp_path, monkeypatch):
    """The join reads its facts several times, so they come from a table and not from the messages."""
    x, dims, _ = stored
    read, enrich = [], upkeep_jobs.enrich_facts
    monkeypatch.setattr(upkeep_jobs, "enrich_facts", lambda facts, *args: read.extend(facts.inputFiles()) or enrich(facts, *args))
    upkeep_jobs.ReportingCycle(spark, str(tmp_path), x.revenue, dims).store(33)
    assert read and all(name.endswith(".parquet") for name in read)


def test_erasure_moves_only_rows_that_may_be_meant(spark, tmp_path):
    """Rows of other subscribers, and those of nobody, are told apart before the join."""
    erasure = upkeep_jobs.Erasure(spark, str(tmp_path / "work"))
    erasure.request(spark.createDataFrame([("gone",)], "msisdn string"))
    rows = spark.createDataFrame([(f"k{i}", 22 + i % 3, None) for i in range(300)] + [("gone", 22, None), (None, 23, None)], schemas.REVENUE)
    likely, others = upkeep_jobs.likely_members(rows, erasure._requests(), "msisdn")
    assert likely.count() < 5 and others.where("msisdn is null").count() == 1 and likely.count() + others.count() == 302
    clean = erasure._clean("revenue_raw", rows, None)
    assert _same(clean, rows.withColumn("msisdn", F.expr("nullif(msisdn, 'gone')")))


def test_churn_scores(spark, sf_mid):
    x = Extracts(spark, sf_mid)
    scores = subscriber_jobs.churn_scores(spark, sf_mid).collect()
    weeks = {r.msisdn: set(r.weeks) for r in x.revenue.where("msisdn is not null").groupBy("msisdn").agg(F.collect_set("week_number").alias("weeks")).collect()}
    assert {r.msisdn: r.churned for r in scores} == {k: not w & {32, 33, 34, 35} for k, w in weeks.items() if 31 in w}
    past = [not w & {28, 29, 30, 31} for w in weeks.values() if 27 in w]
    error = lambda guess: sum((guess(r) - r.churned) ** 2 for r in scores) / len(scores)
    assert error(lambda r: r.churn_probability) <= error(lambda r: sum(past) / len(past)) + 0.002 + len(scores) ** -0.5
    early = churn.churn_scores(x.revenue.where("week_number <= 31"), crm_dimension(x.crm_clean))
    assert {r.msisdn: r.churn_probability for r in early.collect()} == {r.msisdn: r.churn_probability for r in scores}
    late = churn.churn_scores(x.revenue.where("week_number > 27"), crm_dimension(x.crm_clean))
    assert late.where("churn_probability is not null").count() == 0 and late.count() == len(scores)


def test_churn_is_learned_from_the_past(spark):
    """Of the made-up subscribers, those billed every other week leave after week 27 and after week 31."""
    steady = [(f"s{i}", w) for i in range(400) for w in range(22, 36)]
    leaving = [(f"l{last}-{i}", w) for last in (27, 31) for i in range(400) for w in range(last - 4, last + 1, 2)]
    revenue = spark.createDataFrame([(k, w, None) for k, w in steady + leaving + steady[:50] + [(None, 31)]], schemas.REVENUE)
    dims = spark.createDataFrame([("s1", "ACTIVE"), ("l31-1", "ACTIVE"), ("s2", "odd")], "msisdn string, system_status string")
    rows = churn.churn_scores(revenue, dims).collect()
    assert len(rows) == 800 and all(r.churned == r.msisdn.startswith("l") and (r.churn_probability > 0.8) == r.churned for r in rows)
