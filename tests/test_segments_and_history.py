"""Tiers, cohorts, releases, repaired handsets and attribute histories on small made-up rows."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from subscriber_analytics import schemas
from subscriber_analytics.operators import repair, segments
from subscriber_analytics.operators.history import revenue_by_version
from subscriber_analytics.plans.upkeep_jobs import SubscriberHistory, refresh_collection
from subscriber_analytics.sources import documents
from subscriber_analytics.sources.changes import Snapshots

CRM = "msisdn string, gender string, year_of_birth int, system_status string, mobile_type string, value_segment string"


@pytest.mark.parametrize("parts", [2, 7, 256])
def test_ranks_share_ties(spark, parts):
    rng = random.Random(parts)
    values = [Decimal(rng.choice([0, 0, rng.randint(-50, 50), 10 ** 25 + rng.randint(0, 3)])) for _ in range(600)]
    rows = spark.createDataFrame([(v,) for v in values], "v decimal(38,6)")
    got = {r.v: r["rank"] for r in segments.descending_ranks(rows, "v", parts).collect()}
    assert got == {v: 1 + sum(w > v for w in values) for v in values}


def test_tiers_of_equal_size(spark):
    totals = spark.createDataFrame([(f"s{i}", Decimal(i)) for i in range(1, 11)] + [("none", None)], "msisdn string, total_revenue decimal(38,6)")
    got = segments.spend_tiers(totals, spark.createDataFrame([("s1", "TIER_1")], "msisdn string, value_segment string")).collect()
    assert {r.msisdn: (r.spend_rank, r.spend_tier) for r in got if r.msisdn in ("s10", "s9", "s8", "none")} == {
        "s10": (1, 1), "s9": (2, 1), "s8": (3, 2), "none": (11, 5)}
    assert {r.value_segment for r in got if r.msisdn != "s1"} == {"NA"}


def test_cohort_with_a_gap(spark):
    facts = [("a", 1, 5), ("a", 1, 5), ("a", 3, 1), ("b", 2, None), (None, 4, 9)]
    revenue = spark.createDataFrame([(k, w, None if v is None else Decimal(v)) for k, w, v in facts], schemas.REVENUE)
    got = [(r.cohort_week, r.week_number, r.cohort_size, r.billed, int(r.revenue)) for r in segments.retention_cohorts(revenue).collect()]
    assert got == [(1, 1, 1, 1, 10), (1, 2, 1, 0, 0), (1, 3, 1, 1, 1), (2, 2, 1, 1, 0), (2, 3, 1, 0, 0)]


@pytest.mark.parametrize("smallest", [1, 3, 40])
def test_no_small_group_is_released(spark, smallest):
    rng = random.Random(smallest)
    rows = [(rng.choice("xy"), rng.choice(["p", "q", None]), rng.choice("klmn"), Decimal(1)) for _ in range(60)] + [("z", "p", "k", None)]
    got = segments.release_in_groups(spark.createDataFrame(rows, "a string, b string, c string, total_revenue decimal(38,6)"), ["a", "b", "c"], smallest).collect()
    left, want = [r[:3] for r in rows], []
    for level in (3, 2, 1, 0):
        sizes = Counter(r[:level] for r in left)
        want += [(level, *group, *[None] * (3 - level), size) for group, size in sizes.items() if size >= smallest]
        left = [r for r in left if sizes[r[:level]] < smallest]
    assert sorted([(r.level, r.a, r.b, r.c, r.subscribers) for r in got], key=str) == sorted(want, key=str)
    assert len(left) < smallest


def test_gaps_take_the_most_frequent_value(spark):
    raw = [("1", "t", "Acme", None, "not_available", "v"), ("2", "t", "acme", "m2", None, "v"), ("3", "t", "Zeta", "m1", None, "w"),
           (None, "t", None, None, None, None), ("5", None, "Solo", None, None, None)]
    clean = [("4", "t", "NOT_AVAILABLE", "NOT_AVAILABLE", "NOT_AVAILABLE", "OTHER"), ("5", None, "SOLO", *["NOT_AVAILABLE"] * 3)]
    got = repair.device_gap_repair(spark.createDataFrame(clean, schemas.DEVICE_CLEAN), spark.createDataFrame(raw, schemas.DEVICE_RAW))
    assert sorted(map(tuple, got.collect())) == [("4", "t", "ACME", "M1", "NOT_AVAILABLE", "OTHER", 2), (*clean[1], 0)]


def test_history_of_three_extracts(spark, tmp_path, monkeypatch):
    history = SubscriberHistory(spark, str(tmp_path / "history"))
    extract = lambda *rows: spark.createDataFrame([(k, "MALE", year, status, None, None) for k, year, status in rows], CRM)
    versions = lambda: sorted((r.msisdn, r.system_status, r.valid_from, r.valid_to) for r in history.rows().collect())
    history.apply(extract(("same", None, "ACTIVE"), ("moves", 1990, "ACTIVE"), ("goes", 0, "IDLE")), 22)
    later = extract(("same", None, "ACTIVE"), ("moves", 1990, "IDLE"), ("comes", 0, "ACTIVE"))
    before = versions()

    def stop(*args):
        raise OSError("storage is gone")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("subscriber_analytics.sources.changes.fs.write_text", stop)
        history.apply(later, 29)
    assert versions() == before
    want = [("comes", "ACTIVE", 29, None), ("goes", "IDLE", 22, 28), ("moves", "ACTIVE", 22, 28), ("moves", "IDLE", 29, None), ("same", "ACTIVE", 22, None)]
    for _ in range(2):
        history.apply(later, 29)
        assert versions() == want
    with pytest.raises(ValueError):
        history.apply(later, 25)
    facts = spark.createDataFrame([("moves", 28, Decimal(1)), ("moves", 29, Decimal(2)), ("moves", 29, None), ("goes", 30, Decimal(4))], schemas.REVENUE)
    got = {(r.msisdn, r.valid_from): (r.facts, r.total_revenue) for r in revenue_by_version(history.rows(), facts).collect()}
    assert got == {("comes", 29): (0, None), ("goes", 22): (0, None), ("moves", 22): (1, 1), ("moves", 29): (2, 2), ("same", 22): (0, None)}


def test_collection_takes_the_new_rows(spark, tmp_path):
    stored = Snapshots(spark, str(tmp_path / "devices"))
    table = lambda *rows: spark.createDataFrame([(k, None, brand, "", "O", "V") for k, brand in rows], schemas.DEVICE_CLEAN)

    def counts(*rows):
        found = refresh_collection(spark, stored, table(*rows))
        return tuple(found[c] for c in ("inserted", "replaced", "deleted", "unchanged", "documents"))
    assert counts(("a", "X"), (None, "X"), ("b", "X")) == (3, 0, 0, 0, 3)
    new = [("a", "X"), (None, None), ("c", "X")]
    assert counts(*new) == (1, 1, 1, 1, 3)
    folder = stored.current()
    assert counts(*new) == (0, 0, 0, 3, 3) and stored.current() == folder
    assert sorted(map(str, documents.document_scan(spark, folder, schemas.DEVICE_CLEAN).collect())) == sorted(map(str, table(*new).collect()))
