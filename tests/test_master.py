"""Enrichment, the hot-key split join, filters and reports on hand-built rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from subscriber_analytics.operators import filters, reports
from subscriber_analytics.operators.master import master_table
from subscriber_analytics.operators.skew import hot_keys, left_join_unique
from subscriber_analytics.schemas import MASTER_COLUMNS

REV_DDL = "msisdn string, week_number int, revenue_usd decimal(18,6)"
CRM_CLEAN_DDL = "MSISDN string, GENDER string, YEAR_OF_BIRTH int, SYSTEM_STATUS string, MOBILE_TYPE string, VALUE_SEGMENT string"
DEV_CLEAN_DDL = "MSISDN string, IMEI_TAC string, BRAND_NAME string, MODEL_NAME string, OS_NAME string, OS_VENDOR string"


def _master(spark, revenue):
    crm = spark.createDataFrame([("a", "MALE", 1980, "ACTIVE", "PREPAID", "TIER_1"),
                                 ("b", "FEMALE", 0, "IDLE", "POSTPAID", None),
                                 (None, "MALE", 1970, "ACTIVE", None, None)], CRM_CLEAN_DDL)
    dev = spark.createDataFrame([("a", "t1", "LUMORA", "X", "NIMBUS", "NIMBUS LABS"),
                                 ("c", "t2", "NOT_AVAILABLE", "Y", "KEYOS", "GENERIC")], DEV_CLEAN_DDL)
    return master_table(spark.createDataFrame(revenue, REV_DDL), crm, dev, max_hot_keys=4)


def test_master_keeps_every_fact_and_marks_unmatched(spark):
    revenue = [("a", 22, Decimal("1.5"))] * 20 + [("b", 22, None), ("c", 23, Decimal("-2")), (None, 23, Decimal("4")),
                                                  ("z", 23, Decimal("1"))]
    m = _master(spark, revenue)
    assert m.columns == MASTER_COLUMNS
    rows = m.collect()
    assert len(rows) == len(revenue)
    by_week = {r[0]: r[1] for r in m.groupBy("week_number").agg(F.sum("revenue_usd")).collect()}
    assert by_week == {22: Decimal("30.000000"), 23: Decimal("3.000000")}
    null_key = [r for r in rows if r.msisdn is None][0]
    assert (null_key.gender, null_key.year_of_birth, null_key.brand_name) == ("NA", None, "NA")
    b = [r for r in rows if r.msisdn == "b"][0]
    assert (b.value_segment, b.imei_tac, b.year_of_birth) == ("NA", "NA", 0)
    c = [r for r in rows if r.msisdn == "c"][0]
    assert (c.gender, c.brand_name) == ("NA", "NOT_AVAILABLE")


def test_hot_key_split_equals_plain_join(spark):
    facts = spark.createDataFrame([("hot", i) for i in range(300)] + [(f"k{i}", i) for i in range(100)]
                                  + [(None, 0)] * 5, "k string, v int")
    dims = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"D{i}") for i in range(0, 100, 2)], "k string, d string")
    assert [r.k for r in hot_keys(facts, "k", 4).collect()] == ["hot"]
    split = sorted(map(tuple, left_join_unique(facts, dims, "k", max_hot_keys=4).collect()), key=str)
    plain = sorted(map(tuple, facts.join(dims, "k", "left").collect()), key=str)
    assert split == plain


def test_closed_weeks(spark):
    def weeks(ws, **kw):
        df = spark.createDataFrame([(w,) for w in ws], "week_number int")
        return sorted({r[0] for r in filters.closed_weeks(df, **kw).collect()})
    assert weeks(range(22, 31)) == list(range(22, 30))
    assert weeks(range(22, 36)) == list(range(22, 36))
    assert weeks([22]) == []
    assert weeks([]) == []
    assert weeks(range(22, 36), through_week=30) == list(range(22, 30))


def test_known_value_filter_is_exact(spark):
    df = spark.createDataFrame([("NA",), (None,), ("NOT_AVAILABLE",), ("na",)], "brand_name string")
    assert sorted(r[0] for r in filters.known_value_filter(df).collect()) == ["NOT_AVAILABLE", "na"]


def test_weekly_devices_counts_active_rows(spark):
    master = spark.createDataFrame([(22, "tac", "ACTIVE")] * 3, "week_number int, imei_tac string, system_status string")
    assert tuple(reports.weekly_devices(master).first()) == (22, 1, 3)


def test_overall_revenue_by_age_keeps_year_zero(spark):
    master = spark.createDataFrame([(0, Decimal("1.25")), (1983, Decimal("2")), (None, Decimal("5"))],
                                   "year_of_birth int, revenue_usd decimal(18,6)")
    got = {r.age: r.total_revenue for r in reports.overall_revenue_by_age(master, 2023).collect()}
    assert got == {2023: Decimal("1.250000"), 40: Decimal("2.000000")}


def test_rounded_sums_round_half_away_from_zero(spark):
    master = spark.createDataFrame([("X", Decimal("1.005")), ("Y", Decimal("-1.005")), ("Z", None)],
                                   "os_name string, revenue_usd decimal(18,6)")
    got = {r.os_name: r.total_revenue for r in reports.overall_revenue_by(master, "os_name", rounded=True).collect()}
    assert got == {"X": Decimal("1.01"), "Y": Decimal("-1.01"), "Z": None}


def _arpu_brute_force(rows, final_week):
    newest = max(r[0] for r in rows)
    groups = {}
    for week, msisdn, tier, revenue in rows:
        if tier in (None, "NA") or (week == newest and week != final_week):
            continue
        g = groups.setdefault((week, tier), {"sum": None, "subs": set()})
        if revenue is not None:
            g["sum"] = revenue if g["sum"] is None else g["sum"] + revenue
        if msisdn is not None:
            g["subs"].add(msisdn)
    return [(w, t, g["sum"], len(g["subs"]),
             float(g["sum"]) / len(g["subs"]) if g["sum"] is not None and g["subs"] else None)
            for (w, t), g in sorted(groups.items())]


def test_weekly_arpu_by_value_segment_equals_brute_force(spark):
    rows = [(22, "a", "TIER_1", Decimal("1.5")), (22, "a", "TIER_1", Decimal("1.5")),
            (22, "b", "TIER_1", Decimal("3")), (22, "c", "NA", Decimal("4")), (22, "d", None, Decimal("5")),
            (22, "e", "TIER_2", None), (22, None, "TIER_3", Decimal("7")), (22, "f", "TIER_3", Decimal("-1")),
            (23, "a", "TIER_1", Decimal("10"))]
    master = spark.createDataFrame(rows, "week_number int, msisdn string, value_segment string, revenue_usd decimal(18,6)")
    for final_week in (35, 23):
        got = [tuple(r) for r in reports.weekly_arpu_by_value_segment(master, final_week=final_week).collect()]
        assert got == _arpu_brute_force(rows, final_week)
    assert [r[:2] for r in _arpu_brute_force(rows, 35)] == [(22, "TIER_1"), (22, "TIER_2"), (22, "TIER_3")]
