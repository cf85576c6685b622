"""Cleaning and survivorship on small hand-built rows, including odd ones."""

import math
import random

import pytest
from pyspark.sql import functions as F

from subscriber_analytics import schemas
from subscriber_analytics.operators import cleaning, survivorship
from subscriber_analytics.plans.pipelines import crm_clean, device_clean

CRM_DDL = "msisdn string, gender string, year_of_birth double, system_status string, mobile_type string, value_segment string"
DEVICE_DDL = "msisdn string, imei_tac string, brand_name string, model_name string, os_name string, os_vendor string"


def test_device_fill_nulls_leaves_no_nulls_in_attributes(spark):
    rows = [("a1", None, None, "m1", "Android", None), ("a2", "t2", "B", None, None, "G"), ("a3", "t3", "", "m", "o", "v")]
    out = cleaning.device_fill_nulls(spark.createDataFrame(rows, DEVICE_DDL)).collect()
    for r in out:
        assert None not in (r.brand_name, r.model_name, r.os_name, r.os_vendor)
    assert out[0].imei_tac is None
    assert out[2].brand_name == ""  # empty strings are values, not nulls


def test_device_clean_passes_empty_input(spark):
    empty = spark.createDataFrame([], DEVICE_DDL)
    out = device_clean(empty)
    assert out.count() == 0
    assert out.columns == [f.name for f in schemas.DEVICE_CLEAN.fields]


def test_device_survivor_prefers_complete_rows(spark):
    rows = [("k1", "tac1", "Brand", "Model", "Android", "Google"),
            ("k1", "tac2", None, "Model", None, "Google"),
            ("k2", "tac3", "Brand", "Model", "iOS", "Apple")]
    df = cleaning.device_fill_nulls(spark.createDataFrame(rows, DEVICE_DDL))
    out = {r.msisdn: r.imei_tac for r in survivorship.device_survivor(df).collect()}
    assert out == {"k1": "tac1", "k2": "tac3"}


def test_device_survivor_is_lexicographic_over_flags(spark):
    rows = [("k", "t1", "OnlyBrand", None, None, None), ("k", "t2", None, "M", "O", "V")]
    df = cleaning.device_fill_nulls(spark.createDataFrame(rows, DEVICE_DDL))
    assert survivorship.device_survivor(df).first().imei_tac == "t1"


def test_device_standardize_upper_cases_attributes_only(spark):
    rows = [("abc", "0a1b", "Straße", "ørbit x", "Android", "Google")]
    r = cleaning.device_standardize(spark.createDataFrame(rows, DEVICE_DDL)).first()
    assert tuple(r) == ("abc", "0a1b", "STRASSE", "ØRBIT X", "ANDROID", "GOOGLE")
    assert r.__fields__ == ["MSISDN", "IMEI_TAC", "BRAND_NAME", "MODEL_NAME", "OS_NAME", "OS_VENDOR"]


def test_crm_cast_and_fill(spark):
    rows = [("a", None, 1985.0, "ACTIVE", "Prepaid", "Tier_3"),
            ("b", "", 1987.5, None, None, None),
            ("c", "M", float("nan"), None, None, None),
            ("d", "M", float("inf"), None, None, None),
            ("e", "M", 1e12, None, None, None),
            ("f", "M", None, None, None, None),
            ("g", "M", -0.5, None, None, None)]
    df = spark.createDataFrame(rows, CRM_DDL)
    cast = {r.msisdn: r.year_of_birth for r in cleaning.crm_cast_birth_year(df).collect()}
    assert cast == {"a": 1985, "b": 1987, "c": None, "d": None, "e": None, "f": None, "g": 0}
    filled = cleaning.crm_fill_nulls(cleaning.crm_cast_birth_year(df))
    assert {f.name: f.dataType.simpleString() for f in filled.schema}["year_of_birth"] == "int"
    got = {r.msisdn: (r.gender, r.year_of_birth) for r in filled.collect()}
    assert got["a"] == ("NOT_AVAILABLE", 1985)
    assert got["b"] == ("", 1987)
    assert got["c"][1] == 0 and got["f"][1] == 0


GENDER_CASES = {
    "MALE": ["M", "Male", "male.", "MALE'", "MA", "MAN", "FEMA"],
    "FEMALE": ["F", "FE", "Female", "FEMAL", "WOMAN", "MALEFE", "Males", "MALE "],
    "OTHERS": ["Other", "OTHER", "OTHERS"],
    "NOT_AVAILABLE": ["m", "f", "fe", "Fem", "others", "unknown", "", "NOT_AVAILABLE", "ＭＡＬＥ"],
}


def test_gender_rules(spark):
    values = [(v,) for vs in GENDER_CASES.values() for v in vs] + [(None,)]
    df = cleaning.crm_gender_rules(spark.createDataFrame(values, "gender string").withColumn("raw", F.col("gender")))
    got = {r.raw: r.gender for r in df.collect()}
    for label, vs in GENDER_CASES.items():
        for v in vs:
            assert got[v] == label, v
    assert got[None] is None


def test_crm_standardize(spark):
    df = spark.createDataFrame([("ab", "male", 1985.0, "active", "Prepaid", "Tier_3")], CRM_DDL)
    r = cleaning.crm_standardize(df).first()
    assert tuple(r) == ("ab", "MALE", 1985.0, "ACTIVE", "PREPAID", "TIER_3")


def _profile_rows(key, a, s, i, d):
    rows = []
    for status, n in (("ACTIVE", a), ("SUSPEND", s), ("IDLE", i), ("DEACTIVE", d)):
        rows += [(key, "M", 1980.0, status, "Prepaid", "Tier_1")] * n
    return rows


@pytest.mark.parametrize("counts,expected", [
    ((3, 0, 0, 1), "DEACTIVE"), ((1, 0, 0, 2), "ACTIVE"), ((2, 1, 0, 0), "ACTIVE"), ((2, 1, 1, 0), "ACTIVE"),
    ((1, 2, 0, 0), "SUSPEND"), ((1, 1, 0, 0), "SUSPEND"), ((0, 1, 3, 0), "SUSPEND"), ((1, 0, 1, 0), "IDLE"),
    ((1, 0, 2, 0), "ACTIVE"), ((1, 1, 1, 0), "IDLE"), ((2, 3, 1, 0), "ACTIVE"),
])
def test_crm_survivor_status_vote(spark, counts, expected):
    df = cleaning.crm_prepare(spark.createDataFrame(_profile_rows("k", *counts), CRM_DDL))
    assert survivorship.crm_survivor(df).first().system_status == expected


def test_crm_survivor_prefers_known_year_over_known_gender(spark):
    rows = [("k", "unknown", 1980.0, "ACTIVE", "Prepaid", "Tier_1"), ("k", "M", None, "ACTIVE", "Prepaid", "Tier_1")]
    r = survivorship.crm_survivor(cleaning.crm_prepare(spark.createDataFrame(rows, CRM_DDL))).first()
    assert (r.year_of_birth, r.gender) == (1980, "NOT_AVAILABLE")


def test_crm_status_counts_are_case_sensitive_and_count_repeats(spark):
    rows = [("k", "M", 1980.0, "ACTIVE", "Prepaid", "T")] * 2 + [("k", "M", 1980.0, "active", "Prepaid", "T"),
                                                                  ("k", "M", 1980.0, "IDLE", "Postpaid", "T")]
    out = survivorship.crm_status_counts(cleaning.crm_prepare(spark.createDataFrame(rows, CRM_DDL))).collect()
    assert len(out) == 4
    prepaid = [r for r in out if r.mobile_type == "Prepaid"]
    assert {(r.active_count, r.idle_count) for r in prepaid} == {(2, 0)}
    assert [(r.active_count, r.idle_count) for r in out if r.mobile_type == "Postpaid"] == [(0, 1)]


# ---- an independent model of the CRM survivor rule, checked on random rows


def _model_prepare(row):
    msisdn, gender, year, status, mtype, seg = row
    if year is None or math.isnan(year) or not (-2147483649 < year < 2147483648):
        year = 0
    else:
        year = int(year)
    g = "NOT_AVAILABLE" if gender is None else gender
    u = g.upper()
    if g == "M" or u in ("MALE.", "MALE'"):
        g2 = "MALE"
    elif g in ("F", "FE"):
        g2 = "FEMALE"
    elif len(g) > 4 and ("FE" in u or "MA" in u):
        g2 = "FEMALE"
    elif "MA" in u:
        g2 = "MALE"
    elif u == "OTHER" or g == "OTHERS":
        g2 = "OTHERS"
    else:
        g2 = "NOT_AVAILABLE"
    return (msisdn, g2, year, status, mtype, seg)


def _nl(v):
    return (v is None, "" if v is None else v)


def _model_survivors(raw):
    rows = [_model_prepare(r) for r in raw]
    counts = {}
    for m, g, y, st, mt, _ in rows:
        c = counts.setdefault((m, y, mt, g), {"ACTIVE": 0, "SUSPEND": 0, "IDLE": 0, "DEACTIVE": 0})
        if st in c:
            c[st] += 1
    best = {}
    for row in rows:
        m, g, y, st, mt, seg = row
        c = counts[(m, y, mt, g)]
        a, s, i, d = c["ACTIVE"], c["SUSPEND"], c["IDLE"], c["DEACTIVE"]
        k1 = 0 if st == "DEACTIVE" and d == 1 else 1
        if st == "ACTIVE" and ((a > s > 0) or (a > i > 0) or (s == 0 and i == 0)):
            k2 = 0
        elif st == "SUSPEND" and a < s:
            k2 = 0
        elif st == "SUSPEND" and (a == s or (a == s + i and s > 0 and i > 0)):
            k2 = 1
        elif st == "IDLE" and a == i:
            k2 = 1
        else:
            k2 = 2
        k3 = 1 if y == 0 else 0
        k4 = 0 if g in ("MALE", "FEMALE", "OTHERS") else 1
        key = (k1, k2, k3, k4, _nl(g), _nl(y), _nl(st), _nl(mt), _nl(seg))
        if m not in best or key < best[m][0]:
            best[m] = (key, row)
    return sorted((r for _, r in best.values()), key=lambda r: tuple(_nl(v) for v in r))


def test_crm_survivor_matches_model_on_random_rows(spark):
    rng = random.Random(7)
    genders = ["M", "F", "Male", "MALE ", "Males", "fe", None, "OTHER", ""]
    statuses = ["ACTIVE", "SUSPEND", "IDLE", "DEACTIVE", "active", None]
    raw = []
    for _ in range(1500):
        raw.append((rng.choice(["k1", "k2", "k3", "k4", None]), rng.choice(genders),
                    rng.choice([1980.0, 1990.5, None, float("nan"), 0.0]), rng.choice(statuses),
                    rng.choice(["Prepaid", "Postpaid", None]), rng.choice(["Tier_1", "Tier_2", None])))
    raw += raw[:300]  # exact repeats are votes
    df = cleaning.crm_prepare(spark.createDataFrame(raw, CRM_DDL).repartition(5))
    got = sorted((tuple(r) for r in survivorship.crm_survivor(df).collect()), key=lambda r: tuple(_nl(v) for v in r))
    assert got == _model_survivors(raw)
    # input order and partitioning do not change the result
    shuffled = cleaning.crm_prepare(spark.createDataFrame(list(reversed(raw)), CRM_DDL).repartition(3))
    again = sorted((tuple(r) for r in survivorship.crm_survivor(shuffled).collect()), key=lambda r: tuple(_nl(v) for v in r))
    assert again == got


def test_crm_clean_one_row_per_key_each_from_input(spark):
    raw = [("a", "m", 1980.0, "ACTIVE", "Prepaid", "Tier_1"), ("a", "F", 1981.0, "IDLE", "prepaid", "tier_2"),
           (None, "M", 1970.0, "ACTIVE", None, None), (None, "F", None, "SUSPEND", None, None)]
    out = crm_clean(spark.createDataFrame(raw, CRM_DDL)).collect()
    assert sorted((r.MSISDN is None, r.MSISDN or "") for r in out) == [(False, "a"), (True, "")]
