"""Ages, age bands and the similarity-based gender mapping."""

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.functions.age import age_segment, customer_age
from subscriber_analytics.functions.gender import fuzzy_gender, fuzzy_gender_label, token_sort_score


@pytest.mark.parametrize("as_of,year,label", [
    (2023, 2023, "0 - 10"), (2023, 0, "0 - 10"), (2023, 2022, "0-10"), (2023, 2013, "0-10"),
    (2023, 2012, "10-20"), (2023, 2003, "10-20"), (2023, 2002, "20-30"), (2023, 1922, "100-110"),
    (2024, 2024, "-10-0"), (2023, 2024, "-10-0"),
])
def test_age_segment(spark, as_of, year, label):
    df = spark.createDataFrame([(year,)], "y int")
    assert df.select(age_segment(F.col("y"), as_of)).first()[0] == label


def test_age_segment_width_and_null(spark):
    df = spark.createDataFrame([(2003,), (None,)], "y int")
    assert [r[0] for r in df.select(age_segment(F.col("y"), 2023, width=20)).collect()] == ["0-20", None]


def test_customer_age(spark):
    df = spark.createDataFrame([(0,), (1985,), (2030,)], "y int")
    assert [r[0] for r in df.select(customer_age(F.col("y"), 2023)).collect()] == [2023, 38, -7]


@pytest.mark.parametrize("raw,label,score", [
    ("male.", "MALE", 100), ("FEMAL", "FEMALE", 91), ("FMALE", "FEMALE", 91), ("Other", "OTHERS", 91),
    ("MALEFE", "MALE", 80), ("MAIL", "MALE", 75), ("MA", "NOT AVAILABLE", 67),
    ("available not", "NOT AVAILABLE", 100), ("female", "FEMALE", 100), (None, "NOT AVAILABLE", 0),
    ("", "NOT AVAILABLE", 0),
])
def test_fuzzy_gender_label(raw, label, score):
    assert fuzzy_gender_label(raw) == (label, score)


def test_token_sort_score_is_symmetric_and_rounds_half_even():
    assert token_sort_score("b a", "a b") == 100
    assert token_sort_score("ab", "abc") == token_sort_score("abc", "ab") == 80
    # one common character over 16: 200 / 16 = 12.5, which rounds to 12
    assert token_sort_score("abcdefgh", "zzzzzzza") == 12


def test_fuzzy_gender_udf_matches_helper(spark):
    values = ["male.", "FEMAL", "MA", None, "ＭＡＬＥ", "Mâle", "prefer not to say"]
    df = spark.createDataFrame([(v,) for v in values], "g string")
    got = [(r.gender, r.score) for r in df.select(fuzzy_gender(F.col("g")).alias("m")).select("m.*").collect()]
    assert got == [fuzzy_gender_label(v) for v in values]


def test_crm_gender_fuzzy_maps_every_row(spark):
    from subscriber_analytics.operators.cleaning import crm_gender_fuzzy
    rows = [("a", v) for v in ["male.", "MA", None, "FEMAL", "male."] * 50]
    df = spark.createDataFrame(rows, "msisdn string, gender string").repartition(3)
    got = sorted(r.gender for r in crm_gender_fuzzy(df).collect())
    want = sorted(fuzzy_gender_label(v)[0] for _, v in rows)
    assert got == want
