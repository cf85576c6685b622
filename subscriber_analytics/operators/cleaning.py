"""Row-wise cleaning of the CRM and device extracts.

All of these are narrow projections: Catalyst collapses them into the scan's
whole-stage-codegen span, and none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.gender import fuzzy_gender, gender_rules
from ..schemas import HANDSET_ATTRIBUTES, NOT_AVAILABLE, UNKNOWN_YEAR

_INT_MIN, _INT_MAX_EXCLUSIVE = -2147483649.0, 2147483648.0


def birth_year_to_int(year: Column) -> Column:
    """Truncate a floating-point year toward zero.

    NaN, infinities and values outside the 32-bit range become null instead
    of failing the job (ANSI casts would raise on them).
    """
    d = year.cast("double")
    in_range = ~F.isnan(d) & (d > F.lit(_INT_MIN)) & (d < F.lit(_INT_MAX_EXCLUSIVE))
    return F.when(in_range, d.cast("int"))


def crm_cast_birth_year(crm: DataFrame) -> DataFrame:
    """``year_of_birth`` becomes an integer year; other columns are unchanged."""
    return crm.withColumn("year_of_birth", birth_year_to_int(F.col("year_of_birth")))


def crm_fill_nulls(crm: DataFrame) -> DataFrame:
    """Null gender becomes NOT_AVAILABLE and a null year becomes 0.

    Empty strings are values, not nulls, and stay as they are.
    """
    return crm.withColumns({
        "gender": F.coalesce(F.col("gender"), F.lit(NOT_AVAILABLE)),
        "year_of_birth": F.coalesce(F.col("year_of_birth"), F.lit(UNKNOWN_YEAR)),
    })


def crm_gender_rules(crm: DataFrame) -> DataFrame:
    """Replace free-text gender by the rule-based label."""
    return crm.withColumn("gender", gender_rules(F.col("gender")))


def crm_gender_fuzzy(crm: DataFrame) -> DataFrame:
    """Replace free-text gender by the most similar of four labels (score at least 75).

    The alternative to :func:`crm_gender_rules`.  It runs as an Arrow-batched
    Python function over the column, scoring each distinct spelling once per
    batch; there is no join on the gender value, whose few spellings would
    otherwise concentrate whole labels in single tasks.
    """
    return crm.withColumn("gender", fuzzy_gender(F.col("gender")).getField("gender"))


def crm_prepare(crm: DataFrame) -> DataFrame:
    """The per-row part of CRM cleaning: cast, fill, then map gender."""
    return crm.transform(crm_cast_birth_year).transform(crm_fill_nulls).transform(crm_gender_rules)


def crm_standardize(crm: DataFrame) -> DataFrame:
    """Upper-case column names, and the values of gender, status, plan type and tier.

    Upper-casing follows full Unicode rules and trims nothing; MSISDN and the
    year keep their values.
    """
    return crm.select(
        F.col("msisdn").alias("MSISDN"),
        F.upper("gender").alias("GENDER"),
        F.col("year_of_birth").alias("YEAR_OF_BIRTH"),
        F.upper("system_status").alias("SYSTEM_STATUS"),
        F.upper("mobile_type").alias("MOBILE_TYPE"),
        F.upper("value_segment").alias("VALUE_SEGMENT"),
    )


def device_fill_nulls(device: DataFrame) -> DataFrame:
    """Null brand, model, OS and vendor become NOT_AVAILABLE; IDs keep their nulls."""
    return device.withColumns({c: F.coalesce(F.col(c), F.lit(NOT_AVAILABLE)) for c in HANDSET_ATTRIBUTES})


def device_standardize(device: DataFrame) -> DataFrame:
    """Upper-case column names and handset attribute values; IDs keep their case."""
    return device.select(
        F.col("msisdn").alias("MSISDN"),
        F.col("imei_tac").alias("IMEI_TAC"),
        *[F.upper(c).alias(c.upper()) for c in HANDSET_ATTRIBUTES],
    )
