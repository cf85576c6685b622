"""Jobs for the individual cleaning, survivorship and enrichment steps.

Each takes ``(spark, base_dir)`` and returns the step's output over the
extracts in ``base_dir``, so a step can be inspected or tested on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.age import age_segment as age_segment_of
from ..functions.age import customer_age as customer_age_of
from ..functions.gender import FUZZY_UNKNOWN, RULE_UNKNOWN, fuzzy_gender, gender_rules as gender_rule_label
from ..functions.rows import row_json
from ..operators import cleaning, filters, survivorship
from ..operators.master import unmatched_revenue_by_week as unmatched_by_week
from ..schemas import DEFAULT_AS_OF_YEAR, FIRST_WEEK, NOT_AVAILABLE
from .inputs import Extracts


def crm_cast_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw CRM rows with the floating-point birth year truncated to an integer (bad values null)."""
    return cleaning.crm_cast_birth_year(Extracts(spark, base_dir).crm_raw)


def crm_fill_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw CRM rows with unknown gender marked NOT_AVAILABLE and unknown year 0."""
    return Extracts(spark, base_dir).crm_raw.transform(cleaning.crm_cast_birth_year).transform(cleaning.crm_fill_nulls)


def crm_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw CRM rows with upper-case column names and upper-cased category values."""
    return cleaning.crm_standardize(Extracts(spark, base_dir).crm_raw)


def device_fill_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw device rows with unknown handset attributes marked NOT_AVAILABLE."""
    return cleaning.device_fill_nulls(Extracts(spark, base_dir).device_raw)


def device_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw device rows with upper-case column names and upper-cased handset values."""
    return cleaning.device_standardize(Extracts(spark, base_dir).device_raw)


def gender_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule-based label of every distinct raw gender spelling, null included."""
    raw = Extracts(spark, base_dir).crm_raw.select(F.col("gender").alias("gender_raw")).distinct()
    return raw.select("gender_raw", gender_rule_label(F.col("gender_raw")).alias("gender"))


def gender_fuzzy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The similarity-based label and score of every distinct raw gender spelling.

    Only the distinct spellings reach Python, in Arrow batches.
    """
    raw = Extracts(spark, base_dir).crm_raw.select(F.col("gender").alias("gender_raw")).distinct()
    scored = raw.select("gender_raw", fuzzy_gender(F.col("gender_raw")).alias("_m"))
    return scored.select("gender_raw", F.col("_m.gender").alias("gender"), F.col("_m.score").alias("score"))


def gender_mapping_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based against similarity-based gender, per raw spelling, weighted by CRM rows."""
    counts = (Extracts(spark, base_dir).crm_raw.groupBy(F.col("gender").alias("gender_raw"))
              .agg(F.count(F.lit(1)).alias("rows")))
    rule = gender_rule_label(F.coalesce(F.col("gender_raw"), F.lit(NOT_AVAILABLE)))
    out = counts.select("gender_raw", "rows", rule.alias("rule_gender"),
                        fuzzy_gender(F.col("gender_raw")).getField("gender").alias("fuzzy_gender"))
    same = F.regexp_replace(F.col("rule_gender"), RULE_UNKNOWN, FUZZY_UNKNOWN) == F.col("fuzzy_gender")
    return out.withColumn("agree", F.coalesce(same, F.lit(False)))


def crm_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared CRM rows, each with the status counts of its subscriber profile."""
    return survivorship.crm_status_counts(cleaning.crm_prepare(Extracts(spark, base_dir).crm_raw))


def crm_survivor(spark: SparkSession, base_dir: str) -> DataFrame:
    """One prepared CRM row per subscriber, chosen by the status vote and completeness."""
    return survivorship.crm_survivor(cleaning.crm_prepare(Extracts(spark, base_dir).crm_raw))


def crm_survivor_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subscriber: raw rows, distinct rows, profiles and the rank key that chose the CRM survivor."""
    return survivorship.crm_survivor_audit(cleaning.crm_prepare(Extracts(spark, base_dir).crm_raw))


def device_survivor(spark: SparkSession, base_dir: str) -> DataFrame:
    """One filled device row per subscriber, preferring known brand, model, OS and vendor."""
    return survivorship.device_survivor(cleaning.device_fill_nulls(Extracts(spark, base_dir).device_raw))


def customer_age(spark: SparkSession, base_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Age for every distinct clean birth year."""
    years = Extracts(spark, base_dir).crm_clean.select(F.col("YEAR_OF_BIRTH").alias("year_of_birth")).distinct()
    return years.select("year_of_birth", customer_age_of(F.col("year_of_birth"), as_of_year).alias("age"))


def age_segment(spark: SparkSession, base_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR,
                width: int = 10) -> DataFrame:
    """Age band label for every distinct clean birth year."""
    years = Extracts(spark, base_dir).crm_clean.select(F.col("YEAR_OF_BIRTH").alias("year_of_birth")).distinct()
    return years.select("year_of_birth", age_segment_of(F.col("year_of_birth"), as_of_year, width).alias("age_segment"))


def rows_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean CRM row as one JSON object text, null fields omitted."""
    clean = Extracts(spark, base_dir).crm_clean
    return clean.select("MSISDN", row_json(clean).alias("json"))


def revenue_week_slice(spark: SparkSession, base_dir: str, week: int = FIRST_WEEK) -> DataFrame:
    """The revenue facts of one week, repeats and nulls kept."""
    return filters.revenue_week_slice(Extracts(spark, base_dir).revenue, week)


def known_value_filter(spark: SparkSession, base_dir: str, column: str = "brand_name",
                       drop_zero_year: bool = False) -> DataFrame:
    """Master rows whose ``column`` is known (not null and not 'NA')."""
    return filters.known_value_filter(Extracts(spark, base_dir).master, column, drop_zero_year)


def male_female_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master rows of male and female customers."""
    return filters.male_female_filter(Extracts(spark, base_dir).master)


def closed_weeks(spark: SparkSession, base_dir: str, through_week: int | None = None) -> DataFrame:
    """Master rows of closed weeks; the newest week comes from the revenue facts."""
    x = Extracts(spark, base_dir)
    revenue = x.revenue if through_week is None else x.revenue.where(F.col("week_number") <= through_week)
    return filters.closed_weeks(x.master, through_week=through_week, newest=filters.newest_week(revenue))


def unmatched_revenue_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week: revenue facts, and those without a clean CRM or device record."""
    x = Extracts(spark, base_dir)
    return unmatched_by_week(x.revenue, x.crm_clean, x.device_clean)
