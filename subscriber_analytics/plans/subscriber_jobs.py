"""Jobs about single subscribers, with reference SQL for those whose result SQL can state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.age import age_segment
from ..operators import churn, repair, segments, subscribers
from ..operators.filters import closed_weeks
from ..operators.master import crm_dimension, subscriber_dimensions
from ..session import new_work_dir
from ..sources import tables
from .inputs import Extracts
from .reference_sql import AGE_SEGMENT, CRM_PREPARED_CTE, DEVICE_CLEAN_CTE, MASTER_CTE, upper_sql


def weekly_revenue_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each closed week's change in revenue by new, returning, growing, shrinking and lost subscribers."""
    return subscribers.weekly_revenue_movement(closed_weeks(Extracts(spark, base_dir).revenue))


def revenue_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue facts far from what their subscriber usually pays."""
    return subscribers.revenue_outliers(Extracts(spark, base_dir).revenue)


def subscriber_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store one row per known subscriber with its attributes and billing history, and read the table back."""
    x = Extracts(spark, base_dir)
    profile = subscribers.subscriber_profile(x.revenue, subscriber_dimensions(x.crm_clean, x.device_clean))
    path = new_work_dir(spark, "profile") + "/profile"
    tables.store_table(profile, path)
    return tables.read_stored(spark, path, profile.schema)


def churn_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance of leaving within four weeks for every subscriber billed in week 31."""
    x = Extracts(spark, base_dir)
    return churn.churn_scores(x.revenue, crm_dimension(x.crm_clean))


def _stored_totals(x: Extracts) -> DataFrame:
    """Each subscriber's total revenue, stored because the jobs below read it several times."""
    path = new_work_dir(x.spark, "totals") + "/totals"
    totals = segments.subscriber_totals(x.revenue)
    tables.store_table(totals, path)
    return tables.read_stored(x.spark, path, totals.schema)


def spend_tiers(spark: SparkSession, base_dir: str, tiers: int = 5) -> DataFrame:
    """All subscribers ranked by what they spend, in equal tiers beside the CRM's value tier."""
    x = Extracts(spark, base_dir)
    return segments.spend_tiers(_stored_totals(x), crm_dimension(x.crm_clean), tiers)


def retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the subscribers first billed in each closed week are billed later, and what they pay."""
    return segments.retention_cohorts(closed_weeks(Extracts(spark, base_dir).revenue))


RELEASED_ATTRIBUTES = ["mobile_type", "value_segment", "gender", "age_segment", "brand_name"]


def anonymous_revenue_release(spark: SparkSession, base_dir: str, smallest: int = 10, as_of_year: int = schemas.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Revenue by combined customer attributes for use outside the company, with no group below ``smallest`` subscribers."""
    x = Extracts(spark, base_dir)
    known = _stored_totals(x).join(subscriber_dimensions(x.crm_clean, x.device_clean), "msisdn", "left")
    known = known.withColumn("age_segment", age_segment(F.col("year_of_birth"), as_of_year))
    attributes = [F.coalesce(c, F.lit(schemas.NO_MATCH)).alias(c) for c in RELEASED_ATTRIBUTES]
    return segments.release_in_groups(known.select(*attributes, "total_revenue"), RELEASED_ATTRIBUTES, smallest)


def device_gap_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the clean device table with its gaps filled from records of the same handset type, and read it back."""
    x = Extracts(spark, base_dir)
    repaired = repair.device_gap_repair(x.device_clean, x.device_raw)
    path = new_work_dir(spark, "devices") + "/devices"
    tables.store_table(repaired, path)
    return tables.read_stored(spark, path, repaired.schema)


SPEND_TIERS_SQL = f"""
WITH {CRM_PREPARED_CTE},
totals AS (
    SELECT msisdn, CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(38,6)) AS total_revenue
    FROM revenue_raw WHERE msisdn IS NOT NULL GROUP BY msisdn
),
ranked AS (SELECT *, rank() OVER (ORDER BY total_revenue DESC) AS spend_rank, count(*) OVER () AS n FROM totals)
SELECT r.msisdn, total_revenue, spend_rank, (5 * spend_rank + n - 1) // n AS spend_tier, coalesce(c.VALUE_SEGMENT, 'NA') AS value_segment
FROM ranked r LEFT JOIN crm_clean c ON r.msisdn = c.MSISDN"""

RETENTION_COHORTS_SQL = """
WITH kept AS (
    SELECT * FROM revenue_raw WHERE msisdn IS NOT NULL AND (week_number < (SELECT max(week_number) FROM revenue_raw) OR week_number = 35)
),
cohorts AS (SELECT msisdn, min(week_number) AS cohort_week FROM kept GROUP BY msisdn),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week),
weeks AS (SELECT DISTINCT week_number FROM kept)
SELECT cohort_week, week_number, cohort_size,
    (SELECT count(DISTINCT k.msisdn) FROM kept k JOIN cohorts c USING (msisdn) WHERE c.cohort_week = s.cohort_week AND k.week_number = w.week_number) AS billed,
    (SELECT coalesce(sum(revenue_usd), 0) FROM kept k JOIN cohorts c USING (msisdn) WHERE c.cohort_week = s.cohort_week AND k.week_number = w.week_number) AS revenue
FROM sizes s JOIN weeks w ON w.week_number >= s.cohort_week"""


def _release_sql(smallest: int = 10) -> str:
    """One statement for each level, over the subscribers that the level above did not release."""
    steps, rows = [], []
    for level in range(len(RELEASED_ATTRIBUTES), -1, -1):
        names = RELEASED_ATTRIBUTES[:level]
        window = f"PARTITION BY {', '.join(names)}" if names else ""
        steps.append(f"level{level} AS (SELECT *, count(*) OVER ({window}) AS size FROM rest{level})")
        steps.append(f"rest{level - 1} AS (SELECT * EXCLUDE (size) FROM level{level} WHERE size < {smallest})" if level else "done AS (SELECT 1)")
        kept = ", ".join(c if c in names else f"NULL AS {c}" for c in RELEASED_ATTRIBUTES)
        grouped = f"GROUP BY {', '.join(names)}" if names else "HAVING count(*) > 0"
        rows.append(f"SELECT {level} AS level, {kept}, count(*) AS subscribers, sum(total) AS total_revenue FROM level{level} WHERE size >= {smallest} {grouped}")
    return f"""WITH {MASTER_CTE},
rest5 AS (
    SELECT msisdn, mobile_type, value_segment, gender, coalesce({AGE_SEGMENT}, 'NA') AS age_segment, brand_name, sum(revenue_usd) AS total
    FROM master WHERE msisdn IS NOT NULL GROUP BY ALL
),
""" + ",\n".join(steps) + "\n" + "\nUNION ALL ".join(rows)


ANONYMOUS_REVENUE_RELEASE_SQL = _release_sql()

_HANDSET = schemas.HANDSET_ATTRIBUTES


def _usual_sql(column: str) -> str:
    value = upper_sql(column)
    return f"""(SELECT {value} FROM device_raw r WHERE r.imei_tac = d.IMEI_TAC AND {value} <> 'NOT_AVAILABLE'
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS usual_{column}"""


DEVICE_GAP_REPAIR_SQL = f"""
WITH {DEVICE_CLEAN_CTE},
usual AS (SELECT d.*, {", ".join(map(_usual_sql, _HANDSET))} FROM device_clean d)
SELECT MSISDN AS msisdn, IMEI_TAC AS imei_tac,
    {", ".join(f"CASE WHEN {c} = 'NOT_AVAILABLE' THEN coalesce(usual_{c}, {c}) ELSE {c} END AS {c}" for c in _HANDSET)},
    {" + ".join(f"CAST({c} = 'NOT_AVAILABLE' AND usual_{c} IS NOT NULL AS INTEGER)" for c in _HANDSET)} AS repaired
FROM usual"""

WEEKLY_REVENUE_MOVEMENT_SQL = """
WITH kept AS (
    SELECT * FROM revenue_raw WHERE week_number < (SELECT max(week_number) FROM revenue_raw) OR week_number = 35
),
weeks AS (SELECT DISTINCT week_number AS w FROM kept),
own AS (
    SELECT msisdn, week_number AS w, coalesce(sum(revenue_usd), 0) AS amount,
        min(week_number) OVER (PARTITION BY msisdn) AS first
    FROM kept WHERE msisdn IS NOT NULL GROUP BY msisdn, week_number
),
pairs AS (
    SELECT coalesce(b.w, a.w + 1) AS w, a.amount AS a, b.amount AS b, b.first
    FROM own a FULL JOIN own b ON a.msisdn = b.msisdn AND a.w + 1 = b.w
),
parts AS (
    SELECT w, sum(b) FILTER (WHERE a IS NULL AND first = w) AS new, sum(b) FILTER (WHERE a IS NULL AND first < w) AS returned,
        sum(b - a) FILTER (WHERE b > a) AS grown, sum(b - a) FILTER (WHERE b < a) AS shrunk, -sum(a) FILTER (WHERE b IS NULL) AS lost
    FROM pairs GROUP BY w
),
totals AS (
    SELECT w, coalesce((SELECT sum(revenue_usd) FROM kept WHERE week_number = w), 0) AS now,
        coalesce((SELECT sum(revenue_usd) FROM kept WHERE week_number = w - 1), 0) AS before,
        coalesce((SELECT sum(revenue_usd) FROM kept WHERE week_number = w AND msisdn IS NULL), 0)
        - coalesce((SELECT sum(revenue_usd) FROM kept WHERE week_number = w - 1 AND msisdn IS NULL), 0) AS unassigned
    FROM weeks
)
SELECT w AS week_number, now AS revenue, before AS previous_revenue, coalesce(new, 0) AS new_revenue, coalesce(returned, 0) AS returned_revenue,
    coalesce(grown, 0) AS grown_revenue, coalesce(shrunk, 0) AS shrunk_revenue, coalesce(lost, 0) AS lost_revenue, unassigned AS unassigned_change
FROM totals LEFT JOIN parts USING (w) ORDER BY w"""

REVENUE_OUTLIERS_SQL = """
WITH facts AS (SELECT * FROM revenue_raw WHERE revenue_usd IS NOT NULL),
own AS (
    SELECT msisdn, quantile_disc(revenue_usd, 0.5) AS usual FROM facts WHERE msisdn IS NOT NULL GROUP BY msisdn HAVING count(*) >= 3
),
judged AS (
    SELECT f.*, coalesce(own.usual, (SELECT quantile_disc(revenue_usd, 0.5) FROM facts)) AS usual_revenue,
        CASE WHEN own.usual IS NULL THEN 'all' ELSE 'subscriber' END AS basis
    FROM facts f LEFT JOIN own ON f.msisdn = own.msisdn
)
SELECT msisdn, week_number, revenue_usd, usual_revenue, basis FROM judged
WHERE abs(revenue_usd - usual_revenue) > 20 * greatest(abs(usual_revenue), 1)"""

SUBSCRIBER_PROFILE_SQL = f"""
WITH {CRM_PREPARED_CTE},{DEVICE_CLEAN_CTE},
billed AS (
    SELECT msisdn, count(*) AS facts, count(DISTINCT week_number) AS weeks_billed, min(week_number) AS first_week,
        max(week_number) AS last_week, CAST(sum(revenue_usd) AS DECIMAL(38,6)) AS total_revenue
    FROM revenue_raw GROUP BY msisdn
),
keys AS (SELECT msisdn FROM crm_raw UNION SELECT msisdn FROM device_raw UNION SELECT msisdn FROM revenue_raw)
SELECT k.msisdn, coalesce(c.GENDER, 'NA') AS gender, c.YEAR_OF_BIRTH AS year_of_birth, coalesce(c.SYSTEM_STATUS, 'NA') AS system_status,
    coalesce(c.MOBILE_TYPE, 'NA') AS mobile_type, coalesce(c.VALUE_SEGMENT, 'NA') AS value_segment, coalesce(d.IMEI_TAC, 'NA') AS imei_tac,
    coalesce(d.BRAND_NAME, 'NA') AS brand_name, coalesce(d.MODEL_NAME, 'NA') AS model_name, coalesce(d.OS_NAME, 'NA') AS os_name,
    coalesce(d.OS_VENDOR, 'NA') AS os_vendor, coalesce(facts, 0) AS facts, coalesce(weeks_billed, 0) AS weeks_billed, first_week, last_week, total_revenue
FROM keys k LEFT JOIN crm_clean c ON k.msisdn = c.MSISDN LEFT JOIN device_clean d ON k.msisdn = d.MSISDN LEFT JOIN billed b ON k.msisdn = b.msisdn
WHERE k.msisdn IS NOT NULL"""
