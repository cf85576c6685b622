"""The master table: every revenue fact with its subscriber's CRM and device attributes.

Both clean tables are unique per MSISDN and come out of an aggregation
hash-partitioned on it, so merging them is a co-partitioned full outer join,
and the facts are shuffled once to meet them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from .skew import DEFAULT_MAX_HOT_KEYS, left_join_unique


def crm_dimension(crm_clean: DataFrame) -> DataFrame:
    """CRM attributes per non-null msisdn, with the master table's lower-case names."""
    return crm_clean.where(F.col("MSISDN").isNotNull()).select(
        F.col("MSISDN").alias("msisdn"), *[F.col(c.upper()).alias(c) for c in schemas.CRM_ATTRIBUTES])


def device_dimension(device_clean: DataFrame) -> DataFrame:
    """Device attributes per non-null msisdn, with the master table's lower-case names."""
    return device_clean.where(F.col("MSISDN").isNotNull()).select(
        F.col("MSISDN").alias("msisdn"), *[F.col(c.upper()).alias(c) for c in schemas.DEVICE_ATTRIBUTES])


def subscriber_dimensions(crm_clean: DataFrame, device_clean: DataFrame) -> DataFrame:
    """One row per non-null msisdn with all CRM and device attributes, for storing once.

    The stored table lets a stream or a week refresh enrich facts without
    re-running the cleaning.
    """
    crm, device = crm_dimension(crm_clean), device_dimension(device_clean)
    return crm.join(device, "msisdn", "full")


def enrich_facts(facts: DataFrame, dims: DataFrame | list[DataFrame],
                 max_hot_keys: int | None = DEFAULT_MAX_HOT_KEYS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Attach dimension attributes to each fact; unmatched string attributes become 'NA'.

    ``dims`` is one table or several, each with one row per msisdn.  A null
    msisdn matches nothing.  ``year_of_birth`` stays null when no CRM row
    matched.  Row count and revenue per week are those of ``facts``.  Further
    columns of ``facts`` to ``keep`` come first.
    """
    joined = left_join_unique(facts.select(*keep, *[f.name for f in schemas.REVENUE.fields]), dims, "msisdn",
                              max_hot_keys)
    return joined.select(
        *[F.col(c) for c in (*keep, "msisdn", "week_number", "revenue_usd")],
        *[F.coalesce(F.col(c), F.lit(schemas.NO_MATCH)).alias(c) if c in schemas.MASTER_STRING_ATTRIBUTES
          else F.col(c) for c in schemas.MASTER_COLUMNS[3:]],
    )


def master_table(revenue: DataFrame, crm_clean: DataFrame, device_clean: DataFrame,
                 max_hot_keys: int | None = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """Revenue facts left-joined to clean CRM and then device rows on the exact msisdn."""
    return enrich_facts(revenue, [crm_dimension(crm_clean), device_dimension(device_clean)], max_hot_keys)


def unmatched_revenue_by_week(revenue: DataFrame, crm_clean: DataFrame, device_clean: DataFrame) -> DataFrame:
    """Per week: fact rows, and those finding no clean CRM or no clean device row."""
    crm = crm_dimension(crm_clean).select("msisdn", F.lit(True).alias("_has_crm"))
    device = device_dimension(device_clean).select("msisdn", F.lit(True).alias("_has_device"))
    joined = left_join_unique(revenue.select("msisdn", "week_number"), [crm, device], "msisdn")
    return (joined.groupBy("week_number")
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.count_if(~F.coalesce(F.col("_has_crm"), F.lit(False))).alias("no_crm_rows"),
                 F.count_if(~F.coalesce(F.col("_has_device"), F.lit(False))).alias("no_device_rows"))
            .orderBy("week_number"))
