"""Subscribers compared with each other: spend tiers, retention cohorts, and groups that are safe to share.

Each of these starts from one row per subscriber (or per subscriber and week),
which Spark combines before the shuffle, so a line with a large share of all
facts weighs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from .skew import left_join_unique

MONEY_SUM = schemas.MONEY_SUM.simpleString()
#: Parts into which distinct amounts are cut for ranking; each part is sorted by a task of its own.
RANK_PARTS = 256


def subscriber_totals(revenue: DataFrame) -> DataFrame:
    """The exact ``total_revenue`` of each non-null msisdn; null where all its amounts are null."""
    return (revenue.where(F.col("msisdn").isNotNull()).groupBy("msisdn")
            .agg(F.sum(F.col("revenue_usd").cast(MONEY_SUM)).cast(MONEY_SUM).alias("total_revenue")))


def descending_ranks(amounts: DataFrame, column: str, parts: int = RANK_PARTS) -> DataFrame:
    """For each distinct value of ``column``, the ``rank`` that its rows share: 1 plus the number of rows above it.

    No task sorts everything.  Approximate quantiles, of which the driver sees
    ``parts`` - 1, cut the values into parts of similar size.  A rank is exact all
    the same: it is the place within the part plus all rows of the parts above.
    """
    counts = amounts.groupBy(column).agg(F.count("*").alias("here"))
    value = F.col(column).cast("double")
    cuts = counts.agg(F.percentile_approx(value, [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    part = F.size(F.filter(F.array(*[F.lit(float(c)) for c in sorted(set(cuts))]).cast("array<double>"), lambda c: c < value))
    counts = counts.withColumn("part", part)
    above = counts.groupBy("part").agg(F.sum("here").alias("rows")).withColumn(
        "above", F.sum("rows").over(Window.orderBy(F.desc("part"))) - F.col("rows"))  # one row for each part
    through = F.sum("here").over(Window.partitionBy("part").orderBy(F.desc(column)))
    ranked = counts.withColumn("through", through).join(F.broadcast(above.select("part", "above")), "part")
    return ranked.select(column, (F.col("above") + F.col("through") - F.col("here") + 1).alias("rank"))


def spend_tiers(totals: DataFrame, crm: DataFrame, tiers: int = 5) -> DataFrame:
    """Rank subscribers by what they spend and cut them into ``tiers`` of equal size, beside the CRM's value tier.

    ``totals`` comes from :func:`subscriber_totals`, stored if possible, as it is
    read several times; ``crm`` has one row per msisdn.  Equal totals share a
    rank and a tier.  Tier 1 spends most.
    """
    totals = totals.withColumn("total_revenue", F.coalesce("total_revenue", F.lit(0).cast(MONEY_SUM)))
    everyone = totals.select(F.count("*")).scalar()
    ranked = left_join_unique(totals, descending_ranks(totals, "total_revenue"), "total_revenue")
    ranked = ranked.withColumn("everyone", everyone)
    return ranked.join(crm.select("msisdn", "value_segment"), "msisdn", "left").select(
        "msisdn", "total_revenue", F.col("rank").alias("spend_rank"),
        F.expr(f"int(({tiers} * rank + everyone - 1) div everyone)").alias("spend_tier"),
        F.coalesce("value_segment", F.lit(schemas.NO_MATCH)).alias("value_segment"))


def retention_cohorts(revenue: DataFrame) -> DataFrame:
    """Follow the subscribers first billed in each week through all later weeks that have facts.

    A subscriber who returns after a gap counts again.  A week in which nobody of
    a cohort is billed shows 0.
    """
    amount = F.sum(F.col("revenue_usd").cast(MONEY_SUM))
    weekly = revenue.where(F.col("msisdn").isNotNull()).groupBy("msisdn", "week_number").agg(amount.alias("amount"))
    first = F.min("week_number").over(Window.partitionBy("msisdn"))
    billed = weekly.withColumn("cohort_week", first).groupBy("cohort_week", "week_number").agg(
        F.count("*").alias("billed"), F.sum("amount").cast(MONEY_SUM).alias("revenue"))
    everywhere = billed.select(F.collect_set("week_number")).scalar()
    cohorts = billed.where("week_number = cohort_week").select("cohort_week", F.col("billed").alias("cohort_size"), everywhere.alias("weeks"))
    grid = cohorts.select("cohort_week", "cohort_size", F.explode("weeks").alias("week_number")).where("week_number >= cohort_week")
    return grid.join(billed, ["cohort_week", "week_number"], "left").select(
        "cohort_week", "week_number", "cohort_size", F.coalesce("billed", F.lit(0).cast("bigint")).alias("billed"),
        F.coalesce("revenue", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("revenue")).orderBy("cohort_week", "week_number")


def release_in_groups(subscribers: DataFrame, attributes: list[str], smallest: int = 10) -> DataFrame:
    """Total revenue by combined ``attributes``, with at least ``smallest`` subscribers in every row.

    ``subscribers`` has one row per subscriber with ``total_revenue``.  Groups of
    all attributes that are large enough are released as they are.  The others
    lose their last attribute and try again together, down to one group of
    everyone left, which is withheld if it is still too small.  ``level`` is the
    number of attributes that a row kept; the others are null in it.
    """
    groups = subscribers.groupBy(*attributes).agg(F.count("*").alias("subscribers"), F.sum("total_revenue").alias("total_revenue"))
    groups = groups.withColumn("level", F.lit(None).cast("int"))
    waiting = F.when(F.col("level").isNull(), F.col("subscribers"))
    for level in range(len(attributes), 0, -1):
        together = F.sum(waiting).over(Window.partitionBy(*attributes[:level]))
        groups = groups.withColumn("level", F.coalesce("level", F.when(together >= smallest, F.lit(level))))
    left = groups.select(F.sum(waiting)).scalar()
    groups = groups.withColumn("level", F.coalesce("level", F.when(left >= smallest, F.lit(0)))).where("level is not null")
    kept = [F.when(F.col("level") > place, F.col(c)).alias(c) for place, c in enumerate(attributes)]
    return groups.groupBy("level", *kept).agg(F.sum("subscribers").alias("subscribers"), F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"))
