"""How likely subscribers are to leave: rates learned from those who were billed one horizon earlier.

Subscribers are grouped by the recent weeks in which they were billed, and
within that by the status of their line.  The share of each group that left in
the past is its forecast.  Small groups lean on the rate of the next larger one.
There are at most 80 groups for a horizon of four weeks, however many subscribers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas

#: A group's own rate counts as much as that of the larger group when it has this many subscribers.
PRIOR = 100


def _as_of(histories: DataFrame, week: int, horizon: int) -> DataFrame:
    """The subscribers billed in ``week``, their group then, and whether they had left ``horizon`` weeks later."""
    billed = lambda first, last: F.exists("weeks", lambda w: w.between(first, last))
    recent = F.concat(*[F.when(billed(week - k, week - k), "1").otherwise("0") for k in range(1, horizon + 1)])
    status = F.when(F.col("system_status").isin(schemas.ACTIVE, schemas.SUSPEND, schemas.IDLE, schemas.DEACTIVE), F.col("system_status")).otherwise("other")
    return histories.where(billed(week, week)).select("msisdn", recent.alias("recent"), status.alias("status"),
                                                      (~billed(week + 1, week + horizon)).alias("churned"))


def _leaning(rate: Column) -> Column:
    """The share that left in a group, drawn towards the ``rate`` of the larger one."""
    return (F.count_if("churned") + PRIOR * rate) / (F.count("*") + PRIOR)


def churn_scores(revenue: DataFrame, dims: DataFrame, week: int = 31, horizon: int = 4) -> DataFrame:
    """Score each subscriber billed in ``week`` with the chance that it has no fact in the ``horizon`` weeks after it.

    The rates come from the subscribers of ``horizon`` weeks before, so no fact
    after ``week`` plays a part; without such subscribers the score is null.
    ``churned`` tells what happened.  Any fact counts, also one without revenue.
    """
    weeks = revenue.where(F.col("msisdn").isNotNull()).groupBy("msisdn").agg(F.collect_set("week_number").alias("weeks"))
    histories = weeks.join(dims.select("msisdn", "system_status"), "msisdn", "left")
    past = _as_of(histories, week - horizon, horizon)
    everyone = past.agg(F.avg(F.col("churned").cast("double")).alias("everyone"))
    recent = past.join(F.broadcast(everyone)).groupBy("recent", "everyone").agg(_leaning(F.col("everyone")).alias("recent_rate"))
    groups = past.join(F.broadcast(recent), "recent").groupBy("recent", "status", "recent_rate").agg(_leaning(F.col("recent_rate")).alias("rate"))
    scored = (_as_of(histories, week, horizon).join(F.broadcast(recent.select("recent", "recent_rate")), "recent", "left")
              .join(F.broadcast(groups.select("recent", "status", "rate")), ["recent", "status"], "left"))
    return scored.select("msisdn", F.coalesce("rate", "recent_rate", everyone.scalar()).alias("churn_probability"), "churned")
