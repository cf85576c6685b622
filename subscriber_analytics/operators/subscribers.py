"""What each subscriber's revenue says: its movement from week to week, unusual facts, and a profile.

All of these first reduce the facts to a few rows per subscriber.  That happens
before the shuffle, so a corporate line with a large share of all facts is as
small as any other by the time rows meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from .skew import hot_keys, left_join_unique

MONEY_SUM = schemas.MONEY_SUM.simpleString()


def _total(amount: Column | str) -> Column:
    """An exact sum that is 0 where there is nothing to add."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(amount.cast(MONEY_SUM)), F.lit(0)).cast(MONEY_SUM)


def weekly_revenue_movement(revenue: DataFrame) -> DataFrame:
    """Split each week's change in revenue by what its subscribers did since the week before.

    A subscriber is new in its first week with a fact, and has returned when it
    has none in the week before.  Facts without a subscriber are a part of their
    own.  The six parts add up to the change.  The first week present is all new.
    """
    weekly = revenue.groupBy("msisdn", "week_number").agg(_total("revenue_usd").alias("amount"))
    own = Window.partitionBy("msisdn").orderBy("week_number")
    week, amount, known = F.col("week_number"), F.col("amount"), F.col("msisdn").isNotNull()
    moved = weekly.withColumns({"before": F.lag("week_number").over(own), "previous": F.lag("amount").over(own), "after": F.lead("week_number").over(own)})
    stayed = known & (F.col("before") == week - 1)
    change = amount - F.col("previous")
    part = lambda condition, value: _total(F.when(condition, value))
    per_week = moved.groupBy("week_number").agg(
        _total("amount").alias("revenue"),
        part(known & F.col("before").isNull(), amount).alias("new_revenue"),
        part(known & (F.col("before") < week - 1), amount).alias("returned_revenue"),
        part(stayed & (change > 0), change).alias("grown_revenue"),
        part(stayed & (change < 0), change).alias("shrunk_revenue"),
        part(known & (F.col("after").isNull() | (F.col("after") > week + 1)), amount).alias("leaving"),
        part(~known, amount).alias("unassigned"))
    last = per_week.select((week + 1).alias("week_number"), F.col("revenue").alias("previous_revenue"), F.col("leaving").alias("left"),
                           F.col("unassigned").alias("unassigned_before"))
    both = per_week.join(last, "week_number", "left").na.fill(0, ["previous_revenue", "left", "unassigned_before"])
    money = lambda c, name: c.cast(MONEY_SUM).alias(name)
    return both.select("week_number", "revenue", money(F.col("previous_revenue"), "previous_revenue"), "new_revenue", "returned_revenue",
                       "grown_revenue", "shrunk_revenue", money(-F.col("left"), "lost_revenue"),
                       money(F.col("unassigned") - F.col("unassigned_before"), "unassigned_change")).orderBy("week_number")


#: Amounts in millionths, made positive, have 63 bits and are narrowed down by a third of them at a time.
_DIGIT_BITS, _AMOUNT_BITS = 21, 63


def _holding_place(counts: DataFrame, value: str) -> DataFrame:
    """Of each ``key``, the row on which ``place`` falls when ``here`` is counted up in the order of ``value``."""
    through = F.sum("here").over(Window.partitionBy("key").orderBy(value))
    return counts.withColumn("through", through).where((F.col("through") >= F.col("place")) & (F.col("through") - F.col("here") < F.col("place")))


def lower_medians(values: DataFrame, key: str, amount: str) -> DataFrame:
    """The exact lower median of ``amount`` and the number of ``facts`` for each key, a null one included."""
    counts = values.groupBy(F.col(key).alias("key"), F.col(amount).alias("median")).agg(F.count("*").alias("here"))
    counts = counts.withColumn("facts", F.sum("here").over(Window.partitionBy("key"))).withColumn("place", F.ceil(F.col("facts") / 2))
    return _holding_place(counts, "median").select(F.col("key").alias(key), "facts", "median")


def lower_medians_of_large(values: DataFrame, key: str, amount: str) -> DataFrame:
    """The same for few keys with very many rows.

    The median is found digit by digit: each pass counts how often each next
    digit occurs among the amounts that begin like the median, and picks the one
    that its position falls on.  Counts combine before the shuffle, so no task
    ever holds or sorts the rows of a key.
    """
    number = (F.col(amount) * 1_000_000).cast("bigint") + (1 << _AMOUNT_BITS - 1)
    rows = values.select(F.col(key).alias("key"), number.alias("number"))
    found = rows.groupBy("key").agg(F.count("*").alias("facts")).select(
        "key", "facts", F.ceil(F.col("facts") / 2).alias("place"), F.lit(0).cast("bigint").alias("begin"))
    for shift in range(_AMOUNT_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        same = F.col("v.key").eqNullSafe(F.col("f.key")) & (F.shiftright("v.number", shift + _DIGIT_BITS) == F.col("f.begin"))
        digits = (rows.alias("v").join(F.broadcast(found.alias("f")), same)
                  .groupBy("f.key", "f.facts", "f.place", F.shiftright("v.number", shift).alias("begin")).agg(F.count("*").alias("here")))
        found = _holding_place(digits, "begin").select("key", "facts", (F.col("place") - F.col("through") + F.col("here")).alias("place"), "begin")
    median = ((F.col("begin") - (1 << _AMOUNT_BITS - 1)).cast("decimal(20,0)") / 1_000_000).cast(schemas.MONEY)
    return found.select(F.col("key").alias(key), "facts", median.alias("median"))


def revenue_outliers(revenue: DataFrame, factor: int = 20, min_facts: int = 3) -> DataFrame:
    """Facts that are more than ``factor`` times the usual amount away from it.

    The usual amount is the subscriber's lower median, or that of all facts for
    subscribers with fewer than ``min_facts`` and for facts without one.  Usual
    amounts below 1 count as 1 when the distance is judged.
    """
    facts = revenue.where(F.col("revenue_usd").isNotNull()).select(*schemas.REVENUE.names)
    hot = F.broadcast(hot_keys(facts, "msisdn"))
    many = lower_medians_of_large(facts.join(hot, "msisdn", "left_semi"), "msisdn", "revenue_usd")
    few = lower_medians(facts.where(F.col("msisdn").isNotNull()).join(hot, "msisdn", "left_anti"), "msisdn", "revenue_usd")
    own = many.unionByName(few).where(F.col("facts") >= min_facts).select("msisdn", F.col("median").alias("own"))
    everyone = lower_medians_of_large(facts.withColumn("all", F.lit(True)), "all", "revenue_usd").select("median").scalar()
    rows = left_join_unique(facts, own, "msisdn")
    rows = rows.select(*facts.columns, F.coalesce("own", everyone).alias("usual_revenue"),
                       F.when(F.col("own").isNotNull(), "subscriber").otherwise("all").alias("basis"))
    distance = F.abs(F.col("revenue_usd") - F.col("usual_revenue"))
    return rows.where(distance > factor * F.greatest(F.abs("usual_revenue"), F.lit(1).cast(schemas.MONEY)))


def subscriber_profile(revenue: DataFrame, dims: DataFrame) -> DataFrame:
    """One row per subscriber that has a fact or is in ``dims``: its attributes and its billing history."""
    billed = revenue.where(F.col("msisdn").isNotNull()).groupBy("msisdn").agg(
        F.count("*").alias("facts"), F.size(F.collect_set("week_number")).cast("bigint").alias("weeks_billed"),
        F.min("week_number").alias("first_week"), F.max("week_number").alias("last_week"),
        F.sum(F.col("revenue_usd").cast(MONEY_SUM)).cast(MONEY_SUM).alias("total_revenue"))
    attribute = lambda c: F.coalesce(c, F.lit(schemas.NO_MATCH)).alias(c) if c in schemas.MASTER_STRING_ATTRIBUTES else F.col(c)
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return dims.join(billed, "msisdn", "full").select(
        "msisdn", *[attribute(c) for c in schemas.MASTER_COLUMNS[3:]], count("facts"), count("weeks_billed"), "first_week", "last_week", "total_revenue")
