"""Versions of each subscriber's attributes, with the weeks in which they held."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

HISTORY = T.StructType([schemas.MASTER["msisdn"], *[schemas.MASTER[c] for c in schemas.CRM_ATTRIBUTES],
                        T.StructField("valid_from", T.IntegerType()), T.StructField("valid_to", T.IntegerType())])
MONEY_SUM = schemas.MONEY_SUM.simpleString()


def next_history(history: DataFrame, crm: DataFrame, week: int) -> DataFrame:
    """The history after the clean extract ``crm``, one row per msisdn, comes into force in ``week``.

    A version whose attributes all stay, null equal to null, goes on.  Any other ends in
    the week before, also when the subscriber is gone from the extract.  A version
    that began in ``week`` itself is replaced, so an extract can be corrected.
    """
    current, ended = history.where("valid_to is null"), history.where("valid_to is not null")
    both = current.withColumn("old", F.lit(True)).alias("a").join(crm.withColumn("new", F.lit(True)).alias("b"), "msisdn", "full")
    same = reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in schemas.CRM_ATTRIBUTES])
    goes_on = F.col("old").isNotNull() & F.col("new").isNotNull() & same
    version = lambda side, begin, end: F.struct(*[F.col(f"{side}.{c}").alias(c) for c in schemas.CRM_ATTRIBUTES],
                                                begin.cast("int").alias("valid_from"), end.cast("int").alias("valid_to"))
    begun, open_end = F.col("valid_from"), F.lit(None)
    versions = F.array(F.when(goes_on, version("a", begun, open_end)),
                       F.when(~goes_on & F.col("old").isNotNull() & (begun < week), version("a", begun, F.lit(week - 1))),
                       F.when(~goes_on & F.col("new").isNotNull(), version("b", F.lit(week), open_end)))
    rows = both.select("msisdn", F.explode(versions).alias("version")).where("version is not null").select("msisdn", "version.*")
    return ended.select(HISTORY.names).unionByName(rows)


def revenue_by_version(history: DataFrame, revenue: DataFrame) -> DataFrame:
    """Each version with the number of its subscriber's ``facts`` in its weeks, and their exact revenue."""
    weekly = revenue.where(F.col("msisdn").isNotNull()).groupBy("msisdn", "week_number").agg(
        F.count("*").alias("facts"), F.sum(F.col("revenue_usd").cast(MONEY_SUM)).alias("amount"))
    billed = history.select("msisdn", "valid_from", "valid_to").join(weekly, "msisdn").where(
        (F.col("week_number") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("week_number") <= F.col("valid_to"))))
    billed = billed.groupBy("msisdn", "valid_from").agg(F.sum("facts").alias("facts"), F.sum("amount").cast(MONEY_SUM).alias("total_revenue"))
    return history.join(billed, ["msisdn", "valid_from"], "left").select(
        *HISTORY.names, F.coalesce("facts", F.lit(0).cast("bigint")).alias("facts"), "total_revenue")
