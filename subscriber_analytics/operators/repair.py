"""Fill unknown handset attributes from other records of the same handset type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import HANDSET_ATTRIBUTES, NOT_AVAILABLE
from .skew import left_join_unique


def usual_attributes(device_raw: DataFrame) -> DataFrame:
    """The most frequent known value of each attribute for every ``imei_tac``, upper-cased; ties go to the smallest.

    Counts combine before the shuffle, so a best-selling handset is no burden.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.upper(c).alias("value")) for c in HANDSET_ATTRIBUTES]))
    votes = (device_raw.where(F.col("imei_tac").isNotNull()).select("imei_tac", pairs.alias("pair")).select("imei_tac", "pair.*")
             .where(F.col("value") != NOT_AVAILABLE).groupBy("imei_tac", "attribute", "value").agg(F.count("*").alias("votes")))
    best = lambda c: F.min(F.when(F.col("attribute") == c, F.struct(-F.col("votes"), "value"))).getField("value").alias(f"usual_{c}")
    return votes.groupBy("imei_tac").agg(*[best(c) for c in HANDSET_ATTRIBUTES])


def device_gap_repair(device_clean: DataFrame, device_raw: DataFrame) -> DataFrame:
    """Clean device rows with lower-case names, their unknown attributes filled where the handset type tells them.

    Known attributes never change.  ``repaired`` counts those filled.
    """
    rows = device_clean.toDF(*[c.lower() for c in device_clean.columns])
    rows = left_join_unique(rows, usual_attributes(device_raw), "imei_tac")
    gap = {c: (F.col(c) == NOT_AVAILABLE) & F.col(f"usual_{c}").isNotNull() for c in HANDSET_ATTRIBUTES}
    return rows.select("msisdn", "imei_tac", *[F.when(gap[c], F.col(f"usual_{c}")).otherwise(F.col(c)).alias(c) for c in HANDSET_ATTRIBUTES],
                       sum(gap[c].cast("int") for c in HANDSET_ATTRIBUTES).alias("repaired"))
