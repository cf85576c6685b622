"""A bounded filter that tells most rows without a wanted value apart, so that only the others need a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values fall into this many bits, so a filter never exceeds 4 MB, however many it holds.
FILTER_BITS = 1 << 25
BUCKET_BITS = 8 * 4096


def membership_bits(bits: DataFrame) -> DataFrame:
    """Set each of the given bits (a column of longs below ``FILTER_BITS``).

    Returns a row for each ``BUCKET_BITS`` bits of which one is set: at most 1,024 rows of 4 KB.
    """
    bit = F.col(bits.columns[0])
    return (bits.groupBy((bit / BUCKET_BITS).cast("int").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.pmod(bit, F.lit(BUCKET_BITS))).alias("bits")))


def likely_members(df: DataFrame, values: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``column`` may be among that of ``values``, and rows where it can't be.

    A bounded filter decides, so no row is shuffled, and only the first part
    needs a join.  Null values go to the second part.
    """
    hashed = lambda c: F.pmod(F.xxhash64(F.col(f"`{c}`")), F.lit(FILTER_BITS))
    bits = F.broadcast(membership_bits(values.select(hashed(column))).toDF("_bucket", "_bits"))
    marked = df.withColumn("_bit", hashed(column)).join(bits, (F.col("_bit") / BUCKET_BITS).cast("int") == F.col("_bucket"), "left")
    at = F.pmod("_bit", F.lit(BUCKET_BITS)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = marked.withColumn("_set", F.coalesce((F.getbit(byte, at % 8) == 1) & F.col(f"`{column}`").isNotNull(), F.lit(False)))
    columns = [F.col(f"`{c}`") for c in df.columns]
    return marked.where("_set").select(columns), marked.where("not _set").select(columns)
