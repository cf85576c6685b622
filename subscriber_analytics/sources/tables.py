"""Read the raw extracts with their declared schemas.

Columns are taken by name (matched without regard to case) and cast to the
declared type, so the column order in storage does not matter.  A missing
required column is an error rather than a silent column of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name and cast them.

    Raises ``ValueError`` naming every required column that is absent.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df.select([
        F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema``; a missing path raises."""
    return conform(spark.read.parquet(path), schema, what=path)


def read_crm_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(base_dir, "crm_raw"), schemas.CRM_RAW)


def read_device_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(base_dir, "device_raw"), schemas.DEVICE_RAW)


def read_revenue_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(base_dir, "revenue_raw"), schemas.REVENUE)


def read_feed_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(base_dir, "revenue_feed"), schemas.FEED)


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
                gathered: bool = False) -> None:
    """Write ``df`` as a Parquet table, optionally partitioned (e.g. by week).

    A partitioned write first rebalances the rows on the partition columns:
    without it every task writes a file into every partition (tasks x weeks
    small files); with it adaptive execution gives each partition files of
    the advisory size, splitting a heavy week over several tasks.  Rows that
    are ``gathered`` by these columns already, as when they come from such a table, stay where they are.
    """
    if partition_by and not gathered:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("compression", "zstd")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; all others stay untouched.

    Rerunning with the same rows gives the same table, so a failed or late
    partition can simply be rebuilt.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_week(df: DataFrame, path: str, week: int) -> None:
    """Make ``df`` the only rows of one week; with no rows, the week becomes empty."""
    df.drop("week_number").write.mode("overwrite").parquet(f"{path.rstrip('/')}/week_number={week}")


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`store_table`, in ``schema``'s column order.

    The schema is declared, not read from the files, so a table without rows can be read too.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.names)
