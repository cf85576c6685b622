"""Streaming and publishing jobs over the revenue topic.

Each job runs its stream to the end of the available messages
(``availableNow``) and returns the resulting table.  In production the same
functions run with a processing-time trigger and the reports are read from
the stream's tables whenever needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import reports
from ..operators.filters import newest_week
from ..operators.master import subscriber_dimensions
from ..session import new_work_dir
from ..sources import tables
from ..streaming import enrich, publish
from ..streaming.topic import captured_topic, read_topic_stream
from .inputs import Extracts
from .reference_sql import CRM_PREPARED_CTE, DEVICE_CLEAN_CTE, FEED_CHECKED_CTE


def run_master_stream(spark: SparkSession, base_dir: str, enrich_rows: bool = True, streams: int = 1) -> tuple[str, str]:
    """Run the topic stream into a fresh master (or facts) table; returns (table, quarantine) paths.

    Each of several ``streams`` reads the whole topic into the same table, with a checkpoint of its own.
    """
    root = new_work_dir(spark, "stream")
    dims_table = None
    if enrich_rows:
        x = Extracts(spark, base_dir)
        name = "subscriber_dimensions_" + root.rsplit("-", 1)[-1]
        dims_table = enrich.store_dimension_table(
            subscriber_dimensions(x.crm_clean, x.device_clean), f"{root}/dimensions", name)
    for number in range(streams):
        messages = read_topic_stream(spark, captured_topic(base_dir))
        query = enrich.start_feed_stream(messages, f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint-{number}",
                                         dims_table=dims_table)
        query.awaitTermination()
    if dims_table is not None:
        spark.sql(f"DROP TABLE {dims_table}")  # from the catalog; the files stay
    return f"{root}/table", f"{root}/quarantine"


def stream_enrich_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master rows appended by the stream: one per valid message, enriched like the batch table."""
    table, _ = run_master_stream(spark, base_dir)
    return enrich.read_stream_master(spark, table)


def stream_master_upkeep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the whole topic twice, the second time with a new checkpoint, merge the table's small files, and read it back."""
    path, _ = run_master_stream(spark, base_dir, streams=2)
    table = enrich.stream_master(spark, path)
    table.merge_small_files()
    return table.rows()


STREAM_MASTER_UPKEEP_SQL = f"""
WITH {FEED_CHECKED_CTE},{CRM_PREPARED_CTE},{DEVICE_CLEAN_CTE}
SELECT v.topic, v."partition", v."offset", v.msisdn, v.week_number, v.revenue_usd, coalesce(c.GENDER, 'NA') AS gender, c.YEAR_OF_BIRTH AS year_of_birth,
    coalesce(c.SYSTEM_STATUS, 'NA') AS system_status, coalesce(c.MOBILE_TYPE, 'NA') AS mobile_type, coalesce(c.VALUE_SEGMENT, 'NA') AS value_segment,
    coalesce(d.IMEI_TAC, 'NA') AS imei_tac, coalesce(d.BRAND_NAME, 'NA') AS brand_name, coalesce(d.MODEL_NAME, 'NA') AS model_name,
    coalesce(d.OS_NAME, 'NA') AS os_name, coalesce(d.OS_VENDOR, 'NA') AS os_vendor
FROM feed_valid v LEFT JOIN crm_clean c ON v.msisdn = c.MSISDN LEFT JOIN device_clean d ON v.msisdn = d.MSISDN"""


def stream_weekly_revenue_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week over all valid messages: messages, exact revenue sum and distinct subscribers."""
    table, _ = run_master_stream(spark, base_dir, enrich_rows=False)
    facts = enrich.read_stream_facts(spark, table)
    return (facts.groupBy("week_number")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.col("revenue_usd").cast(schemas.MONEY_SUM)).alias("total_revenue"),
                 F.count_distinct("msisdn").alias("customers"))
            .orderBy("week_number"))


def stream_weekly_revenue_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly revenue per brand over closed weeks, from the stream's master rows."""
    table, _ = run_master_stream(spark, base_dir)
    master = enrich.read_stream_master(spark, table)
    return reports.weekly_revenue_by(master, "brand_name", newest=newest_week(master))


def stream_weekly_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly distinct subscribers and ACTIVE rows, from the stream's master rows."""
    table, _ = run_master_stream(spark, base_dir)
    return reports.weekly_customers(enrich.read_stream_master(spark, table))


def publish_week(spark: SparkSession, base_dir: str, week: int = schemas.FIRST_WEEK) -> DataFrame:
    """Publish one week as JSON messages to a text-folder topic and read the messages back."""
    root = new_work_dir(spark, "topic")
    sink = publish.TopicSink("text", f"{root}/messages")
    publish.publish_week(Extracts(spark, base_dir).revenue, week, sink, publish.WeekLog(spark, f"{root}/published"))
    return spark.read.text(f"{root}/messages/week_number={week}")


def weekly_incremental_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the weekly feed until it has nothing left to deliver; return everything delivered.

    The revenue extract is first stored partitioned by week, so each step
    reads only its own week's partition.
    """
    root = new_work_dir(spark, "feed")
    tables.store_table(Extracts(spark, base_dir).revenue, f"{root}/revenue", partition_by=["week_number"])
    revenue = tables.read_stored(spark, f"{root}/revenue", schemas.REVENUE)
    log = publish.WeekLog(spark, f"{root}/cursor")
    out = f"{root}/delivered"
    while publish.deliver_next_week(revenue, out, log) is not None:
        pass
    return tables.read_stored(spark, out, T.StructType([T.StructField("step", T.IntegerType()), *schemas.REVENUE]))
