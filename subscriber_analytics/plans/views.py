"""Named report views over a stored master table.

Registers the master table as ``master_data_table`` and each report as a
temporary view under its established name, with its established display
headers, so analysts can keep querying the names they know with
``spark.sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import reports as r
from ..operators.filters import newest_week
from ..session import new_work_dir
from ..sources import tables
from .inputs import Extracts
from .io_jobs import store_master_table

MASTER_VIEW = "master_data_table"

# View name, report key, and the display header of each output column, in order.
VIEW_HEADERS = [
    ("WEEKLY_TOTAL_ACTIVE_CUSTOMERS", "weekly_customers", ["WEEK Number", "Total Number of customers", "Active customers"]),
    ("WEEKLY_MALE_FEMALE_REVENUE", "weekly_revenue_by_gender", ["WEEK NUMBER", "gender", "TOTAL REVENUE"]),
    ("WEEKLY_REVENUE_AGE_CUSTOMER", "weekly_revenue_by_age", ["WEEK NUMBER", "age", "TOTAL REVENUE"]),
    ("WEEKLY_REVENUE_VALUE_SEGMENT", "weekly_revenue_by_value_segment", ["WEEK NUMBER", "VALUE SEGMENT", "age", "TOTAL REVENUE"]),
    ("WEEKLY_REVENUE_MOBILE_TYPE", "weekly_revenue_by_mobile_type", ["Week Number", "Mobile Type", "Total Revenue"]),
    ("WEEKLY_REVENUE_BRAND_NAME", "weekly_revenue_by_brand", ["Week Number", "Brand Name", "Total Revenue"]),
    ("WEEKLY_REVENUE_OS_NAME", "weekly_revenue_by_os", ["Week Number", "OS Name", "Total Revenue"]),
    ("WEEKLY_REVENUE_OS_VENDOR", "weekly_revenue_by_os_vendor", ["Week Number", "OS Vendor", "Total Revenue"]),
    ("WEEKLY_DISTRIBUTION_OS_NAME", "weekly_distribution_by_os", ["Week Number", "OS Name", "Total Distribution"]),
    ("WEEKLY_DISTRIBUTION_BRAND_NAME", "weekly_distribution_by_brand", ["Week Number", "Brand Name", "Total Distribution"]),
    ("WEEKLY_DISTRIBUTION_MOBILE_TYPE", "weekly_distribution_by_mobile_type", ["Week Number", "Mobile Type", "Total Distribution"]),
    ("WEEKLY_HIGHEST_LOWEST_BRAND_NAME", "weekly_revenue_range_by_brand", ["Week Number", "Brand Name", "Highest Revenue", "Lowest Revenue"]),
    ("WEEKLY_HIGHEST_LOWEST_OS_NAME", "weekly_revenue_range_by_os", ["Week Number", "OS Name", "Highest Revenue", "Lowest Revenue"]),
    ("OVERALL_TOTAL_ACTIVE_CUSTOMERS", "overall_customers", ["Total Number of Customers", "Active customers"]),
    ("OVERALL_MALE_FEMALE_REVENUE", "overall_revenue_by_gender", ["Gender", "Total Revenue"]),
    ("OVERALL_REVENUE_AGE_CUSTOMER", "overall_revenue_by_age", ["Age", "Total Revenue"]),
    ("OVERALL_REVENUE_VALUE_SEGMENT", "overall_revenue_by_value_segment", ["Value Segment", "Total Revenue"]),
    ("OVERALL_REVENUE_MOBILE_TYPE", "overall_revenue_by_mobile_type", ["Mobile Type", "Total Revenue"]),
    ("OVERALL_REVENUE_BRAND_NAME", "overall_revenue_by_brand", ["Brand Name", "Total Revenue"]),
    ("OVERALL_REVENUE_OS_NAME", "overall_revenue_by_os", ["OS Name", "Total Revenue"]),
    ("OVERALL_REVENUE_OS_VENDOR", "overall_revenue_by_os_vendor", ["OS Vendor", "Total Revenue"]),
    ("OVERALL_DISTRIBUTION_OS_NAME", "overall_distribution_by_os", ["OS Name", "Total Distribution"]),
    ("OVERALL_DISTRIBUTION_BRAND_NAME", "overall_distribution_by_brand", ["Brand Name", "Total Distribution"]),
    ("OVERALL_DISTRIBUTION_MOBILE_TYPE", "overall_distribution_by_mobile_type", ["Mobile Type", "Total Distribution"]),
    ("DISTRIBUTION_BRAND_NAME_AGE_SEGMENT", "brand_by_age_segment", ["Brand Name", "Age Segment", "Distribution"]),
    ("DISTRIBUTION_OS_NAME_AGE_SEGMENT", "os_by_age_segment", ["os_name", "Age Segment", "Distribution"]),
]


def report_frames(master: DataFrame) -> dict[str, DataFrame]:
    """Every named report over ``master``, keyed by report name."""
    newest = newest_week(master)
    weekly = {
        "weekly_revenue_by_mobile_type": ("mobile_type", False), "weekly_revenue_by_brand": ("brand_name", False),
        "weekly_revenue_by_os": ("os_name", False), "weekly_revenue_by_os_vendor": ("os_vendor", True),
    }
    frames = {
        "weekly_customers": r.weekly_customers(master),
        "weekly_revenue_by_gender": r.weekly_revenue_by_gender(master, newest=newest),
        "weekly_revenue_by_age": r.weekly_revenue_by_age(master, newest=newest),
        "weekly_revenue_by_value_segment": r.weekly_revenue_by_value_segment(master, newest=newest),
        "weekly_distribution_by_os": r.weekly_distribution_by(master, "os_name", newest=newest),
        "weekly_distribution_by_brand": r.weekly_distribution_by(master, "brand_name", newest=newest),
        "weekly_distribution_by_mobile_type": r.weekly_distribution_by(master, "mobile_type", newest=newest),
        "weekly_revenue_range_by_brand": r.weekly_revenue_range_by(master, "brand_name", newest=newest),
        "weekly_revenue_range_by_os": r.weekly_revenue_range_by(master, "os_name", newest=newest),
        "overall_customers": r.overall_customers(master),
        "overall_revenue_by_gender": r.overall_revenue_by_gender(master),
        "overall_revenue_by_age": r.overall_revenue_by_age(master),
        "overall_revenue_by_value_segment": r.overall_revenue_by(master, "value_segment", ordered=False),
        "overall_revenue_by_mobile_type": r.overall_revenue_by(master, "mobile_type"),
        "overall_revenue_by_brand": r.overall_revenue_by(master, "brand_name", rounded=True),
        "overall_revenue_by_os": r.overall_revenue_by(master, "os_name", rounded=True),
        "overall_revenue_by_os_vendor": r.overall_revenue_by(master, "os_vendor"),
        "overall_distribution_by_os": r.overall_distribution_by(master, "os_name"),
        "overall_distribution_by_brand": r.overall_distribution_by(master, "brand_name"),
        "overall_distribution_by_mobile_type": r.overall_distribution_by(master, "mobile_type"),
        "brand_by_age_segment": r.distribution_by_age_segment(master, "brand_name"),
        "os_by_age_segment": r.distribution_by_age_segment(master, "os_name"),
    }
    for name, (column, rounded) in weekly.items():
        frames[name] = r.weekly_revenue_by(master, column, rounded=rounded, newest=newest)
    return frames


def register_report_views(master: DataFrame) -> list[str]:
    """Register ``master_data_table`` and the 26 report views; returns the view names."""
    master.createOrReplaceTempView(MASTER_VIEW)
    frames = report_frames(master)
    for view, key, headers in VIEW_HEADERS:
        frames[key].toDF(*headers).createOrReplaceTempView(view)
    return [view for view, _, _ in VIEW_HEADERS]


def report_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the master table once, register the views, and read every view back.

    Returns one row per view with its row count, plus a whole scan of the
    master table.
    """
    path = new_work_dir(spark, "master") + "/master"
    store_master_table(Extracts(spark, base_dir), path)
    names = register_report_views(tables.read_stored(spark, path, schemas.MASTER))
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("view_name"), "row_count") for name in [MASTER_VIEW, *names]]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
