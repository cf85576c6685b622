"""Report jobs: each reads a folder of raw extracts and returns one report.

Every function takes ``(spark, base_dir)``, builds the clean tables and the
master table lazily from the extracts under ``base_dir`` and returns the
report as a DataFrame.  To run many reports, store the master table once
(:mod:`.io_jobs`) and call the operators in
:mod:`subscriber_analytics.operators.reports` on the stored table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as r
from ..operators.master import master_table
from .inputs import Extracts


def _named(job, name: str, doc: str):
    job.__name__ = job.__qualname__ = name
    job.__doc__ = doc
    return job


def weekly_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week: distinct handset types and ACTIVE fact rows."""
    return r.weekly_devices(Extracts(spark, base_dir).master)


def weekly_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week: distinct subscribers and ACTIVE fact rows."""
    return r.weekly_customers(Extracts(spark, base_dir).master)


def weekly_revenue_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly revenue of male and female customers over closed weeks."""
    x = Extracts(spark, base_dir)
    return r.weekly_revenue_by_gender(x.master, newest=x.newest_week())


def weekly_revenue_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly revenue per customer age over closed weeks, unknown years left out."""
    x = Extracts(spark, base_dir)
    return r.weekly_revenue_by_age(x.master, newest=x.newest_week())


def weekly_revenue_by_value_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly revenue per value tier and age over closed weeks."""
    x = Extracts(spark, base_dir)
    return r.weekly_revenue_by_value_segment(x.master, newest=x.newest_week())


def weekly_arpu_by_value_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly revenue, distinct subscribers and revenue per subscriber per value tier over closed weeks."""
    x = Extracts(spark, base_dir)
    return r.weekly_arpu_by_value_segment(x.master, newest=x.newest_week())

def _weekly_revenue(column: str, rounded: bool = False):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        x = Extracts(spark, base_dir)
        return r.weekly_revenue_by(x.master, column, rounded=rounded, newest=x.newest_week())
    return _named(job, f"weekly_revenue_by_{column}",
                  f"Weekly revenue per {column} over closed weeks{', rounded to cents' if rounded else ''}.")


def _weekly_distribution(column: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        x = Extracts(spark, base_dir)
        return r.weekly_distribution_by(x.master, column, newest=x.newest_week())
    return _named(job, f"weekly_distribution_by_{column}", f"Weekly fact rows per {column} over closed weeks.")


def _weekly_range(column: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        x = Extracts(spark, base_dir)
        return r.weekly_revenue_range_by(x.master, column, newest=x.newest_week())
    return _named(job, f"weekly_revenue_range_by_{column}",
                  f"Largest and smallest single fact per week and {column} over closed weeks.")


weekly_revenue_by_mobile_type = _weekly_revenue("mobile_type")
weekly_revenue_by_brand = _weekly_revenue("brand_name")
weekly_revenue_by_os = _weekly_revenue("os_name")
weekly_revenue_by_os_vendor = _weekly_revenue("os_vendor", rounded=True)
weekly_distribution_by_os = _weekly_distribution("os_name")
weekly_distribution_by_brand = _weekly_distribution("brand_name")
weekly_distribution_by_mobile_type = _weekly_distribution("mobile_type")
weekly_revenue_range_by_brand = _weekly_range("brand_name")
weekly_revenue_range_by_os = _weekly_range("os_name")


def overall_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct handset types, and those seen on ACTIVE rows, over all weeks."""
    return r.overall_devices(Extracts(spark, base_dir).master)


def overall_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct subscribers, and distinct ACTIVE subscribers, over all weeks."""
    return r.overall_customers(Extracts(spark, base_dir).master)


def overall_revenue_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue of male and female customers over all weeks."""
    return r.overall_revenue_by_gender(Extracts(spark, base_dir).master)


def overall_revenue_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue per customer age over all weeks; unknown year 0 shows as the as-of year."""
    return r.overall_revenue_by_age(Extracts(spark, base_dir).master)


def _overall_revenue(column: str, rounded: bool = False, ordered: bool = True):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return r.overall_revenue_by(Extracts(spark, base_dir).master, column, rounded=rounded, ordered=ordered)
    return _named(job, f"overall_revenue_by_{column}",
                  f"Total revenue per {column} over all weeks{', rounded to cents' if rounded else ''}.")


def _overall_distribution(column: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return r.overall_distribution_by(Extracts(spark, base_dir).master, column)
    return _named(job, f"overall_distribution_by_{column}", f"Distinct subscribers per {column} over all weeks.")


overall_revenue_by_value_segment = _overall_revenue("value_segment", ordered=False)
overall_revenue_by_mobile_type = _overall_revenue("mobile_type")
overall_revenue_by_brand = _overall_revenue("brand_name", rounded=True)
overall_revenue_by_os = _overall_revenue("os_name", rounded=True)
overall_revenue_by_os_vendor = _overall_revenue("os_vendor")
overall_distribution_by_os = _overall_distribution("os_name")
overall_distribution_by_brand = _overall_distribution("brand_name")
overall_distribution_by_mobile_type = _overall_distribution("mobile_type")


def brand_by_age_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue facts per handset brand and ten-year age band."""
    return r.distribution_by_age_segment(Extracts(spark, base_dir).master, "brand_name")


def os_by_age_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue facts per operating system and ten-year age band."""
    return r.distribution_by_age_segment(Extracts(spark, base_dir).master, "os_name")


def master_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rows of the master table (equal to the revenue facts)."""
    x = Extracts(spark, base_dir)
    # Without the hot-key split, Spark sees that no joined column is used and drops both joins.
    return r.master_row_count(master_table(x.revenue, x.crm_clean, x.device_clean, max_hot_keys=None))


def approx_weekly_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct subscribers per week."""
    return r.approx_weekly_customers(Extracts(spark, base_dir).master)


def approx_overall_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based estimates of distinct and distinct ACTIVE subscribers."""
    return r.approx_overall_customers(Extracts(spark, base_dir).master)


def approx_revenue_quantiles_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile single-fact revenue per brand."""
    return r.approx_revenue_quantiles_by_brand(Extracts(spark, base_dir).master)
