"""Weekly and overall reports over the master table.

Each report is a declaration: filters, grouping keys, measures and an order.
Sums are exact decimal sums (``decimal(38,6)``); rounded reports round the
sum half away from zero to cents.  Grouped counts, sums, minima and maxima
combine map-side; distinct counts are planned by Spark as a two-level
aggregation that also combines map-side, so a heavy subscriber or week never
funnels into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.age import age_segment, customer_age
from ..schemas import DEFAULT_AS_OF_YEAR, FINAL_WEEK, MONEY_CENTS, MONEY_SUM
from .filters import closed_weeks, known



def _active() -> Column:
    return F.col("system_status") == "ACTIVE"


def _revenue_sum() -> Column:
    return F.sum(F.col("revenue_usd").cast(MONEY_SUM))


def _revenue_sum_cents() -> Column:
    return F.round(F.sum(F.col("revenue_usd").cast(MONEY_SUM)), 2).cast(MONEY_CENTS)


def _closed(master: DataFrame, final_week: int, newest: Column | None) -> DataFrame:
    return closed_weeks(master, final_week=final_week, newest=newest)


# ---------------------------------------------------------------- weekly

def weekly_devices(master: DataFrame) -> DataFrame:
    """Distinct handset types and ACTIVE fact rows per week (newest week not hidden)."""
    return (master.where(known("imei_tac") & known("system_status"))
            .groupBy("week_number")
            .agg(F.count_distinct("imei_tac").alias("number_of_devices"),
                 F.count_if(_active()).alias("active_devices"))
            .orderBy("week_number"))


def weekly_customers(master: DataFrame) -> DataFrame:
    """Distinct subscribers and ACTIVE fact rows per week (newest week not hidden)."""
    return (master.where(known("system_status"))
            .groupBy("week_number")
            .agg(F.count_distinct("msisdn").alias("total_customers"),
                 F.count_if(_active()).alias("active_customers"))
            .orderBy("week_number"))


def weekly_revenue_by_gender(master: DataFrame, final_week: int = FINAL_WEEK, newest: Column | None = None) -> DataFrame:
    return (_closed(master, final_week, newest).where(F.col("gender").isin("MALE", "FEMALE"))
            .groupBy("week_number", "gender").agg(_revenue_sum().alias("total_revenue"))
            .orderBy("week_number", "gender"))


def weekly_revenue_by_age(master: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR, final_week: int = FINAL_WEEK,
                          newest: Column | None = None) -> DataFrame:
    return (_closed(master, final_week, newest).where(known("year_of_birth", drop_zero_year=True))
            .groupBy("week_number", customer_age(F.col("year_of_birth"), as_of_year).alias("age"))
            .agg(_revenue_sum().alias("total_revenue"))
            .orderBy("week_number", "age"))


def weekly_revenue_by_value_segment(master: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR,
                                    final_week: int = FINAL_WEEK, newest: Column | None = None) -> DataFrame:
    return (_closed(master, final_week, newest)
            .where(known("value_segment") & known("year_of_birth", drop_zero_year=True))
            .groupBy("week_number", "value_segment", customer_age(F.col("year_of_birth"), as_of_year).alias("age"))
            .agg(_revenue_sum().alias("total_revenue"))
            .orderBy("week_number", "age", "value_segment"))


def _weekly_by(master: DataFrame, column: str, measures: list[Column], final_week: int,
               newest: Column | None) -> DataFrame:
    return (_closed(master, final_week, newest).where(known(column))
            .groupBy("week_number", column).agg(*measures)
            .orderBy("week_number", column))


def weekly_revenue_by(master: DataFrame, column: str, rounded: bool = False, final_week: int = FINAL_WEEK,
                      newest: Column | None = None) -> DataFrame:
    """Revenue per week and ``column`` over closed weeks, optionally rounded to cents."""
    measure = (_revenue_sum_cents() if rounded else _revenue_sum()).alias("total_revenue")
    return _weekly_by(master, column, [measure], final_week, newest)


def weekly_distribution_by(master: DataFrame, column: str, final_week: int = FINAL_WEEK,
                           newest: Column | None = None) -> DataFrame:
    """Fact rows per week and ``column`` over closed weeks."""
    return _weekly_by(master, column, [F.count(F.lit(1)).alias("total_distribution")], final_week, newest)


def weekly_revenue_range_by(master: DataFrame, column: str, final_week: int = FINAL_WEEK,
                            newest: Column | None = None) -> DataFrame:
    """Largest and smallest single fact per week and ``column``, rounded to cents."""
    return _weekly_by(master, column, [
        F.round(F.max("revenue_usd"), 2).cast(MONEY_CENTS).alias("highest_revenue"),
        F.round(F.min("revenue_usd"), 2).cast(MONEY_CENTS).alias("lowest_revenue"),
    ], final_week, newest)



def weekly_arpu_by_value_segment(master: DataFrame, final_week: int = FINAL_WEEK,
                                 newest: Column | None = None) -> DataFrame:
    """Revenue per distinct subscriber, per week and value tier, over closed weeks.

    The exact decimal sum and the distinct count are both map-side combined
    aggregates on (week, tier); ``arpu`` divides them as doubles, so it is a
    ratio for trend lines, while ``total_revenue`` stays the exact figure.
    """
    total = _revenue_sum()
    customers = F.count_distinct("msisdn")
    return (_closed(master, final_week, newest).where(known("value_segment"))
            .groupBy("week_number", "value_segment")
            .agg(total.alias("total_revenue"), customers.alias("customers"))
            .select("week_number", "value_segment", "total_revenue", "customers",
                    F.try_divide(F.col("total_revenue").cast("double"), F.col("customers")).alias("arpu"))
            .orderBy("week_number", "value_segment"))


# ---------------------------------------------------------------- overall

def overall_devices(master: DataFrame) -> DataFrame:
    return (master.where(known("imei_tac") & known("system_status"))
            .agg(F.count_distinct("imei_tac").alias("number_of_devices"),
                 F.count_distinct(F.when(_active(), F.col("imei_tac"))).alias("active_devices")))


def overall_customers(master: DataFrame) -> DataFrame:
    return (master.where(known("system_status"))
            .agg(F.count_distinct("msisdn").alias("total_customers"),
                 F.count_distinct(F.when(_active(), F.col("msisdn"))).alias("active_customers")))


def overall_revenue_by_gender(master: DataFrame) -> DataFrame:
    return (master.where(F.col("gender").isin("MALE", "FEMALE"))
            .groupBy("gender").agg(_revenue_sum().alias("total_revenue")))


def overall_revenue_by_age(master: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Revenue per age; year 0 is kept and shows as age ``as_of_year``."""
    return (master.where(known("year_of_birth"))
            .groupBy(customer_age(F.col("year_of_birth"), as_of_year).alias("age"))
            .agg(_revenue_sum().alias("total_revenue"))
            .orderBy("age"))


def overall_revenue_by(master: DataFrame, column: str, rounded: bool = False, ordered: bool = True) -> DataFrame:
    measure = (_revenue_sum_cents() if rounded else _revenue_sum()).alias("total_revenue")
    out = master.where(known(column)).groupBy(column).agg(measure)
    return out.orderBy(column) if ordered else out


def overall_distribution_by(master: DataFrame, column: str) -> DataFrame:
    """Distinct subscribers per ``column``."""
    return (master.where(known(column)).groupBy(column)
            .agg(F.count_distinct("msisdn").alias("total_distribution"))
            .orderBy(column))


def distribution_by_age_segment(master: DataFrame, column: str, as_of_year: int = DEFAULT_AS_OF_YEAR,
                                width: int = 10) -> DataFrame:
    """Fact rows per ``column`` and age band, ordered by the band as text."""
    return (master.where(known("year_of_birth") & known(column))
            .groupBy(column, age_segment(F.col("year_of_birth"), as_of_year, width).alias("age_segment"))
            .agg(F.count(F.lit(1)).alias("distribution"))
            .orderBy("age_segment", column))


def master_row_count(master: DataFrame) -> DataFrame:
    return master.agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------- approximate

def approx_distinct(column, lg_config_k: int) -> Column:
    """Distinct-count estimate from a mergeable HyperLogLog sketch.

    ``hll_sketch_agg`` keeps at most ``2 ** lg_config_k`` bytes per group,
    merges map-side like any typed aggregate, and its relative standard
    error is about ``1.04 / sqrt(2 ** lg_config_k)`` (0.4% at 16).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k))


def approx_weekly_customers(master: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct subscribers per week with a known status."""
    return (master.where(known("system_status")).groupBy("week_number")
            .agg(approx_distinct(F.col("msisdn"), lg_config_k).alias("approx_customers"))
            .orderBy("week_number"))


def approx_overall_customers(master: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct subscribers, and distinct ACTIVE subscribers, over all weeks."""
    return (master.where(known("system_status"))
            .agg(approx_distinct(F.col("msisdn"), lg_config_k).alias("approx_total_customers"),
                 approx_distinct(F.when(_active(), F.col("msisdn")), lg_config_k)
                 .alias("approx_active_customers")))


def approx_revenue_quantiles_by_brand(master: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of single-fact revenue per brand.

    ``percentile_approx`` keeps a bounded-size sketch per group that merges
    map-side; its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("revenue_usd", [0.5, 0.9], accuracy)
    return (master.where(known("brand_name") & F.col("revenue_usd").isNotNull())
            .groupBy("brand_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("brand_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
            .orderBy("brand_name"))
