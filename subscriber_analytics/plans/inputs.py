"""Lazy access to one folder of raw extracts and the tables derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from ..operators.filters import newest_week
from ..operators.master import master_table
from ..sources import tables
from .pipelines import crm_clean, device_clean


class Extracts:
    """The raw tables under ``base_dir`` and the clean and master tables built from them.

    Everything is a lazy DataFrame; nothing is computed until a job acts.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @cached_property
    def crm_raw(self) -> DataFrame:
        return tables.read_crm_raw(self.spark, self.base_dir)

    @cached_property
    def device_raw(self) -> DataFrame:
        return tables.read_device_raw(self.spark, self.base_dir)

    @cached_property
    def revenue(self) -> DataFrame:
        return tables.read_revenue_raw(self.spark, self.base_dir)

    @cached_property
    def feed(self) -> DataFrame:
        return tables.read_feed_batch(self.spark, self.base_dir)

    @cached_property
    def crm_clean(self) -> DataFrame:
        return crm_clean(self.crm_raw)

    @cached_property
    def device_clean(self) -> DataFrame:
        return device_clean(self.device_raw)

    @cached_property
    def master(self) -> DataFrame:
        return master_table(self.revenue, self.crm_clean, self.device_clean)

    def newest_week(self) -> Column:
        """Newest week of the master table, read from the revenue facts it preserves."""
        return newest_week(self.revenue)
