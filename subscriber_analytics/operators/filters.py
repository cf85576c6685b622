"""Row filters shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import FINAL_WEEK, NO_MATCH, UNKNOWN_YEAR


def known(column: str, drop_zero_year: bool = False) -> Column:
    """True where ``column`` is known.

    For string columns: not null and not exactly 'NA' (case-sensitive, no
    trimming, so NOT_AVAILABLE counts as known).  For ``year_of_birth``: not
    null, and also not 0 when ``drop_zero_year`` is set.
    """
    c = F.col(column)
    if column == "year_of_birth":
        return c.isNotNull() & (c != UNKNOWN_YEAR) if drop_zero_year else c.isNotNull()
    return c.isNotNull() & (c != NO_MATCH)


def known_value_filter(master: DataFrame, column: str = "brand_name", drop_zero_year: bool = False) -> DataFrame:
    """Drop rows whose ``column`` is unknown."""
    return master.where(known(column, drop_zero_year))


def male_female_filter(master: DataFrame) -> DataFrame:
    """Keep rows whose clean gender is exactly MALE or FEMALE."""
    return master.where(F.col("gender").isin("MALE", "FEMALE"))


def revenue_week_slice(revenue: DataFrame, week: int) -> DataFrame:
    """The revenue facts of one week (a partition filter on stored tables)."""
    return revenue.where(F.col("week_number") == F.lit(week))


def newest_week(df: DataFrame) -> Column:
    """Scalar subquery: the largest week_number of ``df``."""
    return df.select(F.max("week_number")).scalar()


def closed_weeks(master: DataFrame, final_week: int = FINAL_WEEK, through_week: int | None = None,
                 newest: Column | None = None) -> DataFrame:
    """Hide the newest week, which may still be arriving, unless it is ``final_week``.

    The newest week M is the maximum over the whole input (after the
    optional ``through_week`` cut, before any other filter).  Because the
    master table keeps every revenue fact, callers may pass ``newest``
    computed from the revenue table instead, which avoids re-running the
    enrichment join just to find M.
    """
    rows = master if through_week is None else master.where(F.col("week_number") <= F.lit(through_week))
    m = newest if newest is not None else newest_week(rows)
    week = F.col("week_number")
    return rows.where((week < m) | (week == F.lit(final_week)))
