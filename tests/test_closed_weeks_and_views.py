"""Weekly reports while weeks are still open, and the contents of the named report views."""

import pytest

from subscriber_analytics.plans import reports, views
from subscriber_analytics.plans.inputs import Extracts
from subscriber_analytics.plans.reference_sql import reference_sql

from .oracle import assert_matches, duckdb_result

CLOSED_WEEK_REPORTS = sorted(name for name in reference_sql() if name.startswith((
    "weekly_revenue", "weekly_distribution", "weekly_arpu")))


@pytest.fixture(scope="module")
def until_week_30(spark, sf_small, tmp_path_factory):
    """The small extracts as they were in week 30, when that week was not closed yet."""
    folder = str(tmp_path_factory.mktemp("week30"))
    for name in ("crm_raw", "device_raw", "revenue_raw", "revenue_feed"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        table = table.where("week_number <= 30") if name == "revenue_raw" else table
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", CLOSED_WEEK_REPORTS)
def test_open_week_is_left_out(spark, until_week_30, name):
    weeks = {row.week_number for row in getattr(reports, name)(spark, until_week_30).collect()}
    assert weeks == set(range(22, 30))


def test_views_hold_their_reports(spark, sf_small):
    names = views.register_report_views(Extracts(spark, sf_small).master.cache())
    assert len(names) == 26
    for view, report, headers in views.VIEW_HEADERS:
        table, sql = spark.table(view), reference_sql()[report]
        assert table.columns == headers
        assert_matches(table.toDF(*duckdb_result(sql, sf_small)[0]), sql, sf_small)
