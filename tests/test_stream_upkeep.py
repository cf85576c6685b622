"""The streamed master table over months: new checkpoints, replays after a merge, and merges that fail."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from subscriber_analytics.plans.stream_jobs import STREAM_MASTER_UPKEEP_SQL, stream_master_upkeep
from subscriber_analytics.sources.changes import WeeklyTable

from .oracle import assert_matches


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(a.columns)).isEmpty()


def test_upkeep_matches_sql(spark, sf_mid):
    assert_matches(stream_master_upkeep(spark, sf_mid), STREAM_MASTER_UPKEEP_SQL, sf_mid)


def test_failed_change_leaves_the_table(spark, tmp_path):
    table = WeeklyTable(spark, str(tmp_path / "t"), spark.range(0).select(F.lit(1).alias("week_number"), "id").schema)
    rows = lambda week, n: spark.range(n).select(F.lit(week).alias("week_number"), "id")
    assert table.rows().count() == 0
    for week, n in ((1, 5), (1, 3), (2, 4)):
        table.change(rows(week, n), notes={"last": week})
    before = table.rows()
    with pytest.raises(Exception):
        table.change(rows(1, 9).withColumn("id", F.raise_error(F.lit("lost"))), replaced=[1, 2], notes={"last": 3})
    assert table.rows().count() == 12 and table.notes == {"last": 2}
    table.change(rows(3, 2), replaced=[1, 2])
    assert [tuple(r) for r in table.rows().groupBy("week_number").count().collect()] == [(3, 2)]
    assert before.count() == 12  # an earlier state stays readable
