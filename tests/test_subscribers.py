"""Jobs about single subscribers against SQL, and on made-up facts with ties, repeats and a very large subscriber."""

import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subscriber_analytics import schemas
from subscriber_analytics.operators import subscribers
from subscriber_analytics.plans import subscriber_jobs
from subscriber_analytics.plans.inputs import Extracts

from .oracle import assert_matches


@pytest.mark.parametrize("job, sql", [
    (subscriber_jobs.weekly_revenue_movement, subscriber_jobs.WEEKLY_REVENUE_MOVEMENT_SQL),
    (subscriber_jobs.revenue_outliers, subscriber_jobs.REVENUE_OUTLIERS_SQL),
    (subscriber_jobs.subscriber_profile, subscriber_jobs.SUBSCRIBER_PROFILE_SQL),
    (subscriber_jobs.spend_tiers, subscriber_jobs.SPEND_TIERS_SQL),
    (subscriber_jobs.retention_cohorts, subscriber_jobs.RETENTION_COHORTS_SQL),
    (subscriber_jobs.anonymous_revenue_release, subscriber_jobs.ANONYMOUS_REVENUE_RELEASE_SQL),
    (subscriber_jobs.device_gap_repair, subscriber_jobs.DEVICE_GAP_REPAIR_SQL)])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_matches(job(spark, sf_mid), sql, sf_mid)


def test_movement_adds_up(spark, sf_mid):
    parts = [f"{p}_revenue" for p in ("new", "returned", "grown", "shrunk", "lost")] + ["unassigned_change"]
    for row in subscriber_jobs.weekly_revenue_movement(spark, sf_mid).collect():
        assert row.revenue - row.previous_revenue == sum(row[p] for p in parts)


def test_movement_over_a_missing_week(spark):
    facts = [("a", 1, 5), ("a", 3, 7), ("b", 1, 2), ("b", 2, None), ("b", 3, 4), (None, 3, 1), ("c", 3, -2), ("c", 3, -2)]
    revenue = spark.createDataFrame([(k, w, None if v is None else Decimal(v)) for k, w, v in facts], schemas.REVENUE)
    got = [tuple(int(v) for v in r) for r in subscribers.weekly_revenue_movement(revenue).collect()]
    assert got == [(1, 7, 0, 7, 0, 0, 0, 0, 0), (2, 0, 7, 0, 0, 0, -2, -5, 0), (3, 8, 0, -4, 7, 4, 0, 0, 1)]


def test_outliers_of_a_very_large_subscriber(spark):
    """One subscriber has half of all facts and takes the path for large ones; amounts reach the ends of their type."""
    rng = random.Random(1)
    ends = [Decimal("-999999999999.999999"), Decimal("999999999999.999999"), Decimal("0.000001"), Decimal(0)]
    draw = lambda: rng.choice(ends) if rng.random() < 0.02 else Decimal(rng.randint(-500, 50_000)) / 100
    rows = [("big", 22, draw()) for _ in range(4001)] + [(f"s{rng.randint(0, 1500)}", 23, draw()) for _ in range(4000)] + [(None, 24, draw()), ("x", 24, None)]
    rows += [("edge", 25, Decimal(v)) for v in ("2", "2", "42", "42.000001", "-38", "-38.000001")]
    values = defaultdict(list)
    for key, _, value in rows:
        if value is not None:
            values[key].append(value)
    median = lambda v: sorted(v)[math.ceil(len(v) / 2) - 1]
    everyone = median([v for own in values.values() for v in own])
    usual = {k: (median(v), "subscriber") if k and len(v) >= 3 else (everyone, "all") for k, v in values.items()}
    want = [(k, w, v, *usual[k]) for k, w, v in rows if v is not None and abs(v - usual[k][0]) > 20 * max(abs(usual[k][0]), 1)]
    got = subscribers.revenue_outliers(spark.createDataFrame(rows, schemas.REVENUE)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_profile_counts_every_fact(spark, sf_small):
    x = Extracts(spark, sf_small)
    facts = subscriber_jobs.subscriber_profile(spark, sf_small).agg(F.sum("facts")).first()[0]
    assert facts == x.revenue.where("msisdn is not null").count()


def test_without_facts(spark):
    empty = spark.createDataFrame([], schemas.REVENUE)
    assert subscribers.revenue_outliers(empty).count() == subscribers.weekly_revenue_movement(empty).count() == 0
