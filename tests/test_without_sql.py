"""Jobs whose result has no exact SQL statement, checked against brute force at sf0.01."""

import bisect

from subscriber_analytics.functions.gender import fuzzy_gender_label
from subscriber_analytics.plans import cleaning_jobs, reports
from subscriber_analytics.plans.reference_sql import MASTER_CTE

from .oracle import duckdb_result


def test_approx_customer_counts_within_bounds(spark, sf_mid):
    _, exact_weekly = duckdb_result(f"""WITH {MASTER_CTE}
SELECT week_number, count(DISTINCT msisdn) FROM master WHERE system_status <> 'NA' GROUP BY week_number""", sf_mid)
    _, exact_overall = duckdb_result(f"""WITH {MASTER_CTE}
SELECT count(DISTINCT msisdn), count(DISTINCT CASE WHEN system_status = 'ACTIVE' THEN msisdn END)
FROM master WHERE system_status <> 'NA'""", sf_mid)
    weekly = {r.week_number: r.approx_customers for r in reports.approx_weekly_customers(spark, sf_mid).collect()}
    assert set(weekly) == {w for w, _ in exact_weekly}
    for week, n in exact_weekly:
        assert abs(weekly[week] - n) <= 0.05 * n
    overall = reports.approx_overall_customers(spark, sf_mid).first()
    total, active = exact_overall[0]
    assert abs(overall.approx_total_customers - total) <= 0.02 * total
    assert abs(overall.approx_active_customers - active) <= 0.02 * active


def test_approx_quantiles_satisfy_rank_condition(spark, sf_mid):
    _, rows = duckdb_result(f"""WITH {MASTER_CTE}
SELECT brand_name, revenue_usd FROM master WHERE brand_name <> 'NA' AND revenue_usd IS NOT NULL""", sf_mid)
    values = {}
    for brand, revenue in rows:
        values.setdefault(brand, []).append(revenue)
    got = {r.brand_name: r for r in reports.approx_revenue_quantiles_by_brand(spark, sf_mid).collect()}
    assert set(got) == set(values)
    for brand, vs in values.items():
        vs.sort()
        n = len(vs)
        r = got[brand]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            first, last = bisect.bisect_left(vs, v) + 1, bisect.bisect_right(vs, v)
            assert first <= last, f"{v} is not a revenue value of {brand}"
            target, slack = q * n, 0.01 * n + 1
            assert first - slack <= target <= last + slack


def test_gender_fuzzy_and_comparison_cover_every_spelling(spark, sf_mid):
    _, counts = duckdb_result("SELECT gender, count(*) FROM crm_raw GROUP BY gender", sf_mid)
    fuzzy = {r.gender_raw: (r.gender, r.score) for r in cleaning_jobs.gender_fuzzy(spark, sf_mid).collect()}
    assert fuzzy == {g: fuzzy_gender_label(g) for g, _ in counts}
    comparison = {r.gender_raw: r for r in cleaning_jobs.gender_mapping_comparison(spark, sf_mid).collect()}
    assert {g: comparison[g].rows for g, _ in counts} == dict(counts)
    for g, row in comparison.items():
        assert row.fuzzy_gender == fuzzy[g][0]
        assert row.agree == (row.rule_gender.replace("_", " ") == row.fuzzy_gender)
