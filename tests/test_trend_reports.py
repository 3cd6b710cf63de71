from __future__ import annotations

import pytest
from compare import assert_same

from shopstream.operators.trends import change_points
from shopstream.plans import reference_sql
from shopstream.plans import trend_reports as jobs

REPORTS = [
    "locate_trends_country_category",
    "locate_trends_all_pairs",
    "payment_failure_lift",
    "country_payment_mix",
    "top_products_by_revenue",
    "monthly_lift_drift",
    "daily_revenue_trend_fit",
    "rule_drift_by_week",
    "trend_change_points",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", ["locate_trends_all_pairs", "country_payment_mix", "rule_drift_by_week"])
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, reference_sql(name))


def test_mix_shares_add_up_per_country(spark, sf001):
    rows = jobs.country_payment_mix(spark, sf001).collect()
    totals = {}
    for r in rows:
        totals[r["country"]] = totals.get(r["country"], 0.0) + r["share"]
    assert all(abs(v - 1.0) < 1e-9 for v in totals.values())


def test_all_pairs_find_the_ewallet_failure_trend(spark, sf001):
    rows = jobs.locate_trends_all_pairs(spark, sf001).where(
        "setter = 'payment_type' AND effect = 'outcome' AND setter_value = 'eWallet'"
    ).collect()
    top = [r for r in rows if r["rank"] == 1][0]
    assert top["effect_value"] == "fail" and top["lift"] > 1.3


def test_weekly_drift_shows_the_ewallet_failure_rule(spark, sf001):
    rows = jobs.rule_drift_by_week(spark, sf001).collect()
    assert {r["rule_id"] for r in rows} <= set(range(8))
    assert all(0 <= r["effect_orders"] <= r["setter_orders"] for r in rows)
    ewallet_fail = [r for r in rows if r["rule_id"] == 4 and r["setter_orders"] >= 30]
    assert ewallet_fail
    lifts = sorted(r["lift"] for r in ewallet_fail)
    assert lifts[len(lifts) // 2] > 1.3


def test_the_day_on_which_a_trend_starts_is_found(spark):
    """Orders made up for the test: from day 40 on, A buys mostly x; B never changes."""
    rows = [(d, who, "x" if (who == "A" and d >= 40) == (i > 0) else "y") for d in range(90) for who in "AB" for i in range(4)]
    orders = spark.createDataFrame(rows, "day int, who string, what string")
    found = {(r.setter_value, r.effect_value): r for r in change_points(orders, [("who", "what")]).collect()}
    assert found["A", "x"].change_day == 40
    assert (found["A", "x"].share_before, found["A", "x"].share_after) == (0.25, 0.75)
    assert found["B", "x"].score == 0 and found["B", "x"].change_day == 1
