from __future__ import annotations

import pytest

from shopstream.plans import reference_sql
from shopstream.plans import sales_reports as jobs

REPORTS = [
    "sales_total",
    "sales_by_country",
    "sales_by_category",
    "sales_by_website",
    "sales_by_payment_type",
    "sales_by_failure_reason",
    "sales_by_customer",
    "daily_sales_series",
    "monthly_sales_by_category",
    "weekly_sales_by_website",
    "sales_by_city",
    "monthly_payment_mix",
    "website_share_by_category",
    "customer_cohort_retention",
]


def test_groups_add_up_to_total(spark, sf001):
    total = jobs.sales_total(spark, sf001).first()
    for name in ["sales_by_country", "sales_by_category", "sales_by_website"]:
        rows = getattr(jobs, name)(spark, sf001).collect()
        assert sum(r["orders"] for r in rows) == total["orders"]
        assert sum(r["units"] for r in rows) == total["units"]
        assert sum(r["revenue"] for r in rows) == total["revenue"]
        assert sum(r["failed"] for r in rows) == total["failed"]


def test_total_ignores_repeated_rows(spark, sf0001):
    from shopstream.operators.measures import sales_breakdown

    sales = jobs.ledger(spark, sf0001)
    once = sales_breakdown(sales).first()
    again = sales_breakdown(sales.unionByName(sales.limit(50))).first()
    assert once == again
