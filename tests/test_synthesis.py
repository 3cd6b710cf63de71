from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from shopstream.operators.generation import order_spine
from shopstream.plans import draw_jobs, reference_sql, synthesis
from shopstream.plans.ledger_checks import _ledger
from shopstream.operators.measures import distinct_orders
from shopstream.operators.quality import tag_quality


def within(count: int, n: int, p: float) -> bool:
    """The observed count lies within four standard errors of n * p."""
    return abs(count - n * p) <= 4 * math.sqrt(max(n * p * (1 - p), 1e-9)) + 1e-9


def test_spine_covers_each_day_evenly(spark):
    rows = order_spine(spark, "2020-01-01", "2021-01-01", 25_000).collect()
    assert len(rows) == 25_254
    per_day = Counter(r["time"] for r in rows)
    assert set(per_day.values()) == {69}
    assert max(per_day) == dt.date(2020, 12, 31)
    assert sorted(r["order_id"] for r in rows) == list(range(25_254))
    with pytest.raises(ValueError):
        order_spine(spark, "2021-01-01", "2020-01-01", 10)


def test_validate_trend_rules_matches_sql(spark, sf001):
    assert_same(synthesis.validate_trend_rules(spark, sf001), sf001, reference_sql("validate_trend_rules"))


def test_match_any_column_matches_sql_and_splits(spark, sf001):
    hits = draw_jobs.match_any_column(spark, sf001)
    assert_same(hits, sf001, reference_sql("match_any_column"))
    rest = draw_jobs.match_any_column(spark, sf001, invert=True)
    total = synthesis.products_table(spark, sf001).count()
    assert hits.count() + rest.count() == total
    assert hits.intersect(rest).count() == 0
    assert rest.where("product_name LIKE '%Meat Pie%'").count() >= 1
    assert hits.where("product_name LIKE '%Meat Pie%'").count() == 0


def test_quantities_follow_bands(spark, sf0001):
    rows = draw_jobs.draw_quantities(spark, sf0001).collect()
    n = len(rows)
    qty = [r["qty"] for r in rows]
    assert all(1 <= q <= 100 for q in qty)
    assert within(sum(q <= 30 for q in qty), n, 0.5)
    assert within(sum(31 <= q <= 65 for q in qty), n, 0.35)
    mean = sum(qty) / n
    sd = math.sqrt(sum((q - mean) ** 2 for q in qty) / n)
    assert abs(mean - 37.0) <= 4 * sd / math.sqrt(n)


def test_custom_bands_and_partition_independence(spark, sf0001):
    bands = [(1, 1, 5), (3, 6, 10)]
    a = draw_jobs.draw_quantities(spark, sf0001, bands=bands, seed=7)
    b = draw_jobs.draw_quantities(spark, sf0001, bands=bands, seed=7).repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())
    qty = [r["qty"] for r in a.collect()]
    assert within(sum(q <= 5 for q in qty), len(qty), 0.25)


def test_settled_payments_agree_with_reasons(spark, sf0001):
    rows = draw_jobs.settle_payments(spark, sf0001).collect()
    n = len(rows)
    failed = [r for r in rows if not r["payment_txn_success"]]
    assert within(len(failed), n, 0.06)
    assert all(r["failure_reason"] == "" for r in rows if r["payment_txn_success"])
    reasons = Counter(r["failure_reason"] for r in failed)
    assert set(reasons) <= {"Insufficient Funds", "Invalid Input", "Connection Error"}
    for count in reasons.values():
        assert within(count, len(failed), 1 / 3)


def test_payment_types_by_weight(spark, sf0001):
    rows = draw_jobs.assign_payment_types(spark, sf0001, weights=[0, 1, 1, 1, 5]).collect()
    counts = Counter(r["payment_type"] for r in rows)
    assert "debit card" not in counts
    assert within(counts["eWallet"], len(rows), 5 / 8)


def test_sampled_customers_follow_country_shares(spark, sf0001):
    rows = draw_jobs.sample_customers(spark, sf0001).collect()
    customers = synthesis.customers_table(spark, sf0001).collect()
    share = Counter(c["country"] for c in customers)
    got = Counter(r["country"] for r in rows)
    for country, k in share.items():
        assert within(got[country], len(rows), k / len(customers))
    assert len({r["order_id"] for r in rows}) == len(rows)


def test_constrained_sample_only_matches(spark, sf0001):
    rows = draw_jobs.constrained_customer_sample(spark, sf0001).collect()
    assert rows and all("India" in (r["customer_name"], r["country"], r["city"]) for r in rows)
    with pytest.raises(ValueError, match="Atlantis"):
        draw_jobs.constrained_customer_sample(spark, sf0001, value="Atlantis")


@pytest.mark.parametrize("percent", [0, 40, 100])
def test_biased_sample_hits_its_percent(spark, sf0001, percent):
    rows = draw_jobs.biased_product_sample(spark, sf0001, percent=percent).collect()
    matched = [r for r in rows if r["matched"]]
    assert within(len(matched), len(rows), percent / 100)
    assert all(r["product_category"] == "Fruits" for r in matched)
    assert all("Fruits" not in (r["product_name"], r["product_category"]) for r in rows if not r["matched"])


def test_planted_rules_force_setters(spark, sf0001):
    planted = draw_jobs.plant_trend_rules(spark, sf0001)
    customers = synthesis.customers_table(spark, sf0001).select("customer_id", "country")
    rows = planted.join(customers, "customer_id").where("rule_id = 3").collect()
    assert rows and all(r["country"] == "Mexico" for r in rows)
    ewallet = sum(r["payment_type"] == "eWallet" for r in rows)
    assert within(ewallet, len(rows), 0.5)


def test_injected_faults_are_what_quality_catches(spark, sf0001):
    faulted = draw_jobs.inject_sale_faults(spark, sf0001)
    rows = faulted.collect()
    n = len(rows)
    counts = Counter(r["fault"] for r in rows)
    assert within(counts["payment_type"], n, 0.02)
    assert within(counts["qty"], n, 0.02)
    assert within(counts["product_name"], n, 0.01)
    orders = distinct_orders(_ledger(spark, sf0001)).drop("payment_type", "qty", "product_name")
    rebuilt = orders.join(faulted, "order_id")
    tagged = tag_quality(rebuilt).select("fault", "broken_rules").collect()
    assert all((r["fault"] is None) == (len(r["broken_rules"]) == 0) for r in tagged)


def test_websites_sell_the_category(spark, sf0001):
    rows = draw_jobs.assign_websites(spark, sf0001).collect()
    sells = {}
    for r in synthesis.read_table(spark, sf0001, "site_catalogue").collect():
        for c in r["categories"]:
            sells.setdefault(c, set()).add(r["website"])
    for r in rows:
        sites = sells.get(r["product_category"], set())
        if sites:
            assert r["ecommerce_website_name"] in sites
        else:
            assert r["ecommerce_website_name"] is None


def test_stratified_sample_keeps_a_tenth_per_country(spark, sf001):
    sample = draw_jobs.stratified_sample_by_country(spark, sf001).groupBy("country").count()
    orders = distinct_orders(_ledger(spark, sf001)).groupBy("country").agg(F.count("*").alias("n"))
    for r in orders.join(sample, "country", "left").collect():
        assert within(r["count"] or 0, r["n"], 0.1)


def test_synthesis_is_reproducible_and_planted(spark, sf0001):
    a = synthesis.synthesize_sales(spark, sf0001, seed=3)
    rows = a.collect()
    assert len(rows) == 25_254
    assert sorted(rows) == sorted(synthesis.synthesize_sales(spark, sf0001, seed=3).repartition(5).collect())
    junk = sum(r["payment_type"] == "@!#?@!" for r in rows)
    assert within(junk, len(rows), 0.02)
    recovered = synthesis.planted_rule_recovery(spark, sf0001, seed=3).collect()
    assert {r["rule_id"] for r in recovered} == set(range(8))
    for r in recovered:
        assert r["setter_share"] == 1.0
        assert within(round(r["effect_share"] * r["orders"]), r["orders"], r["percent"] / 100)


def test_outcome_can_be_a_setter(spark, sf0001):
    from shopstream.operators.rules import apply_trend_rules, usable_rules

    customers = synthesis.customers_table(spark, sf0001)
    products = synthesis.products_table(spark, sf0001)
    rules = spark.createDataFrame(
        [(0, "outcome", "fail", "payment", "upi", 50), (1, "payment", "upi", "payment", "eWallet", 10)],
        "rule_id int, setter string, setter_value string, effect string, effect_value string, percent int",
    )
    valid, rejected = usable_rules(rules, customers, products)
    assert [r.rule_id for r in valid] == [0] and rejected == [(1, "same_attribute")]
    keys = order_spine(spark, "2020-01-01", "2020-02-01", 4000).select("order_id")
    rows = apply_trend_rules(keys, customers, products, valid, key="order_id", seed=5).collect()
    assert all(r["outcome"] == "fail" for r in rows)
    assert within(sum(r["payment_type"] == "upi" for r in rows), len(rows), 0.5)


def test_default_synthesis_shares(spark, sf0001):
    customers, products, catalogue, rules = synthesis._inputs(spark, sf0001)
    rows = synthesis.synthesize(customers, products, catalogue, rules, seed=11, keep_fault=True).collect()
    n = len(rows)
    faults = Counter(r["fault"] for r in rows)
    assert within(n - faults[None], n, 0.05)
    assert within(faults["payment_type"], n, 0.02)
    assert within(sum(not r["payment_txn_success"] for r in rows), n, 0.1025)
    paid = [r for r in rows if r["fault"] != "payment_type"]
    types = Counter(r["payment_type"] for r in paid)
    assert within(types["eWallet"], len(paid), 0.4125)
    assert within(types["credit card"], len(paid), 0.240625)
    for other in ("debit card", "internet banking", "upi"):
        assert within(types[other], len(paid), 0.115625)
    ewallet = [r for r in paid if r["payment_type"] == "eWallet"]
    assert within(sum(not r["payment_txn_success"] for r in ewallet), len(ewallet), 0.163)
    assert all(r["failure_reason"] == "" for r in rows if r["payment_txn_success"])
    assert all(
        r["payment_txn_id"] == f"{r['order_id']}{(r['time'] - dt.date(1970, 1, 1)).days}" for r in rows
    )
