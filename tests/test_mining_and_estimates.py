from __future__ import annotations

import math
from collections import defaultdict

import pytest
from compare import assert_same
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shopstream.operators.itemsets import distinct_attributes
from shopstream.operators.measures import distinct_orders
from shopstream.plans import approx_reports, failure_model, mining, reference_sql
from shopstream.plans.ledger_checks import _ledger
from shopstream.functions.calendar import utc_date


def test_frequent_sets_on_odd_rows(spark, odd):
    assert_same(mining.frequent_attribute_sets(spark, odd), odd, reference_sql("frequent_attribute_sets"))


def test_frequent_sets_hold_one_item_per_attribute(spark, sf0001):
    for r in mining.frequent_attribute_sets(spark, sf0001).collect():
        assert distinct_attributes(r["items"]) and r["items"] == sorted(r["items"])


def test_heavy_hitters_within_bounds(spark, sf001):
    assert_same(
        approx_reports.approx_heavy_hitter_products(spark, sf001),
        sf001,
        reference_sql("approx_heavy_hitter_products"),
    )


def test_distinct_customer_estimates_within_eight_percent(spark, sf001):
    est = {r["day"]: r for r in approx_reports.approx_distinct_customers_by_day(spark, sf001).collect()}
    orders = distinct_orders(_ledger(spark, sf001)).where(F.col("time").isNotNull())
    exact = orders.groupBy(utc_date(F.col("time")).alias("day")).agg(
        F.countDistinct("customer_id").alias("c"), F.count("*").alias("n")
    )
    rows = exact.collect()
    assert len(rows) == len(est)
    for r in rows:
        assert est[r["day"]]["orders"] == r["n"]
        assert abs(est[r["day"]]["customers"] - r["c"]) <= 0.08 * r["c"]


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_quantile_estimates_within_rank_error(spark, sf001):
    orders = distinct_orders(_ledger(spark, sf001)).collect()
    by_cat = defaultdict(list)
    by_country = defaultdict(list)
    for o in orders:
        if o["qty"] is not None:
            by_cat[o["product_category"]].append(o["qty"])
            if o["price"] is not None:
                by_country[o["country"]].append(float(o["qty"] * o["price"]))
    for r in approx_reports.approx_qty_quantiles_by_category(spark, sf001).collect():
        vals = by_cat[r["product_category"]]
        assert r["n"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[col], q)
    for r in approx_reports.approx_basket_value_quantiles(spark, sf001).collect():
        vals = by_country[r["country"]]
        for q, col in [(0.5, "p50"), (0.95, "p95")]:
            assert _rank_ok(vals, r[col], q)


def test_failure_model_quality(spark, sf001, tmp_path):
    scored = failure_model.payment_failure_model(spark, sf001, str(tmp_path / "model"))
    orders = distinct_orders(_ledger(spark, sf001)).where(F.col("order_id") % 5 == 0)
    joined = scored.join(orders, "order_id").withColumn(
        "label", F.when(~F.col("payment_txn_success"), 1.0).otherwise(0.0)
    )
    assert joined.count() == orders.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="fail_prob", labelCol="label").evaluate(joined)
    assert auc >= 0.58
    stats = joined.agg(F.avg("fail_prob").alias("p"), F.avg("label").alias("y")).first()
    assert abs(stats["p"] - stats["y"]) <= 0.02
    by_type = joined.groupBy(F.col("payment_type") == "eWallet").agg(F.avg("fail_prob").alias("p"))
    means = {r[0]: r["p"] for r in by_type.collect()}
    assert means[True] > means[False]
