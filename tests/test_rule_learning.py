"""Learned trend rules: those that the sales were generated with, and none where values do not depend on each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstream.operators.rule_learning import combination_counts, learn_rules
from shopstream.operators.rules import validate_rules
from shopstream.plans.synthesis import customers_table, products_table, synthesize
from shopstream.plans.trend_reports import learn_trend_rules
from shopstream.schema import RULE_ATTRIBUTES
from shopstream.sources.tables import read_table


def missed_and_wrong(planted, learned) -> tuple[set, set]:
    """Planted rules without a learned one of nearly the same percent, and learned ones that were not planted."""
    planted, learned = ({tuple(r)[-5:-1]: r.percent for r in rows} for rows in (planted, learned))
    return {r for r in planted if abs(learned.get(r, -100) - planted[r]) > 10}, set(learned) - set(planted)


def test_rules_of_stored_sales(spark, sf001):
    rules, dimensions = read_table(spark, sf001, "trend_rules"), (customers_table(spark, sf001), products_table(spark, sf001))
    usable = rules.join(validate_rules(rules, *dimensions).where("valid").select("rule_id"), "rule_id")
    learned = learn_trend_rules(spark, sf001)
    missed, wrong = missed_and_wrong(usable.collect(), learned.collect())
    assert not missed and not wrong
    assert validate_rules(learned, *dimensions).where("not valid").isEmpty()
    assert [r.rule_id for r in learned.collect()] == list(range(learned.count()))


def test_other_rules_are_learned_from_their_sales(spark, sf001):
    planted = [
        (1, "product", "Snacks", "payment", "upi", 75),
        (2, "customer", "Japan", "outcome", "fail", 50),
        (3, "payment", "debit card", "product", "Cereal", 35),
        (4, "customer", "France", "product", "Meat", 60),
    ]
    rules = spark.createDataFrame(planted, read_table(spark, sf001, "trend_rules").schema)
    sales = synthesize(customers_table(spark, sf001), products_table(spark, sf001), read_table(spark, sf001, "site_catalogue"), rules, seed=5)
    orders = sales.select(
        F.col("country").alias("customer"),
        F.col("product_category").alias("product"),
        F.col("payment_type").alias("payment"),
        F.when(F.col("payment_txn_success"), "pass").otherwise("fail").alias("outcome"),
    ).where("payment not like '%@%'")
    learned = learn_rules(combination_counts(orders, RULE_ATTRIBUTES), RULE_ATTRIBUTES)
    missed, wrong = missed_and_wrong(rules.collect(), spark.createDataFrame([(0, *r) for r in learned], rules.schema).collect())
    assert not missed and not wrong


@pytest.mark.parametrize("rows", [0, 20_000])
def test_unrelated_values_give_no_rule(spark, rows):
    drawn = {name: F.concat(F.lit(name), F.pmod(F.xxhash64("id", F.lit(name)), F.lit(i + 2)).cast("string")) for i, name in enumerate(RULE_ATTRIBUTES)}
    orders = spark.range(rows).select(*(value.alias(name) for name, value in drawn.items()))
    assert learn_rules(combination_counts(orders, RULE_ATTRIBUTES), RULE_ATTRIBUTES) == []
