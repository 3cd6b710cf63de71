"""Jobs that learn from the stored sales: products bought together, lookalike sales, and scores of new payments."""

from __future__ import annotations

import itertools
import math

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from shopstream.operators.baskets import basket_pairs
from shopstream.operators.lookalike import alias_table
from shopstream.plans import failure_model, lookalike, mining, reference_sql
from shopstream.plans.message_checks import valid_orders
from shopstream.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_products_also_bought_matches_sql(spark, request, tables):
    tables = request.getfixturevalue(tables)
    assert_same(mining.products_also_bought(spark, tables), tables, reference_sql("products_also_bought"))


def test_a_long_basket_gives_each_pair_once(spark):
    baskets = spark.createDataFrame([(1, list(range(23))), (2, [5]), (3, [7, 9])], "basket long, items array<long>")
    pairs = sorted(tuple(r) for r in basket_pairs(baskets, part=5).collect())
    assert pairs == sorted([*itertools.combinations(range(23), 2), (7, 9)])


@pytest.mark.parametrize("weights", [[1], [3, 3], [1, 2, 97], [5, 0, 1, 1, 9, 4, 4]])
def test_alias_draws_follow_the_weights_exactly(weights):
    total, chance = sum(weights), [0] * len(weights)
    for i, (limit, other) in enumerate(alias_table(weights)):
        chance[i] += limit
        chance[other] += total - limit
    assert chance == [w * len(weights) for w in weights]


def test_lookalike_sales_carry_the_pairs_of_the_stored_ones(spark, sf001):
    pattern = lookalike.pattern_orders(spark, sf001)
    sales = lookalike.synthesize_lookalike_sales(spark, sf001, size=60_000).persist()
    assert sales.count() == 60_000
    assert sales.agg(F.min("order_id"), F.max("order_id"), F.count_distinct("order_id")).first()[:] == (0, 59_999, 60_000)
    n = pattern.count()
    for a, b in itertools.combinations(["country", "product_category", "payment_type", "payment_txn_success"], 2):
        wanted = {r[:2]: r[2] / n for r in pattern.groupBy(a, b).count().collect()}
        found = {r[:2]: r[2] / 60_000 for r in sales.groupBy(a, b).count().collect()}
        assert set(found) <= set(wanted)
        for values, share in wanted.items():
            if share * 60_000 >= 100:
                assert abs(found.get(values, 0) - share) <= 4 * math.sqrt(share * (1 - share) / 60_000), (a, b, values)
    days = pattern.agg(F.min("day"), F.max("day")).first()
    assert sales.where(~F.col("time").between(*days)).isEmpty()
    people = lookalike.customers_table(spark, sf001)
    assert sales.select(people.columns).subtract(people).isEmpty()
    sales.unpersist()


def test_the_same_seed_gives_the_same_lookalikes(spark, sf0001):
    first = lookalike.synthesize_lookalike_sales(spark, sf0001)
    assert first.count() == lookalike.pattern_orders(spark, sf0001).count()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = lookalike.synthesize_lookalike_sales(spark, sf0001)
        assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def area_under_curve(scores) -> float:
    """The chance that a failed payment has a higher score than a passed one."""
    ordered = sorted(scores)
    ranks, start = {}, 0
    for value, group in itertools.groupby(ordered, key=lambda s: s[0]):
        size = len(list(group))
        ranks[value] = start + (size + 1) / 2
        start += size
    failed = [ranks[s] for s, bad in ordered if bad]
    return (sum(failed) - len(failed) * (len(failed) + 1) / 2) / (len(failed) * (len(ordered) - len(failed)))


def test_scores_of_incoming_payments_tell_and_survive_a_restart(spark, sf001, tmp_path):
    orders = valid_orders(read_table(spark, sf001, "sale_messages"))
    new = orders.join(read_table(spark, sf001, "sale_ledger"), "order_id", "left_anti")
    found = failure_model.score_incoming_payments(spark, sf001, str(tmp_path / "work"))
    assert dict(found.dtypes) == {"order_id": "bigint", "fail_prob": "double"}
    joined = found.join(new, "order_id").select("fail_prob", ~F.col("payment_txn_success")).collect()
    assert len(joined) == found.count() == new.count() >= 5000
    assert area_under_curve([tuple(r) for r in joined]) >= 0.58
    assert abs(sum(r[0] - r[1] for r in joined) / len(joined)) <= 0.02
    again = failure_model.score_incoming_payments(spark, sf001, str(tmp_path / "work"), str(tmp_path / "work" / "model"))
    assert again.count() == found.count()
