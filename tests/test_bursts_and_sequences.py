"""Bursts of failed payments and sequences of purchases, against plain searches."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopstream.plans import mining, reference_sql
from shopstream.sources.tables import read_table


def test_purchase_sequences_equal_a_search_through_all(spark, sf0001):
    min_share = 0.3
    bought = defaultdict(lambda: defaultdict(set))
    paid = read_table(spark, sf0001, "sale_ledger").where("payment_txn_success and time is not null")
    for r in paid.select("customer_id", F.to_date("time").alias("day"), "product_category").distinct().collect():
        bought[r.customer_id][r.day].add(r.product_category)
    customers = [[days[d] for d in sorted(days)] for days in bought.values()]

    def follows(days, sequence):
        left = iter(days)
        return all(any(category in day for day in left) for category in sequence)

    categories = sorted({c for days in customers for day in days for c in day})
    expected, longer = {}, [()]
    while longer:
        tried = [s + (c,) for s, c in itertools.product(longer, categories)]
        counts = {s: sum(follows(days, s) for days in customers) for s in tried}
        longer = [s for s, n in counts.items() if n / len(customers) >= min_share]
        expected |= {s: counts[s] for s in longer}
    found = mining.purchase_sequences(spark, sf0001, min_share).collect()
    assert {tuple(r.sequence): r.customers for r in found} == expected and max(map(len, expected)) > 1
    assert all(r.share == r.customers / len(customers) for r in found)
