"""Significant pairs of values, with chances computed from whole numbers."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from shopstream.operators.significance import significant_pairs, tail_chance
from shopstream.plans import trend_reports


def exact_chance(n_ab: int, n_a: int, n_b: int, n: int) -> float:
    ways = sum(math.comb(n_a, k) * math.comb(n - n_a, n_b - k) for k in range(n_ab, min(n_a, n_b) + 1))
    return float(ways) / math.comb(n, n_b) if n < 900 else ways / math.comb(n, n_b)


@pytest.mark.parametrize("counts", [(0, 3, 4, 9), (3, 3, 4, 9), (1, 7, 8, 9), (6, 7, 8, 9), (40, 100, 300, 800), (12, 100, 300, 800), (900, 2000, 3000, 9000), (5, 5, 5, 5)])
def test_chances_are_exact(counts):
    assert tail_chance(*counts) == pytest.approx(exact_chance(*counts), rel=1e-9)


def test_chances_of_large_counts():
    assert tail_chance(250_500, 500_000, 500_000, 1_000_000) == pytest.approx(0.0228, rel=0.01)
    assert tail_chance(400_000, 500_000, 500_000, 1_000_000) == 0.0


def test_q_values_equal_a_direct_computation(spark):
    draw = random.Random(3)
    rows = [(draw.choice("abc"), draw.choice("xyz"), draw.choice([None, "u", "v"])) for _ in range(400)] + [("a", "x", "u")] * 60
    found = significant_pairs(spark.createDataFrame(rows, "one string, two string, three string"), ["one", "two", "three"], 1.0)
    tests = []
    for i, j in [(0, 1), (0, 2), (1, 2)]:
        both = [(r[i], r[j]) for r in rows if r[i] and r[j]]
        for a in {r[0] for r in both}:
            for b in {r[1] for r in both}:
                n_a, n_b = sum(r[0] == a for r in both), sum(r[1] == b for r in both)
                tests.append(((a, b), exact_chance(both.count((a, b)), n_a, n_b, len(both))))
    expected = {pair: min(q * len(tests) / sum(p <= q for _, p in tests) for _, q in tests if q >= chance) for pair, chance in tests}
    got = {(r.value, r.other_value): r.q_value for r in found.collect()}
    assert got.keys() == expected.keys()
    assert all(got[pair] == pytest.approx(expected[pair], rel=1e-9) for pair in got)


def test_planted_trends_are_found_and_shuffled_values_show_none(spark, sf001):
    found = trend_reports.significant_trends(spark, sf001)
    pairs = {(r.value, r.other_value) for r in found.collect()}
    assert {("India", "Fruits"), ("Mexico", "eWallet"), ("eWallet", "fail"), ("China", "Clothes")} <= pairs
    orders = trend_reports.read_table(spark, sf001, "sale_ledger").select("order_id", "country", "product_category", "payment_type").distinct()
    apart = [orders.select(F.row_number().over(trend_reports.Window.orderBy(F.xxhash64("order_id", F.lit(c)))).alias("i"), c) for c in orders.columns[1:]]
    shuffled = apart[0].join(apart[1], "i").join(apart[2], "i")
    assert significant_pairs(shuffled, orders.columns[1:]).count() <= 2
