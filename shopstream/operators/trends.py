"""Locating trends: support, share and lift of attribute value pairs.

For a setter attribute A and an effect attribute B over n orders,
``n_a``, ``n_b`` and ``n_ab`` count orders with A = a, with B = b and with
both; share = n_ab / n_a and lift = n_ab * n / (n_a * n_b). A lift well
above 1 marks a planted trend.

Orders alike in all attributes are counted first. Each distinct combination
then becomes one row per (setter, effect) pair, and one aggregation adds these
up for all attribute pairs. The per-value totals come from window sums over
the small counted table, partitioned by attribute and value, never over the
raw orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores closer than this are equal.
NEAR = 1e-6

def pair_counts(
    orders: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """``n_ab``, the number of orders, of every pair of non-null values of each attribute pair, per ``by`` group."""
    attributes = list(dict.fromkeys(a for pair in pairs for a in pair))
    alike = orders.groupBy(*by, *attributes).agg(F.count(F.lit(1)).alias("orders"))
    entries = [
        F.struct(
            F.lit(a).alias("setter"),
            F.lit(b).alias("effect"),
            F.col(a).cast("string").alias("setter_value"),
            F.col(b).cast("string").alias("effect_value"),
        )
        for a, b in pairs
    ]
    each = alike.select(*by, "orders", F.inline(F.array(*entries)))
    known = each.where(F.col("setter_value").isNotNull() & F.col("effect_value").isNotNull())
    return known.groupBy(*by, "setter", "effect", "setter_value", "effect_value").agg(F.sum("orders").alias("n_ab"))


def lifts_of(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n, n_a, n_b, share and lift added to ``pair_counts``."""
    pair = Window.partitionBy(*by, "setter", "effect")
    by_a = Window.partitionBy(*by, "setter", "effect", "setter_value")
    by_b = Window.partitionBy(*by, "setter", "effect", "effect_value")
    return (
        counts.withColumn("n", F.sum("n_ab").over(pair))
        .withColumn("n_a", F.sum("n_ab").over(by_a))
        .withColumn("n_b", F.sum("n_ab").over(by_b))
        .withColumn("share", F.col("n_ab").cast("double") / F.col("n_a").cast("double"))
        .withColumn(
            "lift",
            (F.col("n_ab").cast("double") * F.col("n").cast("double"))
            / (F.col("n_a").cast("double") * F.col("n_b").cast("double")),
        )
    )


def pair_lifts(
    orders: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """n, n_a, n_b, n_ab, share and lift of every value pair of every attribute pair.

    ``orders`` holds one row per order. Each attribute pair is counted over
    the orders where both of its attributes are non-null, separately for each
    group of the ``by`` columns (such as a month).
    """
    return lifts_of(pair_counts(orders, pairs, by), by)


def change_points(orders: DataFrame, pairs: Sequence[tuple[str, str]], day: str = "day") -> DataFrame:
    """For each pair of values that occur together, the day that best divides the setter value's orders in two.

    The division that explains the effect value's share best, before and from
    ``change_day`` on, is the one with the highest gain in log-likelihood,
    ``score``; the earliest of equally good days counts. A setter value with
    orders on a single day has none. What is compared are daily counts, so
    the work grows with the days and values, not with the orders.
    """
    values = ["setter", "effect", "setter_value"]
    key = [*values, "effect_value"]
    daily = pair_counts(orders, pairs, [day])
    days = daily.groupBy(*values, day).agg(F.sum("n_ab").alias("m"))
    every = days.join(daily.select(*key).distinct(), values).join(daily, [*key, day], "left").fillna(0, ["n_ab"])

    def likelihood(k: Column, m: Column) -> Column:
        def part(x: Column) -> Column:
            return F.when(x > 0, x * F.log(x / m)).otherwise(0.0)

        return part(k) + part(m - k)

    whole = Window.partitionBy(*key)
    before = whole.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    sums = {"k0": F.sum("n_ab").over(before), "m0": F.sum("m").over(before), "k": F.sum("n_ab").over(whole), "m": F.sum("m").over(whole)}
    split = every.select(*key, day, *(total.cast("double").alias(name) for name, total in sums.items())).where("m0 is not null")
    k0, m0, k, m = (F.col(name) for name in ("k0", "m0", "k", "m"))
    split = split.withColumn("score", likelihood(k0, m0) + likelihood(k - k0, m - m0) - likelihood(k, m))
    best = split.withColumn("best", F.max("score").over(whole)).where(F.col("score") >= F.col("best") - NEAR)
    found = best.groupBy(*key).agg(F.min(F.struct(day, (k0 / m0).alias("share_before"), ((k - k0) / (m - m0)).alias("share_after"), "score")).alias("at"))
    score = F.when(F.col("at.score") >= NEAR, F.col("at.score")).otherwise(0.0)
    return found.select(*key, F.col(f"at.{day}").alias("change_day"), "at.share_before", "at.share_after", score.alias("score"))


def top_by_lift(lifts: DataFrame, min_support: int = 5, top_k: int = 3) -> DataFrame:
    """Keep pairs with support at least ``min_support``, then the ``top_k`` by lift per setter value.

    Ties in lift go to the smaller effect value (code-point order).
    """
    ranked = Window.partitionBy("setter", "effect", "setter_value").orderBy(
        F.col("lift").desc(), F.col("effect_value").asc()
    )
    return (
        lifts.where(F.col("n_ab") >= min_support)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top_k)
    )


def locate_trends(
    orders: DataFrame,
    pairs: Sequence[tuple[str, str]],
    min_support: int = 5,
    top_k: int = 3,
) -> DataFrame:
    """The strongest effect values for each setter value, per attribute pair."""
    return top_by_lift(pair_lifts(orders, pairs), min_support, top_k).select(
        "setter",
        "effect",
        "setter_value",
        "effect_value",
        "n_ab",
        "n_a",
        "n_b",
        "share",
        "lift",
        F.col("rank").cast("int").alias("rank"),
    )


def outcome_label(success: Column) -> Column:
    """A payment flag as the outcome value trend rules use: pass or fail."""
    return F.when(success, F.lit("pass")).when(~success, F.lit("fail"))


def all_ordered_pairs(attributes: Sequence[str]) -> list[tuple[str, str]]:
    """Every ordered pair of different attributes."""
    return [(a, b) for a in attributes for b in attributes if a != b]
