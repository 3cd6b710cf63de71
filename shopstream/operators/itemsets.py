"""Frequent attribute-value sets and association rules over orders.

An order is the set of its attribute=value items, at most one per
attribute. With a handful of attributes every subset of an order's items
can be listed (2**k - 1 of them), so all frequent sets come from a single
aggregation: explode each order into its subsets, count them with a
map-side combine, keep those above the support threshold. The frequent
sets are few (at most 1/threshold per attribute combination), so rules are
built by joining that small table with itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_items(orders: DataFrame, attributes: dict[str, Column]) -> DataFrame:
    """One fixed slot per attribute holding ``name=value``, or null when the value is null."""
    slots = [
        F.when(value.isNotNull(), F.concat(F.lit(f"{name}="), value.cast("string")))
        for name, value in attributes.items()
    ]
    return orders.select(F.array(*slots).alias("slots"))


def item_subsets(slots: Column, width: int) -> Column:
    """Every non-empty subset of the non-null slots, each as a sorted array of items."""
    subsets = []
    for mask in range(1, 1 << width):
        members = [i for i in range(width) if mask >> i & 1]
        chosen = F.array(*[slots[i] for i in members])
        complete = F.size(F.array_compact(chosen)) == len(members)
        subsets.append(F.when(complete, F.array_sort(chosen)))
    return F.array_compact(F.array(*subsets))


def frequent_itemsets(items: DataFrame, width: int, min_share: float, total: int) -> DataFrame:
    """Item sets held by at least ``min_share`` of the ``total`` orders: items, size, support, share."""
    # Many orders are alike in all attributes, so these are counted before they are taken apart.
    alike = items.groupBy("slots").agg(F.count(F.lit(1)).alias("orders"))
    exploded = alike.select("orders", F.explode(item_subsets(F.col("slots"), width)).alias("items"))
    counted = exploded.groupBy("items").agg(F.sum("orders").alias("support"))
    return counted.where(F.col("support") >= F.lit(min_share * total)).select(
        "items",
        F.size("items").cast("int").alias("size"),
        "support",
        (F.col("support") / F.lit(total)).cast("double").alias("share"),
    )


def association_rules(
    frequent: DataFrame, total: int, min_confidence: float, min_lift: float
) -> DataFrame:
    """Rules antecedent => one consequent item of another attribute, from frequent sets.

    Every subset of a frequent set is frequent, so each set of two or more
    items yields one rule per item, with the rest as antecedent.
    """
    whole = frequent.where(F.col("size") >= 2).select(
        "items", F.col("support").alias("joint"), F.explode("items").alias("consequent")
    )
    rules = whole.select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "joint"
    )
    antecedents = frequent.select(F.col("items").alias("antecedent"), F.col("support").alias("base"))
    singles = frequent.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("share").alias("consequent_share")
    )
    scored = rules.join(antecedents, "antecedent").join(singles, "consequent")
    confidence = F.col("joint") / F.col("base")
    return (
        scored.select(
            "antecedent",
            "consequent",
            F.col("joint").alias("support"),
            confidence.cast("double").alias("confidence"),
            (confidence / F.col("consequent_share")).cast("double").alias("lift"),
        )
        .where((F.col("confidence") >= min_confidence) & (F.col("lift") >= min_lift))
    )


def distinct_attributes(items: Sequence[str]) -> bool:
    """True when no two items name the same attribute."""
    names = [i.split("=", 1)[0] for i in items]
    return len(names) == len(set(names))

