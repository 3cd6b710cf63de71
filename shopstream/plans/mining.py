"""Frequent attribute combinations and association rules over the loaded sales."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.calendar import epoch_day
from shopstream.operators.baskets import most_similar
from shopstream.operators.itemsets import association_rules, frequent_itemsets, order_items
from shopstream.operators.measures import distinct_orders
from shopstream.operators.shares import total_orders
from shopstream.operators.trends import outcome_label
from shopstream.session import checkpoint_root
from shopstream.sources.tables import read_table

MIN_SHARE = 0.005


def _items(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int, int]:
    columns = ["country", "product_category", "payment_type", "ecommerce_website_name", "payment_txn_success"]
    orders = distinct_orders(read_table(spark, tables_dir, "sale_ledger"), columns)
    attributes = {
        "country": F.col("country"),
        "product_category": F.col("product_category"),
        "payment_type": F.col("payment_type"),
        "ecommerce_website_name": F.col("ecommerce_website_name"),
        "outcome": outcome_label(F.col("payment_txn_success")),
    }
    return order_items(orders, attributes), len(attributes), total_orders(orders)


def frequent_attribute_sets(
    spark: SparkSession, tables_dir: str, min_share: float = MIN_SHARE
) -> DataFrame:
    """Every combination of attribute values held together by at least ``min_share`` of orders."""
    items, width, n = _items(spark, tables_dir)
    return frequent_itemsets(items, width, min_share, n)


def trend_association_rules(
    spark: SparkSession,
    tables_dir: str,
    min_share: float = MIN_SHARE,
    min_confidence: float = 0.1,
    min_lift: float = 1.2,
) -> DataFrame:
    """Rules 'these attribute values imply that one' with support, confidence and lift."""
    items, width, n = _items(spark, tables_dir)
    # The frequent sets feed three sides of the rule joins; they are few, so
    # they are computed once into the checkpoint folder.
    checkpoint_root(spark)
    frequent = frequent_itemsets(items, width, min_share, n).checkpoint(eager=True)
    return association_rules(frequent, n, min_confidence, min_lift)


def products_also_bought(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """For each product, those whose paying customers overlap most with its own."""
    paid = read_table(spark, tables_dir, "sale_ledger").where("payment_txn_success")
    found = most_similar(spark, paid.select("customer_id", "product_id"), "product_id", "customer_id", top)
    return found.select(
        F.col("a").alias("product_id"),
        F.col("b").alias("other_product_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("common").alias("common_customers"),
        "similarity",
    )


def purchase_sequences(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Product categories that at least ``min_share`` of the customers bought one after another, on later days each.

    A customer is one list of days with the categories bought then, so how
    many orders they placed makes no difference. Days are looked for in
    patterns of any length.
    """
    paid = read_table(spark, tables_dir, "sale_ledger").where("payment_txn_success and time is not null")
    days = paid.select("customer_id", epoch_day(F.col("time")).alias("day"), "product_category").distinct()
    days = days.groupBy("customer_id", "day").agg(F.collect_set("product_category").alias("bought"))
    listed = days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("day", "bought"))).alias("days"))
    checkpoint_root(spark)
    customers = listed.select(F.col("days.bought").alias("sequence")).checkpoint(eager=True)
    total = customers.count()
    if not total:
        return spark.createDataFrame([], "sequence array<string>, customers bigint, share double")
    # The search rounds the least number of customers up; a little less keeps those at the bound.
    search = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=2**31 - 1)
    found = search.findFrequentSequentialPatterns(customers).where(F.forall("sequence", lambda day: F.size(day) == 1))
    share = F.col("freq") / F.lit(total)
    return found.select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("customers"), share.alias("share")).where(F.col("share") >= min_share)
