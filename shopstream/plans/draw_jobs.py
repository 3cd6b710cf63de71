"""Per-order draws and sampling joins over the orders of the loaded sales.

Each job takes the distinct order ids of ``sale_ledger`` as keys and makes
one seeded choice per order, so its result depends only on the keys and the
seed, never on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.quality import ledger_rule_tests
from shopstream.operators import generation
from shopstream.operators.measures import distinct_orders
from shopstream.operators.quality import split_by_quality, tag_quality
from shopstream.operators.rules import apply_trend_rules, usable_rules
from shopstream.operators.sampling import (
    biased_sample_join,
    constrained_sample_join,
    eligible_join,
    match_any_column as any_cell_equals,
    sample_join,
)
from shopstream.plans.synthesis import (
    DEFAULT_SEED,
    customers_table,
    keep_fraction,
    ledger_keys,
    products_table,
)
from shopstream.schema import PAYMENT_TYPES, SALE_COLUMNS
from shopstream.sources.tables import read_table


def draw_quantities(
    spark: SparkSession,
    tables_dir: str,
    bands: Sequence[tuple[int, int, int]] = generation.DEFAULT_QTY_BANDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """A quantity per order: a band (weight, low, high) by weight, then a value evenly inside."""
    return generation.assign_banded_int(
        ledger_keys(spark, tables_dir), "qty", bands, key="order_id", seed=seed
    )


def settle_payments(
    spark: SparkSession,
    tables_dir: str,
    fail_percent: float = generation.DEFAULT_FAIL_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Per order: whether its payment passed, and an even failure reason when it failed."""
    keys = ledger_keys(spark, tables_dir)
    outcome = generation.outcome_draw(fail_percent, key="order_id", seed=seed)
    return generation.settle_payments(keys, outcome, key="order_id", seed=seed).select(
        "order_id", "payment_txn_success", "failure_reason"
    )


def assign_payment_types(
    spark: SparkSession,
    tables_dir: str,
    values: Sequence[str] = PAYMENT_TYPES,
    weights: Sequence[int] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """A payment type per order, evenly or by integer weights."""
    return generation.assign_category(
        ledger_keys(spark, tables_dir), "payment_type", values, weights, key="order_id", seed=seed
    )


def sample_customers(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One customer per order, evenly from the whole customer table, with replacement."""
    customers = customers_table(spark, tables_dir)
    return sample_join(
        ledger_keys(spark, tables_dir), customers, "customer_id", key="order_id", seed=seed
    ).select("order_id", *customers.columns)


def constrained_customer_sample(
    spark: SparkSession, tables_dir: str, value: str = "India", seed: int = DEFAULT_SEED
) -> DataFrame:
    """One customer per order, evenly among customers with ``value`` in some cell."""
    customers = customers_table(spark, tables_dir)
    return constrained_sample_join(
        ledger_keys(spark, tables_dir), customers, "customer_id", value, key="order_id", seed=seed
    ).select("order_id", *customers.columns)


def biased_product_sample(
    spark: SparkSession,
    tables_dir: str,
    value: str = "Fruits",
    percent: int = 40,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """A product per order, with ``value`` in some cell ``percent``% of the time."""
    products = products_table(spark, tables_dir)
    return biased_sample_join(
        ledger_keys(spark, tables_dir),
        products,
        "product_id",
        value,
        percent,
        key="order_id",
        seed=seed,
    ).select("order_id", *products.columns, "matched")


def match_any_column(
    spark: SparkSession, tables_dir: str, value: str = "Meat", invert: bool = False
) -> DataFrame:
    """Products with a whole cell equal to ``value``, or with ``invert`` all the others."""
    products = products_table(spark, tables_dir)
    matches = any_cell_equals(products, value)
    return products.where(~matches if invert else matches)


def plant_trend_rules(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per order: a usable rule, and a customer, product, payment type and outcome planted by it."""
    customers = customers_table(spark, tables_dir)
    products = products_table(spark, tables_dir)
    rules, _ = usable_rules(read_table(spark, tables_dir, "trend_rules"), customers, products)
    planted = apply_trend_rules(
        ledger_keys(spark, tables_dir), customers, products, rules, key="order_id", seed=seed
    )
    return planted.select(
        "order_id",
        "rule_id",
        "customer_id",
        "product_id",
        "payment_type",
        (F.col("outcome") == "pass").alias("payment_txn_success"),
    )


def inject_sale_faults(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Plant at most one known bad value per order of the clean loaded sales."""
    rule_inputs = ["payment_type", "qty", "product_name", "time", "payment_txn_success", "failure_reason"]
    orders = distinct_orders(read_table(spark, tables_dir, "sale_ledger"), rule_inputs)
    clean, _ = split_by_quality(tag_quality(orders, ledger_rule_tests()))
    faulted = generation.inject_faults(clean, key="order_id", seed=seed)
    return faulted.select("order_id", "payment_type", "qty", "product_name", "fault")


def assign_websites(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per order: one website evenly among the sites selling its category, else null."""
    orders = distinct_orders(read_table(spark, tables_dir, "sale_ledger"), ["product_category"])
    catalogue = read_table(spark, tables_dir, "site_catalogue")
    return eligible_join(
        orders, catalogue, "product_category", "ecommerce_website_name", key="order_id", seed=seed
    ).select("order_id", "product_category", "ecommerce_website_name")


def stratified_sample_by_country(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Each order kept with chance ``fraction``, the same in every country; all columns kept."""
    orders = distinct_orders(read_table(spark, tables_dir, "sale_ledger"), SALE_COLUMNS)
    return keep_fraction(orders, fraction, key="order_id", seed=seed)
