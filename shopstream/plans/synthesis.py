"""Synthetic sales: build a reproducible year of orders with planted trends and faults.

The whole table is one lazy plan over a spine of order ids: seeded draws
are projections, the customer and product rows come from one join each on
(pool, index), and the website from a join on the category's site list.
Nothing loops on the driver; the same seed gives the same rows on any
cluster layout.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.draws import chance
from shopstream.operators.generation import (
    DEFAULT_FAIL_PERCENT,
    DEFAULT_FAULTS,
    DEFAULT_QTY_BANDS,
    banded_int,
    inject_faults,
    order_spine,
    settle_payments,
    to_sales_records,
)
from shopstream.operators.joins import broadcast_if_small
from shopstream.operators.rules import apply_trend_rules, usable_rules, validate_rules
from shopstream.operators.sampling import eligible_join
from shopstream.schema import CUSTOMER_SCHEMA, PRODUCT_SCHEMA
from shopstream.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_SEED = 42
DEFAULT_START = "2020-01-01"
DEFAULT_END = "2021-01-01"
DEFAULT_MIN_ROWS = 25_000

SYNTH_COLUMNS = [
    "order_id",
    "rule_id",
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "product_category",
    "payment_type",
    "qty",
    "price",
    "time",
    "country",
    "city",
    "ecommerce_website_name",
    "payment_txn_id",
    "payment_txn_success",
    "failure_reason",
]


def read_dimension(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A dimension table under its declared schema: the declared columns, cast to their types."""
    table = read_table(spark, tables_dir, name)
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def customers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_dimension(spark, tables_dir, "customer_master", CUSTOMER_SCHEMA)


def products_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_dimension(spark, tables_dir, "product_master", PRODUCT_SCHEMA)


def synthesize(
    customers: DataFrame,
    products: DataFrame,
    catalogue: DataFrame,
    rules: DataFrame,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    min_rows: int = DEFAULT_MIN_ROWS,
    seed: int = DEFAULT_SEED,
    fail_percent: float = DEFAULT_FAIL_PERCENT,
    qty_bands: Sequence[tuple[int, int, int]] = DEFAULT_QTY_BANDS,
    faults: Sequence[tuple[str, int]] = DEFAULT_FAULTS,
    keep_fault: bool = False,
) -> DataFrame:
    """A sales table from the dimensions, site catalogue and trend rules.

    Rules are validated first; the ones set aside are logged. Order: rule
    draws, quantity, payment settlement, website on the final category,
    transaction id; faults last, at most one per row.
    """
    spark = customers.sparkSession
    valid, rejected = usable_rules(rules, customers, products)
    for rule_id, problem in rejected:
        log.warning("trend rule %s set aside: %s", rule_id, problem)
    spine = order_spine(spark, start, end, min_rows)
    key = "order_id"
    facts = apply_trend_rules(
        spine, customers, products, valid, key=key, seed=seed, fail_percent=fail_percent
    )
    facts = facts.withColumn("qty", banded_int(qty_bands, key=key, seed=seed, tag="qty"))
    facts = settle_payments(facts, F.col("outcome"), key=key, seed=seed)
    facts = eligible_join(
        facts, catalogue, "product_category", "ecommerce_website_name", key=key, seed=seed
    )
    records = to_sales_records(facts, keep=["rule_id"])
    return inject_faults(
        records, faults, key=key, seed=seed, fault_column="fault" if keep_fault else None
    )


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        customers_table(spark, tables_dir),
        products_table(spark, tables_dir),
        read_table(spark, tables_dir, "site_catalogue"),
        read_table(spark, tables_dir, "trend_rules"),
    )


def synthesize_sales(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A year of synthetic sales (2020, at least 25,000 orders) from the tables' dimensions and rules."""
    return synthesize(*_inputs(spark, tables_dir), seed=seed)


def validate_trend_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trend rule with whether it can be used and, if not, the first problem."""
    return validate_rules(
        read_table(spark, tables_dir, "trend_rules"),
        customers_table(spark, tables_dir),
        products_table(spark, tables_dir),
    )


def planted_rule_recovery(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Per usable rule: orders that drew it and how often its setter and its effect hold.

    Orders where a planted fault replaced the attribute being measured are
    left out of that attribute's share.
    """
    customers, products, catalogue, rules = _inputs(spark, tables_dir)
    sales = synthesize(customers, products, catalogue, rules, seed=seed, keep_fault=True)
    outcome = F.when(F.col("payment_txn_success"), "pass").otherwise("fail")
    attrs = sales.select(
        "rule_id",
        "fault",
        F.create_map(
            F.lit("customer"),
            F.col("country"),
            F.lit("product"),
            F.col("product_category"),
            F.lit("payment"),
            F.col("payment_type"),
            F.lit("outcome"),
            outcome,
        ).alias("values"),
    )
    checked = validate_rules(rules, customers, products).where("valid").select("rule_id")
    chosen = rules.join(checked, "rule_id")
    joined = attrs.join(broadcast_if_small(chosen), "rule_id")
    field_of = F.create_map(F.lit("payment"), F.lit("payment_type"))

    def share(attr: str, value: str):
        faulted = F.coalesce(F.col("fault") == field_of[F.col(attr)], F.lit(False))
        holds = (F.col("values")[F.col(attr)] == F.col(value)).cast("double")
        return F.avg(F.when(~faulted, holds))

    return joined.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("orders"),
        share("setter", "setter_value").alias("setter_share"),
        share("effect", "effect_value").alias("effect_share"),
        F.first("percent").cast("int").alias("percent"),
    )


def ledger_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct order ids of the loaded sales, as keys for per-order draws."""
    return read_table(spark, tables_dir, "sale_ledger").select("order_id").distinct()


def keep_fraction(df: DataFrame, fraction: float, *, key: str, seed: int) -> DataFrame:
    """Each row kept independently with chance ``fraction``, by a seeded draw on its key."""
    return df.where(chance(seed, "sample", key, fraction))
