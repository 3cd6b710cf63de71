"""Test sales of any size that carry the trends of the stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.calendar import utc_date
from shopstream.functions.draws import uniform_index
from shopstream.operators.generation import DEFAULT_QTY_BANDS, banded_int, settle_payments, to_sales_records
from shopstream.operators.lookalike import draw_combinations, draw_rows
from shopstream.operators.measures import distinct_orders
from shopstream.operators.quality import tag_quality
from shopstream.operators.sampling import eligible_join, number_rows
from shopstream.plans.synthesis import DEFAULT_SEED, customers_table, products_table
from shopstream.schema import SALE_COLUMNS, SALE_SCHEMA
from shopstream.sources.tables import read_table

# Synthetic orders made by one task.
TASK_ORDERS = 2_000_000


def pattern_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored orders to learn from: sound ones of known customers and products, with the values these have now."""
    orders = tag_quality(distinct_orders(read_table(spark, tables_dir, "sale_ledger"), SALE_COLUMNS)).where(F.size("broken_rules") == 0)
    orders = orders.select("order_id", "customer_id", "product_id", "payment_type", "payment_txn_success", utc_date(F.col("time")).alias("day"))
    customers = customers_table(spark, tables_dir).select("customer_id", "country")
    products = products_table(spark, tables_dir).select("product_id", "product_category")
    return orders.join(products, "product_id").join(customers, "customer_id")


def synthesize_lookalike_sales(
    spark: SparkSession, tables_dir: str, size: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``size`` sales (by default as many as are learned from) with the trends of the stored sales.

    Country, product category, payment type and outcome of a sale are drawn
    together, as often as they occur together in the stored orders. Its
    customer and product are any of that country and category. Without a
    sound stored order there is nothing to learn, and no row.
    """
    attributes = ["country", "product_category", "payment_type", "payment_txn_success"]
    found = pattern_orders(spark, tables_dir).groupBy(*attributes).agg(F.count("*").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"))
    customers, products = customers_table(spark, tables_dir), products_table(spark, tables_dir)
    per_country = customers.groupBy("country").agg(F.count("*").alias("n_country"))
    per_category = products.groupBy("product_category").agg(F.count("*").alias("n_product_category"))
    counts = found.join(per_country, "country").join(per_category, "product_category")
    counts = spark.createDataFrame(counts.collect(), counts.schema)  # one row per combination of values
    total, first, last = counts.agg(F.sum("n"), F.min("first"), F.max("last")).first()
    if not total:
        dates = T.StructType([T.StructField(f.name, T.DateType() if f.name == "time" else f.dataType) for f in SALE_SCHEMA])
        return spark.createDataFrame([], dates)

    key, size = "order_id", total if size is None else size
    tasks = max(spark.sparkContext.defaultParallelism, size // TASK_ORDERS)
    facts = spark.range(0, size, 1, tasks).withColumnRenamed("id", key)
    facts = draw_combinations(spark, facts, counts.drop("first", "last"), key=key, seed=seed)
    day = F.date_add(F.lit(first), uniform_index(seed, "day", key, (last - first).days + 1).cast("int"))
    facts = facts.withColumns({"time": day, "qty": banded_int(DEFAULT_QTY_BANDS, key=key, seed=seed, tag="qty")})
    outcome = F.when(F.col("payment_txn_success"), "pass").otherwise("fail")
    facts = settle_payments(facts, outcome, key=key, seed=seed)
    facts = draw_rows(facts, number_rows(products, ["product_id"], ["product_category"]), "product_category", key=key, seed=seed, tag="product", rows=products.count())
    facts = draw_rows(facts, number_rows(customers, ["customer_id"], ["country"]), "country", key=key, seed=seed, tag="customer", rows=customers.count())
    facts = eligible_join(facts, read_table(spark, tables_dir, "site_catalogue"), "product_category", "ecommerce_website_name", key=key, seed=seed)
    return to_sales_records(facts)
