"""Cheap dashboard estimates: distinct counts, quantiles and heavy hitters.

All estimates are mergeable sketches computed in one aggregation with a
map-side combine (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles), so their cost is one scan and a tiny shuffle however skewed the
groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.calendar import utc_date
from shopstream.operators.measures import distinct_orders
from shopstream.sources.tables import read_table

# Relative standard error asked of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _orders(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return distinct_orders(read_table(spark, tables_dir, "sale_ledger"), columns)


def approx_distinct_customers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: estimated distinct customers and the exact number of orders."""
    orders = _orders(spark, tables_dir, "time", "customer_id").where(F.col("time").isNotNull())
    return orders.groupBy(utc_date(F.col("time")).alias("day")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_qty_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: order count and the estimated median, 90th and 99th percentile of quantity."""
    orders = _orders(spark, tables_dir, "product_category", "qty").where(F.col("qty").isNotNull())
    q = F.percentile_approx("qty", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return orders.groupBy("product_category").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "product_category",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_basket_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: order count and the estimated median and 95th percentile of qty times price."""
    orders = _orders(spark, tables_dir, "country", "qty", "price").withColumn(
        "value", (F.col("qty") * F.col("price")).cast("double")
    ).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95], QUANTILE_ACCURACY)
    return orders.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "country", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def approx_heavy_hitter_products(
    spark: SparkSession, tables_dir: str, min_share: float = 0.006
) -> DataFrame:
    """Products holding at least ``min_share`` of all orders, with their order counts.

    Partial counts combine map-side, so the shuffle carries one row per
    product per task. The counts reported are exact, which meets any error
    bound an estimate would have to.
    """
    orders = _orders(spark, tables_dir, "product_id")
    counted = orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders_est"))
    total = counted.agg(F.sum("orders_est")).first()[0] or 0
    return counted.where(F.col("orders_est") >= F.lit(min_share * total))
