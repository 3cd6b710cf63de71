"""Sales breakdowns and time series over the loaded sales ledger.

Each job takes a Spark session and the folder that holds the ``sale_ledger``
table and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.calendar import month_start, utc_date
from shopstream.operators.forecast import forecast_counts, full_days
from shopstream.operators.measures import (
    MEASURE_INPUTS,
    distinct_orders,
    line_value,
    order_measures,
    sales_breakdown,
    sales_timeseries,
)
from shopstream.operators.shares import total_orders
from shopstream.schema import AMOUNT_TYPE
from shopstream.session import scratch_path
from shopstream.sources.tables import read_table


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded sales table."""
    return read_table(spark, tables_dir, "sale_ledger")


def sales_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units, revenue of passed payments, failed payments and failure rate overall."""
    return sales_breakdown(ledger(spark, tables_dir))


def sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales measures per customer country exactly as stored."""
    return sales_breakdown(ledger(spark, tables_dir), ["country"])


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales measures per product category exactly as stored."""
    return sales_breakdown(ledger(spark, tables_dir), ["product_category"])


def sales_by_website(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales measures per website; sales without a website form one group."""
    return sales_breakdown(ledger(spark, tables_dir), ["ecommerce_website_name"])


def sales_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales measures per payment type, junk values as their own groups."""
    return sales_breakdown(ledger(spark, tables_dir), ["payment_type"])


def sales_by_failure_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units, value of all outcomes, failed and share of orders per failure reason."""
    orders = distinct_orders(ledger(spark, tables_dir), ["failure_reason", *MEASURE_INPUTS])
    n = total_orders(orders)
    return orders.groupBy("failure_reason").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(line_value()), F.lit(0)).cast(AMOUNT_TYPE).alias("value"),
        F.count_if(~F.col("payment_txn_success")).alias("failed"),
        F.try_divide(F.count(F.lit(1)), F.lit(n)).cast("double").alias("share"),
    )


def sales_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id: the sales measures and the first and last sale time."""
    orders = distinct_orders(ledger(spark, tables_dir), ["customer_id", "time", *MEASURE_INPUTS])
    return orders.groupBy("customer_id").agg(
        *order_measures(),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def daily_sales_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales measures per UTC day that has orders."""
    return sales_timeseries(ledger(spark, tables_dir), "day")


def monthly_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales measures per calendar month and product category."""
    return sales_timeseries(ledger(spark, tables_dir), "month", ["product_category"])


def weekly_sales_by_website(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales measures per ISO week (starting Monday) and website."""
    return sales_timeseries(ledger(spark, tables_dir), "week", ["ecommerce_website_name"])


def sales_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales measures per (country, city) as stored; a missing city is its own group."""
    return sales_breakdown(ledger(spark, tables_dir), ["country", "city"])


def monthly_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month: each payment type's orders and its share of the month's orders.

    The month totals come from a window over the per-(month, type) counts,
    a handful of rows per month.
    """
    orders = distinct_orders(ledger(spark, tables_dir), ["time", "payment_type"]).where(
        F.col("time").isNotNull()
    )
    counted = orders.groupBy(
        month_start(utc_date(F.col("time"))).alias("month"), "payment_type"
    ).agg(F.count(F.lit(1)).alias("orders"))
    per_month = Window.partitionBy("month")
    return counted.select(
        "month",
        "payment_type",
        "orders",
        (F.col("orders") / F.sum("orders").over(per_month)).cast("double").alias("share"),
    )


def website_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product category: each website's orders and share, null website as its own group.

    Shows whether sales of a category spread evenly over the sites that
    sell it, as website assignment intends.
    """
    counted = distinct_orders(
        ledger(spark, tables_dir), ["product_category", "ecommerce_website_name"]
    ).groupBy(
        "product_category", "ecommerce_website_name"
    ).agg(F.count(F.lit(1)).alias("orders"))
    per_category = Window.partitionBy("product_category")
    return counted.select(
        "product_category",
        "ecommerce_website_name",
        "orders",
        (F.col("orders") / F.sum("orders").over(per_category)).cast("double").alias("share"),
    )


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first purchase, how many customers buy again in each later month, and for how much.

    Only paid orders with a time count. Orders are first summed per customer
    and month, so a customer with many orders is a few rows in what follows.
    """
    ledger = read_table(spark, tables_dir, "sale_ledger").where(
        F.col("payment_txn_success") & F.col("time").isNotNull()
    )
    monthly = (
        distinct_orders(ledger, ["customer_id", "time", "qty", "price"])
        .groupBy("customer_id", month_start(utc_date(F.col("time"))).alias("month"))
        .agg(F.sum(line_value()).alias("spent"))
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    per_month = monthly.withColumn("cohort", cohort).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("spent").cast(AMOUNT_TYPE).alias("revenue")
    )
    # All customers of a cohort buy in its first month.
    first = F.when(F.col("month") == F.col("cohort"), F.col("customers"))
    sized = per_month.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort")))
    return sized.select(
        "cohort",
        "month",
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).cast("double").alias("retention"),
        "revenue",
    )


def forecast_daily_sales(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """How many orders each product category will get on each of the ``days`` after the last stored one.

    The last stored day may be incomplete, so nothing is learned from it
    unless it is the only one. The range from ``low`` to ``high`` should hold
    the true number nine times in ten.
    """
    orders = distinct_orders(read_table(spark, tables_dir, "sale_ledger"), ["product_category", "time"])
    dated = orders.where("time is not null").select("product_category", utc_date(F.col("time")).alias("day"))
    first, end = dated.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return spark.createDataFrame([], "day date, product_category string, expected double, low double, high double")
    last = max(first, end - dt.timedelta(1))
    # One row per category and day: written once, as several steps read it.
    path = scratch_path(spark, "daily-orders")
    full_days(dated, "product_category", "day", first, last).write.parquet(path)
    return forecast_counts(spark.read.parquet(path), "product_category", "day", last, end + dt.timedelta(1), days)
