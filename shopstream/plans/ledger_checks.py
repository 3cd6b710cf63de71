"""Integrity and quality checks over the loaded sales ledger.

These jobs find what went wrong on the way into the serving table: broken
quality rules, repeated load batches, references to unknown customers or
products, prices that differ from the list price, websites that do not sell
the category, inconsistent transaction ids and skewed customers.

Joins against small or low-cardinality sides are broadcast after a size
check, so the orders are not shuffled; joins against large dimensions are
left to the planner, with adaptive execution splitting the partitions of a
hot key (one customer can hold a tenth of all sales) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.calendar import epoch_day, utc_date
from shopstream.functions.quality import bad_payment_type, junk_product_name, ledger_rule_tests
from shopstream.operators.joins import broadcast_if_small
from shopstream.operators.measures import distinct_orders, line_value
from shopstream.operators.quality import rule_counts, split_by_quality, tag_quality
from shopstream.operators.shares import total_orders
from shopstream.schema import AMOUNT_TYPE, SALE_COLUMNS
from shopstream.session import scratch_path
from shopstream.sources.serving import ORDERS, append_batch, replace_table, serving_table
from shopstream.sources.tables import read_table
from shopstream.sources.versions import TableSet


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sale_ledger")


def write_quality_split(tagged: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write clean rows and rejected rows (with their rule list) as two tables in one pass.

    One write partitioned by cleanliness produces both tables; the clean
    table drops the empty rule list.
    """
    flagged = tagged.withColumn("is_clean", F.size("broken_rules") == 0)
    flagged.write.mode("overwrite").partitionBy("is_clean").parquet(out_dir)
    return f"{out_dir}/is_clean=true", f"{out_dir}/is_clean=false"


def _read_tagged(spark: SparkSession, out_dir: str, tagged: DataFrame | None = None) -> DataFrame:
    """What ``write_quality_split`` wrote; where that may be no row, and so no file, ``tagged`` tells the columns."""
    reader = spark.read if tagged is None else spark.read.schema(tagged.withColumn("is_clean", F.lit("")).schema)
    return reader.parquet(out_dir)


def read_quality_split(spark: SparkSession, out_dir: str, tagged: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The clean and the rejected rows written by ``write_quality_split``."""
    both = _read_tagged(spark, out_dir, tagged)
    is_clean = F.col("is_clean").cast("string") == "true"
    clean = both.where(is_clean).drop("is_clean", "broken_rules")
    rejected = both.where(~is_clean).drop("is_clean")
    return clean, rejected


def check_sale_quality(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count orders breaking each quality rule; write clean and rejected orders apart.

    The ledger is read once, into the two tables; the counts come from the
    rule lists of the written rows.
    """
    out_dir = out_dir or scratch_path(spark, "quality")
    tagged = tag_quality(distinct_orders(_ledger(spark, tables_dir), SALE_COLUMNS))
    write_quality_split(tagged, out_dir)
    names = [name for name, _ in ledger_rule_tests()]
    written = _read_tagged(spark, out_dir, tagged).select("broken_rules")
    counted = written.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.array_contains("broken_rules", name)).alias(name) for name in names],
    )
    per_rule = counted.unpivot(
        ids=["_n"], values=names, variableColumnName="rule", valueColumnName="broken"
    )
    return per_rule.select(
        "rule", "broken", F.try_divide(F.col("broken"), F.col("_n")).cast("double").alias("share")
    )


def one_row_per_order(sales: DataFrame) -> DataFrame:
    """One row per order; fails if two rows of an order differ in any column.

    The least and greatest whole row of each order are compared in one
    aggregation on the order id.
    """
    row = F.struct(*[F.col(c) for c in SALE_COLUMNS])
    per_order = sales.groupBy("order_id").agg(
        F.min(row).alias("lo"), F.max(row).alias("hi")
    )
    checked = per_order.select(
        F.when(
            F.col("lo").eqNullSafe(F.col("hi")),
            F.col("lo"),
        )
        .otherwise(
            F.raise_error(
                F.concat(F.lit("order stored with differing rows: "), F.col("order_id").cast("string"))
            )
        )
        .alias("r")
    ).select("r.*")
    return checked


def repair_serving_table(serving: TableSet, batch: str) -> bool:
    """Keep exactly one row per order of a serving table, switched in one step.

    Fails, changing nothing, if copies of an order differ. ``batch`` names this
    repair: a name used before changes nothing and returns false.
    """
    return serving.commit(batch, restated={ORDERS: one_row_per_order(serving.stored(ORDERS))})


def dedupe_ledger(spark: SparkSession, tables_dir: str, path: str | None = None, name: str | None = None) -> DataFrame:
    """Repair a serving table that holds the stored sales with all their repeats, in place; return it."""
    path = path or scratch_path(spark, "repaired_ledger")
    serving = serving_table(spark, path, name or path.rsplit("/", 1)[-1].replace("-", "_"))
    append_batch(_ledger(spark, tables_dir).select(*SALE_COLUMNS), serving, "stored sales")
    repair_serving_table(serving, "one row per order")
    return spark.table(serving.view(ORDERS))


def repair_ledger_table(spark: SparkSession, table: str, base_path: str) -> DataFrame:
    """Replace a catalog sales table with its repaired version, one row per order.

    The repaired rows are written as a new version before the table is
    repointed, so the table is never left half written.
    """
    replace_table(one_row_per_order(spark.table(table)), table, base_path)
    return spark.table(table)


def _missing_ids(ids: DataFrame, dimension: DataFrame, key: str, flag: str) -> DataFrame:
    """The distinct ``key`` values of ``ids`` that ``dimension`` lacks, flagged."""
    return (
        ids.select(key)
        .distinct()
        .join(dimension.select(key), key, "left_anti")
        .withColumn(flag, F.lit(True))
    )


def unknown_dimension_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders naming a customer or a product that the dimension tables lack.

    The missing ids are found among the distinct ids first (an aggregation
    that collapses a hot customer map-side), then attached to the orders.
    The missing ids are few, so they are broadcast after a count and the
    orders are not shuffled for the join.
    """
    orders = distinct_orders(_ledger(spark, tables_dir), ["customer_id", "product_id"])
    customers = read_table(spark, tables_dir, "customer_master")
    products = read_table(spark, tables_dir, "product_master")
    missing_c = broadcast_if_small(_missing_ids(orders, customers, "customer_id", "missing_customer"))
    missing_p = broadcast_if_small(_missing_ids(orders, products, "product_id", "missing_product"))
    joined = orders.join(missing_c, "customer_id", "left").join(missing_p, "product_id", "left")
    return joined.select(
        "order_id",
        "customer_id",
        "product_id",
        F.coalesce(F.col("missing_customer"), F.lit(False)).alias("missing_customer"),
        F.coalesce(F.col("missing_product"), F.lit(False)).alias("missing_product"),
    ).where(F.col("missing_customer") | F.col("missing_product"))


def price_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose unit price differs from the product's list price."""
    orders = distinct_orders(_ledger(spark, tables_dir), ["product_id", "price"])
    products = read_table(spark, tables_dir, "product_master").select(
        "product_id", F.col("price").alias("list_price")
    )
    return (
        orders.join(products, "product_id")
        .where(~F.col("price").eqNullSafe(F.col("list_price")))
        .select(
            "order_id",
            "product_id",
            "price",
            "list_price",
            (F.col("price") - F.col("list_price")).cast("decimal(13,2)").alias("diff"),
        )
    )


def selling_sites(catalogue: DataFrame) -> DataFrame:
    """The (website, category) pairs of a site catalogue, each once."""
    return (
        catalogue.select("website", F.explode("categories").alias("category"))
        .where(F.col("category").isNotNull())
        .distinct()
    )


def website_category_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a website that does not sell their category, or none though one does."""
    orders = distinct_orders(
        _ledger(spark, tables_dir), ["product_category", "ecommerce_website_name"]
    )
    sells = selling_sites(read_table(spark, tables_dir, "site_catalogue"))
    pairs = sells.select(
        F.col("website").alias("ecommerce_website_name"),
        F.col("category").alias("product_category"),
        F.lit(True).alias("sells"),
    )
    sold = sells.select(F.col("category").alias("product_category")).distinct().withColumn(
        "has_site", F.lit(True)
    )
    # Both sides are keyed on a handful of categories; a shuffle join would
    # put each category's orders in one task, so they are broadcast.
    joined = orders.join(
        broadcast_if_small(pairs), ["ecommerce_website_name", "product_category"], "left"
    ).join(broadcast_if_small(sold), "product_category", "left")
    problem = F.when(
        F.col("ecommerce_website_name").isNotNull() & F.col("sells").isNull(), "wrong_site"
    ).when(F.col("ecommerce_website_name").isNull() & F.col("has_site").isNotNull(), "missing_site")
    return joined.select(
        "order_id", "product_category", "ecommerce_website_name", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def expected_txn_id(order_id: str = "order_id", time: str = "time"):
    """Order id text followed by the epoch day of the sale's UTC date; null without a time."""
    return F.concat(F.col(order_id).cast("string"), epoch_day(F.col(time)).cast("string"))


def payment_txn_id_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose transaction id is not order id plus epoch day, or is shared with another order.

    Shared ids come from a count per id that combines map-side, so even an
    id shared by a large part of the orders costs one partial row per task;
    the shared ids are few and are broadcast back after a size check.
    """
    orders = distinct_orders(_ledger(spark, tables_dir), ["payment_txn_id", "time"]).select(
        "order_id", "payment_txn_id", expected_txn_id().alias("expected")
    )
    shared = (
        orders.where(F.col("payment_txn_id").isNotNull())
        .groupBy("payment_txn_id")
        .agg(F.count(F.lit(1)).alias("_sharing"))
        .where(F.col("_sharing") > 1)
        .select("payment_txn_id", F.lit(True).alias("_shared"))
    )
    flagged = orders.join(broadcast_if_small(shared), "payment_txn_id", "left")
    wrong = F.col("expected").isNotNull() & ~F.col("payment_txn_id").eqNullSafe(F.col("expected"))
    problem = F.when(wrong, "wrong_id").when(F.col("_shared").isNotNull(), "shared_id")
    return flagged.select("order_id", "payment_txn_id", "expected", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def hot_customer_report(
    spark: SparkSession, tables_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Customers holding at least ``min_share`` of all orders, with their name."""
    orders = distinct_orders(_ledger(spark, tables_dir), ["customer_id"])
    n = total_orders(orders)
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    hot = per_customer.where(F.col("orders") >= F.lit(min_share * n))
    names = read_table(spark, tables_dir, "customer_master").select("customer_id", "customer_name")
    # At most 1 / min_share customers can hold min_share of the orders each,
    # so the hot set is broadcast and the customer table is only scanned.
    known = names.join(F.broadcast(hot.select("customer_id")), "customer_id")
    named = hot.join(F.broadcast(known), "customer_id", "left")
    return named.select(
        "customer_id",
        "customer_name",
        "orders",
        F.try_divide(F.col("orders"), F.lit(n)).cast("double").alias("share"),
    )


def junk_values_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and quality rule: orders breaking it, all orders that day, and the share."""
    rule_inputs = ["payment_type", "qty", "product_name", "time", "payment_txn_success", "failure_reason"]
    orders = distinct_orders(_ledger(spark, tables_dir), rule_inputs).where(F.col("time").isNotNull())
    tests = [(name, broken) for name, broken in ledger_rule_tests() if name != "null_time"]
    counted = rule_counts(
        orders.withColumn("day", utc_date(F.col("time"))), tests, by=["day"]
    ).where(F.col("broken") > 0)
    return counted.select(
        "day",
        "rule",
        "broken",
        "orders",
        (F.col("broken") / F.col("orders")).cast("double").alias("share"),
    )


def refund_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose payment passed although the product or payment type is junk.

    Money was taken for a sale that names no real product or payment
    method, so these orders are listed for manual review (and possibly a
    refund) before revenue is reported. ``problems`` names the broken rules,
    ``amount`` is what was charged. One row per order; the scan reads only
    the listed columns and the filter runs before the copies are dropped.
    """
    columns = [
        "customer_id",
        "product_id",
        "product_name",
        "payment_type",
        "qty",
        "price",
        "time",
        "payment_txn_success",
    ]
    junk = [
        ("bad_payment_type", bad_payment_type(F.col("payment_type"))),
        ("junk_product_name", junk_product_name(F.col("product_name"))),
    ]
    passed = F.coalesce(F.col("payment_txn_success"), F.lit(False))
    any_junk = junk[0][1] | junk[1][1]
    candidates = distinct_orders(_ledger(spark, tables_dir).where(passed & any_junk), columns)
    problems = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in junk]))
    return candidates.select(
        "order_id",
        "customer_id",
        "product_id",
        "product_name",
        "payment_type",
        "qty",
        "price",
        "time",
        line_value().cast(AMOUNT_TYPE).alias("amount"),
        problems.alias("problems"),
    )


def repair_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Restore the values of an orders table that can be told from others; ``repaired`` names them.

    - A product name without a letter or digit becomes the product table's.
    - A missing time becomes midnight of the day in the transaction id.
    - A country loses outer spaces, and spellings that differ only in case
      become the one that most orders hold (ties: the first in code-point order).
    """
    named = orders.join(
        products.select("product_id", F.col("product_name").alias("_listed_name")), "product_id", "left"
    ).withColumn("_country", F.trim("country"))
    spellings = named.where(F.col("_country").isNotNull()).groupBy("_country").agg(F.count(F.lit(1)).alias("n"))
    usual = spellings.groupBy(F.lower("_country").alias("_lower")).agg(
        F.min(F.struct(-F.col("n"), "_country"))["_country"].alias("_usual")
    )
    joined = named.withColumn("_lower", F.lower("_country")).join(broadcast_if_small(usual), "_lower", "left")

    order_id, txn = F.col("order_id").cast("string"), F.col("payment_txn_id")
    day = F.right(txn, F.lit(5))
    dated = (txn == F.concat(order_id, day)) & day.rlike(r"^[0-9]{5}\z")
    restored = {
        "product_name": F.when(
            junk_product_name(F.col("product_name")), F.coalesce("_listed_name", "product_name")
        ).otherwise(F.col("product_name")),
        "time": F.coalesce("time", F.when(dated, F.timestamp_seconds(day.try_cast("bigint") * 86_400))),
        "country": F.col("_usual"),
    }
    changed = [
        F.when(~F.col(c).eqNullSafe(restored[c]), F.lit(c)) for c in SALE_COLUMNS if c in restored
    ]
    return joined.select(
        *[restored.get(c, F.col(c)).alias(c) for c in SALE_COLUMNS],
        F.array_compact(F.array(*changed)).alias("repaired"),
    )


def clean_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored sales as a table fit for analysis: repaired, and without orders that stay bad.

    Those are written beside the clean table, with the rules they break.
    """
    out_dir = out_dir or scratch_path(spark, "clean-sales")
    orders = distinct_orders(_ledger(spark, tables_dir), SALE_COLUMNS)
    repaired = repair_sales(orders, read_table(spark, tables_dir, "product_master"))
    tagged = tag_quality(repaired)
    write_quality_split(tagged, out_dir)
    return read_quality_split(spark, out_dir, tagged)[0]
