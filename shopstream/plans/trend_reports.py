"""Jobs that locate trends in the loaded sales: lifts, mixes, rankings, fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.calendar import iso_week_start, month_start, utc_date
from shopstream.operators.joins import broadcast_if_small
from shopstream.operators.measures import MEASURE_INPUTS, distinct_orders, passed_value
from shopstream.operators.significance import significant_pairs
from shopstream.operators.trends import (
    all_ordered_pairs,
    change_points,
    lifts_of,
    locate_trends,
    outcome_label,
    pair_counts,
)
from shopstream.operators.rule_learning import combination_counts, learn_rules
from shopstream.operators.rules import validate_rules
from shopstream.schema import AMOUNT_TYPE, PAYMENT_TYPES, RULE_ATTRIBUTES
from shopstream.sources.tables import read_table
from shopstream.plans.synthesis import customers_table, products_table

# Attributes of a sale that trend rules plant patterns in.
TREND_ATTRIBUTES = ["country", "product_category", "payment_type", "outcome"]


def _orders(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return distinct_orders(read_table(spark, tables_dir, "sale_ledger"), columns)


def locate_trends_country_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each country, the three categories it buys most above its share, by lift."""
    orders = _orders(spark, tables_dir, "country", "product_category")
    found = locate_trends(orders, [("country", "product_category")])
    return found.select(
        F.col("setter_value").alias("country"),
        F.col("effect_value").alias("product_category"),
        "n_ab",
        "n_a",
        "n_b",
        "share",
        "lift",
        "rank",
    )


def locate_trends_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top three effect values by lift for every value of every ordered attribute pair."""
    orders = _orders(
        spark, tables_dir, "country", "product_category", "payment_type", "payment_txn_success"
    ).select(
        "country",
        "product_category",
        "payment_type",
        outcome_label(F.col("payment_txn_success")).alias("outcome"),
    )
    return locate_trends(orders, all_ordered_pairs(TREND_ATTRIBUTES))


def payment_failure_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure share per payment type and its lift over the failure share of all orders.

    The overall share comes from a sum over the per-type rows, one per
    payment type, not over the orders.
    """
    per_type = _orders(spark, tables_dir, "payment_type", "payment_txn_success").groupBy(
        "payment_type"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(~F.col("payment_txn_success")).alias("failed"),
    )
    everything = Window.partitionBy()
    overall = F.sum("failed").over(everything) / F.sum("orders").over(everything)
    fail_share = F.col("failed") / F.col("orders")
    return per_type.select(
        "payment_type",
        "orders",
        "failed",
        fail_share.cast("double").alias("fail_share"),
        F.try_divide(fail_share, overall).cast("double").alias("lift"),
    )


def country_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each country's orders split across payment types."""
    pairs = _orders(spark, tables_dir, "country", "payment_type").groupBy(
        "country", "payment_type"
    ).agg(
        F.count(F.lit(1)).alias("orders")
    )
    per_country = Window.partitionBy("country")
    return pairs.select(
        "country",
        "payment_type",
        "orders",
        (F.col("orders") / F.sum("orders").over(per_country)).cast("double").alias("share"),
    )


def top_products_by_revenue(spark: SparkSession, tables_dir: str, top_k: int = 5) -> DataFrame:
    """The products with the highest revenue in each category, ties by product id."""
    columns = ["product_category", "product_id", *MEASURE_INPUTS]
    per_product = _orders(spark, tables_dir, *columns).groupBy("product_category", "product_id").agg(
        F.coalesce(F.sum(passed_value()), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )
    ranked = Window.partitionBy("product_category").orderBy(
        F.col("revenue").desc(), F.col("product_id").asc()
    )
    return (
        per_product.withColumn("rank", F.row_number().over(ranked).cast("int"))
        .where(F.col("rank") <= top_k)
        .select("product_category", "product_id", "revenue", "orders", "rank")
    )


def monthly_lift_drift(spark: SparkSession, tables_dir: str, min_support: int = 5) -> DataFrame:
    """Monthly lift of each country and category pair against its lift over the whole period."""
    orders = (
        _orders(spark, tables_dir, "time", "country", "product_category")
        .where(
            F.col("time").isNotNull()
            & F.col("country").isNotNull()
            & F.col("product_category").isNotNull()
        )
        .select(
            month_start(utc_date(F.col("time"))).alias("month"), "country", "product_category"
        )
    )
    pair = [("country", "product_category")]
    counts = pair_counts(orders, pair, ["month"])
    monthly = lifts_of(counts, ["month"]).where(F.col("n_ab") >= min_support)
    summed = counts.groupBy("setter", "effect", "setter_value", "effect_value").agg(F.sum("n_ab").alias("n_ab"))
    overall = lifts_of(summed).select("setter_value", "effect_value", F.col("lift").alias("overall_lift"))
    return monthly.join(overall, ["setter_value", "effect_value"]).select(
        "month",
        F.col("setter_value").alias("country"),
        F.col("effect_value").alias("product_category"),
        "n_ab",
        "lift",
        "overall_lift",
        (F.col("lift") - F.col("overall_lift")).alias("change"),
    )


def daily_revenue_trend_fit(
    spark: SparkSession, tables_dir: str, origin: str = "2020-01-01"
) -> DataFrame:
    """Least-squares line through each category's daily revenue; x counts days from ``origin``."""
    daily = (
        _orders(spark, tables_dir, "product_category", "time", *MEASURE_INPUTS)
        .where(F.col("time").isNotNull())
        .groupBy("product_category", utc_date(F.col("time")).alias("day"))
        .agg(F.coalesce(F.sum(passed_value()), F.lit(0)).cast("double").alias("y"))
        .withColumn("x", F.datediff(F.col("day"), F.to_date(F.lit(origin))).cast("double"))
    )
    return daily.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )


def usable_rule_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend rules that pass validation."""
    rules = read_table(spark, tables_dir, "trend_rules")
    checked = validate_rules(
        rules, customers_table(spark, tables_dir), products_table(spark, tables_dir)
    )
    return rules.join(checked.where("valid").select("rule_id"), "rule_id")


def count_rule_orders(orders: DataFrame, rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per rule and ``by`` group: orders matching its setter, its effect too, its effect, and all.

    The orders are counted per (group, country, category, payment type,
    outcome) first: a cell table bounded by the attribute domains, not by the
    number of orders. Each cell is unpacked into its four (attribute, value)
    entries and joined once, on the attribute, to the rules in three roles
    (setter, effect, and every order); the rules are broadcast after a size
    check. One aggregation then yields all four counts.
    """
    cells = orders.groupBy(
        *by,
        "country",
        "product_category",
        "payment_type",
        outcome_label(F.col("payment_txn_success")).alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("n"))
    values = F.create_map(
        F.lit("customer"),
        F.col("country"),
        F.lit("product"),
        F.col("product_category"),
        F.lit("payment"),
        F.col("payment_type"),
        F.lit("outcome"),
        F.col("outcome"),
    )
    entries = cells.select(*by, "n", values.alias("values")).select(
        *by, "n", "values", F.explode("values").alias("attribute", "value")
    )
    # Every cell has a customer entry, so the "all" role counts each order once.
    role_list = F.array(
        F.struct(
            F.lit("setter").alias("role"),
            F.col("setter").alias("r_attribute"),
            F.col("setter_value").alias("r_value"),
        ),
        F.struct(
            F.lit("effect").alias("role"),
            F.col("effect").alias("r_attribute"),
            F.col("effect_value").alias("r_value"),
        ),
        F.struct(
            F.lit("all").alias("role"),
            F.lit("customer").alias("r_attribute"),
            F.lit(None).cast("string").alias("r_value"),
        ),
    )
    chosen = rules.select("rule_id", "setter", "setter_value", "effect", "effect_value")
    roles = broadcast_if_small(chosen.select("*", F.inline(role_list)))
    matched = entries.join(
        roles,
        (F.col("attribute") == F.col("r_attribute"))
        & ((F.col("role") == "all") | (F.col("value") == F.col("r_value"))),
    )
    as_setter = F.col("role") == "setter"
    effect_holds = F.col("values")[F.col("effect")] == F.col("effect_value")

    def orders_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))

    return matched.groupBy("rule_id", *by).agg(
        orders_where(as_setter).alias("setter_orders"),
        orders_where(as_setter & effect_holds).alias("effect_orders"),
        orders_where(F.col("role") == "effect").alias("all_effect_orders"),
        orders_where(F.col("role") == "all").alias("all_orders"),
    )


def rule_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable trend rule and ISO week: how often its effect holds where its setter holds.

    ``setter_orders`` counts the week's orders whose setter attribute has the
    setter value, ``effect_orders`` those of them whose effect attribute also
    has the effect value; ``share`` is their ratio and ``week_share`` the
    effect value's share of all the week's orders, so ``lift`` above 1 means
    the rule's pattern shows that week. Values match as exact text.
    """
    orders = _orders(
        spark, tables_dir, "time", "country", "product_category", "payment_type", "payment_txn_success"
    ).where(F.col("time").isNotNull())
    weekly = orders.withColumn("week", iso_week_start(utc_date(F.col("time"))))
    counted = count_rule_orders(weekly, usable_rule_rows(spark, tables_dir), by=["week"])
    share = F.col("effect_orders") / F.col("setter_orders")
    week_share = F.col("all_effect_orders") / F.col("all_orders")
    return counted.where(F.col("setter_orders") > 0).select(
        F.col("rule_id").cast("int").alias("rule_id"),
        "week",
        F.col("setter_orders").cast("long").alias("setter_orders"),
        F.col("effect_orders").cast("long").alias("effect_orders"),
        share.cast("double").alias("share"),
        week_share.cast("double").alias("week_share"),
        F.try_divide(share, week_share).cast("double").alias("lift"),
    )


def significant_trends(spark: SparkSession, tables_dir: str, false_share: float = 0.05) -> DataFrame:
    """Pairs of country, category, payment type and outcome that occur together more often than chance explains.

    About ``false_share`` of the pairs listed are there by chance, at most.
    """
    attributes = ["country", "product_category", "payment_type"]
    orders = distinct_orders(read_table(spark, tables_dir, "sale_ledger"), [*attributes, "payment_txn_success"])
    orders = orders.withColumn("outcome", outcome_label(F.col("payment_txn_success")))
    return significant_pairs(orders, [*attributes, "outcome"], false_share)


def trend_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of sale values, the day on which one's share of the other's orders most likely changed."""
    orders = _orders(spark, tables_dir, "time", "country", "product_category", "payment_type", "payment_txn_success")
    dated = orders.where("time is not null").withColumn("day", utc_date(F.col("time")))
    labelled = dated.withColumn("outcome", outcome_label(F.col("payment_txn_success")))
    return change_points(labelled, all_ordered_pairs(TREND_ATTRIBUTES))


def learn_trend_rules(spark: SparkSession, tables_dir: str, bulk_share: float = 0.02) -> DataFrame:
    """The trend rules that the stored sales were generated with, ready for a new generation run.

    Junk payment types are left out, and so are bulk buyers, customers with
    more than ``bulk_share`` of the orders and at least 50: what they buy
    tells about them, not about a rule.
    """
    columns = ["customer_id", "country", "product_category", "payment_type", "payment_txn_success"]
    orders = distinct_orders(read_table(spark, tables_dir, "sale_ledger"), columns)
    per_customer = orders.groupBy("customer_id").agg(F.count("*").alias("n"))
    total = per_customer.agg(F.sum("n")).first()[0] or 0
    # At most 1 / bulk_share customers, so this side is always small.
    bulk = per_customer.where(F.col("n") > max(bulk_share * total, 49)).select("customer_id")
    usual = orders.join(F.broadcast(bulk), "customer_id", "left_anti").select(
        F.col("country").alias("customer"),
        F.col("product_category").alias("product"),
        F.when(F.col("payment_type").isin(*PAYMENT_TYPES), F.col("payment_type")).alias("payment"),
        outcome_label(F.col("payment_txn_success")).alias("outcome"),
    )
    found = learn_rules(combination_counts(usual, RULE_ATTRIBUTES), RULE_ATTRIBUTES)
    schema = "rule_id int, setter string, setter_value string, effect string, effect_value string, percent int"
    return spark.createDataFrame([(i, *rule) for i, rule in enumerate(found)], schema)
