"""Keeps the serving table and the daily figures behind sales graphs current while messages stream in.

A micro-batch adds the orders that the serving table lacks, and restates the
figures with what these change; both become visible in one step. A batch that
is tried again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.calendar import utc_date
from shopstream.operators.codec import earliest_copy, judge_messages, rows_where
from shopstream.operators.measures import MEASURE_INPUTS, distinct_orders, passed_value
from shopstream.schema import AMOUNT_TYPE, SALE_COLUMNS, SALE_SCHEMA
from shopstream.sources.versions import TableSet
from shopstream.streaming.ingest import ARRIVAL_ORDER

BREAKDOWNS = ["country", "product_category", "ecommerce_website_name", "payment_type", "failure_reason"]
COUNTED = ["time", *BREAKDOWNS, *MEASURE_INPUTS]
SALES, FIGURES = "sales", "daily_figures"

FIGURE_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("breakdown", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", AMOUNT_TYPE),
        T.StructField("failed", T.LongType()),
    ]
)
AMOUNTS = ["orders", "units", "revenue", "failed"]


def _summed(figures: DataFrame, by: list[str]) -> DataFrame:
    """The amounts added up per group."""
    types = {name: FIGURE_SCHEMA[name].dataType for name in AMOUNTS}
    return figures.groupBy(*by).agg(*(F.sum(name).cast(types[name]).alias(name) for name in AMOUNTS))


def daily_figures(orders: DataFrame) -> DataFrame:
    """Orders, units, revenue and failed payments per UTC day: in total, and by each value of ``BREAKDOWNS``.

    ``orders`` holds ``COUNTED`` and ``sign``: 1 for an order that counts, -1
    for one that no longer does. Orders alike in day and values are added up
    before each of them becomes one row per breakdown.
    """
    sign = F.col("sign")
    amounts = orders.select(
        utc_date(F.col("time")).alias("day"),
        *BREAKDOWNS,
        sign.cast("bigint").alias("orders"),
        (sign * F.coalesce("qty", F.lit(0))).cast("bigint").alias("units"),
        (sign * F.coalesce(passed_value(), F.lit(0))).cast(AMOUNT_TYPE).alias("revenue"),
        F.when(~F.col("payment_txn_success"), sign).otherwise(0).cast("bigint").alias("failed"),
    )
    alike = amounts.groupBy("day", *BREAKDOWNS).agg(*(F.sum(name).alias(name) for name in AMOUNTS))
    each = [F.struct(F.lit(name).alias("breakdown"), F.col(name).alias("value")) for name in BREAKDOWNS]
    total = F.struct(F.lit("total").alias("breakdown"), F.lit(None).cast("string").alias("value"))
    return _summed(alike.select("day", *AMOUNTS, F.inline(F.array(total, *each))), ["day", "breakdown", "value"])


class SalesDashboard:
    """The views ``NAME_sales``, one row per order, and ``NAME_daily_figures``, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.path = path.rstrip("/")
        self.tables = TableSet(spark, self.path, name, {SALES: SALE_SCHEMA, FIGURES: FIGURE_SCHEMA}, {SALES: "order_id"})

    def load(self, sales: DataFrame) -> bool:
        """Start with stored sales, whose repeated rows are copies; messages never replace these orders."""
        orders = distinct_orders(sales, SALE_COLUMNS).select(*SALE_COLUMNS)
        unsent = [F.lit(None).cast(t).alias(c) for c, t in zip(ARRIVAL_ORDER, ["timestamp", "string", "int", "bigint"])]
        added = orders.select("*", *unsent).sortWithinPartitions("order_id")
        return self.tables.commit(
            "stored sales",
            {SALES: added},
            {FIGURES: lambda written: daily_figures(written[SALES].select(*COUNTED, F.lit(1).alias("sign")))},
        )

    def add(self, messages: DataFrame, batch: str) -> bool:
        """Add the valid orders of a batch of bus records that the serving table lacks.

        An order that came by an earlier batch is replaced if this one has an
        older copy of it, so the batches do not matter. Sorted files let the
        search for known orders skip those outside the batch's range of ids.
        """
        judged = judge_messages(messages, keep=ARRIVAL_ORDER)
        sent = earliest_copy(rows_where(judged, F.col("reason").isNull()), "order_id", ARRIVAL_ORDER, [*SALE_COLUMNS, *ARRIVAL_ORDER])
        sent = sent.persist()
        try:
            low, high = sent.agg(F.min("order_id"), F.max("order_id")).first()
            known = self.tables.stored(SALES).where(F.col("order_id").between(low, high)) if low is not None else self.tables.stored(SALES).limit(0)
            held = known.select("order_id", F.struct("commit", *ARRIVAL_ORDER, *COUNTED).alias("held"))
            older = F.struct(*ARRIVAL_ORDER) < F.struct(*(F.col(f"held.{c}") for c in ARRIVAL_ORDER))
            wanted = F.col("held").isNull() | (F.col("held.arrived_at").isNotNull() & older)
            fresh = sent.join(held, "order_id", "left").where(wanted).persist()
            try:
                gone = fresh.where("held is not null")
                signed = fresh.select(*COUNTED, F.lit(1).alias("sign")).union(gone.select(*(F.col(f"held.{c}") for c in COUNTED), F.lit(-1)))
                figures = self.tables.stored(FIGURES).select(*FIGURE_SCHEMA.names).union(daily_figures(signed))
                added = fresh.select(*SALE_COLUMNS, *ARRIVAL_ORDER).sortWithinPartitions("order_id")
                replaced = gone.select("order_id", F.col("held.commit").alias("old_commit"))
                return self.tables.commit(
                    batch,
                    {SALES: added},
                    {FIGURES: _summed(figures, ["day", "breakdown", "value"]).where("orders > 0")},
                    {} if replaced.isEmpty() else {SALES: replaced},
                )
            finally:
                fresh.unpersist()
        finally:
            sent.unpersist()

    def start(self, stream: DataFrame, trigger: dict | None = None):
        """Start adding a stream of bus records; its progress is kept beside the tables."""
        return (
            stream.writeStream.foreachBatch(lambda batch, epoch: self.add(batch, f"epoch {epoch}"))
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
