"""Finds runs of failed payments while messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.calendar import epoch_day
from shopstream.operators.codec import earliest_copy, judge_messages, rows_where
from shopstream.operators.measures import line_value
from shopstream.schema import AMOUNT_TYPE
from shopstream.streaming.ingest import ARRIVAL_ORDER, fresh_copies, write_epoch

SITE = "ecommerce_website_name"
PAYMENT = [SITE, "payment_txn_success", "qty", "price"]


def failure_bursts(failed: DataFrame, gap_minutes: int = 30, least: int = 2) -> DataFrame:
    """The longest runs of failed payments of one website, each within ``gap_minutes`` of the one before.

    ``failed`` has the website, ``arrived_at`` and ``lost``, the value lost.
    Runs are first found within each day, which spreads a busy website over
    all tasks; then those that go on over midnight are joined.
    """
    gap = F.lit(gap_minutes * 60_000_000)

    def run_number(keys: list[str], start: str, end: str):
        """Counts the runs along ``start``; a run goes on while the last ``end`` is near enough."""
        order = Window.partitionBy(*keys).orderBy(start)
        apart = F.unix_micros(start) - F.unix_micros(F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)))
        return F.coalesce(apart > gap, F.lit(True)).cast("int"), order

    dated = failed.withColumn("day", epoch_day(F.col("arrived_at")))
    new, order = run_number([SITE, "day"], "arrived_at", "arrived_at")
    runs = dated.withColumn("new", new).withColumn("run", F.sum("new").over(order)).groupBy(SITE, "day", "run")
    runs = runs.agg(F.min("arrived_at").alias("started"), F.max("arrived_at").alias("ended"), F.count("*").alias("failed"), F.sum("lost").alias("lost"))
    new, order = run_number([SITE], "started", "ended")
    bursts = runs.withColumn("new", new).withColumn("burst", F.sum("new").over(order)).groupBy(SITE, "burst")
    return bursts.agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("failed").alias("failed"),
        F.coalesce(F.sum("lost"), F.lit(0)).cast(AMOUNT_TYPE).alias("lost_value"),
    ).where(F.col("failed") >= least).drop("burst")


def start_payments(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start keeping the payment of every valid order of a stream of bus records, by its earliest copy."""

    def process(batch: DataFrame, epoch: int) -> None:
        judged = judge_messages(batch, keep=ARRIVAL_ORDER)
        accepted = rows_where(judged, F.col("reason").isNull()).select("order_id", *ARRIVAL_ORDER, *PAYMENT).persist()
        try:
            write_epoch(fresh_copies(accepted, epoch, out, ["order_id", *PAYMENT]).drop("held"), out, epoch, "order_id")
        finally:
            accepted.unpersist()

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_failure_bursts(spark: SparkSession, out: str, gap_minutes: int = 30) -> DataFrame:
    """All bursts among the payments kept so far, those still going on included."""
    payments = earliest_copy(spark.read.parquet(out), "order_id", ARRIVAL_ORDER, ["arrived_at", *PAYMENT])
    return failure_bursts(payments.where("not payment_txn_success").withColumn("lost", line_value()), gap_minutes)
