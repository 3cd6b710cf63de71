"""Loading chosen days of sales again from the raw messages."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.calendar import utc_date
from shopstream.operators.measures import distinct_orders
from shopstream.plans.stream_jobs import valid_orders
from shopstream.schema import SALE_COLUMNS, SALE_SCHEMA
from shopstream.session import scratch_path
from shopstream.sources.tables import read_table
from shopstream.sources.versions import TableSet

SALES, REMOVED = "sales", "removed"


def serving_tables(spark: SparkSession, path: str, name: str) -> TableSet:
    """The views ``NAME_sales``, one row per order, and ``NAME_removed``, orders that a reload took away."""
    return TableSet(spark, path, name, {SALES: SALE_SCHEMA, REMOVED: SALE_SCHEMA}, {SALES: "order_id"})


def reload_days(tables: TableSet, messages: DataFrame, first: dt.date, last: dt.date, batch: str | None = None) -> bool:
    """Replace what the serving table holds for the UTC days ``first`` to ``last`` by the valid orders of ``messages``.

    Stored orders of these days go, and so do older versions of the reloaded
    orders, whatever their day. Orders that go without being reloaded are kept
    in ``removed``. Readers see all of it at once; only changed orders are
    written. A ``batch`` that is already in is not loaded again.
    """

    def inside(time: str):
        return F.coalesce(utc_date(F.col(time)).between(F.lit(first), F.lit(last)), F.lit(False))

    reloaded = valid_orders(messages).select(*SALE_COLUMNS).where(inside("time")).persist()
    try:
        held, ids = tables.stored(SALES), reloaded.select("order_id")
        marked = held.select("order_id", "commit", "time").join(ids.withColumn("reloaded", F.lit(True)), "order_id", "left")
        gone = marked.where(F.col("reloaded") | inside("time"))
        return tables.commit(
            batch or f"reload {first} to {last}, {uuid.uuid4().hex}",
            {
                SALES: reloaded.sortWithinPartitions("order_id"),
                REMOVED: held.where(inside("time")).join(ids, "order_id", "left_anti").select(*SALE_COLUMNS),
            },
            replaced={SALES: gone.select("order_id", F.col("commit").alias("old_commit"))},
        )
    finally:
        reloaded.unpersist()


def backfill_sale_days(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2020, 8, 31),
    last: dt.date = dt.date(2020, 9, 20),
    name: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Load the sales of some days again from the bus into a serving table that starts with the stored sales; return it."""
    path = path or scratch_path(spark, "backfill")
    tables = serving_tables(spark, path, name or path.rsplit("/", 1)[-1].replace("-", "_"))
    orders = distinct_orders(read_table(spark, tables_dir, "sale_ledger"), SALE_COLUMNS).select(*SALE_COLUMNS)
    tables.commit("stored sales", {SALES: orders.sortWithinPartitions("order_id"), REMOVED: orders.limit(0)})
    reload_days(tables, read_table(spark, tables_dir, "sale_messages"), first, last)
    return spark.table(tables.view(SALES))
