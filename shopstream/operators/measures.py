"""Sales measures per group and per period: the tables behind dashboards.

Every measure is computed once per order. A loaded sales table may hold an
order several times when a load batch was stored twice; those rows are
copies, so keeping one row per ``order_id`` counts every order once. The
de-duplication shuffles on ``order_id`` (uniform, never skewed) and only the
columns a report needs travel through it; the grouping that follows combines
map-side first, so even a group holding a third of all rows costs one small
partial aggregate per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.calendar import iso_week_start, month_start, utc_date
from shopstream.schema import AMOUNT_TYPE


# Columns the order measures read.
MEASURE_INPUTS = ["qty", "price", "payment_txn_success"]


def distinct_orders(sales: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per order of a sales table whose repeated rows are copies.

    ``columns`` names what the caller reads (``order_id`` is always kept);
    the distinct rows over just those columns are one row per order. It
    plans as a hash aggregation that drops copies map-side, before the
    shuffle, and lets the scan read only those columns.
    """
    if columns is None:
        return sales.distinct()
    keep = ["order_id", *[c for c in dict.fromkeys(columns) if c != "order_id"]]
    return sales.select(*keep).distinct()


def line_value() -> Column:
    """Quantity times unit price, exact to the cent."""
    return F.col("qty") * F.col("price")


def passed_value() -> Column:
    """Line value of a sale whose payment passed, else null."""
    return F.when(F.col("payment_txn_success"), line_value())


def order_measures() -> list[Column]:
    """orders, units, revenue, failed and failure_rate over one row per order."""
    orders = F.count(F.lit(1))
    failed = F.count_if(~F.col("payment_txn_success"))
    return [
        orders.alias("orders"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(passed_value()), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue"),
        failed.alias("failed"),
        F.try_divide(failed, orders).cast("double").alias("failure_rate"),
    ]


def sales_breakdown(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The sales measures per group of ``by`` columns; no columns give the run total."""
    orders = distinct_orders(sales, [*by, *MEASURE_INPUTS])
    if not by:
        return orders.agg(*order_measures())
    return orders.groupBy(*by).agg(*order_measures())


_GRAINS = {
    "day": ("day", lambda ts: utc_date(ts)),
    "week": ("week", lambda ts: iso_week_start(utc_date(ts))),
    "month": ("month", lambda ts: month_start(utc_date(ts))),
    "year": ("year", lambda ts: F.trunc(utc_date(ts), "year")),
}


def sales_timeseries(sales: DataFrame, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """The sales measures per UTC day, ISO week (Monday), month or year, and ``by``.

    Sales without a time cannot be placed in a period and are left out.
    """
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {sorted(_GRAINS)}, not {grain!r}")
    label, period = _GRAINS[grain]
    orders = distinct_orders(sales, ["time", *by, *MEASURE_INPUTS]).where(F.col("time").isNotNull())
    return orders.groupBy(period(F.col("time")).alias(label), *by).agg(*order_measures())
