"""Shares of a whole: totals needed to turn counts into fractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def total_orders(orders: DataFrame) -> int:
    """The number of rows of a one-row-per-order table, as a driver-side scalar.

    Shares of all orders need this one number; fetching it as a scalar keeps
    the share a literal in the plan instead of a global window that would
    pull every group into a single task.
    """
    return int(orders.agg(F.count(F.lit(1)).alias("n")).first()["n"])
