"""Building blocks of synthetic sales: the order spine and seeded per-order draws.

Every draw is a hash of (seed, tag, order key), so the same seed gives the
same rows whatever the partitioning, and the work is a narrow projection
that fuses into one code-generated stage.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.draws import chance, percent_draw, uniform_index, weighted_choice
from shopstream.schema import FAILURE_REASONS, JUNK_TEXT

# Quantity bands as (weight, low, high): half the orders buy 1-30 units,
# 35% buy 31-65 and 15% buy 66-100.
DEFAULT_QTY_BANDS = [(50, 1, 30), (35, 31, 65), (15, 66, 100)]

# Default planted faults as (field, percent): at most one per row.
DEFAULT_FAULTS = [("payment_type", 2), ("qty", 2), ("product_name", 1)]

DEFAULT_FAIL_PERCENT = 6

# Orders per spine partition; keeps each synthesis task a bounded size.
ORDERS_PER_PARTITION = 2_000_000


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def order_spine(
    spark: SparkSession, start: str | dt.date, end: str | dt.date, min_rows: int
) -> DataFrame:
    """One row per order: ``order_id`` from 0 and its sale date ``time``.

    Dates run over ``[start, end)``, each with ``ceil(min_rows / days)``
    orders, numbered day by day. The ids are generated on the executors in
    at least one partition per core and at most ``ORDERS_PER_PARTITION``
    orders per partition.
    """
    first, last = _as_date(start), _as_date(end)
    days = (last - first).days
    if days <= 0:
        raise ValueError(f"end {last} must come after start {first}")
    if min_rows < 0:
        raise ValueError("min_rows must not be negative")
    per_day = max(1, math.ceil(min_rows / days))
    total = days * per_day
    slices = max(spark.sparkContext.defaultParallelism, math.ceil(total / ORDERS_PER_PARTITION))
    ids = spark.range(0, total, 1, slices).withColumnRenamed("id", "order_id")
    day = F.date_add(F.lit(first), (F.col("order_id") / F.lit(per_day)).cast("int"))
    return ids.withColumn("time", day)


def assign_category(
    df: DataFrame,
    name: str,
    values: Sequence[str],
    weights: Sequence[int] | None = None,
    *,
    key: str,
    seed: int,
) -> DataFrame:
    """Add a column drawn from ``values``, evenly or by integer ``weights``."""
    return df.withColumn(name, weighted_choice(seed, name, key, list(values), weights))


def banded_int(
    bands: Sequence[tuple[int, int, int]], *, key: str, seed: int, tag: str
) -> Column:
    """Pick a band (weight, low, high) by weight, then an integer evenly inside it."""
    if not bands:
        raise ValueError("at least one band is needed")
    for weight, low, high in bands:
        if weight < 0 or high < low:
            raise ValueError(f"bad band {(weight, low, high)}")
    band = weighted_choice(seed, f"{tag}:band", key, list(range(len(bands))), [b[0] for b in bands])
    value = None
    for i, (_, low, high) in enumerate(bands):
        inside = F.lit(low) + uniform_index(seed, f"{tag}:value", key, high - low + 1)
        value = F.when(band == i, inside) if value is None else value.when(band == i, inside)
    return value.cast("int")


def assign_banded_int(
    df: DataFrame,
    name: str,
    bands: Sequence[tuple[int, int, int]] = DEFAULT_QTY_BANDS,
    *,
    key: str,
    seed: int,
) -> DataFrame:
    """Add an integer column: a band chosen by weight, then a value evenly inside it."""
    return df.withColumn(name, banded_int(bands, key=key, seed=seed, tag=name))


def outcome_draw(fail_percent: float, *, key: str, seed: int) -> Column:
    """The outcome of a payment, ``fail`` with chance fail_percent / 100, else ``pass``."""
    failed = chance(seed, "outcome", key, fail_percent / 100.0)
    return F.when(failed, F.lit("fail")).otherwise(F.lit("pass"))


def settle_payments(
    df: DataFrame,
    outcome: Column,
    reasons: Sequence[str] = FAILURE_REASONS,
    *,
    key: str,
    seed: int,
) -> DataFrame:
    """Turn a pass/fail outcome into ``payment_txn_success`` and ``failure_reason``.

    A failed payment gets one of ``reasons`` evenly; a passed one the empty
    reason (not null).
    """
    failed = outcome == F.lit("fail")
    reason = weighted_choice(seed, "failure_reason", key, list(reasons))
    return df.withColumns(
        {
            "payment_txn_success": ~failed,
            "failure_reason": F.when(failed, reason).otherwise(F.lit("")),
        }
    )


def inject_faults(
    df: DataFrame,
    faults: Sequence[tuple[str, int]] = DEFAULT_FAULTS,
    *,
    key: str,
    seed: int,
    fault_column: str | None = "fault",
) -> DataFrame:
    """Corrupt at most one field per row, each field with its percent of the rows.

    Text fields become the junk marker and numbers become 0. One shared draw
    in [0, 100) is cut into disjoint ranges, so no row gets two faults. With
    ``fault_column`` the name of the changed field is kept, null if none.
    """
    if sum(p for _, p in faults) > 100 or any(p < 0 for _, p in faults):
        raise ValueError("fault percents must be non-negative and sum to at most 100")
    u = percent_draw(seed, "fault", key)
    which = None
    low = 0
    for field, percent in faults:
        if percent == 0:
            continue
        cond = (u >= low) & (u < low + percent)
        which = F.when(cond, F.lit(field)) if which is None else which.when(cond, F.lit(field))
        low += percent
    which = which if which is not None else F.lit(None).cast("string")
    out = df.withColumn("_fault", which)
    changes = {}
    for field, _ in faults:
        junk = F.lit(JUNK_TEXT) if dict(df.dtypes)[field] == "string" else F.lit(0)
        changes[field] = F.when(F.col("_fault") == field, junk.cast(dict(df.dtypes)[field])).otherwise(
            F.col(field)
        )
    out = out.withColumns(changes)
    if fault_column:
        return out.withColumnRenamed("_fault", fault_column)
    return out.drop("_fault")


def truncate_price(price: Column) -> Column:
    """A price cut (never rounded) to two decimals, as decimal(12,2)."""
    text = price.cast("string")
    cut = F.regexp_extract(text, r"^(-?\d+(\.\d{1,2})?)", 1)
    return F.when(price.isNotNull(), cut.cast("decimal(12,2)"))


def payment_txn_id(order_id: Column, day: Column) -> Column:
    """Order id text followed by the epoch day of the sale date."""
    return F.concat(order_id.cast("string"), F.unix_date(day).cast("string"))


# The sixteen fields of a sale record, in wire order.
SALE_RECORD_FIELDS = [
    "order_id",
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "product_category",
    "payment_type",
    "qty",
    "price",
    "time",
    "country",
    "city",
    "ecommerce_website_name",
    "payment_txn_id",
    "payment_txn_success",
    "failure_reason",
]


def to_sales_records(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The sixteen sale fields in wire order: price cut to two decimals, transaction id derived.

    ``df`` carries every field but ``payment_txn_id``, with ``time`` the
    sale date; ``keep`` columns (such as ``rule_id``) follow ``order_id``.
    """
    derived = df.withColumns(
        {
            "price": truncate_price(F.col("price")),
            "payment_txn_id": payment_txn_id(F.col("order_id"), F.col("time")),
        }
    )
    fields = SALE_RECORD_FIELDS[:1] + list(keep) + SALE_RECORD_FIELDS[1:]
    return derived.select(*fields)
