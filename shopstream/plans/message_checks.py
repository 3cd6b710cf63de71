"""Jobs over the raw sale messages on the bus: decoding, schema checks, rejects, delivery.

Repeated deliveries are expected on the bus: a replayed fetch repeats a
record at the same (topic, partition, offset), and a producer retry re-sends
an order under a new offset. Jobs say for each case whether they count
records, positions or orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.calendar import utc_date
from shopstream.functions.messages import field_kind, is_json_object, parse_payload
from shopstream.operators.asof import latest_before
from shopstream.operators.codec import (
    decode_messages,
    earliest_copy,
    field_kinds_long,
    judge_messages,
    rows_where,
    time_fields,
    verify_schema,
)
from shopstream.operators.measures import distinct_orders
from shopstream.schema import MESSAGE_POSITION, SALE_COLUMNS, wire_kind
from shopstream.sources.tables import read_table

POSITION = MESSAGE_POSITION
ARRIVAL_ORDER = ["arrived_at", *MESSAGE_POSITION]


def messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw bus records."""
    return read_table(spark, tables_dir, "sale_messages")


def decode_sale_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON-object message decoded under the sale schema, time still as text."""
    return decode_messages(messages_table(spark, tables_dir), keep=POSITION)


def normalize_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each JSON-object message's event time parsed by the first strict layout that fits."""
    return time_fields(messages_table(spark, tables_dir), keep=POSITION)


def quarantine(messages: DataFrame) -> DataFrame:
    """Every record the ingest rejects, as stored, with the first reason it fails."""
    judged = judge_messages(messages, keep=[*POSITION, "arrived_at", "payload"]).select(
        *POSITION, "arrived_at", "payload", "reason"
    )
    return rows_where(judged, F.col("reason").isNotNull())


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected record with its raw payload and first failing reason."""
    return quarantine(messages_table(spark, tables_dir))


def valid_orders(messages: DataFrame) -> DataFrame:
    """One row per order with a valid message: the sale fields of its earliest valid copy."""
    judged = judge_messages(messages, keep=ARRIVAL_ORDER)
    return earliest_copy(rows_where(judged, F.col("reason").isNull()), "order_id", ARRIVAL_ORDER, SALE_COLUMNS)


def ingested_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table an ingest of the whole bus produces, computed as one batch."""
    return valid_orders(messages_table(spark, tables_dir))


def infer_message_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each top-level field seen in a JSON-object payload, the widest kind its values imply."""
    kinds = field_kinds_long(messages_table(spark, tables_dir))
    counted = kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("kind") == "null").alias("nulls"),
        F.count_if(F.col("kind") == "boolean").alias("_bool"),
        F.count_if(F.col("kind") == "integer").alias("_int"),
        F.count_if(F.col("kind") == "number").alias("_num"),
    )
    present = F.col("messages") - F.col("nulls")
    kind = (
        F.when(present == 0, "string")
        .when(F.col("_bool") == present, "boolean")
        .when(F.col("_int") == present, "bigint")
        .when(F.col("_int") + F.col("_num") == present, "double")
        .otherwise("string")
    )
    return counted.select("field", kind.alias("kind"), "messages", "nulls")


def verify_message_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale field: payloads lacking it, holding null, of the wrong type; other names seen."""
    expected = {name: wire_kind(name) for name in SALE_COLUMNS}
    return verify_schema(messages_table(spark, tables_dir), expected)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus positions delivered more than once, and whether all copies agree."""
    copy = F.struct("payload", "arrived_at")
    return (
        messages_table(spark, tables_dir)
        .groupBy(*POSITION)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(copy).eqNullSafe(F.max(copy)).alias("same_payload"),
        )
        .where(F.col("copies") > 1)
    )


def _object_orders(messages: DataFrame) -> DataFrame:
    """Records with a JSON-object payload and an integer order_id, one per bus position."""
    v = F.col("v")
    with_id = messages.withColumn("v", parse_payload("payload")).select(
        *POSITION,
        "arrived_at",
        "payload",
        F.when(
            is_json_object(v) & (field_kind(v, "order_id") == "integer"),
            F.try_variant_get(v, "$.order_id", "bigint"),
        ).alias("order_id"),
    )
    # Records at the same bus position are copies: a distinct keeps one each.
    return rows_where(with_id, F.col("order_id").isNotNull()).distinct()


def resent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders found at two or more bus positions, with arrival span and whether copies agree."""
    per_position = _object_orders(messages_table(spark, tables_dir))
    return (
        per_position.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            (F.min("payload") == F.max("payload")).alias("identical"),
        )
        .where(F.col("positions") >= 2)
    )


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day: messages, late ones, the longest lag and early ones."""
    timed = (
        time_fields(messages_table(spark, tables_dir), keep=[*POSITION, "arrived_at"])
        .where(F.col("time").isNotNull())
        .select(*POSITION, "arrived_at", "time")
        .distinct()
    )
    lag = F.datediff(utc_date(F.col("arrived_at")), utc_date(F.col("time")))
    return (
        timed.select(utc_date(F.col("arrived_at")).alias("arrival_day"), lag.alias("lag_days"))
        .groupBy("arrival_day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lag_days") >= 1).alias("late"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
            F.count_if(F.col("lag_days") < 0).alias("early"),
        )
    )


def ledger_message_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders both loaded and on the bus whose loaded row and valid message disagree."""
    loaded = distinct_orders(read_table(spark, tables_dir, "sale_ledger"), SALE_COLUMNS)
    bus = ingested_orders(spark, tables_dir)
    others = [c for c in SALE_COLUMNS if c != "order_id"]
    left = loaded.select("order_id", *[F.col(c).alias(f"l_{c}") for c in others])
    right = bus.select("order_id", *[F.col(c).alias(f"m_{c}") for c in others])
    differing = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"m_{c}")), F.lit(c))
                for c in others
            ]
        )
    )
    return (
        left.join(right, "order_id")
        .select("order_id", differing.alias("fields"))
        .where(F.size("fields") > 0)
    )


def price_as_of_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incoming order with the stored sale of its product that came last before it, and the change in price."""
    orders = ingested_orders(spark, tables_dir).select("order_id", "product_id", "time", "price")
    sales = distinct_orders(read_table(spark, tables_dir, "sale_ledger"), ["product_id", "time", "price"])
    found = latest_before(orders, sales, "product_id", "order_id", "time", "price")
    last = [F.col(f"last.{name}").alias(f"last_{name}") for name in ("order_id", "time", "price")]
    change = (F.col("price") - F.col("last.price")).cast("decimal(13,2)").alias("change")
    return found.select(*orders.columns, *last, change)
