"""Declared schemas and the fixed value lists of the sales domain."""

from __future__ import annotations

from pyspark.sql import types as T

# The five payment types a sale can carry, in their canonical spelling.
PAYMENT_TYPES = ["debit card", "credit card", "internet banking", "upi", "eWallet"]

# The three reasons a failed payment can give.
FAILURE_REASONS = ["Insufficient Funds", "Invalid Input", "Connection Error"]

# The text the producer writes into a field it deliberately corrupts.
JUNK_TEXT = "@!#?@!"

# Payment outcomes as trend rules name them.
OUTCOMES = ["pass", "fail"]

# Attributes a trend rule may force or bias.
RULE_ATTRIBUTES = ["customer", "product", "payment", "outcome"]

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)

PRICE_TYPE = T.DecimalType(12, 2)
AMOUNT_TYPE = T.DecimalType(38, 2)

# The sixteen sale fields in wire order, with their loaded types.
SALE_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("payment_type", T.StringType()),
    ("qty", T.IntegerType()),
    ("price", PRICE_TYPE),
    ("time", T.TimestampType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("ecommerce_website_name", T.StringType()),
    ("payment_txn_id", T.StringType()),
    ("payment_txn_success", T.BooleanType()),
    ("failure_reason", T.StringType()),
]

SALE_COLUMNS = [name for name, _ in SALE_FIELDS]

SALE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SALE_FIELDS])

# The JSON kind each sale field must have on the wire.
WIRE_KINDS = {
    "order_id": "integer",
    "customer_id": "integer",
    "product_id": "integer",
    "qty": "integer",
    "price": "number",
    "payment_txn_success": "boolean",
}


def wire_kind(field: str) -> str:
    """The JSON kind a sale field must have: integer, number, boolean or string."""
    return WIRE_KINDS.get(field, "string")


# The raw bus record as the message source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_part", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

MESSAGE_POSITION = ["topic", "topic_part", "msg_offset"]
