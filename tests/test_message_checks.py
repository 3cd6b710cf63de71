from __future__ import annotations

import pytest

from shopstream.plans import message_checks as jobs
from shopstream.plans import reference_sql

CHECKS = [
    "decode_sale_messages",
    "normalize_event_time",
    "quarantine_bad_messages",
    "infer_message_schema",
    "verify_message_schema",
    "duplicate_deliveries",
    "resent_orders",
    "late_message_report",
    "ledger_message_conflicts",
]


def _messages(spark, payloads):
    import datetime as dt

    rows = [
        ("t", 0, i, dt.datetime(2020, 1, 2, 0, 0, i), p) for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, "topic string, topic_part int, msg_offset bigint, arrived_at timestamp, payload string")


GOOD = (
    '{"order_id":1,"customer_id":2,"customer_name":"A \\"Q\\" \\\\ \\n Zoë","product_id":3,'
    '"product_name":"Pear","product_category":"Fruits","payment_type":"upi","qty":4,"price":1.5,'
    '"time":"2020-01-01","country":"X","city":"Y","ecommerce_website_name":"w",'
    '"payment_txn_id":"118262","payment_txn_success":true,"failure_reason":""}'
)


def test_edge_messages_get_the_first_reason(spark):
    payloads = [
        None,
        "{bad",
        "",
        "3",
        "[1,2]",
        "null",
        "{'order_id': 1}",
        GOOD.replace('"qty":4', '"qty":"4"'),
        GOOD.replace('"order_id":1,', ""),
        GOOD.replace('"upi"', '"@!#?@!"'),
        GOOD.replace('"qty":4', '"qty":0'),
        GOOD.replace('"Pear"', '"@!#?@!"'),
        GOOD.replace("2020-01-01", "2020-02-30"),
        GOOD.replace('"failure_reason":""', '"failure_reason":"Invalid Input"'),
        GOOD.replace('"city":"Y",', '"city":"Y","datetime":17,'),
        GOOD,
    ]
    got = {r["msg_offset"]: r["reason"] for r in jobs.quarantine(_messages(spark, payloads)).collect()}
    assert got == {
        0: "null_payload",
        1: "malformed",
        2: "malformed",
        3: "malformed",
        4: "malformed",
        5: "malformed",
        6: "malformed",
        7: "wrong_type",
        8: "missing_order_id",
        9: "bad_payment_type",
        10: "bad_qty",
        11: "junk_product_name",
        12: "bad_time",
        13: "reason_mismatch",
    }


def test_escaped_text_decodes_exactly(spark):
    row = jobs.valid_orders(_messages(spark, [GOOD, GOOD])).collect()
    assert len(row) == 1
    assert row[0]["customer_name"] == 'A "Q" \\ \n Zoë'
