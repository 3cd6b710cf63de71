"""What counts as a JSON object and as an event time; the texts are damaged on purpose."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shopstream.functions.messages import is_json_object, parse_event_time, parse_payload
from shopstream.operators.codec import judge_messages


@pytest.mark.parametrize(
    ("payload", "is_object"),
    [
        ('{"a":1}', True), (' {"a":[1,{"b":2}]} ', True), ("{}", True), ('{"a":1} trailing', False),
        ('{"a":1}{"a":2}', False), ('{"a":1},{"a":2}', False), ("{}],[{}", False), ("[1,2]", False),
        ("3", False), ("null", False), ("", False), (None, False), ("{bad", False),
    ],
)
def test_only_a_single_object_counts(spark, payload, is_object):
    row = spark.createDataFrame([(payload,)], "p string").select(is_json_object(parse_payload("p"))).first()
    assert row[0] is is_object


def test_a_time_may_not_end_in_a_line_feed(spark):
    rows = spark.createDataFrame([("2020-01-01",), ("2020-01-01\n",)], "t string").select(parse_event_time(F.col("t")).isNotNull())
    assert [r[0] for r in rows.collect()] == [True, False]


@pytest.mark.parametrize(
    ("fields", "reason"),
    [
        ('"order_id":1', "bad_payment_type"), ('"order_id":"1"', "wrong_type"), ('"order_id":1.5', "wrong_type"),
        ('"order_id":99999999999999999999', "wrong_type"), ('"order_id":null', "missing_order_id"), ("", "missing_order_id"),
        ('"order_id":1,"price":5', "bad_payment_type"), ('"order_id":1,"price":"5"', "wrong_type"),
        ('"order_id":1,"city":5', "wrong_type"), ('"order_id":1,"payment_txn_success":"true"', "wrong_type"),
        ('"order_id":1,"order_id":2', "malformed"),
    ],
)
def test_fields_are_held_against_their_json_kind(spark, fields, reason):
    message = spark.createDataFrame([("{" + fields + "}",)], "payload string")
    assert judge_messages(message).first()["reason"] == reason


def test_judging_messages_runs_as_compiled_code(spark, capsys):
    """The JVM only ever interprets a method of more than 8,000 bytes, which takes much longer per message."""
    kept = ["arrived_at", "topic", "topic_part", "msg_offset", "payload"]
    messages = spark.range(1).select(*[F.col("id").cast("string").alias(name) for name in kept])
    judge_messages(messages, keep=kept).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
