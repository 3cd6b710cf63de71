from __future__ import annotations

import datetime as dt
import decimal
import os
import time as clock

import pytest

from shopstream.operators.codec import (
    decode_json,
    encode_json,
    normalize_event_time,
    split_malformed,
    verify_schema,
)
from shopstream.operators.generation import to_sales_records
from shopstream.operators.quality import check_quality
from shopstream.operators.sampling import eligible_join, select_matching
from shopstream.schema import SALE_SCHEMA
from shopstream.sources.messages import kafka_read_options, kafka_write_options, read_messages, write_messages


def test_select_matching_is_whole_cell_and_case_sensitive(spark):
    df = spark.createDataFrame([(1, "Meat"), (2, "meat"), (3, "Meat Pie"), (4, None)], "id int, c string")
    assert [r["id"] for r in select_matching(df, "Meat").collect()] == [1]
    assert sorted(r["id"] for r in select_matching(df, "Meat", invert=True).collect()) == [2, 3, 4]


def test_price_is_cut_not_rounded(spark):
    prices = ["12.349", "17", "47.7", "0.29", "-1.239"]
    rows = [(i, 1, "n", 1, "p", "c", "upi", 1, p, dt.date(2020, 1, 2), "x", "y", "w", True, "") for i, p in enumerate(prices)]
    cols = (
        "order_id long, customer_id long, customer_name string, product_id long, product_name string, "
        "product_category string, payment_type string, qty int, price string, time date, country string, "
        "city string, ecommerce_website_name string, payment_txn_success boolean, failure_reason string"
    )
    out = to_sales_records(spark.createDataFrame(rows, cols)).orderBy("order_id").collect()
    assert [r["price"] for r in out] == [decimal.Decimal(x) for x in ["12.34", "17.00", "47.70", "0.29", "-1.23"]]
    assert out[1]["payment_txn_id"] == "118263"


def test_check_quality_counts_null_tests_as_broken(spark):
    rows = [
        (1, 2, "A", 3, "Pear", "Fruits", "upi", 1, None, dt.datetime(2020, 1, 1), "X", "Y", "w", "1", True, ""),
        (2, 2, "A", 3, "@!#?@!", "Fruits", None, 0, None, None, "X", "Y", "w", "2", None, "Invalid Input"),
    ]
    clean, rejected, counts = check_quality(spark.createDataFrame(rows, SALE_SCHEMA))
    assert [r["order_id"] for r in clean.collect()] == [1]
    assert rejected.first()["broken_rules"] == [
        "bad_payment_type", "bad_qty", "junk_product_name", "null_time", "reason_mismatch"
    ]
    assert {r["rule"]: r["broken"] for r in counts.collect()} == {
        "bad_payment_type": 1, "bad_qty": 1, "junk_product_name": 1, "null_time": 1, "reason_mismatch": 1
    }


def test_text_survives_the_json_round_trip(spark):
    # Made-up names holding a quote, a backslash, a line feed and accents.
    names = ['Ann "Q"', "back\\slash", "two\nlines", "Zoë 李"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id long, name string")
    decoded = decode_json(encode_json(df), "id long, name string").orderBy("id").collect()
    assert [r["name"] for r in decoded] == names


def test_malformed_messages_are_set_aside_with_their_text(spark):
    texts = ['{"a":1}', "{bad", "", "3"]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    good, bad = split_malformed(df, payload="value")
    assert [r["value"] for r in good.collect()] == ['{"a":1}']
    assert sorted(r["value"] for r in bad.collect()) == sorted(["{bad", "", "3"])


def test_decode_json_infers_in_name_order(spark):
    df = spark.createDataFrame([('{"b":1,"a":"x"}',), ('{"a":"y","c":true}',)], "value string")
    out = decode_json(df)
    assert out.columns == ["a", "b", "c"]
    assert out.count() == 2


def test_event_time_layouts(spark):
    raw = ["2020-01-01 10:11:12", "2020-01-01", "2020-1-1", "x", "2020-02-30", None]
    df = spark.createDataFrame([(t, 1) for t in raw], "time string, datetime int")
    out = normalize_event_time(df)
    assert "datetime" not in out.columns
    got = [r["time"] for r in out.collect()]
    utc = dt.timezone.utc
    expected = [dt.datetime(2020, 1, 1, 10, 11, 12, tzinfo=utc), dt.datetime(2020, 1, 1, tzinfo=utc), None, None, None, None]
    assert [g.astimezone(utc) if g else None for g in got] == expected


def test_verify_schema_counts_each_problem(spark):
    msgs = ['{"qty":"x","city":"A"}', '{"qty":2}', '{"qty":3,"city":"B","datetime":5}', "oops"]
    df = spark.createDataFrame([(m,) for m in msgs], "payload string")
    rows = {r["field"]: r for r in verify_schema(df, {"qty": "integer", "city": "string"}).collect()}
    assert rows["qty"]["wrong_type"] == 1 and rows["qty"]["missing"] == 0
    assert rows["city"]["missing"] == 1
    assert rows["datetime"]["unexpected"] == 1 and rows["datetime"]["expected"] is False
    assert rows[None]["missing"] == 1


def test_file_transport_round_trip_and_kafka_options(spark, tmp_path):
    df = spark.createDataFrame([("a",), ("b",)], "value string")
    write_messages(df, "t1", root=str(tmp_path))
    write_messages(df, "t1", root=str(tmp_path))
    back = read_messages(spark, ["t1"], streaming=False, root=str(tmp_path))
    assert sorted(r["payload"] for r in back.collect()) == ["a", "a", "b", "b"]
    assert kafka_write_options("h:9092", "t")["kafka.acks"] == "all"
    opts = kafka_read_options("h:9092", ["t1", "t2"])
    assert opts["subscribe"] == "t1,t2" and opts["startingOffsets"] == "earliest"


def test_eligible_join_keeps_unsold_categories(spark):
    catalogue = spark.createDataFrame([("s1", ["A", "B"]), ("s2", ["B"]), ("s2", ["B"])], "website string, categories array<string>")
    facts = spark.createDataFrame([(i, c) for i, c in enumerate(["A", "B", "Garden"] * 50)], "order_id long, cat string")
    rows = eligible_join(facts, catalogue, "cat", "site", key="order_id", seed=1).collect()
    assert all(r["site"] == "s1" for r in rows if r["cat"] == "A")
    assert all(r["site"] is None for r in rows if r["cat"] == "Garden")
    b_sites = [r["site"] for r in rows if r["cat"] == "B"]
    assert set(b_sites) == {"s1", "s2"}


def test_sale_schema_has_sixteen_fields():
    assert len(SALE_SCHEMA.fields) == 16
