"""Forecasts: close to what the later messages bring, and each series in the way that suits it."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from shopstream.operators.forecast import forecast_counts
from shopstream.plans.message_checks import decode_sale_messages
from shopstream.plans.sales_reports import forecast_daily_sales
from shopstream.sources.tables import read_table


def test_later_messages_bear_the_forecast_out(spark, sf001):
    found = forecast_daily_sales(spark, sf001).collect()
    last = read_table(spark, sf001, "sale_ledger").agg(F.max("time")).first()[0].date()
    assert {r.day for r in found} == {last + dt.timedelta(i) for i in range(1, 29)}
    assert len(found) == len({(r.day, r.product_category) for r in found}) and all(0 <= r.low <= r.expected <= r.high for r in found)

    sent = decode_sale_messages(spark, sf001).groupBy("product_category", F.expr("try_cast(left(time, 10) as date) as day")).agg(F.count_distinct("order_id").alias("n"))
    true = {(r.day, r.product_category): r.n for r in sent.collect()}
    stored = read_table(spark, sf001, "sale_ledger").where("time is not null")
    days = stored.agg(F.datediff(F.max("time"), F.min("time"))).first()[0] + 1
    mean = {r.product_category: r.n / days for r in stored.groupBy("product_category").agg(F.count_distinct("order_id").alias("n")).collect()}
    error = sum(abs(true.get((r.day, r.product_category), 0) - r.expected) for r in found)
    plain = sum(abs(true.get((r.day, r.product_category), 0) - mean[r.product_category]) for r in found)
    inside = sum(r.low <= true.get((r.day, r.product_category), 0) <= r.high for r in found)
    assert error <= 1.15 * plain and 0.8 <= inside / len(found) <= 0.98


def test_each_series_is_forecast_in_its_own_way(spark):
    first, days = dt.date(2021, 3, 1), 140
    shapes = {"steady": lambda i: 20 + i % 2, "weekly": lambda i: 50 if i % 7 > 4 else 10, "rising": lambda i: 10 + 2 * i, "jump": lambda i: 5 if i < 70 else 90}
    rows = [(name, first + dt.timedelta(i), shape(i)) for name, shape in shapes.items() for i in range(days)]
    last = first + dt.timedelta(days - 1)
    daily = spark.createDataFrame(rows, "series string, day date, n long")
    found = forecast_counts(daily, "series", "day", last, last + dt.timedelta(1), 28).collect()
    assert len(found) == 28 * len(shapes)
    for r in found:
        i = (r.day - first).days
        assert math.isclose(r.expected, shapes[r.series](i), abs_tol=1), (r, shapes[r.series](i))


def test_short_histories(spark, tmp_path):
    ledger = "order_id long, product_category string, time timestamp"
    for name, rows in {"none": [], "one": [(1, "Meat", dt.datetime(2021, 5, 5, 12))], "undated": [(1, "Meat", None)]}.items():
        spark.createDataFrame(rows, ledger).write.parquet(f"{tmp_path}/{name}/sale_ledger.parquet")
        found = forecast_daily_sales(spark, f"{tmp_path}/{name}", days=3).collect()
        assert [r.expected for r in found] == ([1.0] * 3 if name == "one" else [])
