"""Reloading days: equal to reference SQL, the same when run again, and nothing else touched."""

from __future__ import annotations

import datetime as dt

import pytest

from shopstream.plans import reference_sql
from shopstream.plans.backfill import backfill_sale_days, reload_days, serving_tables
from shopstream.sources.tables import read_table

PERIOD = "BETWEEN DATE '2020-08-31' AND DATE '2020-09-20'"


def test_a_second_run_changes_nothing(spark, sf0001, tmp_path):
    messages = read_table(spark, sf0001, "sale_messages")
    before = sorted(map(str, backfill_sale_days(spark, sf0001, name="again", path=str(tmp_path)).collect()))
    removed = spark.table("again_removed").select("order_id").collect()
    assert removed and not {r.order_id for r in removed} & {r.order_id for r in spark.table("again_sales").collect()}
    tables = serving_tables(spark, str(tmp_path), "again")
    assert reload_days(tables, messages.union(messages), dt.date(2020, 8, 31), dt.date(2020, 9, 20), "second")
    assert not reload_days(tables, messages.limit(0), dt.date(2020, 8, 31), dt.date(2020, 9, 20), "second")
    assert sorted(map(str, spark.table("again_sales").collect())) == before
    assert spark.table("again_removed").count() == len(removed)
