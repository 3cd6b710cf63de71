"""The last stored price before each incoming order, against a search in SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shopstream.operators.asof import latest_before
from shopstream.plans import reference_sql


def test_ties_own_rows_and_nulls(spark):
    draw = random.Random(5)
    start = dt.datetime(2020, 1, 1)

    def moment():
        return None if draw.random() < 0.1 else start + dt.timedelta(hours=draw.choice([0, 0, 6, 24, 30, 72, 96]))

    history = [(i, draw.choice(["a", "b", None]), moment(), float(i)) for i in range(60)]
    rows = [(draw.randrange(70), draw.choice(["a", "b", "c", None]), moment()) for _ in range(60)]
    rows = list({r[0]: r for r in rows}.values())
    found = latest_before(
        spark.createDataFrame(rows, "id long, kind string, at timestamp"),
        spark.createDataFrame(history, "id long, kind string, at timestamp, price double"),
        "kind",
        "id",
        "at",
        "price",
    )
    expected = {}
    for row_id, kind, at in rows:
        earlier = [(t, i, p) for i, k, t, p in history if at and t and k and k == kind and t < at and i != row_id]
        expected[row_id] = max(earlier, default=None)
    assert {r.id: r.last and tuple(r.last) for r in found.collect()} == expected
