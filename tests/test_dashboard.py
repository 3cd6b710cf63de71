"""The sales dashboard: equal to one computation over all data, whatever the batches, retries and restarts."""

from __future__ import annotations

import pytest

from shopstream.plans import reference_sql
from shopstream.schema import SALE_COLUMNS
from shopstream.sources.tables import read_table
from shopstream.streaming.dashboard import BREAKDOWNS, SalesDashboard

VALUES = ", ".join(f"('{name}', {name})" for name in BREAKDOWNS)


def test_a_failed_attempt_is_never_seen(spark, sf0001, tmp_path, monkeypatch):
    dashboard = SalesDashboard(spark, str(tmp_path), "half_written")
    dashboard.load(read_table(spark, sf0001, "sale_ledger"))
    before = spark.table("half_written_sales").count()
    with monkeypatch.context() as broken:
        # Made up for the test: the job stops after the rows are written and before they are noted.
        broken.setattr(spark, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")) if a[0] else type(spark).createDataFrame(spark, *a, **k))
        with pytest.raises(OSError, match="stopped"):
            dashboard.add(read_table(spark, sf0001, "sale_messages"), "epoch 0")
    assert spark.table("half_written_sales").count() == before
    assert dashboard.add(read_table(spark, sf0001, "sale_messages"), "epoch 0")
    after = spark.table("half_written_sales")
    assert after.count() > before and after.count() == after.select("order_id").distinct().count()


def test_stored_sales_are_made_distinct_once(spark, sf0001, tmp_path):
    dashboard = SalesDashboard(spark, str(tmp_path), "read_once")
    drawn = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            drawn.add(batch.num_rows)
            yield batch

    sales = read_table(spark, sf0001, "sale_ledger").select(*SALE_COLUMNS)
    dashboard.load(sales.mapInArrow(count, sales.schema))
    assert drawn.value == sales.count()
