from __future__ import annotations

import pytest
from compare import assert_same

from shopstream.plans import ledger_checks as jobs
from shopstream.plans import reference_sql

CHECKS = [
    "check_sale_quality",
    "junk_values_by_day",
    "dedupe_ledger",
    "unknown_dimension_refs",
    "price_mismatch_report",
    "website_category_violations",
    "payment_txn_id_check",
    "hot_customer_report",
    "refund_candidates",
]


@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", ["check_sale_quality", "website_category_violations", "refund_candidates"])
def test_check_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, reference_sql(name))


def test_quality_split_partitions_the_orders(spark, sf0001, tmp_path):
    from shopstream.operators.measures import distinct_orders
    from shopstream.operators.quality import tag_quality

    orders = distinct_orders(jobs._ledger(spark, sf0001))
    jobs.write_quality_split(tag_quality(orders), str(tmp_path / "q"))
    clean, rejected = jobs.read_quality_split(spark, str(tmp_path / "q"))
    assert "broken_rules" not in clean.columns
    assert clean.count() + rejected.count() == orders.count()
    assert rejected.where("size(broken_rules) = 0").count() == 0


def test_dedupe_fails_when_copies_differ(spark, tmp_path):
    from shopstream.schema import SALE_SCHEMA

    rows = [
        (1, 2, "A", 3, "P", "C", "upi", 1, None, None, "X", "Y", "w", "1", True, ""),
        (1, 2, "A", 3, "P", "C", "upi", 2, None, None, "X", "Y", "w", "1", True, ""),
    ]
    folder = tmp_path / "t"
    spark.createDataFrame(rows, SALE_SCHEMA).write.parquet(str(folder / "sale_ledger.parquet"))
    with pytest.raises(Exception, match="differing rows"):
        jobs.dedupe_ledger(spark, str(folder), str(tmp_path / "out")).collect()


def test_serving_table_stays_as_it_was_when_its_repair_fails(spark, tmp_path):
    from shopstream.schema import SALE_SCHEMA
    from shopstream.sources.serving import append_batch, serving_table

    def sale(order_id, qty):
        return (order_id, 2, "A", 3, "P", "C", "upi", qty, None, None, "X", "Y", "w", "1", True, "")

    def orders(*rows):
        return spark.createDataFrame(list(rows), SALE_SCHEMA)

    serving = serving_table(spark, str(tmp_path / "t"), "repair_test")
    append_batch(orders(sale(1, 1), sale(1, 1), sale(2, 5)), serving, "first")
    assert jobs.repair_serving_table(serving, "repair 1")
    assert spark.table("repair_test_orders").count() == 2
    append_batch(orders(sale(2, 6)), serving, "second")
    with pytest.raises(Exception, match="differing rows"):
        jobs.repair_serving_table(serving, "repair 2")
    assert sorted(r.qty for r in spark.table("repair_test_orders").collect()) == [1, 5, 6]


def test_repair_replaces_a_catalog_table_in_place(spark, sf0001, tmp_path):
    from shopstream.sources.serving import append_table

    ledger = jobs._ledger(spark, sf0001)
    append_table(ledger, "ledger_to_repair", str(tmp_path / "first"))
    assert spark.table("ledger_to_repair").count() == ledger.count()
    repaired = jobs.repair_ledger_table(spark, "ledger_to_repair", str(tmp_path / "versions"))
    assert repaired.count() == ledger.select("order_id").distinct().count()
    assert sorted(repaired.collect()) == sorted(ledger.distinct().collect())


def test_refund_candidates_on_built_rows(spark, tmp_path):
    import decimal

    from shopstream.schema import JUNK_TEXT, SALE_SCHEMA

    price = decimal.Decimal("2.50")

    def sale(order_id, product_name, payment_type, success, reason=""):
        return (
            order_id, 7, "A", 3, product_name, "C", payment_type, 4, price,
            None, "X", "Y", "w", str(order_id), success, reason,
        )

    rows = [
        sale(1, "Apple", JUNK_TEXT, True),
        sale(1, "Apple", JUNK_TEXT, True),
        sale(2, JUNK_TEXT, "upi", True),
        sale(3, JUNK_TEXT, JUNK_TEXT, True),
        sale(4, None, "upi", True),
        sale(5, JUNK_TEXT, "upi", False, "Invalid Input"),
        sale(6, JUNK_TEXT, None, None),
        sale(7, "Apple", "upi", True),
        sale(8, "Äpfel", "eWallet", True),
    ]
    folder = tmp_path / "t"
    spark.createDataFrame(rows, SALE_SCHEMA).write.parquet(str(folder / "sale_ledger.parquet"))
    got = {r["order_id"]: (list(r["problems"]), r["amount"]) for r in jobs.refund_candidates(spark, str(folder)).collect()}
    assert got == {
        1: (["bad_payment_type"], decimal.Decimal("10.00")),
        2: (["junk_product_name"], decimal.Decimal("10.00")),
        3: (["bad_payment_type", "junk_product_name"], decimal.Decimal("10.00")),
        4: (["junk_product_name"], decimal.Decimal("10.00")),
    }
