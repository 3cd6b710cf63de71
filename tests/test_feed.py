from __future__ import annotations

from pyspark.sql import functions as F

from shopstream.operators.quality import tag_quality
from shopstream.plans import ledger_checks
from shopstream.schema import SALE_COLUMNS, SALE_SCHEMA
from shopstream.sources.tables import read_table


def _clean(rows):
    whole_seconds = rows.distinct().withColumn("time", F.date_trunc("second", "time"))
    return tag_quality(whole_seconds).where(F.size("broken_rules") == 0).select(*SALE_COLUMNS)


def test_sales_are_repaired_where_other_values_tell(spark):
    products = spark.createDataFrame([(7, "Lamp")], "product_id long, product_name string")

    def order(i, name="Lamp", time="2020-01-02", country="India", txn=None, product=7):
        return (i, 1, "A", product, name, "Home", "UPI", 1, country, txn or f"{i}18263", time)

    rows = [
        order(1),
        order(2, name="??"),
        order(3, name=None, product=8),
        order(4, time=None),
        order(5, time=None, txn="518263 "),
        order(6, country=" india "),
        order(7, country="INDIA"),
        order(8, country=None),
        order(9, country="peru"),
        order(10, country="Peru"),
    ]
    given = spark.createDataFrame(
        rows,
        "order_id long, customer_id long, customer_name string, product_id long, product_name string, "
        "product_category string, payment_type string, qty int, country string, payment_txn_id string, time string",
    ).withColumn("time", F.col("time").cast("timestamp"))
    orders = given.select(
        *[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SALE_SCHEMA]
    )
    repaired = ledger_checks.repair_sales(orders, products)
    found = {r["order_id"]: r for r in repaired.collect()}
    assert {i: r["repaired"] for i, r in found.items() if r["repaired"]} == {
        2: ["product_name"], 4: ["time"], 6: ["country"], 7: ["country"], 9: ["country"],
    }
    assert found[2]["product_name"] == "Lamp" and found[3]["product_name"] is None
    assert str(found[4]["time"]) == "2020-01-02 00:00:00" and found[5]["time"] is None
    assert found[6]["country"] == found[7]["country"] == "India" and found[8]["country"] is None
    assert found[9]["country"] == "Peru"
    again = ledger_checks.repair_sales(repaired.drop("repaired"), products)
    assert again.where(F.size("repaired") > 0).count() == 0


def test_clean_sales_keeps_or_sets_aside_every_order(spark, odd, tmp_path):
    clean = ledger_checks.clean_sales(spark, odd, str(tmp_path / "c"))
    aside = ledger_checks.read_quality_split(spark, str(tmp_path / "c"))[1]
    orders = read_table(spark, odd, "sale_ledger").select("order_id").distinct().count()
    assert clean.count() + aside.count() == orders
    assert clean.columns == [*SALE_COLUMNS, "repaired"]
    assert tag_quality(clean).where(F.size("broken_rules") > 0).count() == 0
