from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstream.operators.codec import decode_messages
from shopstream.plans import reference_sql
from shopstream.plans.synthesis import synthesize_sales
from shopstream.schema import SALE_COLUMNS
from shopstream.sources.serving import append_table


def _decode_values(messages):
    decoded = decode_messages(messages.withColumnRenamed("value", "payload"), time_as_text=False)
    return decoded.select(*SALE_COLUMNS)


def test_catalog_table_refuses_unknown_columns(spark, tmp_path):
    rows = spark.range(10)
    append_table(rows, "catalog_test", str(tmp_path / "t"))
    append_table(rows, "catalog_test")
    assert spark.table("catalog_test").count() == 20
    with pytest.raises(ValueError, match="surprise"):
        append_table(rows.withColumn("surprise", F.lit(1)), "catalog_test")
