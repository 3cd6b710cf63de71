from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstream.plans import message_checks, sales_reports


def _snapshot(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize(
    "job",
    [
        sales_reports.daily_sales_series,
        sales_reports.weekly_sales_by_website,
        message_checks.normalize_event_time,
        message_checks.late_message_report,
    ],
)
def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _snapshot(job(spark, sf0001))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert _snapshot(job(spark, sf0001)) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
