"""The latest earlier row of a history for each row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.calendar import epoch_day


def latest_before(rows: DataFrame, history: DataFrame, group: str, row_id: str, time: str, value: str) -> DataFrame:
    """``rows`` with ``last``, the row of ``history`` of the same ``group`` with the latest time before their own.

    ``last`` has time, ``row_id`` and ``value``. Of rows with the same time
    the one with the greatest id counts; a row's own id never does. Each id
    occurs once in either table. Rows without a time or group, or without an
    earlier row, have a null.

    Both tables are divided by group and day, so a group with most of the
    rows is spread over its days. What a day needs to know of earlier ones is
    one row, found among the last rows of the days.
    """
    keys = [group, "_day"]
    dated = history.where(F.col(time).isNotNull() & F.col(group).isNotNull()).withColumn("_day", epoch_day(F.col(time)))
    entry = F.struct(time, row_id, value)
    within = Window.partitionBy(*keys).orderBy(time, row_id)
    # Every row carries the one before it, in case that it is the searching row's own.
    dated = dated.withColumns({"_entry": entry, "_previous": F.lag(entry).over(within)})
    days = dated.groupBy(*keys).agg(F.max(F.struct("_entry", "_previous")).alias("_last"))
    by_day = Window.partitionBy(group).orderBy("_day")
    previous_day = F.lag("_last._entry").over(by_day)
    days = days.select(*keys, F.struct("_last._entry", F.coalesce("_last._previous", previous_day).alias("_previous")).alias("_last"))

    searching = rows.withColumn("_day", epoch_day(F.col(time)))
    wanted = searching.select(*keys).distinct().withColumn("_last", F.lit(None).cast(days.schema["_last"].dataType))
    every_day = days.unionByName(wanted).groupBy(*keys).agg(F.max("_last").alias("_last"))
    earlier = F.max("_last").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    before = every_day.select(*keys, earlier.alias("_before")).where(F.col("_before").isNotNull())

    own = dated.select(*keys, time, F.struct("_entry", "_previous").alias("_here"), F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType).alias("_row"))
    asked = searching.select(*keys, time, F.lit(None).cast(own.schema["_here"].dataType).alias("_here"), F.struct(*rows.columns).alias("_row"))
    sooner = Window.partitionBy(*keys).orderBy(F.unix_micros(time)).rangeBetween(Window.unboundedPreceding, -1)
    both = own.unionByName(asked).withColumn("_found", F.when(F.col(time).isNotNull(), F.max("_here").over(sooner)))
    both = both.where(F.col("_row").isNotNull()).join(before, keys, "left")
    same_day = F.col("_found").isNotNull()
    latest = F.when(same_day, F.col("_found._entry")).otherwise(F.col("_before._entry"))
    second = F.when(same_day, F.coalesce("_found._previous", "_before._entry")).otherwise(F.col("_before._previous"))
    is_own = F.coalesce(latest[row_id] == F.col(f"_row.{row_id}"), F.lit(False))
    return both.select("_row.*", F.when(is_own, second).otherwise(latest).alias("last"))
