"""Forecasting daily counts, each series in the way that would have forecast its latest days best."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# From the plainest to the most specific; the latter have to be clearly better.
WAYS = ["all days", "recent days", "weekday", "trend"]
CLEARLY = 0.95
# A normal value lies within this many standard deviations of the mean nine times in ten.
NINE_IN_TEN = 1.645


def full_days(events: DataFrame, series: str, day: str, first: dt.date, last: dt.date) -> DataFrame:
    """Events per series and day as ``n``, with a row for every day from ``first`` to ``last``."""
    counted = events.groupBy(series, day).agg(F.count("*").alias("n"))
    every = F.explode(F.sequence(F.lit(first), F.lit(last))).alias(day)
    return counted.select(series).distinct().select(series, every).join(counted, [series, day], "left").fillna(0, ["n"])


def foretell(history: DataFrame, days: DataFrame, series: str, day: str, until: dt.date, recent: int) -> DataFrame:
    """What each of ``WAYS`` says, as ``expected``, for ``days`` after a ``history`` that ends with ``until``."""
    number, n = F.unix_date(day).cast("double"), F.col("n").cast("double")
    learned = history.groupBy(series).agg(
        F.avg(n).alias("all"),
        F.avg(F.when(F.col(day) > F.lit(until - dt.timedelta(recent)), n)).alias("recent"),
        F.array(*(F.avg(F.when(F.dayofweek(day) == i, n)) for i in range(1, 8))).alias("weekdays"),
        F.regr_slope(n, number).alias("slope"),
        F.regr_intercept(n, number).alias("start"),
    )
    said = [F.col("all"), F.col("recent"), F.element_at("weekdays", F.dayofweek(day)), F.col("start") + F.col("slope") * number]
    known = [F.greatest(F.coalesce(x, "all"), F.lit(0.0)).alias("expected") for x in said]
    each = F.array(*(F.struct(F.lit(way).alias("way"), x) for way, x in zip(WAYS, known)))
    return days.join(learned, series).select(*days.columns, F.inline(each))


def forecast_counts(daily: DataFrame, series: str, day: str, last: dt.date, start: dt.date, horizon: int) -> DataFrame:
    """``expected``, ``low`` and ``high`` for each series and each of ``horizon`` days from ``start`` on.

    ``daily`` holds ``n`` for every day up to ``last``. Each way forecasts
    the last ``horizon`` of these from the days before; the one with the
    smallest mean error is used. The true count should lie from ``low`` to
    ``high`` nine times in ten, judged by how far past counts were off.
    """
    cut = last - dt.timedelta(horizon)
    tried = foretell(daily.where(F.col(day) <= F.lit(cut)), daily.where(F.col(day) > F.lit(cut)), series, day, cut, horizon)
    handicap = F.when(F.col("way") == WAYS[0], CLEARLY).otherwise(1.0)
    errors = tried.groupBy(series, "way").agg((F.avg(F.abs(F.col("n") - F.col("expected"))) * F.first(handicap)).alias("error"))
    place = F.array_position(F.array(*map(F.lit, WAYS)), F.col("way"))
    chosen = errors.groupBy(series).agg(F.min_by("way", F.struct("error", place)).alias("chosen"))

    def best(days: DataFrame) -> DataFrame:
        said = foretell(daily, days, series, day, last, horizon).join(chosen, series, "left")
        return said.where(F.col("way") == F.coalesce("chosen", F.lit(WAYS[0])))

    off = best(daily).groupBy(series).agg(F.sqrt(F.avg((F.col("n") - F.col("expected")) ** 2)).alias("off"))
    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(horizon - 1)))).alias(day)
    found = best(daily.select(series).distinct().select(series, ahead)).join(off, series)
    margin = NINE_IN_TEN * F.col("off")
    return found.select(
        day, series, "expected", F.greatest(F.col("expected") - margin, F.lit(0.0)).alias("low"), (F.col("expected") + margin).alias("high")
    )
