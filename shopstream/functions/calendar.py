"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def epoch_day(ts: Column) -> Column:
    """Whole days from 1970-01-01 to the UTC date of a timestamp (floor division)."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast(
        "int"
    )


def utc_date(ts: Column) -> Column:
    """The calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(epoch_day(ts))


def month_start(day: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(day, "month")


def iso_week_start(day: Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))
