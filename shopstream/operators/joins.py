"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a side may have to be broadcast on a size check.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    ``rows`` is a count already known (such as summed pool sizes); without
    it the rows are counted, which runs the side once. A side that is too
    large is left to the planner: a sort-merge join, with adaptive execution
    splitting any skewed partitions.
    """
    n = rows if rows is not None else df.count()
    return F.broadcast(df) if n <= max_rows else df
