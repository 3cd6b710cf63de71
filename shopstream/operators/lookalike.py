"""Draws from a joint distribution of attribute values that was found in stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.draws import uniform_index
from shopstream.operators.joins import BROADCAST_MAX_ROWS


def alias_table(weights: Sequence[int]) -> list[tuple[int, int]]:
    """For each value the threshold and the other value that make two even draws follow ``weights`` exactly.

    Draw a value and a number below the sum of all weights, both evenly: the
    value stands if the number is below its threshold, or else gives way to
    the other one.
    """
    total, n = sum(weights), len(weights)
    left = [w * n for w in weights]
    found = [(total, i) for i in range(n)]
    short, long = ([i for i in range(n) if (left[i] < total) == under] for under in (True, False))
    while short:
        i, j = short.pop(), long[-1]
        found[i] = left[i], j
        left[j] -= total - left[i]
        if left[j] < total:
            short.append(long.pop())
    return found


def draw_combinations(spark: SparkSession, facts: DataFrame, counts: DataFrame, *, key: str, seed: int, tag: str = "combination") -> DataFrame:
    """Give each fact one row of ``counts`` (columns, n), with a chance in proportion to ``n``.

    There is one row per combination of attribute values, however many rows
    were counted; a million combinations are the limit.
    """
    rows = counts.limit(BROADCAST_MAX_ROWS + 1).collect()
    if not rows or len(rows) > BROADCAST_MAX_ROWS:
        raise ValueError("no rows to learn from" if not rows else f"more than {BROADCAST_MAX_ROWS} combinations of values")
    rows.sort(key=repr)  # the same table, and so the same draws, however it was computed
    values = [c for c in counts.columns if c != "n"]
    kind = ", ".join(f"{c}: {counts.schema[c].dataType.simpleString()}" for c in values)
    plain = [tuple(r[c] for c in values) for r in rows]
    drawn = [(i, limit, plain[i], plain[j]) for i, (limit, j) in enumerate(alias_table([r["n"] for r in rows]))]
    table = spark.createDataFrame(drawn, f"_place bigint, _limit bigint, _own struct<{kind}>, _other struct<{kind}>")
    picked = facts.withColumn("_place", uniform_index(seed, f"{tag}:value", key, len(rows)))
    stands = uniform_index(seed, f"{tag}:limit", key, sum(r["n"] for r in rows)) < F.col("_limit")
    joined = picked.join(F.broadcast(table), "_place").withColumn("_picked", F.when(stands, F.col("_own")).otherwise(F.col("_other")))
    return joined.select(*facts.columns, "_picked.*")


def draw_rows(facts: DataFrame, numbered: DataFrame, group: str, *, key: str, seed: int, tag: str, rows: int) -> DataFrame:
    """Give each fact one row of its ``group``, evenly; ``numbered`` holds the rows with ``ix`` from 0 in each.

    The group's size is the fact's column ``n_GROUP``. ``rows`` is the number
    of all rows; a table that is too large to broadcast is joined by sorting.
    """
    side = F.broadcast(numbered) if rows <= BROADCAST_MAX_ROWS else numbered
    picked = facts.withColumn("ix", uniform_index(seed, tag, key, F.col(f"n_{group}")))
    return picked.join(side, [group, "ix"]).drop("ix", f"n_{group}")
