"""Sampling joins: attach dimension rows to facts by seeded draws.

A dimension is split into pools: pool 0 holds every row, and each condition
adds a pool of the rows that satisfy it and a pool of those that do not.
Rows are numbered 0..n-1 inside each pool in key order, so a fact that
draws pool p and index ``draw mod size(p)`` names exactly one row, evenly,
with replacement. One equi-join on (pool, index) then attaches the rows.

Numbering runs on all executors: rows are range-partitioned and sorted on
(pool, key), each partition's row counts per pool are summed into offsets
(a table of partitions x pools rows), and a row's number is its partition
offset plus its position. The numbered pools are written as a table in the
shared checkpoint folder, which cuts their lineage and gives the planner
their true size: small pools are broadcast, large ones sort-merge joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.draws import uniform_index
from shopstream.operators.joins import broadcast_if_small
from shopstream.session import checkpoint_root, scratch_path

_POSITION_BITS = 33


def match_any_column(df: DataFrame, value: str, columns: Sequence[str] | None = None) -> Column:
    """True when any whole cell, taken as text, equals ``value`` exactly; never null.

    Numbers are compared in their plain decimal text (a two-decimal price as
    ``17.00``); case and spaces count; null cells never match.
    """
    columns = list(columns) if columns is not None else df.columns
    tests = [F.coalesce(F.col(c).cast("string") == F.lit(value), F.lit(False)) for c in columns]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def select_matching(
    df: DataFrame, value: str, columns: Sequence[str] | None = None, invert: bool = False
) -> DataFrame:
    """Rows with a whole cell equal to ``value``, or with ``invert`` all the other rows."""
    matches = match_any_column(df, value, columns)
    return df.where(~matches if invert else matches)


def number_rows(df: DataFrame, order: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Add ``ix``: the row's 0-based rank by ``order`` inside its ``within`` group.

    The ``order`` columns must be unique inside a group, which makes the
    numbering independent of how the input is partitioned.
    """
    keys = [*within, *order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumns(
        {
            "_part": F.shiftright("_mid", _POSITION_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    stats = tagged.groupBy("_part", *within).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = tagged.join(F.broadcast(stats.drop("_n")), ["_part", *within])
    ix = F.col("_offset") + F.col("_pos") - F.col("_first")
    return numbered.withColumn("ix", ix).drop("_mid", "_part", "_pos", "_first", "_offset")


@dataclass(frozen=True)
class Pools:
    """A dimension numbered inside pools, with every pool's size."""

    table: DataFrame
    sizes: dict[int, int]

    def size(self, pool_id: int) -> int:
        return self.sizes.get(pool_id, 0)

    def size_of(self, pool: Column) -> Column:
        """The size of the pool a column names, as a column."""
        entries = [F.lit(x) for pid, n in sorted(self.sizes.items()) for x in (pid, n)]
        return F.create_map(*entries)[pool] if entries else F.lit(None).cast("bigint")


def match_pool(j: int) -> int:
    """Pool id of the rows satisfying condition ``j`` (0-based)."""
    return 2 * j + 1


def other_pool(j: int) -> int:
    """Pool id of the rows not satisfying condition ``j`` (0-based)."""
    return 2 * j + 2


def build_pools(dim: DataFrame, key: str, conditions: Sequence[Column] = ()) -> Pools:
    """Number a dimension inside pool 0 (all rows) and a match and other pool per condition.

    The numbered table is written once to the shared checkpoint folder; the
    pool sizes (at most 1 + 2 per condition) are fetched to build draws.
    """
    memberships = [F.lit(0)]
    for j, cond in enumerate(conditions):
        memberships.append(F.when(cond, F.lit(match_pool(j))).otherwise(F.lit(other_pool(j))))
    exploded = dim.withColumn("pool_id", F.explode(F.array(*memberships)))
    numbered = number_rows(exploded, [key], within=["pool_id"])
    spark = dim.sparkSession
    path = scratch_path(spark, "pools")
    numbered.write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    sizes = {
        int(r["pool_id"]): int(r["n"])
        for r in table.groupBy("pool_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    return Pools(table, sizes)


def attach_from_pool(
    facts: DataFrame,
    pools: Pools,
    pool: Column,
    seed: int,
    tag: str,
    key: str,
    columns: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Give each fact the ``columns`` of one row drawn evenly from the pool it names.

    The pools' row count is known exactly, so they are broadcast when small
    enough and the facts are never shuffled. Larger pools are sort-merge
    joined; a small pool drawn by many facts then concentrates them on few
    keys, which adaptive execution splits.
    """
    ix = uniform_index(seed, tag, key, pools.size_of(pool))
    picked = facts.withColumn("_pool", pool).withColumn("_ix", ix)
    side = pools.table.select(
        F.col("pool_id").alias("_pool"),
        F.col("ix").alias("_ix"),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    side = broadcast_if_small(side, rows=sum(pools.sizes.values()))
    return picked.join(side, ["_pool", "_ix"], "inner").drop("_pool", "_ix")


def require_pools(pools: Pools, needed: dict[int, str]) -> None:
    """Fail with the value's description when a needed pool is empty."""
    empty = [what for pid, what in needed.items() if pools.size(pid) == 0]
    if empty:
        raise ValueError("no dimension row to draw: " + "; ".join(empty))


def sample_join(
    facts: DataFrame, dim: DataFrame, dim_key: str, *, key: str, seed: int, tag: str = "sample"
) -> DataFrame:
    """Attach to each fact one dimension row chosen evenly, with replacement."""
    pools = build_pools(dim, dim_key)
    require_pools(pools, {0: "the dimension is empty"})
    return attach_from_pool(facts, pools, F.lit(0), seed, tag, key, dim.columns)


def constrained_sample_join(
    facts: DataFrame,
    dim: DataFrame,
    dim_key: str,
    value: str,
    *,
    key: str,
    seed: int,
    tag: str = "constrained",
) -> DataFrame:
    """Attach one row chosen evenly among the rows with ``value`` in some cell."""
    pools = build_pools(dim, dim_key, [match_any_column(dim, value)])
    require_pools(pools, {match_pool(0): f"no row has the value {value!r}"})
    return attach_from_pool(facts, pools, F.lit(match_pool(0)), seed, tag, key, dim.columns)


def biased_sample_join(
    facts: DataFrame,
    dim: DataFrame,
    dim_key: str,
    value: str,
    percent: int,
    *,
    key: str,
    seed: int,
    tag: str = "biased",
) -> DataFrame:
    """Attach a row with ``value`` in some cell ``percent``% of the time, else one without.

    Adds ``matched``, the side drawn. Each side is drawn evenly.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie in 0-100, not {percent}")
    pools = build_pools(dim, dim_key, [match_any_column(dim, value)])
    needed = {}
    if percent > 0:
        needed[match_pool(0)] = f"no row has the value {value!r}"
    if percent < 100:
        needed[other_pool(0)] = f"every row has the value {value!r}"
    require_pools(pools, needed)
    hit = uniform_index(seed, f"{tag}:hit", key, 100) < F.lit(percent)
    with_side = facts.withColumn("matched", hit)
    pool = F.when(F.col("matched"), F.lit(match_pool(0))).otherwise(F.lit(other_pool(0)))
    return attach_from_pool(with_side, pools, pool, seed, tag, key, dim.columns)


def eligible_choices(catalogue: DataFrame, on: str = "categories", pick: str = "website") -> DataFrame:
    """For each value of the exploded ``on`` list, the sorted distinct ``pick`` values offering it."""
    return (
        catalogue.select(F.explode(on).alias("_on"), F.col(pick).alias("_pick"))
        .where(F.col("_on").isNotNull() & F.col("_pick").isNotNull())
        .groupBy("_on")
        .agg(F.array_sort(F.collect_set("_pick")).alias("_choices"))
    )


def eligible_join(
    facts: DataFrame,
    catalogue: DataFrame,
    fact_column: str,
    out: str,
    *,
    key: str,
    seed: int,
    on: str = "categories",
    pick: str = "website",
    tag: str = "eligible",
) -> DataFrame:
    """Give each fact one ``pick`` value evenly among those whose ``on`` list holds its value.

    A fact whose value no entry offers keeps a null. There is one choice
    list per distinct offered value (a few categories), so a join on it
    would put all facts of a category in one task: the lists are counted
    and broadcast.
    """
    choices = broadcast_if_small(eligible_choices(catalogue, on, pick))
    joined = facts.join(choices, facts[fact_column] == choices["_on"], "left").drop("_on")
    n = F.size("_choices")
    chosen = F.when(
        n > 0, F.element_at("_choices", (uniform_index(seed, tag, key, n) + 1).cast("int"))
    )
    return joined.withColumn(out, chosen).drop("_choices")
