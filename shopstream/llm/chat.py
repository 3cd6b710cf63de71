"""Repairing the order of roles in chats at least cost, and rendering them for training."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import scratch_path

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)  # what the chat so far ends with
FOLLOWERS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
COST_MERGE, COST_INSERT, COST_RELABEL, COST_NAME = 1.0, 2.0, 3.0, 0.5
PART_TURNS = 50_000


def _moves() -> tuple[np.ndarray, np.ndarray]:
    """Cost and action of getting from one state to another with one turn, by the turn's role (0: none known).

    An action is ``4 * inserted + (0: merged, 1: a message of its own)``,
    where ``inserted`` is the role of an empty message put before the turn.
    """
    cost, action = np.full((4, 4, 4), np.inf), np.zeros((4, 4, 4), np.uint8)

    def offer(role: int, before: int, after: int, price: float, how: int) -> None:
        price += 0 if role == after else COST_RELABEL if role else COST_NAME
        if price < cost[role, before, after]:
            cost[role, before, after], action[role, before, after] = price, how

    for role, before in product(range(4), range(4)):
        for after in FOLLOWERS[before]:
            offer(role, before, after, 0.0, 1)
            for later in FOLLOWERS[after]:
                offer(role, before, later, COST_INSERT, 4 * after + 1)
        if before != START:
            offer(role, before, before, COST_MERGE, 0)
    return cost, action


COST, ACTION = _moves()
# A chat ends with the assistant; otherwise empty messages are added.
ENDING = np.array([2 * COST_INSERT, 2 * COST_INSERT, COST_INSERT, 0.0])


def plan_part(roles: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Costs from each state before some turns to each state after them, and every turn's step on each of these ways.

    Steps are a matrix of turns by 16 ways; a step is ``16 * state + action``.
    """
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    chosen = np.zeros((len(roles), 4, 4), np.int64)
    for i, role in enumerate(roles):
        ways = total[:, :, None] + COST[role]
        chosen[i] = ways.argmin(axis=1)
        total = ways.min(axis=1)
    steps, state = np.zeros((len(roles), 16), np.uint8), np.tile(np.arange(4), 4)
    first = np.repeat(np.arange(4), 4)
    for i in range(len(roles) - 1, -1, -1):
        before = chosen[i][first, state]
        steps[i] = 16 * state + ACTION[roles[i]][before, state]
        state = before
    return total.ravel(), steps


def choose_ways(costs: list[list[float]]) -> tuple[list[int], int]:
    """The way to take through each part of a chat so that the whole costs least, and the last state."""
    total, back = np.array([0.0, np.inf, np.inf, np.inf]), []
    for cost in costs:
        ways = total[:, None] + np.array(cost).reshape(4, 4)
        back.append(ways.argmin(axis=0))
        total = ways.min(axis=0)
    last = state = int((total + ENDING).argmin())
    taken = []
    for before in reversed(back):
        taken.append(4 * int(before[state]) + state)
        state = int(before[state])
    return taken[::-1], last


def repair_chats(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Repair and render chats from ``turns`` (conv_id, turn, role, text).

    A legal chat has at most one system message, first, and then user and
    assistant in turn, ending with the assistant. Dynamic programming finds
    the cheapest repair: a turn may join the message before it, get another
    role, or have an empty message put before it. Returns one row per turn:
    conv_id, ``position`` (its order in the chat), turn, its ``old_role`` and
    new ``role``, ``merged``, ``inserted`` (role of an empty message before it)
    and ``rendered``; a chat's rendered texts in order are its transcript.

    Turns are ordered by number, a null one last, then by role and text.
    Rows that are equal in all four columns count once, rows without conv_id
    belong to no chat and are left out, unknown roles are named as fits, and
    a null text is empty.

    Chats are cut where the sorted rows are cut into tasks. Each part is
    solved for all states it may start and end in; the choice between these
    joins the parts, so a chat of any length is spread over many tasks.
    """
    columns = ["conv_id", "turn", "role", "text"]
    turns = turns.select(*columns).where("conv_id is not null").dropDuplicates(columns)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns.count() // PART_TURNS))
    order = ["conv_id", F.col("turn").asc_nulls_last(), "role", "text"]
    parts = turns.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id().cast("long"))

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        number = {role: i for i, role in enumerate(ROLES, 1)}
        roles = [number.get((r or "").strip().lower(), 0) for r in table["role"].to_pylist()]
        costs, steps, place = [], [], []
        for _, rows in groupby(zip(table["conv_id"].to_pylist(), roles), key=lambda row: row[0]):
            cost, step = plan_part([role for _, role in rows])
            costs += [cost.tolist(), *[None] * (len(step) - 1)]
            steps += step.tolist()
            place += range(len(step))
        table = table.append_column("place", pa.array(place, pa.int64())).append_column("steps", pa.array(steps, pa.list_(pa.int8())))
        yield from table.append_column("costs", pa.array(costs, pa.list_(pa.float64()))).to_batches(10_000)

    schema = "conv_id long, turn long, role string, text string, part long, place long, steps array<tinyint>, costs array<double>"
    path = scratch_path(spark, "chats")
    parts.mapInArrow(plan, schema).write.parquet(path)
    planned = spark.read.parquet(path)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, own in zip(batch.column("conv_id").to_pylist(), batch.column("parts").to_pylist()):
                ways, last = choose_ways([p["costs"] for p in own])
                rows += [(conv_id, p["part"], way, last if p is own[-1] else None) for p, way in zip(own, ways)]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "way", "last"])

    heads = planned.where("costs is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
    ways = heads.mapInArrow(choose, "conv_id long, part long, way long, last long")
    sizes = planned.groupBy("conv_id", "part").agg(F.max("place").alias("end"))
    ways = ways.join(sizes, ["conv_id", "part"])

    def message(role: Column) -> Column:
        return F.concat(F.lit("<|"), role, F.lit("|>\n"))

    def role_of(number: Column) -> Column:
        return F.try_element_at(F.array(*map(F.lit, ROLES)), F.nullif(number, F.lit(0)))

    empty = F.concat(message(F.col("inserted")), F.lit("\n"))
    missing = {USER: "<|assistant|>\n\n", SYSTEM: "<|user|>\n\n<|assistant|>\n\n", ASSISTANT: ""}
    closing = F.when(F.col("place") != F.col("end"), "")
    for state, text in missing.items():
        closing = closing.when(F.col("last") == state, text + "<|end|>\n")
    step = F.col("steps")[F.col("way")].cast("int")
    repaired = planned.join(ways, ["conv_id", "part"]).withColumns(
        {
            "position": F.shiftleft("part", 32) + F.col("place"),
            "new_role": role_of(F.shiftright(step, 4)),
            "merged": step % 2 == 0,
            "inserted": role_of(F.shiftright(step, 2) % 4),
        }
    )
    rendered = F.concat(
        F.coalesce(empty, F.lit("")),
        F.when(F.col("merged"), "").otherwise(message(F.col("new_role"))),
        F.coalesce("text", F.lit("")),
        F.lit("\n"),
        F.coalesce(closing, F.lit("")),
    )
    return repaired.select(
        "conv_id", "position", "turn", F.col("role").alias("old_role"), F.col("new_role").alias("role"), "merged", "inserted", rendered.alias("rendered")
    )
