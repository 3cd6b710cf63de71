"""A tree of the beginnings that conversations share, grown as a z-fast trie.

The tree is compacted: an edge stands for a stretch of turns on which no
conversation ends or branches off. Each edge can be looked up by the
fingerprint of one prefix that ends on it, the one whose length is divisible
by the highest power of two. A conversation finds its place among edges by a
binary search over such lengths, in few joins however long it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.components import saved
from shopstream.llm.text import mix

# A prefix: its fingerprint, and the bytes of all texts up to its last turn and with it.
PATH = "array<struct<id: binary, before: long, after: long>>"
ROOT = b""


class PrefixTree(NamedTuple):
    """``nodes`` has one row per distinct prefix, ``ends`` the node where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All prefixes of each conversation, from one turn on, in one row: (conv_id, path)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashes = [F.xxhash64(F.lit(seed), role, text).alias(f"hash{seed}") for seed in (1, 2)]
    turn = F.struct("turn", *hashes, F.octet_length(text).cast("long").alias("bytes"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("turns")
            bounds = np.asarray(lists.offsets) - lists.offsets[0].as_py() if len(lists) else np.zeros(1, int)
            turns = lists.flatten()
            starts = np.repeat(bounds[:-1], np.diff(bounds))
            place = (np.arange(len(turns)) - starts).astype(np.uint64)

            def summed(values: np.ndarray) -> np.ndarray:
                before = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
                return before[1:] - before[starts]

            seeds = [np.asarray(turns.field(f"hash{seed}")).view(np.uint64) for seed in (1, 2)]
            ids = np.column_stack([summed(mix(h + mix(place + np.uint64(1)))) for h in seeds])
            size, after = np.asarray(turns.field("bytes")), summed(np.asarray(turns.field("bytes")))
            binary = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(ids), [None, pa.py_buffer(ids.tobytes())]).cast(pa.binary())
            steps = pa.StructArray.from_arrays([binary, pa.array(after - size), pa.array(after)], ["id", "before", "after"])
            path = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), steps)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), path], ["conv_id", "path"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    found = listed.mapInArrow(chain, f"conv_id {kind}, path {PATH}")
    every = conversations.select("conv_id").union(turns.select("conv_id")).distinct()
    joined = every.join(found, every.conv_id.eqNullSafe(found.conv_id), "left")
    return joined.select(every.conv_id, F.coalesce("path", F.array().cast(PATH)).alias("path"))


def two_fattest(low: Column, high: Column) -> Column:
    """The number above ``low``, up to ``high``, that is divisible by the highest power of two."""
    bits = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, bits), bits)


def prefix(path: str, length: Column) -> Column:
    """Fingerprint of the prefix of this length; null if the path is shorter or the length is 0."""
    return F.get(F.col(path), length - 1)["id"]


def unmatched(key: Column, wanted: Column) -> Column:
    """``key`` where ``wanted``, and elsewhere keys that match nothing and spread over all tasks."""
    return F.when(wanted & key.isNotNull(), key).otherwise(F.concat("node", F.lit(b"-")))


def place(new: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """Where each path leaves the tree: after ``depth`` turns, on the edge called ``edge`` if it enters one there.

    ``low`` and ``high`` bound how far the last node that the path passes
    lies from the root. Each step looks up the edge at the two-fattest length
    between them.
    """
    end = F.col("top") + F.size("label")
    handles = edges.select(prefix("label", two_fattest(F.col("top"), end) - F.col("top")).alias("key"), "top", end.alias("end"), prefix("label", F.size("label")).alias("passed"))
    found = new.withColumns({"low": F.lit(0), "high": F.size("path")})
    low, high = F.col("low"), F.col("high")
    for _ in range(steps):
        at = two_fattest(low, high)
        found = found.withColumn("at", at).withColumn("key", unmatched(prefix("path", F.col("at")), low < high)).join(handles, "key", "left")
        open_ = low < high
        through = F.col("passed") == prefix("path", F.col("end"))
        known = F.col("top").isNotNull()
        found = found.select(
            "node",
            "path",
            F.when(known, F.when(through, F.col("end")).otherwise(F.col("top"))).otherwise(low).alias("low"),
            F.when(known, F.when(through, high).otherwise(F.col("top"))).when(open_, F.col("at") - 1).otherwise(high).alias("high"),
        )
    names = edges.select(prefix("label", F.lit(1)).alias("key"), "label")
    found = found.withColumn("key", unmatched(prefix("path", low + 1), F.lit(True))).join(names, "key", "left")
    shared = F.coalesce(F.size(F.array_intersect("label", F.slice("path", low + 1, F.size("label")))), F.lit(0))
    cut = F.when(shared < F.size("label"), F.col("key"))
    return found.select("node", "path", (low + shared).alias("depth"), cut.alias("edge"))


def split(edges: DataFrame, placed: DataFrame) -> DataFrame:
    """The edges cut where paths leave them."""
    cuts = placed.where("edge is not null").groupBy("edge").agg(F.sort_array(F.collect_set("depth")).alias("cuts"))
    name = prefix("label", F.lit(1))
    joined = edges.join(cuts, name == F.col("edge"), "left")
    bounds = F.concat(F.array("top"), F.coalesce("cuts", F.array().cast("array<int>")), F.array(F.col("top") + F.size("label")))
    joined = joined.withColumn("bounds", bounds).withColumn("part", F.explode(F.sequence(F.lit(1), F.size("bounds") - 1)))
    start, end = F.get("bounds", F.col("part") - 1), F.get("bounds", F.col("part"))
    return joined.select(
        F.coalesce(prefix("label", start - F.col("top")), "above").alias("above"),
        start.alias("top"),
        F.slice("label", start - F.col("top") + 1, end - start).alias("label"),
    )


def grow(spark: SparkSession, sequences: DataFrame) -> DataFrame:
    """The edges of the tree of all paths (node, path): ``above``, the node they start from, ``top``, its depth, and ``label``.

    Paths are inserted in batches. Of those that leave the tree by the same
    turn, one is drawn and inserted whole; the others look for their place
    again, so that the number of batches grows with the logarithm of theirs.
    """
    steps = int(sequences.agg(F.max(F.size("path"))).first()[0] or 0).bit_length()
    edges = spark.createDataFrame([], f"above binary, top int, label {PATH}")
    new = sequences.select("node", "path").where(F.size("path") > 0)
    first = True
    while first or not new.isEmpty():
        if first:
            placed = new.select("node", "path", F.lit(0).alias("depth"), F.lit(None).cast("binary").alias("edge"))
        else:
            placed = saved(spark, place(new, edges, steps), "placed-paths")
        longer = placed.where(F.col("depth") < F.size("path")).withColumn("next", prefix("path", F.col("depth") + 1))
        drawn = longer.groupBy("next").agg(F.min_by(F.struct("node", "path", "depth"), F.xxhash64("node")).alias("drawn")).select("drawn.*")
        drawn = saved(spark, drawn, "drawn-paths")
        label = F.slice("path", F.col("depth") + 1, F.size("path"))
        leaves = drawn.select(F.coalesce(prefix("path", F.col("depth")), F.lit(ROOT)).alias("above"), F.col("depth").alias("top"), label.alias("label"))
        edges = saved(spark, (leaves if first else split(edges, placed).union(leaves)), "tree-edges")
        new = saved(spark, longer.join(drawn, "node", "left_anti").select("node", "path"), "open-paths")
        first = False
    return edges


def over_subtrees(spark: SparkSession, tree: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Each node's (node, above) measures combined with those of all nodes below it, by the functions named.

    In every round nodes hand what they have to an ancestor twice as far up
    as before, so a deep tree takes few rounds.
    """
    state = tree.select("node", F.col("above").alias("up"), *measures)
    while not state.where("up is not null").isEmpty():
        below = state.where("up is not null").groupBy("up").agg(*(F.expr(f"{f}({m}) {m}_below") for m, f in measures.items()))
        both = {"sum": lambda m: F.col(m) + F.coalesce(f"{m}_below", F.lit(0)), "min": lambda m: F.least(m, f"{m}_below")}
        joined = state.join(below.withColumnRenamed("up", "node"), "node", "left")
        joined = joined.select("node", "up", *(both[f](m).alias(m) for m, f in measures.items()))
        further = state.where("up is not null").select(F.col("node").alias("key"), F.col("up").alias("further"))
        joined = joined.withColumn("key", unmatched(F.col("up"), F.col("up") != ROOT)).join(further, "key", "left")
        state = saved(spark, joined.select("node", F.col("further").alias("up"), *measures), "subtrees")
    return state.drop("up")


def prefix_tree(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree of all beginnings of conversations, from ``turns`` (conv_id, turn, role, text).

    Conversations start alike if their first turns agree in role and text, in
    order of ``turn``, nulls first; a null role or text counts as empty.
    Equal turn numbers within a conversation have a fixed order of their own;
    repeated rows are turns too. ``conversations`` (conv_id) may name others
    that have no turn; they end at the root. Other columns are ignored. Of a
    conversation, only fingerprints of its turns meet in one row, not texts.

    ``nodes`` has for each distinct beginning, the empty one included: node,
    its fingerprint; ``conv_id``, the smallest conversation that starts so;
    ``depth``, its number of turns; ``parent_conv_id``; ``n_convs``, how many
    start so; ``n_children``; ``n_leaves``, the childless nodes below or at
    it; and ``saved_bytes``: what sharing saves there and below, if each text
    is kept once and not once per conversation. Without conversations there
    is no node. ``ends`` has (conv_id, node).
    """
    if conversations is None:
        conversations = turns
    every = paths(turns, conversations).withColumn("node", F.coalesce(prefix("path", F.size("path")), F.lit(ROOT)))
    every = saved(spark, every, "conversation-paths")
    ends = every.select("conv_id", "node")
    sequences = every.groupBy("node").agg(F.any_value("path").alias("path"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    sequences = saved(spark, sequences, "distinct-paths")
    edges = grow(spark, sequences)

    end = F.get("label", F.size("label") - 1)
    root = sequences.groupBy().agg(F.count("*").alias("n")).where("n > 0")
    root = root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("above"), F.lit(0).alias("top"), F.array().cast(PATH).alias("label"))
    tree = edges.select(end["id"].alias("node"), "above", "top", "label").union(root)
    children = tree.groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
    tree = tree.join(children, "node", "left").join(sequences.drop("path"), "node", "left")
    tree = tree.fillna(0, ["n_children", "n_convs"]).withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
    tree = saved(spark, tree, "tree-nodes")
    members = over_subtrees(spark, tree, {"n_convs": "sum", "n_leaves": "sum", "conv_id": "min"})
    tree = tree.drop("n_convs", "n_leaves", "conv_id").join(members, "node")
    start = F.get("label", F.lit(0))["before"]
    edge_bytes = F.coalesce((F.col("n_convs") - 1) * (end["after"] - start), F.lit(0))
    tree = saved(spark, tree.withColumn("saved_bytes", edge_bytes), "tree-members")
    tree = tree.drop("saved_bytes").join(over_subtrees(spark, tree, {"saved_bytes": "sum"}), "node")

    least = sequences.agg(F.min("conv_id")).first()[0]
    parents = tree.select(F.col("node").alias("key"), F.col("conv_id").alias("above_conv_id"))
    tree = tree.withColumn("key", unmatched(F.col("above"), F.col("above") != ROOT)).join(parents, "key", "left")
    tree = tree.withColumn("above_conv_id", F.when(F.col("above") == ROOT, F.lit(least)).otherwise(F.col("above_conv_id")))
    turn = tree.select("*", F.posexplode_outer("label").alias("place", "turn"))
    first, last = F.coalesce("place", F.lit(0)) == 0, F.coalesce(F.col("place") == F.size("label") - 1, F.lit(True))
    nodes = turn.select(
        F.coalesce("turn.id", "node").alias("node"),
        "conv_id",
        F.coalesce(F.col("top") + F.col("place") + 1, F.lit(0)).cast("long").alias("depth"),
        F.when(first, F.col("above_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).alias("n_children"),
        "n_leaves",
        (F.col("saved_bytes") - F.coalesce((F.col("n_convs") - 1) * (F.col("turn.before") - start), F.lit(0))).alias("saved_bytes"),
    )
    return PrefixTree(nodes, ends)
