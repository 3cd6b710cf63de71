"""The tree of shared beginnings against lists of all prefixes, on short chats made up for the tests."""

from __future__ import annotations

import random

import pytest

from shopstream.llm.prefix_tree import prefix_tree

SCHEMA = "text string, turn int, role string, conv_id long, node int, path string"


def chats(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Chats that branch off each other at any depth, some equal, some the beginning of others, some without a turn."""
    draw = random.Random(seed)
    found: dict[int, list[tuple[str, str]]] = {0: [], 1: [("user", "hi")], 2: [("user", "hi")] * 21}
    for i in range(3, 120):
        base = found[draw.randrange(i)]
        start = base[: draw.randrange(len(base) + 1)]
        found[i] = start + [(draw.choice(["user", "assistant", ""]), draw.choice(["hi", "Été", "", "ok " * 9])) for _ in range(draw.choice([0, 0, 1, 2, 9]))]
    return found


def nodes_by_brute_force(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        parent = min(members[prefix[:-1]]) if prefix else None
        found.append((min(convs), len(prefix), parent, len(convs), len(children), len(leaves), saved))
    return sorted(found, key=lambda row: row[:2])


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_the_lists_of_prefixes(spark, seed):
    made = chats(seed)
    rows = [(text or None, 3 * i if i else None, role or None, c, 0, "") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    everyone = spark.createDataFrame([(c,) for c in made], "conv_id long")
    tree = prefix_tree(spark, spark.createDataFrame(rows, SCHEMA), everyone)
    nodes = tree.nodes.orderBy("conv_id", "depth")
    assert nodes.columns == ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    assert [tuple(r)[1:] for r in nodes.collect()] == nodes_by_brute_force(made)
    depth_of_end = tree.ends.join(tree.nodes.select("node", "depth"), "node")
    assert {r.conv_id: r.depth for r in depth_of_end.collect()} == {c: len(turns) for c, turns in made.items()}


def test_repeated_turns_and_no_turns(spark):
    turns = spark.createDataFrame([("a", 1, "user", 5, 0, "")] * 2, SCHEMA)
    assert [(r.depth, r.n_convs) for r in prefix_tree(spark, turns).nodes.orderBy("depth").collect()] == [(0, 1), (1, 1), (2, 1)]
    assert prefix_tree(spark, turns.limit(0)).nodes.isEmpty()
    only = prefix_tree(spark, turns.limit(0), turns.select("conv_id")).nodes.collect()
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_leaves) for r in only] == [(5, 0, None, 1, 1)]
