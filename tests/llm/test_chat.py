"""Chat repair against a search through all repairs, on chats made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import pytest

from shopstream.llm import chat

CHATS = {
    1: ["user", "assistant"],
    2: ["user", "user", "assistant", "assistant"],
    3: ["assistant", "user"],
    4: ["system", "assistant", "user", "assistant"],
    5: [None, "bot", "assistant"],
    6: ["system"],
    7: ["user", "system", "assistant"],
    8: ["user", "assistant"] * 40 + ["assistant"],
}


def cheapest(roles: list[int]) -> float:
    """Cost of the best repair, by trying every sequence of states."""
    costs = []
    for states in product(range(1, 4), repeat=len(roles)):
        steps = zip((0, *states), states, roles)
        costs.append(sum(chat.COST[role, a, b] for a, b, role in steps) + chat.ENDING[states[-1]])
    return min(costs)


@pytest.fixture(scope="module", params=["1", "7"])
def repaired(spark, request):
    rows = [(c, t, role, f"{c}.{t}", 0) for c, roles in CHATS.items() for t, role in enumerate(roles)]
    rows += [(1, 0, "user", "1.0", 0), (None, 0, "user", "lost", 0), (9, None, "user", None, 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    chats = defaultdict(list)
    for row in sorted(chat.repair_chats(spark, turns).collect(), key=lambda r: (r.conv_id, r.position)):
        chats[row.conv_id].append(row)
    spark.conf.set("spark.sql.shuffle.partitions", before)
    return chats


def test_every_turn_is_kept_in_order(repaired):
    assert {c: [r.turn for r in rows] for c, rows in repaired.items()} == {c: list(range(len(r))) for c, r in CHATS.items()} | {9: [None]}


def test_transcripts_are_legal(repaired):
    for rows in repaired.values():
        lines = "".join(r.rendered for r in rows).split("\n")
        roles = [line[2:-2] for line in lines if line.startswith("<|")]
        assert roles[-1] == "end" and roles[-2] == "assistant"
        roles = roles[:-1]
        body = roles[1:] if roles[0] == "system" else roles
        assert body == ["user", "assistant"] * (len(body) // 2)


def test_a_legal_chat_stays_as_it_is(repaired):
    assert "".join(r.rendered for r in repaired[1]) == "<|user|>\n1.0\n<|assistant|>\n1.1\n<|end|>\n"
    assert [r.role for r in repaired[2]] == ["user", "user", "assistant", "assistant"]
    assert [r.merged for r in repaired[2]] == [False, True, False, True]


@pytest.mark.parametrize("cut", [1, 2, 3])
def test_parts_together_cost_least(cut):
    for roles in product(range(4), repeat=4):
        parts = [chat.plan_part(list(roles[:cut]))[0].tolist()]
        if cut < 4:
            parts.append(chat.plan_part(list(roles[cut:]))[0].tolist())
        ways, last = chat.choose_ways(parts)
        assert sum(part[way] for part, way in zip(parts, ways)) + chat.ENDING[last] == cheapest(list(roles))
