"""The n-gram join against a comparison of all pairs, on word salad made up for the tests."""

from __future__ import annotations

import random

import pytest

from shopstream.llm import jaccard


def sets_of(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups_by_brute_force(texts: dict[int, str | None]) -> dict[int, int]:
    sets, root = {i: sets_of(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def salad(seed: int) -> list[str | None]:
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two", "a b c d e", "A b c d e", "a b c d e f"]
    common = [f"line{i}" for i in range(12)]
    for _ in range(12):
        base = [f"w{draw.randrange(10**6)}" for _ in range(draw.choice([8, 40, 150]))]
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randrange(0, max(2, len(base) // 15))):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(10**6)}"
            texts.append(" ".join(common + copy if draw.random() < 0.3 else copy))
    return texts


@pytest.mark.parametrize("common", [256, 4])
def test_groups_equal_a_comparison_of_all_pairs(spark, documents, monkeypatch, common):
    monkeypatch.setattr(jaccard, "COMMON", common)
    texts = salad(common)
    found = jaccard.near_copies(spark, documents(texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_brute_force(dict(enumerate(texts)))
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(sets_of(t)) for i, t in enumerate(texts)}


def test_one_of_each_group_stays(spark, documents):
    docs = documents(["a b c d e f", "x y z", "A B C D E F", None, None])
    kept = jaccard.keep_one_of_each(spark, docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4]
