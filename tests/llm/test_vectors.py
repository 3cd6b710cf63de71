"""Vector searches against brute force, with odd vectors among the rows."""

from __future__ import annotations

import numpy as np
import pytest

from shopstream.llm.inner_product import search_shard, top_inner_products
from shopstream.llm.neighbours import nearest_neighbours


@pytest.fixture(scope="module")
def rows() -> dict[int, list]:
    draw = np.random.default_rng(1)
    rows = {i: draw.normal(size=8).astype(np.float32).tolist() for i in range(600)}
    return rows | {i: rows[7] for i in range(600, 630)}  # ties


@pytest.fixture(scope="module")
def vectors(spark, rows):
    odd = [(900, None), (901, [1.0] * 7 + [None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []), (None, [1.0] * 8)]
    table = [*rows.items(), (905, [0.0] * 8), *odd, (3, rows[3])]
    return spark.createDataFrame([(i, v, 0) for i, v in table], "vec_id long, embedding array<float>, rank int")


def best(rows: dict, query: int, key) -> list[int]:
    return sorted((i for i in rows if i != query), key=lambda i: (key(i), i))[:10]


def test_inner_products_are_exact(vectors, rows):
    whole = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v in rows.items()} | {905: np.zeros(8, int)}
    found = top_inner_products(vectors, vectors.where("vec_id % 50 = 0 or vec_id >= 900")).collect()
    for query in {r.query_id for r in found} | {0, 50}:
        expected = best(whole, query, lambda i: -int(whole[i] @ whole[query]))
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [(r.vec_id, r.score) for r in own] == [(i, int(whole[i] @ whole[query])) for i in expected]


def test_blocks_are_skipped_when_vectors_cluster():
    draw = np.random.default_rng(2)
    centres = draw.integers(-5000, 5000, size=(40, 16))
    rows = (centres[np.repeat(np.arange(40), 100)] + draw.integers(-50, 50, size=(4000, 16))).astype(float)
    ids = np.arange(4000)
    *_, scored = search_shard(rows[::400], rows, ids, ids[::400], 10)
    assert scored < 0.2 * 10 * len(rows) / 64


def test_neighbours_are_found(vectors, rows):
    points = {i: np.array(v, float) for i, v in rows.items()}
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0 or vec_id >= 900"), leaf_size=20, least=3000).collect()
    assert {r.query_id for r in found} == {i for i in rows if i % 50 == 0}
    hits = 0
    for query in {r.query_id for r in found}:
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert len(own) == 10 and [r.score for r in own] == sorted(r.score for r in own)
        assert all(np.isclose(r.score, np.linalg.norm(points[query] - points[r.vec_id]), rtol=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(best(points, query, lambda i: float(np.linalg.norm(points[query] - points[i])))))
    assert hits >= 0.9 * len(found)


def test_copies_of_one_vector_take_one_place(spark):
    rows = [(0, [0.0, 1.0])] + [(1, [0.0, 1.1])] * 20 + [(i, [0.0, float(i)]) for i in range(2, 15)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 11))


def test_searches_of_an_empty_table(vectors):
    empty = vectors.limit(0)
    assert nearest_neighbours(empty, empty).count() == top_inner_products(empty, empty).count() == 0
