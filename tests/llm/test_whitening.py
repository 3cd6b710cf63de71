"""Whitening against numpy, on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from shopstream.llm.whitening import whiten

SCHEMA = "copies int, x array<long>, vec_id long"


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitened_vectors_equal_a_direct_computation(spark, weigh_copies):
    draw = np.random.default_rng(4)
    x = (draw.normal(size=(80, 5)) * [50, 20, 9, 4, 2] @ draw.normal(size=(5, 5))).astype(int) + 1_000_000
    x = np.concatenate([x, np.repeat(x[:1], 40, axis=0), x[:9]])
    odd = [(1, None, 900), (1, [], 901), (1, [1, 2, None, 4, 5], 902)]
    rows = spark.createDataFrame([(1, v.tolist(), None if i == 3 else i) for i, v in enumerate(x)] + odd, SCHEMA)
    found = whiten(spark, rows, 3, weigh_copies).orderBy("vec_id", "component").toPandas()
    fitted = x if weigh_copies else np.unique(x, axis=0)
    away = x - fitted.mean(axis=0)
    values, basis = np.linalg.eigh(np.cov(fitted.T, bias=True))
    wanted = np.abs(away @ basis[:, ::-1][:, :3] / np.sqrt(values[::-1][:3]))
    ids = [3, *(i for i in range(len(x)) if i != 3)]
    got = np.empty_like(wanted)
    order = found.sort_values(["vec_id", "component"], na_position="first").whitened.to_numpy().reshape(-1, 3)
    got[ids] = np.abs(order)
    np.testing.assert_allclose(got, wanted, rtol=1e-8, atol=1e-8)
    assert set(found.n) == {len(fitted)} and found.identity_error.max() < 1e-9
    np.testing.assert_allclose(found.explained[:3], values[::-1][:3] / values.sum())
    sums = fitted.sum(axis=0)
    assert found.deviation.sum() == 3 * ((len(fitted) * x - sums) ** 2).sum()


def test_one_vector_has_no_spread_and_no_vectors_give_no_rows(spark):
    one = spark.createDataFrame([(1, [7, 9], 1), (1, [7, 9], 1)], SCHEMA)
    found = whiten(spark, one).collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened) for r in found] == [(1, c, 2, 0, None) for c in (1, 2, 1, 2)]
    empty = whiten(spark, one.limit(0))
    assert empty.columns == whiten(spark, one).columns and empty.isEmpty()


def test_vectors_of_unequal_length_are_an_error(spark):
    with pytest.raises(ValueError, match="1 to 2 dimensions"):
        whiten(spark, spark.createDataFrame([(1, [7, 9], 1), (1, [7], 2)], SCHEMA))
