"""Seeded, repeatable random draws keyed on a row's unique key.

``rand(seed)`` changes with the partitioning of its input, so every random
choice here is a 64-bit hash of (seed, tag, key) instead. The same seed and
key always give the same draw on any cluster layout, and each independent
choice uses its own tag so that choices do not correlate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, tag: str, key: Column | str) -> Column:
    """A 64-bit hash of (seed, tag, key): the row's random number for ``tag``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), k)


def uniform_index(seed: int, tag: str, key: Column | str, n: Column | int) -> Column:
    """An integer drawn evenly from ``[0, n)``."""
    size = F.lit(n) if isinstance(n, int) else n
    return F.pmod(draw(seed, tag, key), size.cast("long"))


def percent_draw(seed: int, tag: str, key: Column | str) -> Column:
    """An integer drawn evenly from ``[0, 100)``."""
    return uniform_index(seed, tag, key, 100)


def chance(seed: int, tag: str, key: Column | str, probability: float) -> Column:
    """True with the given probability, at a resolution of one in 2**40."""
    resolution = 1 << 40
    threshold = int(round(probability * resolution))
    return uniform_index(seed, tag, key, resolution) < F.lit(threshold)


def weighted_choice(
    seed: int,
    tag: str,
    key: Column | str,
    values: Sequence,
    weights: Sequence[int] | None = None,
) -> Column:
    """One of ``values``, each chosen with chance weight / total weight.

    Weights are non-negative integers; a value of weight 0 is never chosen.
    """
    if weights is None:
        weights = [1] * len(values)
    if len(weights) != len(values):
        raise ValueError("values and weights differ in length")
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive total")
    total = sum(weights)
    u = uniform_index(seed, tag, key, total)
    expr = None
    upper = 0
    for value, weight in zip(values, weights):
        if weight == 0:
            continue
        upper += weight
        cond = u < F.lit(upper)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr
