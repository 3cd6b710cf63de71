"""Which pairs of attribute values occur together more often than chance explains."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Terms of a tail that are added up at once; they shrink, so few of these are needed.
TERMS = 4096


def tail_chance(n_ab: int, n_a: int, n_b: int, n: int) -> float:
    """The chance that ``n_a`` and ``n_b`` of ``n`` rows, picked at random, have ``n_ab`` or more in common.

    The shorter tail is added up from its largest term, each term following
    from the one before.
    """
    low, high = max(0, n_a + n_b - n), min(n_a, n_b)
    if n_ab <= low:
        return 1.0
    upper = n_ab * n > n_a * n_b  # beyond the mean, terms fall from n_ab on; else those below it do
    start, step = (n_ab, 1) if upper else (n_ab - 1, -1)
    log = math.lgamma
    first = log(n_a + 1) - log(start + 1) - log(n_a - start + 1)
    first += log(n - n_a + 1) - log(n_b - start + 1) - log(n - n_a - n_b + start + 1)
    first -= log(n + 1) - log(n_b + 1) - log(n - n_b + 1)
    total, term, k = 0.0, 1.0, start
    while low <= k <= high and term > 1e-17 * total:
        here = np.arange(k, k + step * TERMS, step, dtype=np.float64)
        here = here[(here >= low) & (here <= high)]
        if upper:
            ratios = (n_a - here) * (n_b - here) / ((here + 1) * (n - n_a - n_b + here + 1))
        else:
            ratios = here * (n - n_a - n_b + here) / ((n_a - here + 1) * (n_b - here + 1))
        terms = term * np.concatenate([[1.0], np.cumprod(ratios)])
        total, term, k = total + terms[:-1].sum(), terms[-1], k + step * TERMS
    tail = math.exp(min(0.0, first + math.log(total)))
    return tail if upper else 1.0 - tail


def pair_counts(rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """For each two attributes and pair of their values: how many rows have both, either, and any.

    Rows alike in all attributes are counted first, so each distinct
    combination, not each row, is looked at once per pair of attributes.
    """
    alike = rows.groupBy(*attributes).agg(F.count("*").alias("rows"))
    pairs = [
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"), F.lit(b).alias("other_attribute"), F.col(b).alias("other_value"))
        for a, b in itertools.combinations(attributes, 2)
    ]
    each = alike.select("rows", F.inline(F.array(*pairs))).where("value is not null and other_value is not null")
    counted = each.groupBy("attribute", "value", "other_attribute", "other_value").agg(F.sum("rows").alias("n_ab"))
    both = ["attribute", "other_attribute"]
    return counted.withColumns(
        {
            "n_a": F.sum("n_ab").over(Window.partitionBy(*both, "value")),
            "n_b": F.sum("n_ab").over(Window.partitionBy(*both, "other_value")),
            "n": F.sum("n_ab").over(Window.partitionBy(*both)),
        }
    )


def significant_pairs(rows: DataFrame, attributes: Sequence[str], false_share: float = 0.05) -> DataFrame:
    """The pairs of values that occur together more often than chance explains.

    At most about ``false_share`` of the pairs reported are false. Every two
    values of two attributes are one test; those never seen together have
    chance 1 and only add to the number of tests.
    """
    found = pair_counts(rows, attributes)

    def judge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chances = [tail_chance(*row) for row in batch[["n_ab", "n_a", "n_b", "n"]].itertuples(index=False)]
            yield batch.assign(p_value=np.array(chances, dtype=float))

    schema = ", ".join(f"{name} {kind}" for name, kind in found.dtypes)
    judged = found.mapInPandas(judge, f"{schema}, p_value double")
    values = found.groupBy("attribute", "other_attribute").agg(F.count_distinct("value").alias("a"), F.count_distinct("other_value").alias("b"))
    tests = values.agg(F.coalesce(F.sum(F.col("a") * F.col("b")), F.lit(0)).alias("tests"))
    rising = Window.orderBy("p_value")
    per_value = judged.groupBy("p_value").agg(F.count("*").alias("same"))
    ranked = per_value.withColumn("rank", F.sum("same").over(rising)).crossJoin(F.broadcast(tests))
    expected = F.col("p_value") * F.col("tests") / F.col("rank")
    least = F.min(F.least(expected, F.lit(1.0))).over(rising.rowsBetween(0, Window.unboundedFollowing))
    q_values = ranked.select("p_value", least.alias("q_value")).where(F.col("q_value") <= false_share)
    lift = F.col("n_ab") * F.col("n") / (F.col("n_a") * F.col("n_b").cast("double"))
    return judged.join(q_values, "p_value").select(
        "attribute", "value", "other_attribute", "other_value", "n_ab", "n_a", "n_b", lift.alias("lift"), "p_value", "q_value"
    )
