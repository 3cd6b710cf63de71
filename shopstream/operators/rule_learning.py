"""Recovering planted trend rules from the sales they shaped.

Sales are taken as a mixture. Each rule gives the same share of the orders: its
setter attribute has the setter value, its effect attribute the effect value
with the rule's chance or else another one, and the other attributes are drawn
at random. That all rules are equally frequent tells a rule from its reverse,
and how many rules there are. Spark counts the orders of each combination of
attribute values; only these counts, bounded by the frequent values of each
attribute and not by the orders, are fitted on the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# No chance is taken as less than this.
LEAST = 1e-9
# The share of orders whose values were changed after they were drawn.
STRAY = 0.02


@dataclass(frozen=True)
class Pattern:
    """Attributes and values by number: the setter's, the effect's, and the effect's chance."""

    setter: int
    value: int
    effect: int
    effect_value: int
    chance: float = 0.5

    def ends(self) -> frozenset:
        """The two values it joins, in either direction."""
        return frozenset([(self.setter, self.value), (self.effect, self.effect_value)])

class RuleMixture:
    """A mixture for a given number of rules, each with the same share of the orders.

    ``cells`` holds one row of value numbers per combination, ``orders`` how
    many orders have it. Rules are added one by one; until all are found, the
    first part stands for the missing ones.
    """

    def __init__(self, cells: np.ndarray, orders: np.ndarray, size: int):
        self.cells, self.orders, self.share = cells, orders.astype(float), (1 - STRAY) / size
        self.free = [np.bincount(column, self.orders) / self.orders.sum() for column in cells.T]
        self.rules: list[Pattern] = []

    def _drawn(self, skipped: tuple[int, ...] = ()) -> np.ndarray:
        """The chance of each combination's values, but for the skipped attributes, if drawn at random."""
        kept = [shares[self.cells[:, k]] for k, shares in enumerate(self.free) if k not in skipped]
        return np.prod(kept, axis=0)

    def _sides(self, rule: Pattern) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each combination under a rule whose effect always holds, and under one whose effect never does."""
        found = self._drawn((rule.setter, rule.effect)) * (self.cells[:, rule.setter] == rule.value)
        effect, shares = self.cells[:, rule.effect], self.free[rule.effect]
        hit = effect == rule.effect_value
        return found * hit, found * ~hit * shares[effect] / max(1 - shares[rule.effect_value], LEAST)

    def parts(self) -> np.ndarray:
        """Weighted chance of each combination, per part of the mixture."""
        ruled = [r.chance * hit + (1 - r.chance) * miss for r in self.rules for hit, miss in [self._sides(r)]]
        return np.array([(1 - len(self.rules) * self.share) * self._drawn(), *(self.share * part for part in ruled)])

    def likelihood(self) -> float:
        return float(self.orders @ np.log(self.parts().sum(axis=0) + LEAST**3))

    def fit(self, steps: int) -> RuleMixture:
        """Improve the rules' chances and the free draws by expectation-maximisation."""
        for _ in range(steps):
            parts = self.parts()
            owned = parts / (parts.sum(axis=0) + LEAST**3) * self.orders
            drawn = [np.bincount(self.cells[:, k], owned[0], len(shares)) + LEAST for k, shares in enumerate(self.free)]
            for i, (rule, own) in enumerate(zip(self.rules, owned[1:])):
                for k, shares in enumerate(self.free):
                    if k == rule.setter:
                        continue
                    counts = np.bincount(self.cells[:, k], own, len(shares))
                    if k == rule.effect:
                        self.rules[i] = replace(rule, chance=counts[rule.effect_value] / max(own.sum(), LEAST))
                        # Another value was drawn from those left; add the draws that would have hit the effect value.
                        counts[rule.effect_value] = 0
                        counts[rule.effect_value] = counts.sum() * shares[rule.effect_value] / max(1 - shares[rule.effect_value], LEAST)
                    drawn[k] += counts
            self.free = [counts / counts.sum() for counts in drawn]
        return self

    def with_rules(self, rules: list[Pattern], steps: int = 30) -> RuleMixture:
        other = copy(self)
        other.rules = list(rules)
        return other.fit(steps)

    def add_best(self, candidates: list[Pattern]) -> RuleMixture:
        """One more rule: of the candidates whose values no rule joins yet, the one that explains the orders best."""
        joined = {rule.ends() for rule in self.rules}
        rest = self.parts().sum(axis=0) - self._drawn() * self.share + LEAST**3

        def explained(rule: Pattern) -> tuple[float, Pattern]:
            hit, miss = (side * self.share for side in self._sides(rule))
            chance = 0.5
            for _ in range(8):
                share = self.orders / (rest + chance * hit + (1 - chance) * miss)
                hits, misses = chance * (share @ hit), (1 - chance) * (share @ miss)
                chance = hits / max(hits + misses, LEAST)
            return self.orders @ np.log(rest + chance * hit + (1 - chance) * miss), replace(rule, chance=chance)

        best = max((explained(rule) for rule in candidates if rule.ends() not in joined), key=lambda found: found[0])[1]
        return self.with_rules([*self.rules, best])

    def improve(self, candidates: list[Pattern]) -> RuleMixture:
        """Exchange single rules for better ones for as long as that explains the orders better."""
        best, i, kept = self, 0, 0
        while kept < len(best.rules):
            rest = best.with_rules(best.rules[:i] + best.rules[i + 1 :])
            other = rest.add_best(candidates)
            better = other.likelihood() > best.likelihood() + 1
            best, i, kept = (other, i, 0) if better else (best, i + 1, kept + 1)
            i %= len(best.rules)
        return best


def combination_counts(orders: DataFrame, attributes: Sequence[str], least_share: float = 0.001) -> pd.DataFrame:
    """How many orders have each combination of values, in a fixed sequence; values rarer than ``least_share`` become null."""
    alike = orders.dropna(subset=list(attributes)).groupBy(*attributes).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    shares = {a: F.sum("n").over(Window.partitionBy(a)) / total for a in attributes}
    frequent = alike.select(*(F.when(share >= least_share, F.col(a)).alias(a) for a, share in shares.items()), "n")
    counted = frequent.groupBy(*attributes).agg(F.sum("n").alias("n")).toPandas()
    return counted.sort_values(list(attributes), ignore_index=True)


def associated_values(cells: np.ndarray, orders: np.ndarray, deviations: float = 4.0) -> list[Pattern]:
    """Both directions of each pair of values that occur together clearly more often than by chance."""
    found = []
    for a, b in itertools.combinations(range(cells.shape[1]), 2):
        together = np.zeros((cells[:, a].max() + 1, cells[:, b].max() + 1))
        np.add.at(together, (cells[:, a], cells[:, b]), orders)
        expected = np.outer(together.sum(axis=1), together.sum(axis=0)) / orders.sum()
        for v, u in np.argwhere(together - expected > deviations * np.sqrt(expected + 1)).tolist():
            found += [Pattern(a, v, b, u), Pattern(b, u, a, v)]
    return found


def learn_rules(counts: pd.DataFrame, attributes: Sequence[str], most_rules: int = 20, patience: int = 3) -> list[tuple[str, str, str, str, int]]:
    """The rules behind ``combination_counts``: setter, its value, effect, its value and percent, in alphabetical order.

    Numbers of rules are tried from one up to ``most_rules``, until
    ``patience`` further ones explain the orders no better. Without values
    that occur together more often than by chance there is no rule.
    """
    if counts.empty:
        return []
    coded = [pd.factorize(counts[a], use_na_sentinel=False) for a in attributes]
    cells, orders = np.column_stack([codes for codes, _ in coded]), counts["n"].to_numpy(float)
    names = [list(values) for _, values in coded]
    candidates = [p for p in associated_values(cells, orders) if pd.notna(names[p.setter][p.value]) and pd.notna(names[p.effect][p.effect_value])]
    best = RuleMixture(cells, orders, 1)
    explained = best.likelihood()
    for size in range(1, min(most_rules, len(candidates) // 2) + 1):
        tried = RuleMixture(cells, orders, size)
        while len(tried.rules) < size:
            tried = tried.add_best(candidates)
        tried = tried.improve(candidates).fit(50)
        if tried.likelihood() > explained:
            best, explained = tried, tried.likelihood()
        elif best.rules and size >= len(best.rules) + patience:
            break
    return sorted(
        (attributes[r.setter], names[r.setter][r.value], attributes[r.effect], names[r.effect][r.effect_value], round(100 * r.chance)) for r in best.rules
    )
