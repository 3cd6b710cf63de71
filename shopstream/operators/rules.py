"""Trend rules: validate them, then plant them in synthetic orders.

A rule names a setter attribute with a value and an effect attribute with a
value and a percent. Each order draws one usable rule; its setter attribute
is forced to the setter value and its effect attribute takes the effect
value ``percent``% of the time and a different value otherwise. Attributes
are the customer's country, the product's category, the payment type and
the payment outcome.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.draws import percent_draw, uniform_index
from shopstream.operators.generation import outcome_draw
from shopstream.operators.sampling import (
    Pools,
    attach_from_pool,
    build_pools,
    match_pool,
    other_pool,
    require_pools,
)
from shopstream.schema import OUTCOMES, PAYMENT_TYPES, RULE_ATTRIBUTES

# Which dimension column carries each table-backed attribute.
ATTRIBUTE_COLUMNS = {"customer": "country", "product": "product_category"}


@dataclass(frozen=True)
class TrendRule:
    rule_id: int
    setter: str
    setter_value: str
    effect: str
    effect_value: str
    percent: int


def attribute_domain(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every (attribute, value) a rule may name: distinct countries and categories, the lists."""
    spark = customers.sparkSession
    lists = spark.createDataFrame(
        [("payment", v) for v in PAYMENT_TYPES] + [("outcome", v) for v in OUTCOMES],
        "attribute string, value string",
    )
    countries = customers.select(F.lit("customer").alias("attribute"), F.col("country").alias("value"))
    categories = products.select(
        F.lit("product").alias("attribute"), F.col("product_category").alias("value")
    )
    return (
        countries.unionByName(categories)
        .where(F.col("value").isNotNull())
        .distinct()
        .unionByName(lists)
    )


def validate_rules(rules: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per rule: ``valid`` and the first ``problem`` that applies, null when none.

    Problems in order: unknown_attribute, same_attribute, bad_percent,
    null_value, unknown_value (a value that no row or list has; exact text).
    """
    domain = attribute_domain(customers, products)
    setter_known = domain.select(
        F.col("attribute").alias("_sa"), F.col("value").alias("_sv"), F.lit(True).alias("_s_ok")
    )
    effect_known = domain.select(
        F.col("attribute").alias("_ea"), F.col("value").alias("_ev"), F.lit(True).alias("_e_ok")
    )
    joined = rules.join(
        setter_known,
        (F.col("setter") == F.col("_sa")) & (F.col("setter_value") == F.col("_sv")),
        "left",
    ).join(
        effect_known,
        (F.col("effect") == F.col("_ea")) & (F.col("effect_value") == F.col("_ev")),
        "left",
    )
    known = F.coalesce(F.col("setter").isin(*RULE_ATTRIBUTES), F.lit(False)) & F.coalesce(
        F.col("effect").isin(*RULE_ATTRIBUTES), F.lit(False)
    )
    problem = (
        F.when(~known, "unknown_attribute")
        .when(F.col("setter") == F.col("effect"), "same_attribute")
        .when(
            F.col("percent").isNull() | (F.col("percent") < 0) | (F.col("percent") > 100),
            "bad_percent",
        )
        .when(F.col("setter_value").isNull() | F.col("effect_value").isNull(), "null_value")
        .when(F.col("_s_ok").isNull() | F.col("_e_ok").isNull(), "unknown_value")
    )
    return joined.select(
        "rule_id", problem.isNull().alias("valid"), problem.alias("problem")
    )


def usable_rules(
    rules: DataFrame, customers: DataFrame, products: DataFrame
) -> tuple[list[TrendRule], list[tuple[int, str]]]:
    """The valid rules as plain values, and (rule_id, problem) for each rule set aside.

    Rules are configuration, compiled into expressions; the table is small by
    nature and fetched whole.
    """
    checked = validate_rules(rules, customers, products)
    rows = rules.join(checked, "rule_id").collect()
    valid = [
        TrendRule(
            int(r["rule_id"]),
            r["setter"],
            r["setter_value"],
            r["effect"],
            r["effect_value"],
            int(r["percent"]),
        )
        for r in rows
        if r["valid"]
    ]
    rejected = sorted((int(r["rule_id"]), r["problem"]) for r in rows if not r["valid"])
    return sorted(valid, key=lambda x: x.rule_id), rejected


def _values_of(rules: Sequence[TrendRule], attribute: str) -> list[str]:
    values = []
    for r in rules:
        for attr, value in ((r.setter, r.setter_value), (r.effect, r.effect_value)):
            if attr == attribute and value not in values:
                values.append(value)
    return values


def _dimension_pools(
    dim: DataFrame, key: str, attribute: str, rules: Sequence[TrendRule]
) -> tuple[Pools, dict[str, int]]:
    values = _values_of(rules, attribute)
    column = F.col(ATTRIBUTE_COLUMNS[attribute])
    conditions = [F.coalesce(column == F.lit(v), F.lit(False)) for v in values]
    pools = build_pools(dim, key, conditions)
    index = {v: j for j, v in enumerate(values)}
    needed: dict[int, str] = {0: f"the {attribute} table is empty"}
    for r in rules:
        if r.setter == attribute:
            needed[match_pool(index[r.setter_value])] = f"no {attribute} row has {r.setter_value!r}"
        if r.effect == attribute:
            j = index[r.effect_value]
            if r.percent > 0:
                needed[match_pool(j)] = f"no {attribute} row has {r.effect_value!r}"
            if r.percent < 100:
                needed[other_pool(j)] = f"every {attribute} row has {r.effect_value!r}"
    require_pools(pools, needed)
    return pools, index


def _pool_choice(
    rules: Sequence[TrendRule], attribute: str, index: dict[str, int], hit: Column
) -> Column:
    choice = None
    for r in rules:
        if r.setter == attribute:
            pool = F.lit(match_pool(index[r.setter_value]))
        elif r.effect == attribute:
            j = index[r.effect_value]
            pool = F.when(hit, F.lit(match_pool(j))).otherwise(F.lit(other_pool(j)))
        else:
            continue
        cond = F.col("rule_id") == r.rule_id
        choice = F.when(cond, pool) if choice is None else choice.when(cond, pool)
    return F.lit(0) if choice is None else choice.otherwise(F.lit(0))


def _list_choice(
    rules: Sequence[TrendRule],
    attribute: str,
    values: Sequence[str],
    base: Column,
    hit: Column,
    *,
    key: str,
    seed: int,
) -> Column:
    out = None
    for r in rules:
        if r.setter == attribute:
            value = F.lit(r.setter_value)
        elif r.effect == attribute:
            others = [v for v in values if v != r.effect_value]
            other = F.element_at(
                F.array(*[F.lit(v) for v in others]),
                (uniform_index(seed, f"{attribute}:other", key, len(others)) + 1).cast("int"),
            )
            value = F.when(hit, F.lit(r.effect_value)).otherwise(other)
        else:
            continue
        cond = F.col("rule_id") == r.rule_id
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return base if out is None else out.otherwise(base)


def apply_trend_rules(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: Sequence[TrendRule],
    *,
    key: str,
    seed: int,
    fail_percent: float = 6,
    customer_key: str = "customer_id",
    product_key: str = "product_id",
) -> DataFrame:
    """Give each fact a rule, a customer, a product, a payment type and an outcome.

    Base draws are even (outcome: fail with ``fail_percent``); the drawn
    rule then forces its setter and biases its effect. The customer and
    product rows come from one join each on (pool, index), however many
    rules there are. Adds ``rule_id``, the customer and product columns,
    ``payment_type`` and ``outcome``.
    """
    if not rules:
        raise ValueError("no usable trend rule")
    rule_ids = F.array(*[F.lit(r.rule_id) for r in rules])
    drawn = facts.withColumn(
        "rule_id",
        F.element_at(rule_ids, (uniform_index(seed, "rule", key, len(rules)) + 1).cast("int")),
    )
    hit = percent_draw(seed, "effect_hit", key) < F.element_at(
        F.create_map(*[F.lit(x) for r in rules for x in (r.rule_id, r.percent)]), F.col("rule_id")
    )
    drawn = drawn.withColumn("_hit", hit)
    c_pools, c_index = _dimension_pools(customers, customer_key, "customer", rules)
    p_pools, p_index = _dimension_pools(products, product_key, "product", rules)
    drawn = attach_from_pool(
        drawn,
        c_pools,
        _pool_choice(rules, "customer", c_index, F.col("_hit")),
        seed,
        "customer",
        key,
        customers.columns,
    )
    drawn = attach_from_pool(
        drawn,
        p_pools,
        _pool_choice(rules, "product", p_index, F.col("_hit")),
        seed,
        "product",
        key,
        products.columns,
    )
    base_payment = F.element_at(
        F.array(*[F.lit(v) for v in PAYMENT_TYPES]),
        (uniform_index(seed, "payment_type", key, len(PAYMENT_TYPES)) + 1).cast("int"),
    )
    base_outcome = outcome_draw(fail_percent, key=key, seed=seed)
    return drawn.withColumns(
        {
            "payment_type": _list_choice(
                rules, "payment", PAYMENT_TYPES, base_payment, F.col("_hit"), key=key, seed=seed
            ),
            "outcome": _list_choice(
                rules, "outcome", OUTCOMES, base_outcome, F.col("_hit"), key=key, seed=seed
            ),
        }
    ).drop("_hit")
