"""Quality checking of typed sales: tag rows with the rules they break, count breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.quality import broken_rules, ledger_rule_tests


def tag_quality(sales: DataFrame, tests: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Add ``broken_rules``: the names of the quality rules each row breaks, in rule order."""
    tests = tests if tests is not None else ledger_rule_tests()
    return sales.withColumn("broken_rules", broken_rules(tests))


def rule_counts(
    orders: DataFrame,
    tests: list[tuple[str, Column]] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per rule (and ``by`` group): how many rows break it, and all rows, in one aggregation.

    Every rule gets a row, also a rule nobody breaks.
    """
    tests = tests if tests is not None else ledger_rule_tests()
    counted = orders.groupBy(*by).agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count_if(broken).alias(name) for name, broken in tests],
    )
    return counted.unpivot(
        ids=[*by, "orders"],
        values=[name for name, _ in tests],
        variableColumnName="rule",
        valueColumnName="broken",
    )


def split_by_quality(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (no broken rule) and rejected rows (with their rule list)."""
    clean = tagged.where(F.size("broken_rules") == 0).drop("broken_rules")
    rejected = tagged.where(F.size("broken_rules") > 0)
    return clean, rejected


def check_quality(
    sales: DataFrame, tests: list[tuple[str, Column]] | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean rows, rejected rows with their rule list, and per rule the rows breaking it.

    A test whose result is null counts as broken.
    """
    tests = tests if tests is not None else ledger_rule_tests()
    clean, rejected = split_by_quality(tag_quality(sales, tests))
    counts = rule_counts(sales, tests).select("rule", "broken", "orders")
    return clean, rejected, counts
