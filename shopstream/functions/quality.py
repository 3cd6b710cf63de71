"""Quality rules for typed sales rows.

Each rule is a column that is true when a row breaks it. A test whose result
is null counts as broken, so a missing value never slips through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.schema import FAILURE_REASONS, PAYMENT_TYPES

# A product name must hold at least one letter or digit in any script.
_NAME_HAS_SIGNAL = r"[\p{L}\p{N}]"


def _broken(ok: Column) -> Column:
    return ~F.coalesce(ok, F.lit(False))


def bad_payment_type(payment_type: Column) -> Column:
    """Payment type is not exactly one of the five known types."""
    return _broken(payment_type.isin(*PAYMENT_TYPES))


def bad_qty(qty: Column) -> Column:
    """Quantity is missing or below one."""
    return _broken(qty >= 1)


def junk_product_name(name: Column) -> Column:
    """Product name is missing or has no letter or digit."""
    return _broken(name.rlike(_NAME_HAS_SIGNAL))


def null_time(time: Column) -> Column:
    """Event time is missing or did not parse."""
    return time.isNull()


def reason_mismatch(success: Column, reason: Column) -> Column:
    """Failure reason disagrees with the outcome.

    A passed payment must carry the empty reason and a failed one one of the
    three known reasons.
    """
    ok = (success & (reason == "")) | (~success & reason.isin(*FAILURE_REASONS))
    return _broken(ok)


def sale_rule_tests(
    payment_type: Column,
    qty: Column,
    product_name: Column,
    time: Column,
    success: Column,
    reason: Column,
    time_rule: str = "null_time",
) -> list[tuple[str, Column]]:
    """The quality rules in their fixed order, as (rule name, broken) pairs."""
    return [
        ("bad_payment_type", bad_payment_type(payment_type)),
        ("bad_qty", bad_qty(qty)),
        ("junk_product_name", junk_product_name(product_name)),
        (time_rule, null_time(time)),
        ("reason_mismatch", reason_mismatch(success, reason)),
    ]


def ledger_rule_tests(prefix: str = "") -> list[tuple[str, Column]]:
    """The quality rules over columns of a loaded sales table."""

    def c(name: str) -> Column:
        return F.col(prefix + name)

    return sale_rule_tests(
        c("payment_type"),
        c("qty"),
        c("product_name"),
        c("time"),
        c("payment_txn_success"),
        c("failure_reason"),
    )


def broken_rules(tests: list[tuple[str, Column]]) -> Column:
    """The names of the rules a row breaks, in rule order (empty when clean)."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in tests]))
