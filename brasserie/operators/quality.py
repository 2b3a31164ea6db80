"""Named row rules: keep rows passing every rule, count failures per rule, quarantine the rest.

A rule is a SQL predicate. A predicate that evaluates to NULL counts as a failure, so a
missing value never slips through a comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# Order statuses and payment methods accepted in the order fact, compared lower-cased.
ACCEPTED_STATUSES = ("completed", "pending", "ready", "delivered", "preparing", "confirmed")
ACCEPTED_PAYMENTS = ("cash", "card", "wallet")
# Sentiments a review analysis may report.
SENTIMENTS = ("positive", "neutral", "negative")


def _in_list(values: Sequence[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


ORDER_RULES = (
    Rule("valid_order_id", "order_id IS NOT NULL"),
    Rule("valid_last_updated", "last_updated IS NOT NULL"),
    Rule("valid_order_timestamp", "order_timestamp IS NOT NULL"),
    Rule("valid_customer_id", "customer_id IS NOT NULL"),
    Rule("valid_restaurant_id", "restaurant_id IS NOT NULL"),
    Rule("valid_item_count", "items_count > 0"),
    Rule("valid_order_status", f"lower(order_status) IN ({_in_list(ACCEPTED_STATUSES)})"),
    Rule("valid_payment_method", f"lower(payment_method) IN ({_in_list(ACCEPTED_PAYMENTS)})"),
    Rule("valid_amount", "total_amount > 0"),
)

ITEM_RULES = (
    Rule("valid_order_id", "order_id IS NOT NULL"),
    Rule("valid_item_id", "item_id IS NOT NULL"),
    Rule("valid_last_updated", "last_updated IS NOT NULL"),
    Rule("valid_order_timestamp", "order_timestamp IS NOT NULL"),
    Rule("valid_restaurant_id", "restaurant_id IS NOT NULL"),
    Rule("valid_quantity", "quantity > 0"),
    Rule("valid_unit_price", "unit_price > 0"),
    Rule("valid_subtotal", "subtotal > 0"),
)

REVIEW_RULES = (
    Rule("valid_sentiment", f"sentiment IN ({_in_list(SENTIMENTS)})"),
    Rule("valid_rating", "rating > 0"),
)


def passes_all(rules: Sequence[Rule]) -> Column:
    """True when a row passes every rule."""
    return reduce(lambda a, b: a & b, [r.passes() for r in rules])


def expect_or_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that pass every rule."""
    return df.filter(passes_all(rules))


def observe_rules(df: DataFrame, rules: Sequence[Rule], name: str) -> tuple[DataFrame, Observation]:
    """Attach per-rule failure counters that fill in when `df` is next written or collected."""
    obs = Observation(name)
    metrics = [F.count_if(~r.passes()).alias(r.name) for r in rules]
    return df.observe(obs, F.count(F.lit(1)).alias("evaluated"), *metrics), obs


def rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: failed rows, evaluated rows and rows passing every rule.

    A single global aggregate; each partition pre-aggregates, so only one small row per
    partition crosses the shuffle.
    """
    totals = df.agg(
        *[F.count_if(~r.passes()).alias(f"_f{i}") for i, r in enumerate(rules)],
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(passes_all(rules)).alias("passed_all"),
    )
    pairs = ", ".join(f"'{r.name}', _f{i}" for i, r in enumerate(rules))
    return totals.select(
        F.expr(f"stack({len(rules)}, {pairs}) AS (rule, failed)"),
        "evaluated",
        "passed_all",
    )


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules a row fails, in rule order."""
    names = F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in rules])
    return F.filter(names, lambda x: x.isNotNull())


def quarantine(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows failing at least one rule, with the list of rules they broke."""
    return df.withColumn("failed_rules", failed_rules(rules)).filter(F.size("failed_rules") > 0)
