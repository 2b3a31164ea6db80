"""Silver jobs: build, validate and store the facts and dimensions of one data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from brasserie.jobs.inputs import Inputs
from brasserie.operators.orders import VERSION_COLUMNS, explode_lines
from brasserie.operators.quality import (
    ITEM_RULES,
    ORDER_RULES,
    Rule,
    expect_or_drop,
    observe_rules,
    quarantine,
    rule_report,
)
from brasserie.plans import silver
from brasserie.sources.store import save_table


def _store_rule_counts(spark: SparkSession, obs: Observation, rules: Sequence[Rule], name: str) -> None:
    """Keep the per-rule drop counts of one run next to the table they guarded."""
    metrics = obs.get
    rows = [(r.name, int(metrics.get(r.name, 0)), int(metrics.get("evaluated", 0))) for r in rules]
    counts = spark.createDataFrame(rows, "rule string, failed bigint, evaluated bigint")
    save_table(spark, counts, "ops", f"{name}_rule_counts")


def unified_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order version of the extract and the topic, standardized, repeats kept."""
    return Inputs(spark, data_dir).order_headers.select(*VERSION_COLUMNS)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line of every version, before validation."""
    return explode_lines(Inputs(spark, data_dir).versions)


def order_lines_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the subtotal recomputed as unit price times quantity."""
    return explode_lines(Inputs(spark, data_dir).versions, recompute_subtotal=True)


def order_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts of the nine order rules over all order versions."""
    return rule_report(Inputs(spark, data_dir).order_headers, ORDER_RULES)


def item_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts of the eight line rules over all order lines."""
    return rule_report(explode_lines(Inputs(spark, data_dir).versions), ITEM_RULES)


def rejected_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions failing any order rule, with the rules they broke; stored as a quarantine table."""
    rejected = quarantine(Inputs(spark, data_dir).order_headers, ORDER_RULES).select(
        "source", "order_id", "last_updated", "order_status", "payment_method", "total_amount", "items_count", "failed_rules"
    )
    return save_table(spark, rejected, "quarantine", "order_versions")


def fact_orders(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Build and store the order fact; per-rule drop counts are stored beside it."""
    inp = Inputs(spark, data_dir)
    checked, obs = observe_rules(inp.order_headers, ORDER_RULES, "order_rules")
    out = save_table(spark, silver.fact_orders(checked, now), "silver", "fact_orders")
    _store_rule_counts(spark, obs, ORDER_RULES, "fact_orders")
    return out


def fact_order_items(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Build and store the order-line fact; per-rule drop counts are stored beside it."""
    inp = Inputs(spark, data_dir)
    lines, obs = observe_rules(explode_lines(inp.versions), ITEM_RULES, "item_rules")
    built = silver.reduce_lines(expect_or_drop(lines, ITEM_RULES)).select(
        *silver.FACT_ITEM_COLUMNS, silver.ingestion_time(now).alias("_ingestion_timestamp")
    )
    out = save_table(spark, built, "silver", "fact_order_items")
    _store_rule_counts(spark, obs, ITEM_RULES, "fact_order_items")
    return out


def dim_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant history with validity intervals, stored."""
    return Inputs(spark, data_dir).dim_restaurants


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer history with validity intervals, stored."""
    return Inputs(spark, data_dir).dim_customers


def dim_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu history per restaurant and item with validity intervals, stored."""
    return Inputs(spark, data_dir).dim_menu_items
