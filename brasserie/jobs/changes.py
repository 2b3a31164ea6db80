"""Change-data jobs: changes after a mark, snapshot diffs, amendments and incremental reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.jobs.inputs import Inputs
from brasserie.operators.changes import change_feed, changed_since, current_rows, latest_by_key, snapshot_at
from brasserie.plans.silver import dim_menu_items
from brasserie.sources.extracts import incremental_extract as extract_increment

UTC = dt.timezone.utc
CHANGES_SINCE = dt.datetime(2025, 1, 1, tzinfo=UTC)
FEED_BEFORE = dt.datetime(2024, 12, 31, 23, 59, 59, tzinfo=UTC)
FEED_AFTER = dt.datetime(2025, 12, 31, 23, 59, 59, tzinfo=UTC)
EXTRACT_SINCE = dt.datetime(2025, 6, 1, tzinfo=UTC)
AMEND_NOW = dt.datetime(2026, 1, 1, tzinfo=UTC)

CUSTOMER_FIELDS = ("name", "email", "phone", "city")


def changed_rows_since(spark: SparkSession, data_dir: str, since: dt.datetime = CHANGES_SINCE) -> DataFrame:
    """Customers changed after `since`, each with its latest version and that version's stamp."""
    customers = Inputs(spark, data_dir).raw("customers")
    latest = changed_since(customers, ["customer_id"], "last_updated", since)
    return latest.select(
        "customer_id", "name", "email", "phone", "city", "join_date", F.col("last_updated").alias("change_version")
    )


def customer_change_feed(
    spark: SparkSession, data_dir: str, before: dt.datetime = FEED_BEFORE, after: dt.datetime = FEED_AFTER
) -> DataFrame:
    """Inserts, updates and deletes of customers between the snapshots at `before` and `after`.

    A tie at the latest stamp keeps the row with the greatest (name, email, phone, city).
    """
    customers = Inputs(spark, data_dir).raw("customers")
    tie = [F.col(c) for c in CUSTOMER_FIELDS]
    b = snapshot_at(customers, ["customer_id"], "last_updated", before, tie)
    a = snapshot_at(customers, ["customer_id"], "last_updated", after, tie)
    return change_feed(b, a, ["customer_id"], CUSTOMER_FIELDS)


def amend(current: DataFrame, where, assignments: dict, now: dt.datetime, inserts: DataFrame | None = None) -> DataFrame:
    """Change rows for an update: rows matching `where`, with `assignments` applied, and the rows of
    `inserts`, all with the sequence column set to `now`. Feed the result to a history or keyed copy
    as new versions."""
    changed = current.filter(F.coalesce(where, F.lit(False))).withColumns(assignments)
    if inserts is not None:
        changed = changed.unionByName(inserts)
    return changed.withColumn("last_updated", F.lit(now).cast("timestamp"))


def raised_price(increase_pct: float) -> Column:
    """The price plus a percentage, half up to cents; null if it no longer fits."""
    factor = F.lit(1 + increase_pct / 100).cast("decimal(10,4)")
    return F.round(F.col("price") * factor, 2).try_cast("decimal(10,2)")


def menu_price_amendment(
    spark: SparkSession, data_dir: str, category: str = "Beverage", increase_pct: float = 5, now: dt.datetime = AMEND_NOW
) -> DataFrame:
    """New menu versions raising the price of one category by a percentage, half up to cents."""
    menu = Inputs(spark, data_dir).raw("menu_items")
    current = latest_by_key(
        menu.filter(F.col("last_updated").isNotNull()), ["restaurant_id", "item_id"], [F.col("last_updated"), F.col("price")]
    )
    return amend(current, F.col("category") == F.lit(category), {"price": raised_price(increase_pct)}, now)


def menu_history_with_changes(
    menu: DataFrame, new_dishes: DataFrame, category: str = "Beverage", increase_pct: float = 5, now: dt.datetime = AMEND_NOW
) -> DataFrame:
    """The menu history after raising the prices of one category and adding dishes.

    A new dish that the restaurant's menu already has is left out.
    """
    current = current_rows(dim_menu_items(menu)).select(*menu.columns)
    added = new_dishes.join(menu, ["restaurant_id", "item_id"], "left_anti")
    changes = amend(current, F.col("category") == F.lit(category), {"price": raised_price(increase_pct)}, now, added)
    return dim_menu_items(menu.unionByName(changes))


def incremental_extract(spark: SparkSession, data_dir: str, since: dt.datetime = EXTRACT_SINCE) -> DataFrame:
    """Order rows after the mark, minus those landed at it, with the next mark.

    The landed rows are the extract's own rows up to the mark, as a first load would have left them.
    """
    orders = Inputs(spark, data_dir).raw("historical_orders")
    landed = orders.filter(F.col("last_updated") <= F.lit(since))
    return extract_increment(orders, landed, "last_updated", since)
