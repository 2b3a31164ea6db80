"""Audit jobs over the landed extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.jobs.inputs import Inputs
from brasserie.operators import audits as A
from brasserie.sources.tables import TABLES

# Primary keys of the operational tables.
PRIMARY_KEYS = {
    "restaurants": ("restaurant_id",),
    "customers": ("customer_id",),
    "menu_items": ("restaurant_id", "item_id"),
    "historical_orders": ("order_id",),
    "reviews": ("review_id",),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("menu_items", "restaurant_id", "restaurants", "restaurant_id"),
    ("historical_orders", "restaurant_id", "restaurants", "restaurant_id"),
    ("historical_orders", "customer_id", "customers", "customer_id"),
    ("reviews", "order_id", "historical_orders", "order_id"),
    ("reviews", "customer_id", "customers", "customer_id"),
    ("reviews", "restaurant_id", "restaurants", "restaurant_id"),
)

# Check constraints of the operational tables: allowed spice levels, order types and statuses.
SPICE_LEVELS = ("None", "Mild", "Medium", "Hot")
ORDER_TYPES = ("dine_in", "takeaway", "delivery")
ORDER_STATUSES = ("received", "preparing", "ready", "delivered", "completed")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key conflicts in the extracts: null key parts per table, keys with two or more
    distinct rows at one change time, and orders carrying more than one review."""
    inp = Inputs(spark, data_dir)
    parts = [A.key_violations(inp.raw(t), t, keys) for t, keys in PRIMARY_KEYS.items()]
    parts.append(A.many_per_parent(inp.raw("reviews"), "reviews", "order_id", "review_id", "many_reviews_per_order"))
    return _union(parts)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child values of the six foreign keys without a parent row in any version, with the number
    of child rows carrying each."""
    inp = Inputs(spark, data_dir)
    return _union([A.orphans(inp.raw(c), c, cc, inp.raw(p), pc) for c, cc, p, pc in FOREIGN_KEYS])


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows outside the four declared value domains (spice level, order type, order status,
    rating 1 to 5); as in a table check, NULL passes."""
    inp = Inputs(spark, data_dir)
    menu, orders, reviews = inp.raw("menu_items"), inp.raw("historical_orders"), inp.raw("reviews")
    return _union(
        [
            A.domain_check(menu, "spice_level", F.col("spice_level").isin(*SPICE_LEVELS)),
            A.domain_check(orders, "order_type", F.col("order_type").isin(*ORDER_TYPES)),
            A.domain_check(orders, "order_status", F.col("order_status").isin(*ORDER_STATUSES)),
            A.domain_check(reviews, "rating", F.col("rating").between(1, 5)),
        ]
    )


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, event-time range and money total of the order, event and review inputs."""
    inp = Inputs(spark, data_dir)
    return _union(
        [
            A.load_profile(inp.raw("historical_orders"), "historical_orders", "order_timestamp", "total_amount"),
            A.load_profile(inp.raw("order_events"), "order_events", "timestamp", None),
            A.load_profile(inp.raw("reviews"), "reviews", "review_timestamp", None),
        ]
    )


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rating value occurs in the review extract, null and out-of-range included."""
    return A.value_counts(Inputs(spark, data_dir).raw("reviews"), "rating")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table, repeats included."""
    inp = Inputs(spark, data_dir)
    return _union([A.row_count(inp.raw(t), t) for t in TABLES])
