"""Silver layer: validated latest-state facts and versioned dimensions.

- fact_orders: the latest valid version of each order from both feeds (type 1 on order_id).
- fact_order_items: the latest valid line per (order_id, item_id), validated apart from its
  order, so lines of a rejected order stay.
- dim_restaurants, dim_customers, dim_menu_items: type 2 histories.

Rules run before change application, so an invalid newer version never replaces a valid
older one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasserie.operators.changes import latest_by_key, version_history
from brasserie.operators.orders import EVENT, explode_lines
from brasserie.operators.quality import ITEM_RULES, ORDER_RULES, expect_or_drop

FACT_ORDER_COLUMNS = (
    "order_id",
    "order_timestamp",
    "restaurant_id",
    "customer_id",
    "order_type",
    "total_amount",
    "payment_method",
    "order_status",
    "last_updated",
    "items_count",
    "order_date",
    "order_hour",
    "day_of_week",
    "is_weekend",
)

FACT_ITEM_COLUMNS = (
    "order_id",
    "item_id",
    "restaurant_id",
    "order_timestamp",
    "order_date",
    "quantity",
    "unit_price",
    "subtotal",
    "last_updated",
)


def ingestion_time(now=None) -> Column:
    """The run time, or a fixed time when one is given."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def _event_first() -> Column:
    return F.when(F.col("source") == EVENT, 1).otherwise(0)


def order_candidates(versions: DataFrame) -> DataFrame:
    """Valid versions, in the fact's columns plus the feed they came from."""
    return expect_or_drop(versions, ORDER_RULES).select("source", *FACT_ORDER_COLUMNS)


def reduce_orders(candidates: DataFrame) -> DataFrame:
    """Latest candidate per order_id: greatest last_updated, an event winning a tie."""
    return latest_by_key(candidates, ["order_id"], [F.col("last_updated"), _event_first()])


def fact_orders(versions: DataFrame, now=None) -> DataFrame:
    """Latest valid version of every order; `_ingestion_timestamp` is the run time."""
    latest = reduce_orders(order_candidates(versions))
    return latest.select(*FACT_ORDER_COLUMNS, ingestion_time(now).alias("_ingestion_timestamp"))


def line_candidates(versions: DataFrame) -> DataFrame:
    """Valid lines of every version, with the feed they came from."""
    return expect_or_drop(explode_lines(versions), ITEM_RULES)


def reduce_lines(candidates: DataFrame) -> DataFrame:
    """Latest line per (order_id, item_id): by last_updated, then event over extract, then
    the greatest quantity, unit price and subtotal."""
    order = [F.col("last_updated"), _event_first(), F.col("quantity"), F.col("unit_price"), F.col("subtotal")]
    return latest_by_key(candidates, ["order_id", "item_id"], order)


def fact_order_items(versions: DataFrame, now=None) -> DataFrame:
    """Latest valid line per (order_id, item_id); `_ingestion_timestamp` is the run time."""
    latest = reduce_lines(line_candidates(versions))
    return latest.select(*FACT_ITEM_COLUMNS, ingestion_time(now).alias("_ingestion_timestamp"))


def dim_restaurants(changes: DataFrame) -> DataFrame:
    """Restaurant history keyed by restaurant_id."""
    return version_history(changes, ["restaurant_id"])


def dim_customers(changes: DataFrame) -> DataFrame:
    """Customer history keyed by customer_id."""
    return version_history(changes, ["customer_id"])


def dim_menu_items(changes: DataFrame) -> DataFrame:
    """Menu history keyed by (restaurant_id, item_id): each restaurant prices an item itself."""
    return version_history(changes, ["restaurant_id", "item_id"])
