"""Declared schemas of the raw inputs and of the JSON payloads inside them.

Schemas are fixed at every JSON boundary so that nothing is inferred at run time: a reader of
a changed or dirty payload gets nulls, never a different column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_TOTAL = T.DecimalType(12, 2)
GRAND_TOTAL = T.DecimalType(20, 2)

RESTAURANTS = T.StructType(
    [
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("opening_date", T.DateType()),
        T.StructField("phone", T.StringType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

MENU_ITEMS = T.StructType(
    [
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("ingredients", T.StringType()),
        T.StructField("is_vegetarian", T.BooleanType()),
        T.StructField("spice_level", T.StringType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

HISTORICAL_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_timestamp", T.TimestampType()),
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("items", T.StringType()),
        T.StructField("total_amount", MONEY),
        T.StructField("payment_method", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("review_timestamp", T.TimestampType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

REVIEW_REPLIES = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("review_last_updated", T.TimestampType()),
        T.StructField("model", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("reply", T.StringType()),
    ]
)

# Landed messages of the order topic, in the broker's envelope layout.
ORDER_EVENTS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

INPUT_SCHEMAS = {
    "restaurants": RESTAURANTS,
    "customers": CUSTOMERS,
    "menu_items": MENU_ITEMS,
    "historical_orders": HISTORICAL_ORDERS,
    "order_events": ORDER_EVENTS,
    "reviews": REVIEWS,
    "review_replies": REVIEW_REPLIES,
}

# One order line as stored in the extract's JSON text: prices are exact decimals.
LINE = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("subtotal", MONEY),
    ]
)
LINES = T.ArrayType(LINE)

# One order line as sent on the topic: money is a JSON number read as double.
EVENT_LINE = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("subtotal", T.DoubleType()),
    ]
)

# The ten fields of one order event.
ORDER_EVENT = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_timestamp", T.TimestampType()),
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("items", T.ArrayType(EVENT_LINE)),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

ISSUES = ("delivery", "food_quality", "pricing", "portion_size")

# The review analysis: a sentiment, then a flag and a reason for each issue type.
ANALYSIS = T.StructType(
    [T.StructField("sentiment", T.StringType())]
    + [
        f
        for issue in ISSUES
        for f in (
            T.StructField(f"issue_{issue}", T.BooleanType()),
            T.StructField(f"issue_{issue}_reason", T.StringType()),
        )
    ]
)
ANALYSIS_FIELDS = tuple(f.name for f in ANALYSIS.fields)
