"""Order versions from the two feeds: the database extract and the live order topic.

Both feeds are brought to one layout (parsed lines with decimal prices, decimal totals and
calendar columns) and unioned by name, keeping every version. Parsing never fails a job: an
unreadable value becomes null and the validation rules decide what happens to the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from brasserie.functions.calendar import add_calendar
from brasserie.functions.numbers import to_money
from brasserie.operators import json_text
from brasserie.operators.common import computed_once
from brasserie.schemas import EVENT_LINE, LINES, ORDER_EVENT

HISTORICAL = "historical"
EVENT = "event"

ORDER_FIELDS = (
    "order_id",
    "order_timestamp",
    "restaurant_id",
    "customer_id",
    "order_type",
    "total_amount",
    "payment_method",
    "order_status",
    "last_updated",
)

VERSION_COLUMNS = ("source", *ORDER_FIELDS, "items_count", "order_date", "order_hour", "day_of_week", "is_weekend")


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Message key and value as UTF-8 text, next to the broker metadata."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )


def parse_order_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message with the ten order fields parsed from its JSON value.

    A null or malformed value gives ten nulls; unreadable times and wrong-typed fields are
    null; extra fields are ignored. Nothing is filtered. `keep` names envelope columns to carry.
    """
    # Each value is parsed once, and each field read and typed once, whatever later filters ask for.
    own = list(keep)
    parsed = computed_once(messages, own, {"_doc": json_text.document(F.col("value").cast("string"))})
    split = computed_once(parsed, own, {"_fields": F.try_variant_get("_doc", "$", json_text.fields(ORDER_EVENT.names))})
    return computed_once(split, own, {f.name: _event_field(f) for f in ORDER_EVENT})


_JSON_TYPES = {"string": json_text.TEXT, "double": json_text.NUMBER, "int": json_text.WHOLE}


def _event_field(f: StructField) -> Column:
    """A field of an order event from the raw ones in `_fields`."""
    raw, kind = F.col(f"_fields.{f.name}"), f.dataType.simpleString()
    if kind == "timestamp":
        return json_text.time(raw)
    if f.name != "items":
        return json_text.typed(raw, _JSON_TYPES[kind], kind)
    types = {x.name: x.dataType.simpleString() for x in EVENT_LINE}
    lines = F.try_variant_get(raw, "$", f"array<{json_text.fields(types)}>")
    line = lambda x: F.struct(*(json_text.typed(x[name], _JSON_TYPES[t], t).alias(name) for name, t in types.items()))
    return F.when(F.forall(lines, lambda x: x.isNotNull()), F.transform(lines, line))


def _lines_to_money(items):
    return F.transform(
        items,
        lambda x: F.struct(
            x["item_id"].alias("item_id"),
            x["name"].alias("name"),
            x["category"].alias("category"),
            x["quantity"].alias("quantity"),
            to_money(x["unit_price"]).alias("unit_price"),
            to_money(x["subtotal"]).alias("subtotal"),
        ),
    )


def parse_items(text: Column | str) -> Column:
    """Parse the extract's JSON line list; null when unreadable or not a JSON list."""
    return json_text.list_of(F.col(text) if isinstance(text, str) else text, LINES.simpleString())


def historical_versions(extract: DataFrame, with_lines: bool = True) -> DataFrame:
    """Extract rows as order versions with their line count and, if asked, parsed lines.

    The count is that of the parsed lines, null where these are null.
    """
    keep = [F.lit(HISTORICAL).alias("source"), *[c for c in ORDER_FIELDS if c != "total_amount"], "total_amount"]
    if with_lines:
        return computed_once(extract, keep, {"items": parse_items(F.col("items"))}).withColumn("items_count", F.size("items"))
    count = F.size(json_text.list_of(F.col("items"), "array<struct<item_id: string>>"))
    counted = computed_once(extract, keep, {"items_count": count})
    return counted.select("source", *ORDER_FIELDS, F.lit(None).cast(LINES).alias("items"), "items_count")


def event_versions(events: DataFrame) -> DataFrame:
    """Parsed order events as order versions: money to decimal(10,2), rounded half up."""
    keep = [
        F.lit(EVENT).alias("source"),
        *[c for c in ORDER_FIELDS if c != "total_amount"],
        to_money(F.col("total_amount")).alias("total_amount"),
    ]
    return computed_once(events, keep, {"items": _lines_to_money(F.col("items")), "items_count": F.size("items")})


def standardize(versions: DataFrame) -> DataFrame:
    """Add the calendar columns, in the common version layout."""
    return add_calendar(versions, "order_timestamp").select(*VERSION_COLUMNS, "items")


def order_versions(extract: DataFrame, messages: DataFrame, with_lines: bool = True) -> DataFrame:
    """Every order version of both feeds, repeats kept; with parsed lines in `items` unless
    `with_lines` is false (then `items` is null for extract rows and only counts are kept)."""
    hist = historical_versions(extract, with_lines)
    live = event_versions(parse_order_events(messages))
    return standardize(hist.unionByName(live))


def explode_lines(versions: DataFrame, recompute_subtotal: bool = False) -> DataFrame:
    """One row per order line of each version; null or empty line lists give no rows."""
    lines = versions.select(
        "source",
        "order_id",
        "restaurant_id",
        "order_timestamp",
        "order_date",
        "last_updated",
        F.explode("items").alias("line"),
    )
    subtotal = F.col("line.subtotal")
    if recompute_subtotal:
        subtotal = to_money(F.col("line.unit_price") * F.col("line.quantity"))
    return lines.select(
        "source",
        "order_id",
        F.col("line.item_id").alias("item_id"),
        "restaurant_id",
        "order_timestamp",
        "order_date",
        F.col("line.quantity").alias("quantity"),
        F.col("line.unit_price").alias("unit_price"),
        subtotal.alias("subtotal"),
        "last_updated",
    )
