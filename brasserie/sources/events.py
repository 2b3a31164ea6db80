"""The order topic: reading messages, decoding them, quarantining bad ones and encoding orders.

Messages carry a binary key (the order id) and a binary value holding one JSON order. A
broker source and a folder of landed messages share this envelope, so every function here
works on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.functions.numbers import to_money
from brasserie.operators import json_text
from brasserie.operators.common import computed_once
from brasserie.operators.orders import parse_items, parse_order_events
from brasserie.schemas import HISTORICAL_ORDERS
from brasserie.sources.tables import stream_table

# Micro-batch cap of the event ingestion.
MAX_MESSAGES_PER_BATCH = 50000

# ISO-8601 UTC with microseconds, as written into event messages.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def read_event_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to the order topic on a Kafka-compatible broker.

    `options` are Kafka source options (bootstrap servers, topic, security settings). The
    stream starts at the earliest offset unless `startingOffsets` says otherwise, and takes
    at most 50,000 messages per micro-batch unless `maxOffsetsPerTrigger` says otherwise.
    """
    opts = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": str(MAX_MESSAGES_PER_BATCH), **options}
    return spark.readStream.format("kafka").options(**opts).load()


def read_event_snapshot(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Bounded batch read of the whole topic from the earliest to the latest offset."""
    opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **options}
    return spark.read.format("kafka").options(**opts).load()


def read_landed_messages(
    spark: SparkSession, location: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Landed messages in a folder of Parquet files, read as a stream of new files, with the limits of `stream_table`."""
    return stream_table(spark, location, "order_events", max_files_per_trigger, max_bytes_per_trigger)


def bronze_orders(messages: DataFrame) -> DataFrame:
    """One row per message with the ten parsed order fields; nothing filtered or deduplicated."""
    return parse_order_events(messages)


def unparsed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value cannot be read as an order, with the first reason that applies.

    Reasons, in order: null_value, malformed_json (not one JSON object), missing_order_id,
    bad_timestamp (order_timestamp or last_updated present but not an ISO-8601 time).
    """
    own = ["topic", "partition", "offset", F.col("value").cast("string").alias("value_text")]
    parsed = computed_once(messages, own, {"_doc": json_text.document(F.col("value").cast("string"))})

    field = lambda name: F.try_variant_get("_doc", f"$.{name}", "variant")

    def bad_time(name: str) -> Column:
        return field(name).isNotNull() & (F.schema_of_variant(field(name)) != "VOID") & json_text.time(field(name)).isNull()

    reason = (
        F.when(F.col("value_text").isNull(), "null_value")
        .when(~json_text.is_object(F.col("_doc")), "malformed_json")
        .when(json_text.typed(field("order_id"), json_text.TEXT, "string").isNull(), "missing_order_id")
        .when(bad_time("order_timestamp") | bad_time("last_updated"), "bad_timestamp")
    )
    found = computed_once(parsed, ["topic", "partition", "offset", "value_text"], {"reason": reason})
    return found.where("reason IS NOT NULL").select("topic", "partition", "offset", "reason", "value_text")


def conform_to_extract(messages: DataFrame) -> DataFrame:
    """Events in the extract's layout: decimal money (half up, null when too large) and the
    lines serialized back to JSON text with two-place decimal prices."""
    e = parse_order_events(messages)
    lines = F.transform(
        "items",
        lambda x: F.struct(
            x["item_id"].alias("item_id"),
            x["name"].alias("name"),
            x["category"].alias("category"),
            x["quantity"].alias("quantity"),
            to_money(x["unit_price"]).alias("unit_price"),
            to_money(x["subtotal"]).alias("subtotal"),
        ),
    )
    out = e.withColumns({"items": F.to_json(lines, {"ignoreNullFields": "false"}), "total_amount": to_money(F.col("total_amount"))})
    return out.select(*[F.col(f.name).cast(f.dataType) for f in HISTORICAL_ORDERS.fields])


def encode_orders(extract: DataFrame) -> DataFrame:
    """One message per extract row: key is the order id, value the order as JSON in the event
    layout (nested lines, money as numbers, UTC times with microseconds, nulls kept)."""
    order = F.struct(
        "order_id",
        "order_timestamp",
        "restaurant_id",
        "customer_id",
        "order_type",
        parse_items(F.col("items")).alias("items"),
        "total_amount",
        "payment_method",
        "order_status",
        "last_updated",
    )
    value = F.to_json(order, {"timestampFormat": EVENT_TIME_FORMAT, "ignoreNullFields": "false"})
    return extract.select(F.col("order_id").alias("key"), value.alias("value"))


def to_envelope(messages: DataFrame) -> DataFrame:
    """Text key and value as the binary columns a Kafka sink (or a landed-message folder) takes."""
    return messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))

