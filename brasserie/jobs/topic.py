"""Jobs over the order topic's landed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brasserie.jobs.inputs import Inputs
from brasserie.operators.orders import decode_envelope
from brasserie.sources import events
from brasserie.sources.store import save, save_table
from brasserie.session import table_path


def order_events_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed message once, key and value decoded as UTF-8, with broker metadata."""
    return decode_envelope(Inputs(spark, data_dir).raw("order_events")).select(
        "topic", "partition", "offset", "timestamp", "key_text", "value_text"
    )


def unparsed_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be read as an order, stored as a quarantine table."""
    bad = events.unparsed_messages(Inputs(spark, data_dir).raw("order_events"))
    return save_table(spark, bad, "quarantine", "order_events")


def conform_events_to_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live order events in the extract's layout and types, so both feeds share one schema."""
    return events.conform_to_extract(Inputs(spark, data_dir).raw("order_events"))


def encode_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows as topic messages, written to a message folder in the envelope layout."""
    messages = events.encode_orders(Inputs(spark, data_dir).raw("historical_orders"))
    save(events.to_envelope(messages), table_path(spark, "outbox", "order_messages"))
    return messages
