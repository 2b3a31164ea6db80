"""Builders of small input rows made up for the tests (not real orders or customers)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from brasserie.schemas import HISTORICAL_ORDERS, ORDER_EVENTS

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def lines_json(*lines) -> str:
    return json.dumps(
        [
            {"item_id": i, "name": n, "category": "Main Course", "quantity": q, "unit_price": p, "subtotal": round(p * q, 2)}
            for i, n, q, p in lines
        ]
    )


def extract_row(
    order_id="O1",
    order_timestamp="2025-03-07 12:00:00",
    restaurant_id="R1",
    customer_id="C1",
    order_type="delivery",
    items=None,
    total_amount="20.00",
    payment_method="card",
    order_status="completed",
    last_updated="2025-03-07 12:05:00",
):
    if items is None:
        items = lines_json(("I1", "Soup", 2, 10.0))
    return (
        order_id,
        ts(order_timestamp) if order_timestamp else None,
        restaurant_id,
        customer_id,
        order_type,
        items,
        Decimal(total_amount) if total_amount is not None else None,
        payment_method,
        order_status,
        ts(last_updated) if last_updated else None,
    )


def extracts(spark, *rows):
    return spark.createDataFrame(list(rows), HISTORICAL_ORDERS)


def event_message(offset: int, value, key="O1", partition=0, broker_time="2025-11-02 10:00:00"):
    """A topic message; `value` is a dict (serialized to JSON), raw text, or None."""
    text = json.dumps(value) if isinstance(value, dict) else value
    return (
        key.encode() if key is not None else None,
        text.encode() if text is not None else None,
        "orders-live",
        partition,
        offset,
        ts(broker_time),
        0,
    )


def messages(spark, *rows):
    return spark.createDataFrame(list(rows), ORDER_EVENTS)


def event_value(order_id="O1", last_updated="2025-11-02T10:00:00Z", order_status="ready", total=20.0, items=None, **kw):
    v = {
        "order_id": order_id,
        "order_timestamp": "2025-11-02T09:55:00.250000Z",
        "restaurant_id": "R1",
        "customer_id": "C1",
        "order_type": "delivery",
        "items": items
        if items is not None
        else [{"item_id": "I1", "name": "Soup", "category": "Starter", "quantity": 2, "unit_price": 10.0, "subtotal": 20.0}],
        "total_amount": total,
        "payment_method": "card",
        "order_status": order_status,
        "last_updated": last_updated,
    }
    v.update(kw)
    return v
