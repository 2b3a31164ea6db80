"""Gold tables on small made-up inputs: thresholds, ties, empty groups and rounding."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from brasserie.functions.numbers import mean_half_up
from brasserie.plans.silver import FACT_ITEM_COLUMNS, FACT_ORDER_COLUMNS

D = dt.date
T = dt.datetime


def _dim(spark, rows, cols):
    return spark.createDataFrame(rows, cols + ", __START_AT timestamp, __END_AT timestamp")


def _orders(spark, rows):
    full = []
    for oid, cust, rest, amount, day in rows:
        t = T(day.year, day.month, day.day, 12)
        full.append((oid, t, rest, cust, "delivery", Decimal(amount), "card", "completed", t, 1, day, 12, "x", False))
    schema = (
        "order_id string, order_timestamp timestamp, restaurant_id string, customer_id string, order_type string, "
        "total_amount decimal(10,2), payment_method string, order_status string, last_updated timestamp, "
        "items_count int, order_date date, order_hour int, day_of_week string, is_weekend boolean"
    )
    return spark.createDataFrame(full, schema).select(*FACT_ORDER_COLUMNS)


def _items(spark, rows):
    full = [(o, i, r, T(2025, 1, 1), D(2025, 1, 1), q, Decimal("1.00"), Decimal("1.00"), T(2025, 1, 1)) for o, i, r, q in rows]
    schema = (
        "order_id string, item_id string, restaurant_id string, order_timestamp timestamp, order_date date, quantity int, "
        "unit_price decimal(10,2), subtotal decimal(10,2), last_updated timestamp"
    )
    return spark.createDataFrame(full, schema).select(*FACT_ITEM_COLUMNS)


def _reviews(spark, rows):
    schema = "review_id string, customer_id string, restaurant_id string, rating int, sentiment string"
    return spark.createDataFrame(rows, schema)


def test_mean_half_up_matches_exact_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP

    rng = random.Random(7)
    groups = []
    for g in range(200):
        n = rng.randint(1, 40)
        vals = [Decimal(rng.randint(-50000, 500000)) / 100 for _ in range(n)]
        groups.append((g, vals))
    rows = [(g, v) for g, vals in groups for v in vals]
    df = spark.createDataFrame(rows, "g int, v decimal(10,2)")
    got = {
        r.g: r.m
        for r in df.groupBy("g").agg(mean_half_up(F.sum("v"), F.count("v"), 12, 2).alias("m")).collect()
    }
    for g, vals in groups:
        want = (sum(vals) / len(vals)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[g] == want, (g, vals)
