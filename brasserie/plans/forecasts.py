"""Demand and basket analysis over the order facts: what to expect, and which dishes go together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasserie.operators.common import tasks_for

LEARNING_DAYS = 28
PRIOR_WEEKS = 4


def daily_orders(fact_orders: DataFrame) -> DataFrame:
    """Orders of every restaurant and day that has any."""
    return fact_orders.groupBy("restaurant_id", "order_date").agg(F.count("*").alias("orders"))


def _days(first: dt.date, last: dt.date) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def demand_forecast(fact_orders: DataFrame, last_day: dt.date, days: int = 28) -> DataFrame:
    """Expected orders of every restaurant for each of the `days` after `last_day`.

    A restaurant's level is its mean per day over the last four weeks. How busy a weekday is comes from the
    same weeks: the restaurant's own share of orders on it, drawn towards that of all restaurants as if four
    more weeks of usual days had been seen. So small restaurants follow the general week, large ones their own.
    Restaurants without an order in that time are expected to stay without.
    """
    begin = last_day - dt.timedelta(days=LEARNING_DAYS - 1)
    known = daily_orders(fact_orders.where(F.col("order_date") <= F.lit(last_day)))
    places = known.select("restaurant_id").distinct()
    weekday = F.weekday("order_date").alias("weekday")
    recent = known.where(F.col("order_date") >= F.lit(begin)).groupBy("restaurant_id", weekday).agg(F.sum("orders").alias("orders"))
    usual = recent.groupBy("weekday").agg(F.sum("orders").alias("usual"))
    total = recent.agg(F.sum("orders").alias("all_orders"))
    levels = recent.groupBy("restaurant_id").agg((F.sum("orders") / LEARNING_DAYS).alias("level"))
    ahead = places.select("restaurant_id", _days(last_day + dt.timedelta(days=1), last_day + dt.timedelta(days=days)).alias("forecast_date")).withColumn("weekday", F.weekday("forecast_date"))
    joined = ahead.join(levels, "restaurant_id", "left").join(recent, ["restaurant_id", "weekday"], "left").join(F.broadcast(usual), "weekday", "left").crossJoin(F.broadcast(total))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    weeks = LEARNING_DAYS / 7
    prior = zero("level") * 7 * zero("usual") / F.greatest(zero("all_orders"), F.lit(1))
    expected = (zero("orders") + PRIOR_WEEKS * prior) / (weeks + PRIOR_WEEKS)
    return joined.select("restaurant_id", "forecast_date", expected.cast("double").alias("expected_orders"))


def repeated_week(fact_orders: DataFrame, last_day: dt.date, days: int = 28) -> DataFrame:
    """The plain forecast to beat: each day gets the restaurant's count of that weekday in the last week."""
    known = daily_orders(fact_orders.where(F.col("order_date") <= F.lit(last_day)))
    week = known.where(F.col("order_date") > F.lit(last_day - dt.timedelta(days=7))).select("restaurant_id", F.weekday("order_date").alias("weekday"), "orders")
    ahead = known.select("restaurant_id").distinct().select("restaurant_id", _days(last_day + dt.timedelta(days=1), last_day + dt.timedelta(days=days)).alias("forecast_date"))
    joined = ahead.withColumn("weekday", F.weekday("forecast_date")).join(week, ["restaurant_id", "weekday"], "left")
    return joined.select("restaurant_id", "forecast_date", F.coalesce("orders", F.lit(0)).cast("double").alias("expected_orders"))


def backtest(fact_orders: DataFrame, forecasts: dict[str, DataFrame]) -> DataFrame:
    """Per forecast, the squared error summed over its restaurants and days: (forecast, squared_error, days)."""
    actual = daily_orders(fact_orders).select("restaurant_id", F.col("order_date").alias("forecast_date"), "orders")
    found = None
    for name, forecast in forecasts.items():
        joined = forecast.join(actual, ["restaurant_id", "forecast_date"], "left")
        error = F.sum(F.pow(F.col("expected_orders") - F.coalesce("orders", F.lit(0)), F.lit(2)))
        row = joined.agg(F.lit(name).alias("forecast"), error.alias("squared_error"), F.count("*").alias("days"))
        found = row if found is None else found.union(row)
    return found


def dishes_together(fact_order_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """All pairs of items that share an accepted order, how often, and how much more often than chance.

    Pairs are made by a join of the lines with themselves, so that the lines of a long order never have to
    fit in one row, and are counted before they are shuffled. Orders are dealt to as many tasks as the lines need.
    """
    tasks = tasks_for(fact_order_items)
    accepted = fact_orders.select("order_id").repartition(tasks, "order_id")
    lines = fact_order_items.select("order_id", "item_id").repartition(tasks, "order_id").join(accepted, "order_id", "left_semi").distinct()
    items = lines.groupBy("item_id").agg(F.count("*").alias("n"))
    orders = lines.select("order_id").distinct().agg(F.count("*").alias("all_orders"))
    other = lines.select("order_id", F.col("item_id").alias("item_b"))
    pairs = lines.withColumnRenamed("item_id", "item_a").join(other, "order_id").where("item_a < item_b")
    together = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("orders_together"))
    side = lambda name: items.select(F.col("item_id").alias(f"item_{name}"), F.col("n").alias(f"orders_{name}"))
    counted = together.join(side("a"), "item_a").join(side("b"), "item_b").crossJoin(F.broadcast(orders))
    lift = F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
