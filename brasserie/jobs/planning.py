"""Planning jobs: expected demand for staffing and purchasing, and dishes that sell together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brasserie.jobs.inputs import Inputs
from brasserie.plans import forecasts
from brasserie.sources.store import save_table

LAST_DAY = dt.date(2025, 12, 2)


def demand_forecast(spark: SparkSession, data_dir: str, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Expected orders per restaurant and day for the four weeks after `last_day`, learnt from the days up to it.

    The error against the orders that came, beside that of repeating the last week, is stored as
    `ops/demand_forecast_error`.
    """
    orders = Inputs(spark, data_dir).fact_orders
    expected = save_table(spark, forecasts.demand_forecast(orders, last_day), "gold", "demand_forecast")
    errors = forecasts.backtest(orders, {"forecast": expected, "repeated_week": forecasts.repeated_week(orders, last_day)})
    save_table(spark, errors, "ops", "demand_forecast_error")
    return expected


def dishes_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which dishes are ordered together, for combos and suggestions."""
    inp = Inputs(spark, data_dir)
    return forecasts.dishes_together(inp.fact_order_items, inp.fact_orders)
