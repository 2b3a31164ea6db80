"""Jobs for managers: restaurants month by month, dishes that draw complaints, and what price changes did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brasserie.jobs.inputs import Inputs
from brasserie.plans import active_customers, performance
from brasserie.sources.store import save_table


def restaurant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly scorecard per restaurant: orders, revenue, growth and rank, ratings and complaints."""
    inp = Inputs(spark, data_dir)
    return performance.restaurant_performance(inp.fact_orders, inp.fact_reviews, inp.dim_restaurants)


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of a dish in the four weeks before and after each change of its price."""
    inp = Inputs(spark, data_dir)
    return performance.price_change_effect(inp.dim_menu_items, inp.fact_order_items, inp.fact_orders)


def dish_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which dishes stand in orders that draw complaints, and how much more often than usual."""
    inp = Inputs(spark, data_dir)
    return performance.dish_complaints(inp.fact_reviews, inp.fact_order_items, inp.dim_menu_items)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of the last 7, 28 and 90 days for every order date.

    One row per date is stored as `gold/daily_customers`; `active_customers.customers_between` answers any
    other range from it.
    """
    daily = save_table(spark, active_customers.daily_customers(Inputs(spark, data_dir).fact_orders), "gold", "daily_customers")
    return active_customers.rolling_customers(daily)
