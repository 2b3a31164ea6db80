"""Distinct customers over any range of dates, from one small stored row per date.

Distinct counts of days can't be added up, since many customers order on several days. A sketch per day can be
merged with others, so a range of dates costs as many rows as it has days, however many orders they hold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIODS = (7, 28, 90)
SKETCH_BITS = 14  # 16 KB a day at most, for a standard error of about 0.8%


def daily_customers(fact_orders: DataFrame) -> DataFrame:
    """Per order date, its number of orders and a sketch of its customers."""
    return fact_orders.groupBy("order_date").agg(F.count("*").alias("total_orders"), F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def customers_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row for the dates from `first` to `last`: (total_orders, approx_customers)."""
    days = daily.where(F.col("order_date").between(F.lit(first), F.lit(last)))
    customers = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return days.agg(F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"), F.coalesce(customers, F.lit(0)).cast("double").alias("approx_customers"))


def rolling_customers(daily: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """For every date and each of `periods`: orders and customers of that many days up to the date.

    The windows run over one row per date of the calendar, which stays small at any number of orders.
    """
    by_day = Window.orderBy(F.unix_date("order_date"))
    found = []
    for days in periods:
        period = by_day.rangeBetween(1 - days, 0)
        customers = F.hll_sketch_estimate(F.hll_union_agg("customers").over(period)).cast("double")
        found.append(F.struct(F.lit(days).alias("days"), F.sum("total_orders").over(period).alias("total_orders"), customers.alias("approx_customers")))
    return daily.select(F.col("order_date").alias("period_end"), F.array(*found).alias("x")).select("period_end", F.inline("x"))
