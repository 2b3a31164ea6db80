"""Gold jobs: daily sales summary, restaurant scorecard and customer profile, stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brasserie.jobs.inputs import Inputs
from brasserie.plans import gold
from brasserie.sources.store import save_table

# As-of date and spend threshold of the customer profile unless a caller passes others.
PROFILE_AS_OF = dt.date(2026, 1, 1)
PROFILE_VIP_THRESHOLD = 50000


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary, stored partitioned by order_date.

    The aggregate already hash-partitions rows by order_date, so asking the writer for the
    same partitioning adds no shuffle and gives one file per date.
    """
    summary = gold.sales_summary(Inputs(spark, data_dir).fact_orders)
    return save_table(spark, summary.repartition("order_date"), "gold", "sales_summary", partition_by=["order_date"])


def approx_daily_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date, exact orders and approximate distinct customers and restaurants, for
    dashboards that need a fixed cost per day at any scale."""
    return gold.approx_daily_uniques(Inputs(spark, data_dir).fact_orders)


def restaurant_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review scorecard per open restaurant over all time, stored."""
    inp = Inputs(spark, data_dir)
    return save_table(spark, gold.restaurant_reviews(inp.dim_restaurants, inp.fact_reviews), "gold", "restaurant_reviews")


def customer_360(
    spark: SparkSession, data_dir: str, as_of: dt.date = PROFILE_AS_OF, threshold: float = PROFILE_VIP_THRESHOLD
) -> DataFrame:
    """Profile of every open customer (spend, recency, tier, favourites, reviews given), stored."""
    inp = Inputs(spark, data_dir)
    profile = gold.customer_360(
        inp.dim_customers,
        inp.dim_restaurants,
        inp.dim_menu_items,
        inp.fact_orders,
        inp.fact_order_items,
        inp.fact_reviews,
        as_of=as_of,
        threshold=threshold,
    )
    return save_table(spark, profile, "gold", "customer_360")
