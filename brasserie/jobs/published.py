"""Catalog tables of every layer, each with a comment and a tag that names its layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.jobs.gold import PROFILE_AS_OF
from brasserie.jobs.inputs import Inputs
from brasserie.plans import gold
from brasserie.session import run_path, table_path
from brasserie.sources.store import materialize

DATABASE = "brasserie"

# Layer and comment of each table.
TABLES = {
    "orders": ("bronze", "Order events as they came from the live topic, one row per message"),
    "fact_orders": ("silver", "Latest valid version of every order"),
    "fact_order_items": ("silver", "Latest valid version of every order line"),
    "fact_reviews": ("silver", "Accepted reviews with their analysis"),
    "dim_restaurants": ("silver", "Restaurants, one row per version with the time it was valid"),
    "dim_customers": ("silver", "Customers, one row per version with the time it was valid"),
    "dim_menu_items": ("silver", "Menu items of each restaurant, one row per version with the time it was valid"),
    "sales_summary": ("gold", "Orders, revenue and customers per day"),
    "restaurant_reviews": ("gold", "Review counts and ratings per restaurant"),
    "customer_360": ("gold", "Spend, favourites and reviews of every customer"),
}


def published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all result tables in the catalog, replacing earlier ones, and list what is stored."""
    inp = Inputs(spark, data_dir)
    results = {name: getattr(inp, name) for name, (layer, _) in TABLES.items() if layer == "silver"} | {
        "orders": inp.orders,
        "sales_summary": gold.sales_summary(inp.fact_orders),
        "restaurant_reviews": gold.restaurant_reviews(inp.dim_restaurants, inp.fact_reviews),
        "customer_360": gold.customer_360(
            inp.dim_customers, inp.dim_restaurants, inp.dim_menu_items, inp.fact_orders, inp.fact_order_items, inp.fact_reviews, as_of=PROFILE_AS_OF
        ),
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION '{table_path(spark, 'catalog', DATABASE)}'")
    rows = []
    for name, (layer, comment) in TABLES.items():
        table = f"{DATABASE}.{name}"
        stored = materialize(spark, results[name], table, run_path(spark, layer, name), comment, {"quality": layer})
        tag = spark.sql(f"SHOW TBLPROPERTIES {table} ('quality')").first().value
        rows.append(stored.agg(F.lit(name).alias("table_name"), F.lit(tag).alias("quality"), F.lit(spark.catalog.getTable(table).description).alias("comment"), F.count("*").alias("row_count")))
    return reduce(DataFrame.unionByName, rows)
