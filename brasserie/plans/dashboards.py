"""Dashboard metrics over the silver and gold tables.

Sales metrics take an inclusive order-date range; review metrics count accepted reviews.
Every metric is one aggregate (partial per task, then a small final merge); the top-k feeds
use `orderBy().limit(k)`, which Spark runs as a per-task top-k followed by a merge of k rows
per task, never a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasserie.functions.calendar import iso_weekday
from brasserie.functions.numbers import mean_half_up
from brasserie.operators.changes import current_rows
from brasserie.schemas import ISSUES

SENTIMENTS = ("positive", "neutral", "negative")


def in_date_range(df: DataFrame, start: dt.date, end: dt.date, column: str = "order_date") -> DataFrame:
    """Rows whose date lies in [start, end]; a plain range predicate that reaches the scan."""
    return df.filter(F.col(column).between(F.lit(start), F.lit(end)))


def sales_kpis(fact_orders: DataFrame, start: dt.date, end: dt.date, active_days: int = 90) -> DataFrame:
    """One row: orders, revenue, active and unique customers, revenue per order."""
    f = in_date_range(fact_orders, start, end)
    active = F.when(F.datediff(F.lit(end), F.col("order_date")) < active_days, F.col("customer_id"))
    g = f.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("_rev"),
        F.countDistinct(active).alias("active_customers"),
        F.countDistinct("customer_id").alias("unique_customers"),
    )
    revenue = F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(20,2)")
    return g.select(
        "total_orders",
        revenue.alias("total_revenue"),
        "active_customers",
        mean_half_up(F.col("_rev"), F.col("total_orders"), 20, 2).alias("average_order_value"),
        "unique_customers",
    )


def daily_sales(summary: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue and orders per date; a date filter on the date-partitioned summary prunes folders."""
    return in_date_range(summary, start, end).select("order_date", "total_revenue", "total_orders")


def accepted_lines(fact_order_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Lines whose order is in the order fact (semi join: no columns or rows added)."""
    return fact_order_items.join(fact_orders.select("order_id"), "order_id", "left_semi")


def best_sellers(
    fact_order_items: DataFrame, fact_orders: DataFrame, dim_menu_items: DataFrame, start: dt.date, end: dt.date, k: int = 10
) -> DataFrame:
    """Top k items by units, then revenue, then item_id, with the item's least open name."""
    lines = in_date_range(accepted_lines(fact_order_items, fact_orders), start, end)
    per_item = lines.groupBy("item_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("subtotal").cast("decimal(20,2)").alias("revenue")
    )
    top = per_item.orderBy(F.col("units").desc(), F.col("revenue").desc(), F.col("item_id").asc()).limit(k)
    names = current_rows(dim_menu_items).groupBy("item_id").agg(F.min("name").alias("item_name"))
    ranked = top.join(names, "item_id", "left").withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("units").desc(), F.col("revenue").desc(), F.col("item_id").asc())),
    )
    return ranked.select(F.col("rank").cast("int"), "item_id", "item_name", "units", "revenue")


def orders_by_weekday(fact_orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Order counts per ISO weekday number and name."""
    f = in_date_range(fact_orders, start, end)
    return f.groupBy(
        iso_weekday(F.col("order_date")).cast("int").alias("weekday_number"),
        F.date_format("order_date", "EEEE").alias("day_of_week"),
    ).agg(F.count(F.lit(1)).alias("orders"))


def peak_hours(fact_orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Order counts per weekday name and hour of day."""
    f = in_date_range(fact_orders, start, end)
    return f.groupBy("day_of_week", "order_hour").agg(F.count(F.lit(1)).alias("orders"))


def peak_hours_grid(fact_orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The peak-hours grid: one row per weekday, one column per hour 0 to 23 (listed, so the
    pivot needs no pass to discover its values)."""
    f = in_date_range(fact_orders, start, end)
    grid = f.groupBy(iso_weekday(F.col("order_date")).cast("int").alias("weekday_number"), "day_of_week").pivot(
        "order_hour", list(range(24))
    ).agg(F.count(F.lit(1)))
    return grid.select(
        "weekday_number", "day_of_week", *[F.coalesce(F.col(str(h)), F.lit(0)).alias(f"h{h:02d}") for h in range(24)]
    )


def restaurants_named(dim_restaurants: DataFrame, restaurant_name: str | None = None) -> DataFrame:
    """Open rows of the restaurants that bear a name (exact match).

    Without a name, the name of the open row with the least restaurant_id is used.
    """
    current = current_rows(dim_restaurants)
    if restaurant_name is None:
        return current.join(current.agg(F.min_by("name", "restaurant_id").alias("name")), "name", "left_semi")
    return current.filter(F.col("name") == F.lit(restaurant_name))


def restaurant_city(dim_restaurants: DataFrame, restaurant_name: str | None = None) -> DataFrame:
    """City of every restaurant that now bears the chosen name."""
    return restaurants_named(dim_restaurants, restaurant_name).select("restaurant_id", F.col("name").alias("restaurant_name"), "city")


def revenue_by_order_type(fact_orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue and orders per channel as written."""
    f = in_date_range(fact_orders, start, end)
    return f.groupBy("order_type").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def revenue_by_category(
    fact_order_items: DataFrame, fact_orders: DataFrame, dim_menu_items: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Line revenue and units by the open menu row's category for the line's restaurant and item.

    Lines are summed per restaurant and item first, so the join sees one row for each.
    """
    lines = in_date_range(accepted_lines(fact_order_items, fact_orders), start, end)
    menu = current_rows(dim_menu_items).select("restaurant_id", "item_id", "category")
    sold = lines.groupBy("restaurant_id", "item_id").agg(F.sum("subtotal").alias("revenue"), F.sum("quantity").alias("units"))
    return sold.join(menu, ["restaurant_id", "item_id"], "left").groupBy("category").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.sum("units").cast("bigint").alias("units")
    )


def period_start(ts, grain: str = "month") -> F.Column:
    """First day of the day, ISO week (Monday) or month of a time."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"unknown grain {grain!r}")
    return F.to_date(F.date_trunc(grain, ts))


def review_volume(fact_reviews: DataFrame, grain: str = "month") -> DataFrame:
    """Review counts per period."""
    return fact_reviews.groupBy(period_start(F.col("review_timestamp"), grain).alias("period_start")).agg(
        F.count(F.lit(1)).alias("reviews")
    )


def sentiment_trend(fact_reviews: DataFrame, grain: str = "month") -> DataFrame:
    """Sentiment counts per period."""
    return fact_reviews.groupBy(period_start(F.col("review_timestamp"), grain).alias("period_start")).agg(
        *[F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS]
    )


def review_kpis(fact_reviews: DataFrame) -> DataFrame:
    """One row: review count, mean rating half up to two places, sentiment split."""
    g = fact_reviews.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.sum("rating").alias("_rsum"),
        F.count("rating").alias("_rn"),
        *[F.count_if(F.col("sentiment") == s).alias(f"{s}_reviews") for s in SENTIMENTS],
    )
    return g.select(
        "total_reviews",
        mean_half_up(F.col("_rsum"), F.col("_rn"), 4, 2).alias("average_rating"),
        *[f"{s}_reviews" for s in SENTIMENTS],
    )


def rating_distribution(fact_reviews: DataFrame) -> DataFrame:
    """Reviews per star value; stars 1 to 5 are always present, other values when they occur."""
    spark = fact_reviews.sparkSession
    counts = fact_reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"))
    stars = spark.range(1, 6).select(F.col("id").cast("int").alias("rating"))
    return stars.join(counts, "rating", "full_outer").select(
        "rating", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews")
    )


def issue_counts(fact_reviews: DataFrame) -> DataFrame:
    """Accepted reviews flagged per issue type; a review may count under several."""
    g = fact_reviews.agg(*[F.count_if(F.col(f"issue_{i}")).alias(i) for i in ISSUES])
    pairs = ", ".join(f"'{i}', `{i}`" for i in ISSUES)
    return g.select(F.expr(f"stack({len(ISSUES)}, {pairs}) AS (issue, reviews)"))


def recent_reviews(fact_reviews: DataFrame, sentiment: str = "negative", k: int = 20) -> DataFrame:
    """The k newest distinct reviews of one sentiment; ties by review_id, then text (null first)."""
    cols = ["review_id", "restaurant_id", "rating", "review_timestamp", "review_text"]
    rows = fact_reviews.filter(F.col("sentiment") == sentiment).drop("analysis_json").distinct()
    order = [F.col("review_timestamp").desc_nulls_last(), F.col("review_id").asc(), F.col("review_text").asc_nulls_first()]
    top = rows.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select("rank", *cols)


def reviews_for_restaurant(fact_reviews: DataFrame, dim_restaurants: DataFrame, restaurant_name: str | None = None) -> DataFrame:
    """Accepted reviews of every restaurant that now bears the chosen name."""
    chosen = restaurants_named(dim_restaurants, restaurant_name)
    return fact_reviews.join(chosen.select("restaurant_id"), "restaurant_id", "left_semi").select(
        "review_id", "restaurant_id", "rating", "sentiment", "review_timestamp"
    )


def order_preview(fact_orders: DataFrame, n: int = 5) -> DataFrame:
    """The n most recently updated orders; ties by order_id."""
    order = [F.col("last_updated").desc_nulls_last(), F.col("order_id").asc()]
    top = fact_orders.select("order_id", "last_updated", "order_status", "total_amount").orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "order_id", "last_updated", "order_status", "total_amount"
    )


def order_detail(fact_order_items: DataFrame, order_id: str | None = None) -> DataFrame:
    """Lines of one order; without an id, the least order_id present."""
    cols = ["order_id", "item_id", "quantity", "unit_price", "subtotal", "last_updated"]
    if order_id is None:
        first = fact_order_items.agg(F.min("order_id").alias("order_id"))
        return fact_order_items.join(first, "order_id", "left_semi").select(*cols)
    return fact_order_items.filter(F.col("order_id") == F.lit(order_id)).select(*cols)
