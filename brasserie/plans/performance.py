"""How restaurants, dishes and prices do: monthly scorecards, complaints by dish, effects of price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasserie.functions.numbers import mean_half_up
from brasserie.operators.changes import current_rows
from brasserie.schemas import ISSUES

EFFECT_DAYS = 28


def restaurant_performance(fact_orders: DataFrame, fact_reviews: DataFrame, dim_restaurants: DataFrame) -> DataFrame:
    """One row per restaurant and month with an order or a review.

    Growth compares revenue with that of the calendar month before and is null without such a row or revenue.
    Reviews without a restaurant or a time belong to no month. All ranking is over monthly sums, never over orders.
    """
    month = lambda column: F.trunc(column, "month").alias("month_start")
    sold = fact_orders.groupBy("restaurant_id", month("order_date")).agg(F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))
    complaint = F.greatest(*[F.coalesce(f"issue_{x}", F.lit(False)) for x in ISSUES])
    rated = fact_reviews.where("restaurant_id IS NOT NULL AND review_timestamp IS NOT NULL").groupBy("restaurant_id", month("review_timestamp")).agg(
        F.count("*").alias("reviews"),
        mean_half_up(F.sum("rating"), F.count("rating"), 12, 2).alias("avg_rating"),
        (F.count_if(complaint) / F.count("*")).alias("issue_share"),
    )
    months = sold.join(rated, ["restaurant_id", "month_start"], "full").withColumns(
        {"orders": F.coalesce("orders", F.lit(0)), "revenue": F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")), "reviews": F.coalesce("reviews", F.lit(0))}
    )
    own = Window.partitionBy("restaurant_id").orderBy("month_start")
    before = F.when(F.add_months(F.lag("month_start").over(own), 1) == F.col("month_start"), F.lag("revenue").over(own)).cast("double")
    rank = F.rank().over(Window.partitionBy("month_start").orderBy(F.desc("revenue")))
    ranked = months.withColumns({"revenue_growth": (F.col("revenue").cast("double") - before) / F.nullif(before, F.lit(0.0)), "revenue_rank": rank})
    names = current_rows(dim_restaurants).select("restaurant_id", F.col("name").alias("restaurant_name"))
    return ranked.join(names, "restaurant_id", "left").select(
        "restaurant_id", "month_start", "restaurant_name", "orders", "revenue", "revenue_growth", "revenue_rank", "reviews", "avg_rating", "issue_share"
    )


def price_change_effect(dim_menu_items: DataFrame, fact_order_items: DataFrame, fact_orders: DataFrame, days: int = EFFECT_DAYS) -> DataFrame:
    """Units and revenue of a dish at a restaurant in the `days` before and after each change of its price.

    Only lines of accepted orders count. Where a price changes again within that time, a line counts for each
    change it lies near. Changes without any sale stay, with zeros.
    """
    item = ["restaurant_id", "item_id"]
    versions = dim_menu_items.withColumn("old_price", F.lag("price").over(Window.partitionBy(*item).orderBy("__START_AT")))
    changes = versions.where("price != old_price").select(*item, F.col("__START_AT").alias("changed_at"), "old_price", F.col("price").alias("new_price"))
    lines = fact_order_items.join(fact_orders.select("order_id"), "order_id", "left_semi").select(*item, "order_timestamp", "quantity", "subtotal")
    reach = F.make_dt_interval(F.lit(days))
    near = changes.join(lines, item).where((F.col("order_timestamp") >= F.col("changed_at") - reach) & (F.col("order_timestamp") < F.col("changed_at") + reach))
    after = F.col("order_timestamp") >= F.col("changed_at")
    sides = {"before": ~after, "after": after}
    units = [F.sum(F.when(side, F.col("quantity"))).alias(f"units_{name}") for name, side in sides.items()]
    revenue = [F.sum(F.when(side, F.col("subtotal"))).alias(f"revenue_{name}") for name, side in sides.items()]
    sold = near.groupBy(*item, "changed_at").agg(*units, *revenue)
    zero = lambda column, kind: F.coalesce(F.col(column), F.lit(0)).cast(kind).alias(column)
    return changes.join(sold, [*item, "changed_at"], "left").select(
        *item, "changed_at", "old_price", "new_price",
        *[zero(f"units_{x}", "bigint") for x in sides], *[zero(f"revenue_{x}", "decimal(20,2)") for x in sides],
    )


def dish_complaints(fact_reviews: DataFrame, fact_order_items: DataFrame, dim_menu_items: DataFrame) -> DataFrame:
    """Per dish and issue: reviews of orders with the dish, how many complain, and how that compares with all reviews.

    A review that was edited or landed twice counts once, with every issue that any of its rows names. It counts
    for each dish of its order.
    """
    flags = [F.coalesce(F.max(f"issue_{x}"), F.lit(False)).cast("int").alias(x) for x in ISSUES]
    dishes = fact_order_items.select("order_id", "item_id").distinct()
    reviewed = fact_reviews.groupBy("review_id", "order_id").agg(*flags).join(dishes, "order_id", "left_semi")
    by_issue = lambda df, *keys: df.groupBy(*keys).agg(F.count("*").alias("reviews"), *[F.sum(x).alias(x) for x in ISSUES]).unpivot([*keys, "reviews"], list(ISSUES), "issue", "complaints")
    usual = by_issue(reviewed).select("issue", (F.col("complaints") / F.col("reviews")).alias("usual"))
    names = current_rows(dim_menu_items).groupBy("item_id").agg(F.min("name").alias("item_name"))
    found = by_issue(reviewed.join(dishes, "order_id"), "item_id").join(usual, "issue").join(names, "item_id", "left")
    share = F.col("complaints") / F.col("reviews")
    return found.select("item_id", "issue", "item_name", "reviews", "complaints", share.alias("complaint_share"), (share / F.nullif("usual", F.lit(0.0))).alias("times_usual"))
