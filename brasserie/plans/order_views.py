"""Order-level views: nested lines, lines as sold, life cycles, cohorts, samples, dish lists and the price list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasserie.functions.numbers import mean_half_up
from brasserie.operators.changes import current_rows, latest_by_key, with_version_at
from brasserie.operators.orders import parse_items

# Statuses of an order, from its arrival to its end.
STATUSES = ("received", "preparing", "ready", "delivered", "completed")
MAX_COPIED_ITEMS = 100_000


def nest_order_lines(fact_order_items: DataFrame) -> DataFrame:
    """One row per order: its lines sorted by item_id, their count and their subtotal sum.

    The gathered group is one order's lines, so its size is bounded by the order, not by
    the table.
    """
    line = F.struct("item_id", "quantity", "unit_price", "subtotal")
    g = fact_order_items.groupBy("order_id").agg(
        F.sort_array(F.collect_list(line)).alias("lines"),
        F.count(F.lit(1)).cast("int").alias("line_count"),
        F.sum("subtotal").cast("decimal(12,2)").alias("lines_total"),
    )
    return g


def sample_by_key(df: DataFrame, key: str, fraction: float, buckets: int = 10000) -> DataFrame:
    """Rows whose key hashes below `fraction`: the decision depends on the key alone, so it is
    the same in every run, partitioning and data size."""
    return df.filter(F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)) < F.lit(int(round(fraction * buckets))))


def review_order_sample(fact_orders: DataFrame, fraction: float = 0.35) -> DataFrame:
    """Order ids chosen for review requests by a hash of the id."""
    return sample_by_key(fact_orders.select("order_id"), "order_id", fraction)


def readable_list(names: Column) -> Column:
    """'A', 'A and B', or 'A, B, and C'; null for an empty list."""
    n = F.size(names)
    head = F.array_join(F.slice(names, 1, n - 1), ", ")
    return (
        F.when(n == 1, F.element_at(names, 1))
        .when(n == 2, F.concat(F.element_at(names, 1), F.lit(" and "), F.element_at(names, 2)))
        .when(n >= 3, F.concat(head, F.lit(", and "), F.element_at(names, -1)))
    )


def dish_lists(extract: DataFrame) -> DataFrame:
    """Per order of the extract, the dish names of its latest row as readable text.

    The latest row is the one with the greatest last_updated (then the greatest items text);
    orders whose latest row has no parseable, non-empty line list are left out. Null names
    are skipped; repeats and spelling are kept.
    """
    latest = latest_by_key(
        extract.filter(F.col("last_updated").isNotNull()).select("order_id", "last_updated", "items"),
        ["order_id"],
        [F.col("last_updated"), F.col("items")],
    )
    parsed = latest.select("order_id", parse_items(F.col("items")).alias("lines")).filter(F.size("lines") > 0)
    names = F.filter(F.transform("lines", lambda x: x["name"]), lambda x: x.isNotNull())
    return parsed.select("order_id", readable_list(names).alias("dishes"))


def price_list(dim_restaurants: DataFrame, dim_menu_items: DataFrame) -> DataFrame:
    """Price of every item of the current menu at every open restaurant, also where it isn't sold yet.

    An item's base price is the mean of its current prices, half up to cents. A restaurant's factor is the
    mean ratio of its current prices to the base prices, half up to four places, and 1 without any. The
    price is base price times factor, half up to cents, and null where it doesn't fit.

    The result holds every pair, so items are copied to the restaurants' tasks while they are few.
    """
    menu = current_rows(dim_menu_items)
    base = menu.groupBy("item_id").agg(mean_half_up(F.sum("price"), F.count("price"), 10, 2).alias("base_price"))
    base = base.where("item_id IS NOT NULL")
    priced = menu.join(base, "item_id").where("price IS NOT NULL AND base_price != 0")
    ratio = F.col("price").cast("decimal(18,2)") / F.col("base_price").cast("decimal(12,2)")
    factors = priced.groupBy("restaurant_id").agg(F.round(F.avg(ratio), 4).cast("decimal(20,4)").alias("factor"))
    places = current_rows(dim_restaurants).select("restaurant_id").join(factors, "restaurant_id", "left")
    places = places.withColumn("factor", F.coalesce("factor", F.lit(1).cast("decimal(20,4)")))
    few = base.limit(MAX_COPIED_ITEMS + 1).count() <= MAX_COPIED_ITEMS
    pairs = places.crossJoin(F.broadcast(base) if few else base)
    price = F.round(F.col("base_price") * F.col("factor"), 2).try_cast("decimal(10,2)")
    return pairs.select("restaurant_id", "item_id", "base_price", "factor", price.alias("price"))


def lines_as_sold(
    fact_order_items: DataFrame, fact_orders: DataFrame, dim_restaurants: DataFrame, dim_customers: DataFrame, dim_menu_items: DataFrame
) -> DataFrame:
    """Lines of accepted orders with restaurant, customer and menu data as they were at the time of the order."""
    lines = fact_order_items.join(fact_orders.select("order_id", "customer_id"), "order_id")
    lines = with_version_at(lines, dim_restaurants, ["restaurant_id"], "order_timestamp", {"name": "restaurant_name"})
    lines = with_version_at(lines, dim_customers, ["customer_id"], "order_timestamp", {"city": "customer_city"})
    menu = {"category": "category", "price": "list_price"}
    return with_version_at(lines, dim_menu_items, ["restaurant_id", "item_id"], "order_timestamp", menu).select(
        "order_id", "item_id", "order_timestamp", "restaurant_id", "restaurant_name", "customer_id", "customer_city", "category",
        "list_price", "unit_price", "quantity", "subtotal",
    )


def order_lifecycle(versions: DataFrame) -> DataFrame:
    """When each order first showed each status, and the minutes from its placing to its end."""
    reached = [F.min(F.when(F.lower("order_status") == s, F.col("last_updated"))).alias(f"{s}_at") for s in STATUSES]
    orders = versions.where("order_id IS NOT NULL AND last_updated IS NOT NULL").groupBy("order_id").agg(
        F.min("restaurant_id").alias("restaurant_id"), F.min("order_timestamp").alias("ordered_at"), *reached
    )
    took = F.unix_micros(F.least("delivered_at", "completed_at")) - F.unix_micros("ordered_at")
    return orders.withColumn("minutes_to_finish", took / 60e6)


def customer_cohorts(fact_orders: DataFrame) -> DataFrame:
    """Active customers, retention and revenue by month of first order and months since.

    Orders are summed per customer and month first, so no window holds more than a customer's months.
    """
    month = F.trunc("order_date", "month").alias("month")
    monthly = fact_orders.groupBy("customer_id", month).agg(F.sum("total_amount").alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", since).agg(
        F.count("*").alias("active_customers"), F.sum("spent").cast("decimal(20,2)").alias("revenue")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    sized = cohorts.withColumn("cohort_size", size)
    return sized.select(
        "cohort_month", "months_since", "active_customers", "cohort_size", (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue"
    )
