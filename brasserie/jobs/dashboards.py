"""Dashboard jobs: sales and review metrics with their default date ranges and parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brasserie.jobs.inputs import Inputs
from brasserie.plans import dashboards as D
from brasserie.plans import gold, order_views

# Default ranges: the headline figures cover the last full year, the charts the whole history.
KPI_START, KPI_END = dt.date(2025, 1, 1), dt.date(2025, 12, 31)
CHART_START, CHART_END = dt.date(2024, 1, 1), dt.date(2025, 12, 31)


def sales_kpis(spark: SparkSession, data_dir: str, start: dt.date = KPI_START, end: dt.date = KPI_END) -> DataFrame:
    """Headline sales figures for a date range: orders, revenue, active and unique customers,
    and revenue per order (not a mean of daily means)."""
    return D.sales_kpis(Inputs(spark, data_dir).fact_orders, start, end)


def daily_sales(spark: SparkSession, data_dir: str, start: dt.date = KPI_START, end: dt.date = KPI_END) -> DataFrame:
    """Revenue and order count per day of a date range, for the sales trend chart."""
    return D.daily_sales(gold.sales_summary(Inputs(spark, data_dir).fact_orders), start, end)


def best_sellers(
    spark: SparkSession, data_dir: str, start: dt.date = CHART_START, end: dt.date = CHART_END, k: int = 10
) -> DataFrame:
    """Top k items by units in accepted orders of a date range; ties by revenue, then item id."""
    inp = Inputs(spark, data_dir)
    return D.best_sellers(inp.fact_order_items, inp.fact_orders, inp.dim_menu_items, start, end, k)


def orders_by_weekday(spark: SparkSession, data_dir: str, start: dt.date = CHART_START, end: dt.date = CHART_END) -> DataFrame:
    """Order counts per weekday, Monday first, over a date range."""
    return D.orders_by_weekday(Inputs(spark, data_dir).fact_orders, start, end)


def peak_hours(spark: SparkSession, data_dir: str, start: dt.date = CHART_START, end: dt.date = CHART_END) -> DataFrame:
    """Order counts per weekday and hour of day, for the peak-hours grid."""
    return D.peak_hours(Inputs(spark, data_dir).fact_orders, start, end)


def revenue_by_order_type(
    spark: SparkSession, data_dir: str, start: dt.date = CHART_START, end: dt.date = CHART_END
) -> DataFrame:
    """Revenue and orders per channel, exactly as the channel is written."""
    return D.revenue_by_order_type(Inputs(spark, data_dir).fact_orders, start, end)


def revenue_by_category(
    spark: SparkSession, data_dir: str, start: dt.date = CHART_START, end: dt.date = CHART_END
) -> DataFrame:
    """Line revenue and units of accepted orders by the current menu category."""
    inp = Inputs(spark, data_dir)
    return D.revenue_by_category(inp.fact_order_items, inp.fact_orders, inp.dim_menu_items, start, end)


def review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reviews per calendar month."""
    return D.review_volume(Inputs(spark, data_dir).fact_reviews)


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, neutral and negative reviews per calendar month."""
    return D.sentiment_trend(Inputs(spark, data_dir).fact_reviews)


def review_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline review figures: count, mean rating and the sentiment split."""
    return D.review_kpis(Inputs(spark, data_dir).fact_reviews)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reviews per star value, with zero rows for missing stars."""
    return D.rating_distribution(Inputs(spark, data_dir).fact_reviews)


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reviews flagged for each issue type."""
    return D.issue_counts(Inputs(spark, data_dir).fact_reviews)


def recent_reviews(spark: SparkSession, data_dir: str, sentiment: str = "negative", k: int = 20) -> DataFrame:
    """The newest reviews of one sentiment, for the review feed."""
    return D.recent_reviews(Inputs(spark, data_dir).fact_reviews, sentiment, k)


def reviews_for_restaurant(spark: SparkSession, data_dir: str, restaurant_name: str | None = None) -> DataFrame:
    """Accepted reviews of the restaurants currently bearing a chosen name."""
    inp = Inputs(spark, data_dir)
    return D.reviews_for_restaurant(inp.fact_reviews, inp.dim_restaurants, restaurant_name)


def order_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The most recently updated orders of the order fact."""
    return D.order_preview(Inputs(spark, data_dir).fact_orders, n)


def order_detail(spark: SparkSession, data_dir: str, order_id: str | None = None) -> DataFrame:
    """The lines of one order (by default the least order id)."""
    return D.order_detail(Inputs(spark, data_dir).fact_order_items, order_id)


def nest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines gathered back into one nested order with its line total."""
    return order_views.nest_order_lines(Inputs(spark, data_dir).fact_order_items)


def review_order_sample(spark: SparkSession, data_dir: str, fraction: float = 0.35) -> DataFrame:
    """A repeatable sample of about 35 percent of accepted orders, chosen by order id, to
    receive review requests."""
    return order_views.review_order_sample(Inputs(spark, data_dir).fact_orders, fraction)


def review_dish_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable list of the dishes of each order, for review text and notifications."""
    return order_views.dish_lists(Inputs(spark, data_dir).raw("historical_orders"))


def menu_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price list for every open restaurant and every item of the current menu: base price times
    the restaurant's price factor."""
    inp = Inputs(spark, data_dir)
    return order_views.price_list(inp.dim_restaurants, inp.dim_menu_items)


def restaurant_city(spark: SparkSession, data_dir: str, restaurant_name: str | None = None) -> DataFrame:
    """City of the restaurants that now bear a chosen name, shown beside their reviews."""
    return D.restaurant_city(Inputs(spark, data_dir).dim_restaurants, restaurant_name)


def order_lines_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the restaurant name, customer city, category and list price of the time."""
    inp = Inputs(spark, data_dir)
    return order_views.lines_as_sold(inp.fact_order_items, inp.fact_orders, inp.dim_restaurants, inp.dim_customers, inp.dim_menu_items)


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """When every order reached each status, from all its versions, to find slow kitchens."""
    return order_views.order_lifecycle(Inputs(spark, data_dir).order_headers)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer retention and revenue by month of first order."""
    return order_views.customer_cohorts(Inputs(spark, data_dir).fact_orders)
