"""Every job with a SQL statement of what it returns gives the same multiset of rows."""

import os

import pytest
from conftest import data_dir
from oracle import diff

from brasserie.jobs import (
    audits,
    audits_sql,
    changes,
    changes_sql,
    dashboards,
    dashboards_sql,
    exports,
    gold,
    gold_sql,
    performance,
    performance_sql,
    planning,
    planning_sql,
    reviews,
    reviews_sql,
    silver,
    silver_sql,
    topic,
)

RUN_TIME = ("_ingestion_timestamp",)


def masked_with_a_salt(spark, folder):
    return exports.mask_customer_pii(spark, folder, salt="a secret")


CASES = [
    (silver.unified_order_versions, silver_sql.UNIFIED_ORDER_VERSIONS, ()),
    (silver.order_rule_report, silver_sql.ORDER_RULE_REPORT, ()),
    (silver.rejected_order_versions, silver_sql.REJECTED_ORDER_VERSIONS, ()),
    (silver.fact_orders, silver_sql.FACT_ORDERS, RUN_TIME),
    (silver.order_lines, silver_sql.ORDER_LINES, ()),
    (silver.order_lines_priced, silver_sql.ORDER_LINES_PRICED, ()),
    (silver.item_rule_report, silver_sql.ITEM_RULE_REPORT, ()),
    (silver.fact_order_items, silver_sql.FACT_ORDER_ITEMS, RUN_TIME),
    (silver.dim_restaurants, silver_sql.DIM_RESTAURANTS, ()),
    (silver.dim_customers, silver_sql.DIM_CUSTOMERS, ()),
    (silver.dim_menu_items, silver_sql.DIM_MENU_ITEMS, ()),
    (gold.sales_summary, gold_sql.SALES_SUMMARY, ()),
    (gold.restaurant_reviews, gold_sql.RESTAURANT_REVIEWS, ()),
    (gold.customer_360, gold_sql.CUSTOMER_360, ()),
    (reviews.parse_review_replies, reviews_sql.PARSE_REVIEW_REPLIES, ()),
    (reviews.fact_reviews, reviews_sql.FACT_REVIEWS, ()),
    (reviews.review_rule_report, reviews_sql.REVIEW_RULE_REPORT, ()),
    (dashboards.sales_kpis, dashboards_sql.SALES_KPIS, ()),
    (dashboards.daily_sales, dashboards_sql.DAILY_SALES, ()),
    (dashboards.best_sellers, dashboards_sql.BEST_SELLERS, ()),
    (dashboards.orders_by_weekday, dashboards_sql.ORDERS_BY_WEEKDAY, ()),
    (dashboards.peak_hours, dashboards_sql.PEAK_HOURS, ()),
    (dashboards.revenue_by_order_type, dashboards_sql.REVENUE_BY_ORDER_TYPE, ()),
    (dashboards.revenue_by_category, dashboards_sql.REVENUE_BY_CATEGORY, ()),
    (dashboards.review_volume, dashboards_sql.REVIEW_VOLUME, ()),
    (dashboards.sentiment_trend, dashboards_sql.SENTIMENT_TREND, ()),
    (dashboards.review_kpis, dashboards_sql.REVIEW_KPIS, ()),
    (dashboards.rating_distribution, dashboards_sql.RATING_DISTRIBUTION, ()),
    (dashboards.issue_counts, dashboards_sql.ISSUE_COUNTS, ()),
    (dashboards.recent_reviews, dashboards_sql.RECENT_REVIEWS, ()),
    (dashboards.reviews_for_restaurant, dashboards_sql.REVIEWS_FOR_RESTAURANT, ()),
    (dashboards.order_preview, dashboards_sql.ORDER_PREVIEW, ()),
    (dashboards.order_detail, dashboards_sql.ORDER_DETAIL, ()),
    (dashboards.nest_order_lines, dashboards_sql.NEST_ORDER_LINES, ()),
    (dashboards.review_dish_list, dashboards_sql.REVIEW_DISH_LIST, ()),
    (dashboards.restaurant_city, dashboards_sql.RESTAURANT_CITY, ()),
    (dashboards.order_lines_as_sold, dashboards_sql.ORDER_LINES_AS_SOLD, ()),
    (dashboards.order_lifecycle, dashboards_sql.ORDER_LIFECYCLE, ()),
    (dashboards.customer_cohorts, dashboards_sql.CUSTOMER_COHORTS, ()),
    (audits.key_violations, audits_sql.KEY_VIOLATIONS, ()),
    (audits.orphan_references, audits_sql.ORPHAN_REFERENCES, ()),
    (audits.domain_violations, audits_sql.DOMAIN_VIOLATIONS, ()),
    (audits.load_profile, audits_sql.LOAD_PROFILE, ()),
    (audits.rating_value_counts, audits_sql.RATING_VALUE_COUNTS, ()),
    (audits.table_row_counts, audits_sql.TABLE_ROW_COUNTS, ()),
    (changes.changed_rows_since, changes_sql.CHANGED_ROWS_SINCE, ()),
    (changes.customer_change_feed, changes_sql.CUSTOMER_CHANGE_FEED, ()),
    (planning.dishes_bought_together, planning_sql.DISHES_BOUGHT_TOGETHER, ()),
    (performance.restaurant_performance, performance_sql.RESTAURANT_PERFORMANCE, ()),
    (performance.price_change_effect, performance_sql.PRICE_CHANGE_EFFECT, ()),
    (performance.dish_complaints, performance_sql.DISH_COMPLAINTS, ()),
    (changes.menu_price_amendment, changes_sql.MENU_PRICE_AMENDMENT, ()),
    (changes.incremental_extract, changes_sql.INCREMENTAL_EXTRACT, ()),
    (topic.order_events_snapshot, changes_sql.ORDER_EVENTS_SNAPSHOT, ()),
    (topic.unparsed_order_events, changes_sql.UNPARSED_ORDER_EVENTS, ()),
    (exports.export_orders_csv, changes_sql.EXPORT_ORDERS_CSV, ()),
    (exports.compact_facts, changes_sql.COMPACT_FACTS, ()),
    (reviews.review_prompts, reviews_sql.REVIEW_PROMPTS, ()),
    (masked_with_a_salt, reviews_sql.mask_customers_sql("a secret"), ()),
]

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, drop):
    d = data_dir(folder)
    n, only_spark, only_sql = diff(job(spark, d), sql, d, drop)
    assert not only_spark and not only_sql, (n, only_spark[:3], only_sql[:3])
