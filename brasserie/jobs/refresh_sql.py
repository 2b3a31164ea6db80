"""DuckDB statement of the final table sizes after the scheduled refresh, used to test it."""

from __future__ import annotations

from brasserie.jobs.gold_sql import CUSTOMER_360, RESTAURANT_REVIEWS, SALES_SUMMARY
from brasserie.jobs.reviews_sql import REPLIES_CTE
from brasserie.jobs.silver_sql import DIM_CUSTOMERS, DIM_MENU_ITEMS, DIM_RESTAURANTS, ORDER_VERSIONS_CTE


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count"


TABLE_COUNTS = " UNION ALL ".join(
    [
        _count("bronze_orders", "SELECT * FROM order_events"),
        _count("fact_orders", "WITH" + ORDER_VERSIONS_CTE + "SELECT * FROM fact_orders"),
        _count("fact_order_items", "WITH" + ORDER_VERSIONS_CTE + "SELECT * FROM fact_order_items"),
        _count("fact_reviews", "WITH" + REPLIES_CTE + "SELECT * FROM fact_reviews"),
        _count("dim_restaurants", DIM_RESTAURANTS),
        _count("dim_customers", DIM_CUSTOMERS),
        _count("dim_menu_items", DIM_MENU_ITEMS),
        _count("sales_summary", SALES_SUMMARY),
        _count("restaurant_reviews", RESTAURANT_REVIEWS),
        _count("customer_360", CUSTOMER_360),
    ]
)
