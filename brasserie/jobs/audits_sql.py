"""DuckDB statements that state what the audit jobs return, used to test them."""

from __future__ import annotations


def _conflicts(table: str, keys: str, key_text: str) -> str:
    null_test = " OR ".join(f"{k} IS NULL" for k in keys.split(", "))
    return f"""
SELECT '{table}' AS table_name, 'null_key' AS issue, CAST(NULL AS VARCHAR) AS key_value, count(*)::BIGINT AS row_count
FROM {table} WHERE {null_test} HAVING count(*) > 0
UNION ALL
SELECT '{table}', 'conflicting_versions', {key_text}, sum(n)::BIGINT FROM (
  SELECT {keys}, last_updated, count(*) AS n FROM (SELECT DISTINCT * FROM {table} WHERE NOT ({null_test}))
  GROUP BY ALL HAVING count(*) > 1
) GROUP BY {keys}
"""


KEY_VIOLATIONS = " UNION ALL ".join(
    [
        _conflicts("restaurants", "restaurant_id", "restaurant_id"),
        _conflicts("customers", "customer_id", "customer_id"),
        _conflicts("menu_items", "restaurant_id, item_id", "restaurant_id || '|' || item_id"),
        _conflicts("historical_orders", "order_id", "order_id"),
        _conflicts("reviews", "review_id", "review_id"),
        """
SELECT 'reviews', 'many_reviews_per_order', order_id, count(DISTINCT review_id)::BIGINT FROM reviews
WHERE order_id IS NOT NULL AND review_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT review_id) > 1
""",
    ]
)


def _orphans(child: str, column: str, parent: str, parent_column: str) -> str:
    return f"""
SELECT '{child}.{column}' AS relation, {column} AS missing_value, count(*)::BIGINT AS row_count FROM {child}
WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL)
GROUP BY {column}
"""


ORPHAN_REFERENCES = " UNION ALL ".join(
    [
        _orphans("menu_items", "restaurant_id", "restaurants", "restaurant_id"),
        _orphans("historical_orders", "restaurant_id", "restaurants", "restaurant_id"),
        _orphans("historical_orders", "customer_id", "customers", "customer_id"),
        _orphans("reviews", "order_id", "historical_orders", "order_id"),
        _orphans("reviews", "customer_id", "customers", "customer_id"),
        _orphans("reviews", "restaurant_id", "restaurants", "restaurant_id"),
    ]
)

DOMAIN_VIOLATIONS = """
SELECT 'spice_level' AS check_name, count(*) FILTER (WHERE NOT coalesce(spice_level IN ('None', 'Mild', 'Medium', 'Hot'), true))::BIGINT AS violations, count(*)::BIGINT AS evaluated FROM menu_items
UNION ALL
SELECT 'order_type', count(*) FILTER (WHERE NOT coalesce(order_type IN ('dine_in', 'takeaway', 'delivery'), true))::BIGINT, count(*)::BIGINT FROM historical_orders
UNION ALL
SELECT 'order_status', count(*) FILTER (WHERE NOT coalesce(order_status IN ('received', 'preparing', 'ready', 'delivered', 'completed'), true))::BIGINT, count(*)::BIGINT FROM historical_orders
UNION ALL
SELECT 'rating', count(*) FILTER (WHERE NOT coalesce(rating BETWEEN 1 AND 5, true))::BIGINT, count(*)::BIGINT FROM reviews
"""

LOAD_PROFILE = """
SELECT 'historical_orders' AS table_name, count(*)::BIGINT AS row_count, timezone('UTC', min(order_timestamp)) AS min_time,
       timezone('UTC', max(order_timestamp)) AS max_time, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount FROM historical_orders
UNION ALL
SELECT 'order_events', count(*)::BIGINT, timezone('UTC', min("timestamp")), timezone('UTC', max("timestamp")), CAST(NULL AS DECIMAL(20,2)) FROM order_events
UNION ALL
SELECT 'reviews', count(*)::BIGINT, timezone('UTC', min(review_timestamp)), timezone('UTC', max(review_timestamp)), CAST(NULL AS DECIMAL(20,2)) FROM reviews
"""

RATING_VALUE_COUNTS = "SELECT rating, count(*)::BIGINT AS n FROM reviews GROUP BY rating"

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS record_count FROM {t}"
    for t in ("restaurants", "menu_items", "customers", "historical_orders", "order_events", "reviews", "review_replies")
)
