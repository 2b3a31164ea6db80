"""DuckDB statements that state what the dashboard jobs return, used to test them."""

from __future__ import annotations

from brasserie.jobs.reviews_sql import REPLIES_CTE
from brasserie.jobs.silver_sql import (
    DIM_CUSTOMERS_CTE,
    DIM_MENU_ITEMS_CTE,
    DIM_RESTAURANTS_CTE,
    ORDER_VERSIONS_CTE,
    UNIFIED_ORDER_VERSIONS,
    mean_half_up_sql,
)

_CHART = "order_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'"
_KPI = "order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"

SALES_KPIS = (
    "WITH" + ORDER_VERSIONS_CTE + f""",
f AS (SELECT * FROM fact_orders WHERE {_KPI}),
g AS (
  SELECT count(*) AS n, sum(total_amount) AS rev,
         count(DISTINCT CASE WHEN DATE '2025-12-31' - order_date < 90 THEN customer_id END) AS active,
         count(DISTINCT customer_id) AS uniq
  FROM f
)
SELECT n::BIGINT AS total_orders, CAST(coalesce(rev, 0) AS DECIMAL(20,2)) AS total_revenue, active::BIGINT AS active_customers,
       {mean_half_up_sql('rev', 'n', 20, 2)} AS average_order_value, uniq::BIGINT AS unique_customers
FROM g
"""
)

DAILY_SALES = (
    "WITH" + ORDER_VERSIONS_CTE + f"""
SELECT order_date, CAST(sum(total_amount) AS DECIMAL(12,2)) AS total_revenue, count(*)::BIGINT AS total_orders
FROM fact_orders WHERE {_KPI} GROUP BY order_date
"""
)

_ACCEPTED_LINES = f"""
acc AS (
  SELECT * FROM fact_order_items WHERE order_id IN (SELECT order_id FROM fact_orders) AND {_CHART}
)"""

BEST_SELLERS = (
    "WITH" + ORDER_VERSIONS_CTE + "," + DIM_MENU_ITEMS_CTE + "," + _ACCEPTED_LINES + """,
per_item AS (
  SELECT item_id, sum(quantity)::BIGINT AS units, CAST(sum(subtotal) AS DECIMAL(20,2)) AS revenue FROM acc GROUP BY item_id
),
names AS (SELECT item_id, min(name) AS item_name FROM dim_menu_items WHERE __END_AT IS NULL GROUP BY item_id),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY units DESC, revenue DESC, p.item_id ASC) AS INTEGER) AS rank, p.item_id, n.item_name, units, revenue
  FROM per_item p LEFT JOIN names n ON p.item_id = n.item_id
)
SELECT * FROM ranked WHERE rank <= 10
"""
)

ORDERS_BY_WEEKDAY = (
    "WITH" + ORDER_VERSIONS_CTE + f"""
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday_number, dayname(order_date) AS day_of_week, count(*)::BIGINT AS orders
FROM fact_orders WHERE {_CHART} GROUP BY ALL
"""
)

PEAK_HOURS = (
    "WITH" + ORDER_VERSIONS_CTE + f"""
SELECT day_of_week, order_hour, count(*)::BIGINT AS orders FROM fact_orders WHERE {_CHART} GROUP BY ALL
"""
)

REVENUE_BY_ORDER_TYPE = (
    "WITH" + ORDER_VERSIONS_CTE + f"""
SELECT order_type, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, count(*)::BIGINT AS orders
FROM fact_orders WHERE {_CHART} GROUP BY ALL
"""
)

REVENUE_BY_CATEGORY = (
    "WITH" + ORDER_VERSIONS_CTE + "," + DIM_MENU_ITEMS_CTE + "," + _ACCEPTED_LINES + """
SELECT m.category, CAST(sum(a.subtotal) AS DECIMAL(20,2)) AS revenue, sum(a.quantity)::BIGINT AS units
FROM acc a LEFT JOIN (SELECT * FROM dim_menu_items WHERE __END_AT IS NULL) m
  ON a.restaurant_id = m.restaurant_id AND a.item_id = m.item_id
GROUP BY m.category
"""
)

REVIEW_VOLUME = (
    "WITH" + REPLIES_CTE + """
SELECT CAST(date_trunc('month', review_timestamp) AS DATE) AS period_start, count(*)::BIGINT AS reviews
FROM fact_reviews GROUP BY 1
"""
)

SENTIMENT_TREND = (
    "WITH" + REPLIES_CTE + """
SELECT CAST(date_trunc('month', review_timestamp) AS DATE) AS period_start,
  count(*) FILTER (WHERE sentiment = 'positive')::BIGINT AS positive,
  count(*) FILTER (WHERE sentiment = 'neutral')::BIGINT AS neutral,
  count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS negative
FROM fact_reviews GROUP BY 1
"""
)

REVIEW_KPIS = (
    "WITH" + REPLIES_CTE + f"""
SELECT count(*)::BIGINT AS total_reviews, {mean_half_up_sql('sum(rating)', 'count(rating)', 4, 2)} AS average_rating,
  count(*) FILTER (WHERE sentiment = 'positive')::BIGINT AS positive_reviews,
  count(*) FILTER (WHERE sentiment = 'neutral')::BIGINT AS neutral_reviews,
  count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS negative_reviews
FROM fact_reviews
"""
)

RATING_DISTRIBUTION = (
    "WITH" + REPLIES_CTE + """,
c AS (SELECT rating, count(*) AS n FROM fact_reviews GROUP BY rating),
s AS (SELECT CAST(r AS INTEGER) AS rating FROM range(1, 6) t(r))
SELECT coalesce(s.rating, c.rating) AS rating, coalesce(c.n, 0)::BIGINT AS reviews
FROM s FULL OUTER JOIN c ON s.rating = c.rating
"""
)

ISSUE_COUNTS = (
    "WITH" + REPLIES_CTE + """,
t AS (
  SELECT count(*) FILTER (WHERE issue_delivery) AS delivery, count(*) FILTER (WHERE issue_food_quality) AS food_quality,
         count(*) FILTER (WHERE issue_pricing) AS pricing, count(*) FILTER (WHERE issue_portion_size) AS portion_size
  FROM fact_reviews
)
SELECT issue, reviews::BIGINT AS reviews FROM t UNPIVOT (reviews FOR issue IN (delivery, food_quality, pricing, portion_size))
"""
)

RECENT_REVIEWS = (
    "WITH" + REPLIES_CTE + """,
d AS (SELECT DISTINCT * EXCLUDE (analysis_json) FROM fact_reviews WHERE sentiment = 'negative'),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY review_timestamp DESC NULLS LAST, review_id ASC, review_text ASC NULLS FIRST) AS INTEGER) AS rank,
         review_id, restaurant_id, rating, review_timestamp, review_text
  FROM d
)
SELECT * FROM r WHERE rank <= 20
"""
)

REVIEWS_FOR_RESTAURANT = (
    "WITH" + REPLIES_CTE + "," + DIM_RESTAURANTS_CTE + """,
cur AS (SELECT * FROM dim_restaurants WHERE __END_AT IS NULL),
pick AS (SELECT name FROM cur ORDER BY restaurant_id LIMIT 1)
SELECT review_id, restaurant_id, rating, sentiment, review_timestamp FROM fact_reviews
WHERE restaurant_id IN (SELECT restaurant_id FROM cur WHERE name = (SELECT name FROM pick))
"""
)

ORDER_PREVIEW = (
    "WITH" + ORDER_VERSIONS_CTE + """,
r AS (
  SELECT CAST(row_number() OVER (ORDER BY last_updated DESC NULLS LAST, order_id ASC) AS INTEGER) AS rank,
         order_id, last_updated, order_status, total_amount
  FROM fact_orders
)
SELECT * FROM r WHERE rank <= 5
"""
)

ORDER_DETAIL = (
    "WITH" + ORDER_VERSIONS_CTE + """
SELECT order_id, item_id, quantity, unit_price, subtotal, last_updated FROM fact_order_items
WHERE order_id = (SELECT min(order_id) FROM fact_order_items)
"""
)

NEST_ORDER_LINES = (
    "WITH" + ORDER_VERSIONS_CTE + """
SELECT order_id,
  list_sort(list(struct_pack(item_id := item_id, quantity := quantity, unit_price := unit_price, subtotal := subtotal))) AS lines,
  CAST(count(*) AS INTEGER) AS line_count, CAST(sum(subtotal) AS DECIMAL(12,2)) AS lines_total
FROM fact_order_items GROUP BY order_id
"""
)

REVIEW_DISH_LIST = """
WITH h AS (
  SELECT order_id, items FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC, items DESC NULLS LAST) AS rn
    FROM historical_orders WHERE last_updated IS NOT NULL AND order_id IS NOT NULL
  ) WHERE rn = 1
),
p AS (
  SELECT order_id, try(from_json(items, '[{"item_id":"VARCHAR","name":"VARCHAR","category":"VARCHAR","quantity":"INTEGER","unit_price":"DECIMAL(10,2)","subtotal":"DECIMAL(10,2)"}]')) AS lines
  FROM h
),
n AS (
  SELECT order_id, list_filter(list_transform(lines, lambda x: x.name), lambda x: x IS NOT NULL) AS names
  FROM p WHERE len(lines) > 0
)
SELECT order_id,
  CASE WHEN len(names) = 1 THEN names[1]
       WHEN len(names) = 2 THEN names[1] || ' and ' || names[2]
       WHEN len(names) >= 3 THEN array_to_string(names[1:len(names) - 1], ', ') || ', and ' || names[len(names)]
  END AS dishes
FROM n
"""

RESTAURANT_CITY = (
    "WITH" + DIM_RESTAURANTS_CTE + """,
now AS (SELECT * FROM dim_restaurants WHERE __END_AT IS NULL)
SELECT restaurant_id, name AS restaurant_name, city FROM now
WHERE name = (SELECT name FROM now ORDER BY restaurant_id LIMIT 1)
"""
)


def _valid(dim: str) -> str:
    return f"{dim}.__START_AT <= l.order_timestamp AND ({dim}.__END_AT IS NULL OR {dim}.__END_AT > l.order_timestamp)"


ORDER_LINES_AS_SOLD = (
    "WITH" + ",".join([ORDER_VERSIONS_CTE, DIM_RESTAURANTS_CTE, DIM_CUSTOMERS_CTE, DIM_MENU_ITEMS_CTE]) + f"""
SELECT l.order_id, l.item_id, l.order_timestamp, l.restaurant_id, r.name AS restaurant_name, o.customer_id, c.city AS customer_city,
       m.category, m.price AS list_price, l.unit_price, l.quantity, l.subtotal
FROM fact_order_items l JOIN fact_orders o ON l.order_id = o.order_id
LEFT JOIN dim_restaurants r ON r.restaurant_id = l.restaurant_id AND {_valid('r')}
LEFT JOIN dim_customers c ON c.customer_id = o.customer_id AND {_valid('c')}
LEFT JOIN dim_menu_items m ON m.restaurant_id = l.restaurant_id AND m.item_id = l.item_id AND {_valid('m')}
"""
)

_STATUSES = ("received", "preparing", "ready", "delivered", "completed")
ORDER_LIFECYCLE = f"""
WITH v AS ({UNIFIED_ORDER_VERSIONS}),
o AS (
  SELECT order_id, min(restaurant_id) AS restaurant_id, min(order_timestamp) AS ordered_at,
         {', '.join(f"min(last_updated) FILTER (lower(order_status) = '{s}') AS {s}_at" for s in _STATUSES)}
  FROM v WHERE order_id IS NOT NULL AND last_updated IS NOT NULL GROUP BY order_id
)
SELECT *, (epoch_us(least(delivered_at, completed_at)) - epoch_us(ordered_at)) / 60e6 AS minutes_to_finish FROM o
"""

CUSTOMER_COHORTS = (
    "WITH" + ORDER_VERSIONS_CTE + """,
firsts AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM fact_orders GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT f.cohort_month, date_diff('month', f.cohort_month, o.order_date)::INTEGER AS months_since,
       count(DISTINCT o.customer_id) AS active_customers, any_value(s.cohort_size) AS cohort_size,
       count(DISTINCT o.customer_id) / any_value(s.cohort_size) AS retention, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS revenue
FROM fact_orders o JOIN firsts f ON o.customer_id = f.customer_id JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
"""
)
