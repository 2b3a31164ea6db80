"""DuckDB statements that state what the gold jobs return, used to test them."""

from __future__ import annotations

from brasserie.jobs.reviews_sql import REPLIES_CTE
from brasserie.jobs.silver_sql import (
    DIM_CUSTOMERS_CTE,
    DIM_MENU_ITEMS_CTE,
    DIM_RESTAURANTS_CTE,
    ORDER_VERSIONS_CTE,
    mean_half_up_sql,
)

SALES_SUMMARY = (
    "WITH" + ORDER_VERSIONS_CTE + f"""
SELECT order_date, count(*)::BIGINT AS total_orders, CAST(sum(total_amount) AS DECIMAL(12,2)) AS total_revenue,
       {mean_half_up_sql('sum(total_amount)', 'count(*)', 10, 2)} AS avg_order_value,
       count(DISTINCT customer_id)::BIGINT AS unique_customers, count(DISTINCT restaurant_id)::BIGINT AS unique_restaurants,
       count(*) FILTER (WHERE order_type = 'dine_in')::BIGINT AS dine_in_orders,
       count(*) FILTER (WHERE order_type = 'takeaway')::BIGINT AS takeaway_orders,
       count(*) FILTER (WHERE order_type = 'delivery')::BIGINT AS delivery_orders
FROM fact_orders GROUP BY order_date
"""
)

RESTAURANT_REVIEWS = (
    "WITH" + REPLIES_CTE + "," + DIM_RESTAURANTS_CTE + f""",
stats AS (
  SELECT restaurant_id, count(*) AS total_reviews, sum(rating) AS rsum, count(rating) AS rn,
    count(*) FILTER (WHERE rating = 5) AS r5, count(*) FILTER (WHERE rating = 4) AS r4,
    count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 2) AS r2,
    count(*) FILTER (WHERE rating = 1) AS r1,
    count(*) FILTER (WHERE sentiment = 'positive') AS sp, count(*) FILTER (WHERE sentiment = 'neutral') AS sn,
    count(*) FILTER (WHERE sentiment = 'negative') AS sg
  FROM fact_reviews GROUP BY restaurant_id
)
SELECT d.restaurant_id, d.name AS restaurant_name, d.city,
  coalesce(total_reviews, 0)::BIGINT AS total_reviews,
  coalesce({mean_half_up_sql('rsum', 'rn', 3, 2)}, CAST(0 AS DECIMAL(3,2))) AS avg_rating,
  coalesce(r5, 0)::BIGINT AS rating_5_count, coalesce(r4, 0)::BIGINT AS rating_4_count,
  coalesce(r3, 0)::BIGINT AS rating_3_count, coalesce(r2, 0)::BIGINT AS rating_2_count,
  coalesce(r1, 0)::BIGINT AS rating_1_count,
  coalesce(sp, 0)::BIGINT AS sentiment_positive_count, coalesce(sn, 0)::BIGINT AS sentiment_neutral_count,
  coalesce(sg, 0)::BIGINT AS sentiment_negative_count
FROM dim_restaurants d LEFT JOIN stats s ON d.restaurant_id = s.restaurant_id
WHERE d.__END_AT IS NULL
"""
)

CUSTOMER_360 = (
    "WITH"
    + ORDER_VERSIONS_CTE
    + ","
    + REPLIES_CTE
    + ","
    + DIM_RESTAURANTS_CTE
    + ","
    + DIM_CUSTOMERS_CTE
    + ","
    + DIM_MENU_ITEMS_CTE
    + f""",
sales AS (
  SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS spend, max(order_date) AS last_order_date
  FROM fact_orders GROUP BY customer_id
),
visits AS (
  SELECT v.customer_id, r.name AS rname, v.n FROM
    (SELECT customer_id, restaurant_id, count(*) AS n FROM fact_orders GROUP BY ALL) v
    LEFT JOIN (SELECT restaurant_id, name FROM dim_restaurants WHERE __END_AT IS NULL) r ON v.restaurant_id = r.restaurant_id
),
fav_r AS (
  SELECT customer_id, rname AS favorite_restaurant FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, rname ASC NULLS FIRST) AS k FROM visits
  ) WHERE k = 1
),
item_names AS (
  SELECT item_id, min(name) AS iname FROM dim_menu_items WHERE __END_AT IS NULL GROUP BY item_id
),
units AS (
  SELECT o.customer_id, i.item_id, sum(i.quantity) AS u
  FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id GROUP BY ALL
),
fav_i AS (
  SELECT customer_id, iname AS favorite_item FROM (
    SELECT u.*, n.iname, row_number() OVER (PARTITION BY customer_id ORDER BY u DESC, iname ASC NULLS FIRST) AS k
    FROM units u LEFT JOIN item_names n ON u.item_id = n.item_id
  ) WHERE k = 1
),
rat AS (
  SELECT customer_id, sum(rating) AS rsum, count(rating) AS rn, count(DISTINCT review_id) AS total_reviews
  FROM fact_reviews GROUP BY customer_id
)
SELECT c.customer_id, c.name AS customer_name, c.email, c.city,
  CASE WHEN s.total_orders IS NULL THEN NULL WHEN s.spend >= 50000 THEN 'VIP' ELSE 'Standard' END AS loyalty_tier,
  c.join_date,
  coalesce(s.total_orders, 0)::BIGINT AS total_orders,
  CAST(coalesce(s.spend, 0) AS DECIMAL(12,2)) AS lifetime_spend,
  coalesce({mean_half_up_sql('s.spend', 's.total_orders', 10, 2)}, CAST(0 AS DECIMAL(10,2))) AS avg_order_value,
  s.last_order_date, fav_r.favorite_restaurant, fav_i.favorite_item,
  coalesce({mean_half_up_sql('rat.rsum', 'rat.rn', 3, 2)}, CAST(0 AS DECIMAL(3,2))) AS avg_rating_given,
  coalesce(rat.total_reviews, 0)::BIGINT AS total_reviews,
  coalesce(DATE '2026-01-01' - s.last_order_date >= 90, false) AS is_at_risk
FROM dim_customers c
LEFT JOIN sales s ON c.customer_id = s.customer_id
LEFT JOIN fav_r ON c.customer_id = fav_r.customer_id
LEFT JOIN fav_i ON c.customer_id = fav_i.customer_id
LEFT JOIN rat ON c.customer_id = rat.customer_id
WHERE c.__END_AT IS NULL
"""
)
