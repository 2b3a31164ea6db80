"""DuckDB statements that state what the performance jobs return, used to test them."""

from __future__ import annotations

from brasserie.jobs.reviews_sql import FACT_REVIEWS
from brasserie.jobs.silver_sql import DIM_MENU_ITEMS, DIM_RESTAURANTS, FACT_ORDER_ITEMS, FACT_ORDERS, mean_half_up_sql
from brasserie.schemas import ISSUES

_ANY_ISSUE = " OR ".join(f"coalesce(issue_{x}, false)" for x in ISSUES)

RESTAURANT_PERFORMANCE = f"""
WITH o AS ({FACT_ORDERS}), r AS ({FACT_REVIEWS}), d AS ({DIM_RESTAURANTS}),
sold AS (SELECT restaurant_id, date_trunc('month', order_date)::DATE AS m, count(*) AS orders, sum(total_amount) AS revenue FROM o GROUP BY ALL),
rated AS (
  SELECT restaurant_id, date_trunc('month', review_timestamp)::DATE AS m, count(*) AS reviews,
    {mean_half_up_sql('sum(rating)', 'count(rating)', 12, 2)} AS avg_rating,
    count(*) FILTER (WHERE {_ANY_ISSUE}) / count(*)::DOUBLE AS issue_share
  FROM r WHERE restaurant_id IS NOT NULL AND review_timestamp IS NOT NULL GROUP BY ALL
),
x AS (
  SELECT restaurant_id, m, coalesce(orders, 0)::BIGINT AS orders, coalesce(revenue, 0)::DECIMAL(20,2) AS revenue,
    coalesce(reviews, 0)::BIGINT AS reviews, avg_rating, issue_share
  FROM sold FULL JOIN rated USING (restaurant_id, m)
)
SELECT x.restaurant_id, x.m AS month_start, d.name AS restaurant_name, x.orders, x.revenue,
  (x.revenue::DOUBLE - p.revenue::DOUBLE) / nullif(p.revenue::DOUBLE, 0) AS revenue_growth,
  (SELECT count(*) + 1 FROM x y WHERE y.m = x.m AND y.revenue > x.revenue)::INTEGER AS revenue_rank,
  x.reviews, x.avg_rating, x.issue_share
FROM x LEFT JOIN x p ON p.restaurant_id = x.restaurant_id AND p.m = x.m - INTERVAL 1 MONTH
LEFT JOIN d ON d.restaurant_id = x.restaurant_id AND d.__END_AT IS NULL
"""

PRICE_CHANGE_EFFECT = f"""
WITH d AS ({DIM_MENU_ITEMS}), i AS ({FACT_ORDER_ITEMS}), o AS ({FACT_ORDERS}),
v AS (SELECT *, lag(price) OVER (PARTITION BY restaurant_id, item_id ORDER BY __START_AT) AS old_price FROM d),
lines AS (SELECT * FROM i WHERE order_id IN (SELECT order_id FROM o)),
near AS (
  SELECT v.restaurant_id, v.item_id, v.__START_AT AS changed_at, old_price, price AS new_price, quantity, subtotal,
    order_timestamp < v.__START_AT AS early, order_timestamp >= v.__START_AT AS late
  FROM v LEFT JOIN lines l ON l.restaurant_id = v.restaurant_id AND l.item_id = v.item_id
    AND order_timestamp >= v.__START_AT - INTERVAL 28 DAY AND order_timestamp < v.__START_AT + INTERVAL 28 DAY
  WHERE price <> old_price
)
SELECT restaurant_id, item_id, changed_at, old_price, new_price,
  coalesce(sum(quantity) FILTER (WHERE early), 0)::BIGINT AS units_before, coalesce(sum(quantity) FILTER (WHERE late), 0)::BIGINT AS units_after,
  coalesce(sum(subtotal) FILTER (WHERE early), 0)::DECIMAL(20,2) AS revenue_before, coalesce(sum(subtotal) FILTER (WHERE late), 0)::DECIMAL(20,2) AS revenue_after
FROM near GROUP BY ALL
"""

DISH_COMPLAINTS = f"""
WITH r AS ({FACT_REVIEWS}), i AS ({FACT_ORDER_ITEMS}), d AS ({DIM_MENU_ITEMS}),
flags AS ({" UNION ALL ".join(f"SELECT review_id, order_id, '{x}' AS issue, coalesce(issue_{x}, false) AS flag FROM r" for x in ISSUES)}),
pairs AS (SELECT review_id, order_id, issue, bool_or(flag)::INTEGER AS flag FROM flags WHERE order_id IN (SELECT order_id FROM i) GROUP BY ALL),
usual AS (SELECT issue, sum(flag) / count(*)::DOUBLE AS usual FROM pairs GROUP BY issue),
dishes AS (SELECT DISTINCT order_id, item_id FROM i),
found AS (SELECT item_id, issue, count(*)::BIGINT AS reviews, sum(flag)::BIGINT AS complaints FROM pairs JOIN dishes USING (order_id) GROUP BY ALL)
SELECT item_id, issue, (SELECT min(name) FROM d WHERE d.item_id = found.item_id AND __END_AT IS NULL) AS item_name, reviews, complaints,
  complaints / reviews::DOUBLE AS complaint_share, complaints / reviews::DOUBLE / nullif(usual, 0) AS times_usual
FROM found JOIN usual USING (issue)
"""
