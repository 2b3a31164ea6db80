"""DuckDB statement of what the basket job returns."""

from brasserie.jobs.silver_sql import FACT_ORDER_ITEMS, FACT_ORDERS

DISHES_BOUGHT_TOGETHER = f"""
WITH orders AS ({FACT_ORDERS}), items AS ({FACT_ORDER_ITEMS}),
lines AS (SELECT DISTINCT order_id, item_id FROM items WHERE order_id IN (SELECT order_id FROM orders)),
n AS (SELECT item_id, count(*) AS n FROM lines GROUP BY item_id)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_together, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
    count(*)::double * (SELECT count(DISTINCT order_id) FROM lines) / (any_value(x.n)::double * any_value(y.n)) AS lift
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.item_id < b.item_id
JOIN n x ON x.item_id = a.item_id JOIN n y ON y.item_id = b.item_id
GROUP BY a.item_id, b.item_id
"""
