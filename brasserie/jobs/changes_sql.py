"""DuckDB statements that state what the change-data, topic and export jobs return."""

from __future__ import annotations

from brasserie.jobs.silver_sql import ORDER_VERSIONS_CTE

_CUSTOMERS = """
cust AS (SELECT * EXCLUDE (last_updated), timezone('UTC', last_updated) AS last_updated FROM customers)
"""

CHANGED_ROWS_SINCE = (
    "WITH" + _CUSTOMERS + """,
touched AS (SELECT DISTINCT customer_id FROM cust WHERE last_updated > TIMESTAMP '2025-01-01 00:00:00'),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC, name DESC NULLS LAST,
      email DESC NULLS LAST, phone DESC NULLS LAST, city DESC NULLS LAST, join_date DESC NULLS LAST) AS rn
    FROM cust WHERE last_updated IS NOT NULL AND customer_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT customer_id, name, email, phone, city, join_date, last_updated AS change_version
FROM latest WHERE customer_id IN (SELECT customer_id FROM touched)
"""
)


def _snapshot(name: str, at: str) -> str:
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC, name DESC NULLS LAST,
      email DESC NULLS LAST, phone DESC NULLS LAST, city DESC NULLS LAST, join_date DESC NULLS LAST) AS rn
    FROM cust WHERE last_updated <= TIMESTAMP '{at}' AND customer_id IS NOT NULL
  ) WHERE rn = 1
)"""


CUSTOMER_CHANGE_FEED = (
    "WITH"
    + _CUSTOMERS
    + ","
    + _snapshot("b", "2024-12-31 23:59:59")
    + ","
    + _snapshot("a", "2025-12-31 23:59:59")
    + """
SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
  CASE WHEN b.customer_id IS NULL THEN 'insert' WHEN a.customer_id IS NULL THEN 'delete' ELSE 'update' END AS change,
  b.name AS old_name, a.name AS new_name, b.email AS old_email, a.email AS new_email,
  b.phone AS old_phone, a.phone AS new_phone, b.city AS old_city, a.city AS new_city
FROM b FULL OUTER JOIN a ON b.customer_id = a.customer_id
WHERE b.customer_id IS NULL OR a.customer_id IS NULL
   OR b.name IS DISTINCT FROM a.name OR b.email IS DISTINCT FROM a.email
   OR b.phone IS DISTINCT FROM a.phone OR b.city IS DISTINCT FROM a.city
"""
)

MENU_PRICE_AMENDMENT = """
WITH m AS (SELECT * EXCLUDE (last_updated), timezone('UTC', last_updated) AS last_updated FROM menu_items),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id, item_id ORDER BY last_updated DESC, price DESC NULLS LAST,
      name DESC NULLS LAST, category DESC NULLS LAST, ingredients DESC NULLS LAST, is_vegetarian DESC NULLS LAST,
      spice_level DESC NULLS LAST) AS rn
    FROM m WHERE last_updated IS NOT NULL AND restaurant_id IS NOT NULL AND item_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT restaurant_id, item_id, name, category, CAST(round(price * CAST(1.05 AS DECIMAL(10,4)), 2) AS DECIMAL(10,2)) AS price,
       ingredients, is_vegetarian, spice_level, TIMESTAMP '2026-01-01 00:00:00' AS last_updated
FROM cur WHERE category = 'Beverage'
"""

_ORDERS = """
o AS (
  SELECT order_id, timezone('UTC', order_timestamp) AS order_timestamp, restaurant_id, customer_id, order_type, items,
         total_amount, payment_method, order_status, timezone('UTC', last_updated) AS last_updated
  FROM historical_orders
)"""

INCREMENTAL_EXTRACT = (
    "WITH" + _ORDERS + """,
inc AS (
  SELECT * FROM o WHERE last_updated >= TIMESTAMP '2025-06-01 00:00:00'
  EXCEPT ALL
  SELECT * FROM o WHERE last_updated = TIMESTAMP '2025-06-01 00:00:00'
)
SELECT *, (SELECT max(last_updated) FROM o) AS next_mark FROM inc
"""
)

EXPORT_ORDERS_CSV = "WITH" + _ORDERS + " SELECT * FROM o"

ORDER_EVENTS_SNAPSHOT = """
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", decode(key) AS key_text, decode(value) AS value_text
FROM order_events
"""

UNPARSED_ORDER_EVENTS = r"""
WITH m AS (
  SELECT topic, "partition", "offset", decode(value) AS value_text, try(json(decode(value))) AS j FROM order_events
),
r AS (
  SELECT topic, "partition", "offset", value_text,
    CASE
      WHEN value_text IS NULL THEN 'null_value'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed_json'
      WHEN j->>'$.order_id' IS NULL THEN 'missing_order_id'
      WHEN (j->>'$.order_timestamp' IS NOT NULL AND try_cast(j->>'$.order_timestamp' AS TIMESTAMPTZ) IS NULL)
        OR (j->>'$.last_updated' IS NOT NULL AND try_cast(j->>'$.last_updated' AS TIMESTAMPTZ) IS NULL) THEN 'bad_timestamp'
    END AS reason
  FROM m
)
SELECT topic, "partition", "offset", reason, value_text FROM r WHERE reason IS NOT NULL
"""

COMPACT_FACTS = (
    "WITH" + ORDER_VERSIONS_CTE + """
SELECT order_id, order_date, restaurant_id, customer_id, total_amount, order_status, last_updated FROM fact_orders
"""
)

BRONZE_KEYED_COPIES = (
    "WITH" + _ORDERS + """
SELECT order_id, order_timestamp, restaurant_id, customer_id, order_type, items, total_amount, payment_method,
       order_status, last_updated
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC, order_timestamp DESC NULLS LAST,
    restaurant_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_type DESC NULLS LAST, items DESC NULLS LAST,
    total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
  FROM o WHERE order_id IS NOT NULL AND last_updated IS NOT NULL
) WHERE rn = 1
"""
)

ORDER_EVENTS_BRONZE = """
WITH m AS (SELECT try(json(decode(value))) AS j FROM order_events),
o AS (SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM m)
SELECT j->>'$.order_id' AS order_id,
       timezone('UTC', try_cast(j->>'$.order_timestamp' AS TIMESTAMPTZ)) AS order_timestamp,
       j->>'$.restaurant_id' AS restaurant_id, j->>'$.customer_id' AS customer_id, j->>'$.order_type' AS order_type,
       CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN
         list_transform(CAST(json_extract(j, '$.items[*]') AS JSON[]), lambda x: {
           'item_id': x->>'$.item_id', 'name': x->>'$.name', 'category': x->>'$.category',
           'quantity': try_cast(x->>'$.quantity' AS INTEGER),
           'unit_price': try_cast(x->>'$.unit_price' AS DOUBLE),
           'subtotal': try_cast(x->>'$.subtotal' AS DOUBLE)})
       END AS items,
       try_cast(j->>'$.total_amount' AS DOUBLE) AS total_amount,
       j->>'$.payment_method' AS payment_method, j->>'$.order_status' AS order_status,
       timezone('UTC', try_cast(j->>'$.last_updated' AS TIMESTAMPTZ)) AS last_updated
FROM o
"""
