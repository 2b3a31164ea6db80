"""DuckDB statements that state what the silver jobs return, used to test them.

Tables are read as views named after the inputs. Times are shown as UTC wall-clock
timestamps so that they compare equal to Spark's session-zone values.
"""

from __future__ import annotations

# Order versions of both feeds in one layout (a CTE body reused by several statements).
ORDER_VERSIONS_CTE = """
hist AS (
  SELECT 'historical' AS source, order_id, timezone('UTC', order_timestamp) AS order_timestamp,
         restaurant_id, customer_id, order_type, total_amount, payment_method, order_status,
         timezone('UTC', last_updated) AS last_updated,
         try(from_json(items, '[{"item_id":"VARCHAR","name":"VARCHAR","category":"VARCHAR","quantity":"INTEGER","unit_price":"DECIMAL(10,2)","subtotal":"DECIMAL(10,2)"}]')) AS items
  FROM historical_orders
),
msg AS (
  SELECT try(json(decode(value))) AS j FROM order_events
),
ev AS (
  SELECT 'event' AS source,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j
  FROM msg
),
live AS (
  SELECT source,
         j->>'$.order_id' AS order_id,
         timezone('UTC', try_cast(j->>'$.order_timestamp' AS TIMESTAMPTZ)) AS order_timestamp,
         j->>'$.restaurant_id' AS restaurant_id,
         j->>'$.customer_id' AS customer_id,
         j->>'$.order_type' AS order_type,
         try_cast(j->>'$.total_amount' AS DECIMAL(10,2)) AS total_amount,
         j->>'$.payment_method' AS payment_method,
         j->>'$.order_status' AS order_status,
         timezone('UTC', try_cast(j->>'$.last_updated' AS TIMESTAMPTZ)) AS last_updated,
         CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN
           list_transform(CAST(json_extract(j, '$.items[*]') AS JSON[]), lambda x: {
             'item_id': x->>'$.item_id', 'name': x->>'$.name', 'category': x->>'$.category',
             'quantity': try_cast(x->>'$.quantity' AS INTEGER),
             'unit_price': try_cast(x->>'$.unit_price' AS DECIMAL(10,2)),
             'subtotal': try_cast(x->>'$.subtotal' AS DECIMAL(10,2))})
         END AS items
  FROM ev
),
versions AS (
  SELECT *, CAST(len(items) AS INTEGER) AS items_count,
         CAST(order_timestamp AS DATE) AS order_date,
         CAST(hour(order_timestamp) AS INTEGER) AS order_hour,
         dayname(order_timestamp) AS day_of_week,
         coalesce(isodow(order_timestamp) IN (6, 7), false) AS is_weekend
  FROM (SELECT * FROM hist UNION ALL SELECT * FROM live)
),
checked AS (
  SELECT *,
    coalesce(order_id IS NOT NULL, false) AS valid_order_id,
    coalesce(last_updated IS NOT NULL, false) AS valid_last_updated,
    coalesce(order_timestamp IS NOT NULL, false) AS valid_order_timestamp,
    coalesce(customer_id IS NOT NULL, false) AS valid_customer_id,
    coalesce(restaurant_id IS NOT NULL, false) AS valid_restaurant_id,
    coalesce(items_count > 0, false) AS valid_item_count,
    coalesce(lower(order_status) IN ('completed','pending','ready','delivered','preparing','confirmed'), false) AS valid_order_status,
    coalesce(lower(payment_method) IN ('cash','card','wallet'), false) AS valid_payment_method,
    coalesce(total_amount > 0, false) AS valid_amount
  FROM versions
),
valid AS (
  SELECT * FROM checked
  WHERE valid_order_id AND valid_last_updated AND valid_order_timestamp AND valid_customer_id
    AND valid_restaurant_id AND valid_item_count AND valid_order_status AND valid_payment_method AND valid_amount
),
fact_orders AS (
  SELECT order_id, order_timestamp, restaurant_id, customer_id, order_type, total_amount, payment_method,
         order_status, last_updated, items_count, order_date, order_hour, day_of_week, is_weekend
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC,
           (source = 'event') DESC, order_timestamp DESC NULLS LAST, restaurant_id DESC NULLS LAST,
           customer_id DESC NULLS LAST, order_type DESC NULLS LAST, total_amount DESC NULLS LAST,
           payment_method DESC NULLS LAST, order_status DESC NULLS LAST, items_count DESC NULLS LAST) AS rn
    FROM valid) WHERE rn = 1
),
lines AS (
  SELECT source, order_id, l.item_id AS item_id, restaurant_id, order_timestamp, order_date,
         l.quantity AS quantity, l.unit_price AS unit_price, l.subtotal AS subtotal, last_updated
  FROM (SELECT *, unnest(items) AS l FROM versions WHERE len(items) > 0)
),
valid_lines AS (
  SELECT * FROM lines
  WHERE order_id IS NOT NULL AND item_id IS NOT NULL AND last_updated IS NOT NULL
    AND order_timestamp IS NOT NULL AND restaurant_id IS NOT NULL
    AND coalesce(quantity > 0, false) AND coalesce(unit_price > 0, false) AND coalesce(subtotal > 0, false)
),
fact_order_items AS (
  SELECT order_id, item_id, restaurant_id, order_timestamp, order_date, quantity, unit_price, subtotal, last_updated
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, item_id ORDER BY last_updated DESC,
           (source = 'event') DESC, quantity DESC, unit_price DESC, subtotal DESC,
           restaurant_id DESC NULLS LAST, order_timestamp DESC NULLS LAST) AS rn
    FROM valid_lines) WHERE rn = 1
)
"""

UNIFIED_ORDER_VERSIONS = (
    "WITH" + ORDER_VERSIONS_CTE + """
SELECT source, order_id, order_timestamp, restaurant_id, customer_id, order_type, total_amount,
       payment_method, order_status, last_updated, items_count, order_date, order_hour, day_of_week, is_weekend
FROM versions
"""
)

ORDER_RULE_REPORT = (
    "WITH" + ORDER_VERSIONS_CTE + """,
tot AS (
  SELECT count(*) AS evaluated,
         count(*) FILTER (WHERE valid_order_id AND valid_last_updated AND valid_order_timestamp AND valid_customer_id
           AND valid_restaurant_id AND valid_item_count AND valid_order_status AND valid_payment_method AND valid_amount) AS passed_all,
         count(*) FILTER (WHERE NOT valid_order_id) AS valid_order_id,
         count(*) FILTER (WHERE NOT valid_last_updated) AS valid_last_updated,
         count(*) FILTER (WHERE NOT valid_order_timestamp) AS valid_order_timestamp,
         count(*) FILTER (WHERE NOT valid_customer_id) AS valid_customer_id,
         count(*) FILTER (WHERE NOT valid_restaurant_id) AS valid_restaurant_id,
         count(*) FILTER (WHERE NOT valid_item_count) AS valid_item_count,
         count(*) FILTER (WHERE NOT valid_order_status) AS valid_order_status,
         count(*) FILTER (WHERE NOT valid_payment_method) AS valid_payment_method,
         count(*) FILTER (WHERE NOT valid_amount) AS valid_amount
  FROM checked
)
SELECT rule, CAST(failed AS BIGINT) AS failed, CAST(evaluated AS BIGINT) AS evaluated, CAST(passed_all AS BIGINT) AS passed_all
FROM tot UNPIVOT (failed FOR rule IN (valid_order_id, valid_last_updated, valid_order_timestamp, valid_customer_id,
  valid_restaurant_id, valid_item_count, valid_order_status, valid_payment_method, valid_amount))
"""
)

# Fact rows without the run-time stamp, which no statement can reproduce.
FACT_ORDERS = "WITH" + ORDER_VERSIONS_CTE + "SELECT * FROM fact_orders"

ORDER_LINES = "WITH" + ORDER_VERSIONS_CTE + "SELECT * FROM lines"

ORDER_LINES_PRICED = (
    "WITH" + ORDER_VERSIONS_CTE + """
SELECT source, order_id, item_id, restaurant_id, order_timestamp, order_date, quantity, unit_price,
       try_cast(unit_price * quantity AS DECIMAL(10,2)) AS subtotal, last_updated
FROM lines
"""
)

ITEM_RULE_REPORT = (
    "WITH" + ORDER_VERSIONS_CTE + """,
c AS (
  SELECT order_id IS NOT NULL AS valid_order_id, item_id IS NOT NULL AS valid_item_id,
         last_updated IS NOT NULL AS valid_last_updated, order_timestamp IS NOT NULL AS valid_order_timestamp,
         restaurant_id IS NOT NULL AS valid_restaurant_id, coalesce(quantity > 0, false) AS valid_quantity,
         coalesce(unit_price > 0, false) AS valid_unit_price, coalesce(subtotal > 0, false) AS valid_subtotal
  FROM lines
),
tot AS (
  SELECT count(*) AS evaluated,
         count(*) FILTER (WHERE valid_order_id AND valid_item_id AND valid_last_updated AND valid_order_timestamp
           AND valid_restaurant_id AND valid_quantity AND valid_unit_price AND valid_subtotal) AS passed_all,
         count(*) FILTER (WHERE NOT valid_order_id) AS valid_order_id,
         count(*) FILTER (WHERE NOT valid_item_id) AS valid_item_id,
         count(*) FILTER (WHERE NOT valid_last_updated) AS valid_last_updated,
         count(*) FILTER (WHERE NOT valid_order_timestamp) AS valid_order_timestamp,
         count(*) FILTER (WHERE NOT valid_restaurant_id) AS valid_restaurant_id,
         count(*) FILTER (WHERE NOT valid_quantity) AS valid_quantity,
         count(*) FILTER (WHERE NOT valid_unit_price) AS valid_unit_price,
         count(*) FILTER (WHERE NOT valid_subtotal) AS valid_subtotal
  FROM c
)
SELECT rule, CAST(failed AS BIGINT) AS failed, CAST(evaluated AS BIGINT) AS evaluated, CAST(passed_all AS BIGINT) AS passed_all
FROM tot UNPIVOT (failed FOR rule IN (valid_order_id, valid_item_id, valid_last_updated, valid_order_timestamp,
  valid_restaurant_id, valid_quantity, valid_unit_price, valid_subtotal))
"""
)

FACT_ORDER_ITEMS = "WITH" + ORDER_VERSIONS_CTE + "SELECT * FROM fact_order_items"

REJECTED_ORDER_VERSIONS = (
    "WITH" + ORDER_VERSIONS_CTE + """
SELECT source, order_id, last_updated, order_status, payment_method, total_amount, items_count,
  list_filter([
    CASE WHEN NOT valid_order_id THEN 'valid_order_id' END,
    CASE WHEN NOT valid_last_updated THEN 'valid_last_updated' END,
    CASE WHEN NOT valid_order_timestamp THEN 'valid_order_timestamp' END,
    CASE WHEN NOT valid_customer_id THEN 'valid_customer_id' END,
    CASE WHEN NOT valid_restaurant_id THEN 'valid_restaurant_id' END,
    CASE WHEN NOT valid_item_count THEN 'valid_item_count' END,
    CASE WHEN NOT valid_order_status THEN 'valid_order_status' END,
    CASE WHEN NOT valid_payment_method THEN 'valid_payment_method' END,
    CASE WHEN NOT valid_amount THEN 'valid_amount' END], lambda x: x IS NOT NULL) AS failed_rules
FROM checked
WHERE NOT (valid_order_id AND valid_last_updated AND valid_order_timestamp AND valid_customer_id
    AND valid_restaurant_id AND valid_item_count AND valid_order_status AND valid_payment_method AND valid_amount)
"""
)


def dim_cte(name: str, table: str, keys: str, rest: str) -> str:
    """CTE `name`: the type 2 history of `table` (one row per key and distinct last_updated)."""
    cols = ", ".join([*keys.split(", "), *rest.split(", "), "last_updated_utc AS last_updated"])
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rest.split(", "))
    return f"""
{name}_src AS (
  SELECT * EXCLUDE (last_updated), timezone('UTC', last_updated) AS last_updated_utc FROM {table}
  WHERE last_updated IS NOT NULL
),
{name}_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys}, last_updated_utc ORDER BY {order}) AS rn FROM {name}_src
  ) WHERE rn = 1
),
{name} AS (
  SELECT {cols},
         last_updated_utc AS __START_AT,
         lead(last_updated_utc) OVER (PARTITION BY {keys} ORDER BY last_updated_utc) AS __END_AT
  FROM {name}_one
)
"""


DIM_RESTAURANTS_CTE = dim_cte("dim_restaurants", "restaurants", "restaurant_id", "name, city, country, address, opening_date, phone")
DIM_CUSTOMERS_CTE = dim_cte("dim_customers", "customers", "customer_id", "name, email, phone, city, join_date")
DIM_MENU_ITEMS_CTE = dim_cte(
    "dim_menu_items", "menu_items", "restaurant_id, item_id", "name, category, price, ingredients, is_vegetarian, spice_level"
)

DIM_RESTAURANTS = "WITH" + DIM_RESTAURANTS_CTE + "SELECT * FROM dim_restaurants"
DIM_CUSTOMERS = "WITH" + DIM_CUSTOMERS_CTE + "SELECT * FROM dim_customers"
DIM_MENU_ITEMS = "WITH" + DIM_MENU_ITEMS_CTE + "SELECT * FROM dim_menu_items"


def mean_half_up_sql(total: str, n: str, precision: int = 10, scale: int = 2) -> str:
    """total / n rounded half up to `scale` places, computed on integer units."""
    f = 10**scale
    units = f"CAST(({total}) * {f} AS HUGEINT)"
    q = f"((2 * abs({units}) + ({n})) // (2 * ({n})))"
    signed = f"(CASE WHEN {units} < 0 THEN -{q} ELSE {q} END)"
    return (
        f"(CASE WHEN ({n}) > 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) * CAST(1 AS DECIMAL(38,{scale})) "
        f"/ {f} AS DECIMAL({precision},{scale})) END)"
    )
