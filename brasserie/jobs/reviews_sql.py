"""DuckDB statements that state what the review jobs return, used to test them."""

from __future__ import annotations

from brasserie.operators.masking import HEX_DIGITS, MASK_LENGTH, MASK_SYMBOLS
from brasserie.operators.reviews import ANALYSIS_INSTRUCTION

# Stored replies with their analysis: a field keeps its value only when its JSON type matches.
REPLIES_CTE = """
rp_raw AS (
  SELECT review_id, timezone('UTC', review_last_updated) AS review_last_updated, try(json(reply)) AS j
  FROM review_replies
),
rp AS (
  SELECT review_id, review_last_updated,
    coalesce(json_type(j) = 'OBJECT', false) AS parsed,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.sentiment') = 'VARCHAR' THEN j->>'$.sentiment' END AS sentiment,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.issue_delivery') = 'BOOLEAN' THEN CAST(j->>'$.issue_delivery' AS BOOLEAN) END AS issue_delivery,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.issue_delivery_reason') = 'VARCHAR' THEN j->>'$.issue_delivery_reason' END AS issue_delivery_reason,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.issue_food_quality') = 'BOOLEAN' THEN CAST(j->>'$.issue_food_quality' AS BOOLEAN) END AS issue_food_quality,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.issue_food_quality_reason') = 'VARCHAR' THEN j->>'$.issue_food_quality_reason' END AS issue_food_quality_reason,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.issue_pricing') = 'BOOLEAN' THEN CAST(j->>'$.issue_pricing' AS BOOLEAN) END AS issue_pricing,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.issue_pricing_reason') = 'VARCHAR' THEN j->>'$.issue_pricing_reason' END AS issue_pricing_reason,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.issue_portion_size') = 'BOOLEAN' THEN CAST(j->>'$.issue_portion_size' AS BOOLEAN) END AS issue_portion_size,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.issue_portion_size_reason') = 'VARCHAR' THEN j->>'$.issue_portion_size_reason' END AS issue_portion_size_reason
  FROM rp_raw
),
all_reviews AS (
  SELECT timezone('UTC', r.review_timestamp) AS review_timestamp, r.review_id, r.order_id, r.customer_id,
         r.restaurant_id, r.rating, r.review_text,
         CASE WHEN rp.parsed THEN struct_pack(sentiment := rp.sentiment, issue_delivery := rp.issue_delivery,
           issue_delivery_reason := rp.issue_delivery_reason, issue_food_quality := rp.issue_food_quality,
           issue_food_quality_reason := rp.issue_food_quality_reason, issue_pricing := rp.issue_pricing,
           issue_pricing_reason := rp.issue_pricing_reason, issue_portion_size := rp.issue_portion_size,
           issue_portion_size_reason := rp.issue_portion_size_reason) END AS analysis_json,
         rp.sentiment, rp.issue_delivery, rp.issue_delivery_reason, rp.issue_food_quality,
         rp.issue_food_quality_reason, rp.issue_pricing, rp.issue_pricing_reason, rp.issue_portion_size,
         rp.issue_portion_size_reason
  FROM reviews r LEFT JOIN rp ON r.review_id = rp.review_id AND timezone('UTC', r.last_updated) = rp.review_last_updated
),
fact_reviews AS (
  SELECT * FROM all_reviews
  WHERE coalesce(sentiment IN ('positive', 'neutral', 'negative'), false) AND coalesce(rating > 0, false)
)
"""

PARSE_REVIEW_REPLIES = "WITH" + REPLIES_CTE + "SELECT * FROM rp"

FACT_REVIEWS = "WITH" + REPLIES_CTE + "SELECT * FROM fact_reviews"

REVIEW_RULE_REPORT = (
    "WITH" + REPLIES_CTE + """,
tot AS (
  SELECT count(*) AS evaluated,
    count(*) FILTER (WHERE NOT coalesce(sentiment IN ('positive', 'neutral', 'negative'), false)) AS valid_sentiment,
    count(*) FILTER (WHERE NOT coalesce(rating > 0, false)) AS valid_rating,
    count(*) FILTER (WHERE coalesce(sentiment IN ('positive', 'neutral', 'negative'), false) AND coalesce(rating > 0, false)) AS passed_all
  FROM all_reviews
)
SELECT rule, CAST(failed AS BIGINT) AS failed, CAST(evaluated AS BIGINT) AS evaluated, CAST(passed_all AS BIGINT) AS passed_all
FROM tot UNPIVOT (failed FOR rule IN (valid_sentiment, valid_rating))
"""
)

FACT_REVIEWS_STREAMING = (
    "WITH" + REPLIES_CTE + """
SELECT review_timestamp, review_id, order_id, customer_id, restaurant_id, rating, review_text, sentiment,
       issue_delivery, issue_food_quality, issue_pricing, issue_portion_size
FROM fact_reviews
"""
)


def _text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


REVIEW_PROMPTS = f"""
SELECT review_id, timezone('UTC', last_updated) AS last_updated, {_text(ANALYSIS_INSTRUCTION)} || max(review_text) AS prompt
FROM reviews GROUP BY review_id, last_updated
"""


def _mask(value: str, salt: str) -> str:
    digest = f"substr(sha256({_text(salt)} || {value}), 1, {MASK_LENGTH})"
    return f"CASE WHEN {value} IS NOT NULL THEN translate({digest}, {_text(HEX_DIGITS)}, {_text(MASK_SYMBOLS)}) END"


def mask_customers_sql(salt: str) -> str:
    """The masked customer extract under `salt`."""
    domain = "string_split(email, '@')[-1]"
    local = f"email[1:length(email) - length({domain}) - 1]"
    email = f"CASE WHEN contains(email, '@') THEN {_mask(local, salt)} || '@' || {domain} ELSE {_mask('email', salt)} END"
    return f"""
SELECT customer_id, {_mask('name', salt)} AS name, {email} AS email, {_mask('phone', salt)} AS phone, city, join_date,
       timezone('UTC', last_updated) AS last_updated
FROM customers
"""
