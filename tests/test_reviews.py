"""Reply parsing and the review fact's rules on made-up replies and reviews."""

import datetime as dt
import json

from brasserie.operators.reviews import fact_reviews, parse_replies, with_prompt
from brasserie.schemas import REVIEW_REPLIES, REVIEWS
from brasserie.sources.tables import stream_table

T = dt.datetime(2025, 1, 1, 12)

GOOD = {
    "sentiment": "positive",
    "issue_delivery": False,
    "issue_delivery_reason": "",
    "issue_food_quality": True,
    "issue_food_quality_reason": "cold soup",
    "issue_pricing": False,
    "issue_pricing_reason": "",
    "issue_portion_size": False,
    "issue_portion_size_reason": "",
}


def _replies(spark, pairs):
    return spark.createDataFrame([(rid, T, "m", T, reply) for rid, reply in pairs], REVIEW_REPLIES)


def test_reply_parsing_types_and_shapes(spark):
    pairs = [
        ("A", json.dumps(GOOD)),
        ("B", "```json\n" + json.dumps(GOOD) + "\n```"),
        ("C", json.dumps({**GOOD, "sentiment": "Positive", "issue_pricing": "true"}, indent=2)),
        ("D", "I cannot analyse this review."),
        ("E", None),
        ("F", "  " + json.dumps({"sentiment": "neutral"}) + "\n"),
    ]
    got = {r.review_id: r for r in parse_replies(_replies(spark, pairs)).collect()}
    assert got["A"].parsed and got["A"].issue_food_quality is True and got["A"].issue_food_quality_reason == "cold soup"
    assert not got["B"].parsed and got["B"].sentiment is None
    assert got["C"].parsed and got["C"].sentiment == "Positive" and got["C"].issue_pricing is None
    assert not got["D"].parsed and not got["E"].parsed
    assert got["F"].parsed and got["F"].sentiment == "neutral" and got["F"].issue_delivery is None


def test_review_rules_drop_bad_sentiment_and_non_positive_ratings(spark):
    reviews = spark.createDataFrame(
        [
            ("FENCED", "O1", "C", "R", "fine", 5, T, T),
            ("CAPITAL", "O2", "C", "R", "fine", 5, T, T),
            ("ZERO", "O3", "C", "R", "fine", 0, T, T),
            ("SIX", "O4", "C", "R", "fine", 6, T, T),
            ("SIX", "O4", "C", "R", "fine", 6, T, T),
            ("NOREPLY", "O5", "C", "R", "fine", 4, T, T),
        ],
        REVIEWS,
    )
    replies = _replies(
        spark,
        [
            ("FENCED", "```" + json.dumps(GOOD) + "```"),
            ("CAPITAL", json.dumps({**GOOD, "sentiment": "Positive"})),
            ("ZERO", json.dumps(GOOD)),
            ("SIX", json.dumps(GOOD)),
        ],
    )
    kept = [r.review_id for r in fact_reviews(reviews, replies).collect()]
    assert kept == ["SIX", "SIX"]


def test_prompt_is_instruction_then_text(spark):
    df = spark.createDataFrame([("A", "Great food"), ("B", None)], "review_id string, review_text string")
    got = {r.review_id: r.prompt for r in with_prompt(df).collect()}
    assert got["A"].endswith("Review: Great food") and "sentiment" in got["A"] and got["B"] is None


def test_fields_of_the_wrong_json_type_are_null(spark):
    reply = json.dumps({"sentiment": 5, "issue_delivery": "true", "issue_pricing": True, "issue_pricing_reason": ["x"]})
    row = parse_replies(_replies(spark, [("A", reply), ("B", "[1, 2]")])).orderBy("review_id").collect()
    assert row[0].parsed and row[0].sentiment is None and row[0].issue_delivery is None
    assert row[0].issue_pricing is True and row[0].issue_pricing_reason is None
    assert not row[1].parsed and row[1].sentiment is None


def test_replies_need_not_fit_in_memory(spark):
    reviews = spark.createDataFrame([("A", "O", "C", "R", "made up", 4, T, T)], REVIEWS)
    got = fact_reviews(reviews, _replies(spark, [("A", json.dumps(GOOD))]))
    assert [r.review_id for r in got.collect()] == ["A"]
    assert "BroadcastHashJoin" not in got._jdf.queryExecution().executedPlan().toString()


def test_a_stream_of_reviews_parses_only_the_replies_to_them(spark, scratch):
    """Stored replies meet every micro-batch, so parsing them comes after the join."""
    spark.createDataFrame([], REVIEWS).write.parquet(scratch + "/reviews")
    fact = fact_reviews(stream_table(spark, scratch + "/reviews", "reviews"), spark.createDataFrame([], REVIEW_REPLIES))
    after, before = fact._jdf.queryExecution().analyzed().toString().split("Join", 1)
    assert "parse_json" in after.lower() and "parse_json" not in before.lower()
