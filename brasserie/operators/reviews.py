"""Review analysis: request text, reply parsing and the validated review fact.

A reply is a JSON object with a sentiment and, for each issue type, a true/false flag and a
reason. Parsing is schema-fixed: a field takes its value only when its JSON type matches,
and a reply that is not a JSON object (null, fenced in markdown, prose) parses to nulls, which
the sentiment rule then rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasserie.operators import json_text
from brasserie.operators.common import computed_once, tasks_for
from brasserie.operators.quality import REVIEW_RULES, expect_or_drop
from brasserie.schemas import ANALYSIS, ANALYSIS_FIELDS, ISSUES

REVIEW_COLUMNS = ("review_timestamp", "review_id", "order_id", "customer_id", "restaurant_id", "rating", "review_text")

# The fixed instruction placed before every review text when asking a model for an analysis.
ANALYSIS_INSTRUCTION = (
    "You analyse customer reviews of a restaurant. Reply with one JSON object and nothing else, "
    "with these keys: \"sentiment\", exactly one of \"positive\", \"neutral\" or \"negative\"; and for "
    "each issue type delivery, food_quality, pricing and portion_size a boolean \"issue_<type>\" that "
    "is true when the review complains about it, and a string \"issue_<type>_reason\" that briefly "
    "says why, left empty when the flag is false. Review: "
)


def with_prompt(reviews: DataFrame, text: str = "review_text") -> DataFrame:
    """Add `prompt`: the instruction followed directly by the review text (null text, null prompt)."""
    return reviews.withColumn("prompt", F.concat(F.lit(ANALYSIS_INSTRUCTION), F.col(text)))


def analysis_of(doc: Column) -> Column:
    """The nine-field analysis of a parsed reply; null unless it is a JSON object.

    Each field takes its value only when its JSON type matches (a string for the sentiment
    and reasons, true or false for the flags); otherwise it is null.
    """
    kinds = {"boolean": json_text.FLAG, "string": json_text.TEXT}
    fields = [json_text.typed(doc[f.name], kinds[f.dataType.typeName()], f.dataType.typeName()).alias(f.name) for f in ANALYSIS]
    return F.when(doc.isNotNull(), F.struct(*fields))


def with_parsed_reply(df: DataFrame, reply: str = "reply") -> DataFrame:
    """`df` plus `_doc`, the fields of its reply as variants (null unless it is a JSON object), parsed exactly once per row."""
    own = df.columns
    parsed = computed_once(df, own, {"_json": json_text.document(F.col(reply))})
    return computed_once(parsed, own, {"_doc": F.try_variant_get("_json", "$", json_text.fields(ANALYSIS_FIELDS))})


def parse_replies(replies: DataFrame) -> DataFrame:
    """One row per stored reply: `parsed` and the nine fields."""
    parsed = with_parsed_reply(replies.select("review_id", "review_last_updated", "reply"))
    return parsed.select(
        "review_id",
        "review_last_updated",
        F.col("_doc").isNotNull().alias("parsed"),
        analysis_of(F.col("_doc")).alias("_a"),
    ).select("review_id", "review_last_updated", "parsed", *[F.col(f"_a.{f}").alias(f) for f in ANALYSIS_FIELDS])


def attach_analysis(reviews: DataFrame, replies: DataFrame, how: str = "left", keep: tuple[str, ...] = ()) -> DataFrame:
    """Review rows with the analysis of their own version (reply matched on review_id and
    last_updated) as struct `analysis_json` and its nine flattened fields; `keep` names further columns.

    Stored tables are dealt to as many tasks as the reviews need and merged, so that neither has to fit in memory.
    Stored replies are parsed after the join: a stream of reviews meets all of them in every micro-batch, but needs few."""
    if not (reviews.isStreaming or replies.isStreaming):
        tasks = tasks_for(reviews)
        reviews = reviews.repartition(tasks, "review_id", "last_updated")
        replies = replies.repartition(tasks, "review_id", "review_last_updated")
    key, analysis = ["review_id", "last_updated"], analysis_of(F.col("_doc")).alias("analysis_json")
    texts = replies.select("review_id", F.col("review_last_updated").alias("last_updated"), "reply")
    if replies.isStreaming:
        j = reviews.join(with_parsed_reply(texts).select(*key, analysis), key, how)
    else:
        j = with_parsed_reply(reviews.join(texts.hint("merge"), key, how)).select(*REVIEW_COLUMNS, *keep, analysis)
    return j.select(*REVIEW_COLUMNS, *keep, "analysis_json", *[F.col(f"analysis_json.{f}").alias(f) for f in ANALYSIS_FIELDS])


def fact_reviews(reviews: DataFrame, replies: DataFrame) -> DataFrame:
    """Accepted reviews: one row per review row (repeats kept) whose analysis has a valid
    sentiment and whose rating is positive."""
    return expect_or_drop(attach_analysis(reviews, replies), REVIEW_RULES)


ISSUE_FLAGS = tuple(f"issue_{i}" for i in ISSUES)
