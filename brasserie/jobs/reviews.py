"""Review jobs: reply parsing, the review fact, its rule report and request prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.jobs.inputs import Inputs
from brasserie.operators.quality import REVIEW_RULES, rule_report
from brasserie.operators.reviews import attach_analysis, parse_replies, with_prompt


def parse_review_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model replies parsed into the nine-field analysis, flagging non-object replies."""
    return parse_replies(Inputs(spark, data_dir).raw("review_replies"))


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reviews with their analysis struct and its nine fields, repeats kept."""
    return Inputs(spark, data_dir).fact_reviews


def review_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts of the two review rules over all review rows."""
    inp = Inputs(spark, data_dir)
    return rule_report(attach_analysis(inp.raw("reviews"), inp.raw("review_replies")), REVIEW_RULES)


def review_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis request for every distinct review version."""
    reviews = Inputs(spark, data_dir).raw("reviews")
    versions = reviews.groupBy("review_id", "last_updated").agg(F.max("review_text").alias("review_text"))
    return with_prompt(versions).select("review_id", "last_updated", "prompt")
