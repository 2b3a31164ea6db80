"""Review analysis jobs: learn labels from stored replies, label every version, score reviews."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.jobs.inputs import Inputs
from brasserie.operators import review_model as M
from brasserie.operators.reviews import ISSUE_FLAGS, analysis_of, with_parsed_reply
from brasserie.schemas import ANALYSIS_FIELDS
from brasserie.session import run_path
from brasserie.sources.store import save_table

CLASSIFIER_NAME = "brasserie-review-classifier"


def train_and_evaluate(spark: SparkSession, data_dir: str):
    """Fit on four fifths of the labelled versions; return the model and its accuracy on the rest, which is stored."""
    inp = Inputs(spark, data_dir)
    labelled = M.labelled_versions(inp.raw("reviews"), inp.raw("review_replies")).cache()
    train = labelled.filter(~M.is_holdout(labelled))
    holdout = labelled.filter(M.is_holdout(labelled))
    model = M.train(train, run_path(spark, "models", "review_labels"))
    accuracy = save_table(spark, M.accuracy(model, holdout), "ops", "review_label_accuracy")
    labelled.unpersist()
    return model, accuracy


def review_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sentiment and issue flags for every distinct review version."""
    model, _ = train_and_evaluate(spark, data_dir)
    all_versions = M.versions(Inputs(spark, data_dir).raw("reviews"))
    return M.predict(model, all_versions).select("review_id", "last_updated", "sentiment", *ISSUE_FLAGS)


def review_analysis_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse every review version with the trained classifier and write its reply in the
    model's JSON layout, parsed back into the nine analysis fields."""
    model, _ = train_and_evaluate(spark, data_dir)
    all_versions = M.versions(Inputs(spark, data_dir).raw("reviews"))
    replies = with_parsed_reply(M.analysis_reply(M.predict(model, all_versions)))
    a = analysis_of(F.col("_doc"))
    return replies.select(
        "review_id",
        "last_updated",
        F.lit(CLASSIFIER_NAME).alias("model"),
        F.current_timestamp().alias("requested_at"),
        "reply",
        *[a[f].alias(f) for f in ANALYSIS_FIELDS],
    )
