"""Learning review analysis from stored model replies, and scoring reviews with a model.

The labels are the analyses a language model returned for earlier review versions: a
sentiment and four issue flags. A Spark ML pipeline (tokens and word pairs, hashed term
frequencies, IDF weights, one logistic regression per label) learns them from the review text
alone. Training and scoring run distributed; nothing is collected but the accuracy figures.

`score_with` runs any caller-supplied model (for example a client of a hosted language
model) over Arrow batches of prompts with `mapInPandas`, so the per-row work stays in
vectorized batches on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasserie.operators.common import tasks_for
from brasserie.operators.reviews import ISSUE_FLAGS, analysis_of, with_parsed_reply
from brasserie.schemas import ISSUES

SENTIMENT_LABELS = ("positive", "neutral", "negative")
HOLDOUT_BUCKETS = 5
REASON_CHARS = 200

# Words that mark a sentence as being about each issue type, used to quote a reason.
ISSUE_WORDS = {
    "delivery": ("deliver", "driver", "late", "arrived", "cold", "courier", "wait"),
    "food_quality": ("stale", "bland", "overcooked", "undercooked", "burnt", "soggy", "cold", "raw", "taste", "quality"),
    "pricing": ("price", "overpriced", "expensive", "cost", "value", "pricey"),
    "portion_size": ("portion", "small", "tiny", "size", "hungry", "skimpy"),
}


def versions(reviews: DataFrame) -> DataFrame:
    """One row per distinct (review_id, last_updated), with the version's text."""
    return reviews.groupBy("review_id", "last_updated").agg(F.max("review_text").alias("review_text"))


def labelled_versions(reviews: DataFrame, replies: DataFrame) -> DataFrame:
    """Versions whose stored reply has a valid sentiment; null flags count as false."""
    texts = replies.select("review_id", F.col("review_last_updated").alias("last_updated"), "reply").hint("merge")
    parsed = with_parsed_reply(versions(reviews).join(texts, ["review_id", "last_updated"], "inner"))
    j = parsed.select("review_id", "last_updated", "review_text", analysis_of(F.col("_doc")).alias("a"))
    j = j.filter(F.col("a.sentiment").isin(*SENTIMENT_LABELS))
    return j.select(
        "review_id",
        "last_updated",
        "review_text",
        F.col("a.sentiment").alias("sentiment"),
        *[F.coalesce(F.col(f"a.{f}"), F.lit(False)).cast("double").alias(f"{f}_label") for f in ISSUE_FLAGS],
    )


def is_holdout(df: DataFrame) -> F.Column:
    """A fixed fifth of the versions, chosen by a hash of the version key."""
    return F.pmod(F.xxhash64("review_id", "last_updated"), F.lit(HOLDOUT_BUCKETS)) == 0


def feature_pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Text features (words and word pairs, hashed, IDF-weighted) and the sentiment index."""
    return Pipeline(
        stages=[
            SQLTransformer(statement="SELECT *, lower(coalesce(review_text, '')) AS _text FROM __THIS__"),
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^\\p{L}\\p{N}']+", minTokenLength=1),
            NGram(n=2, inputCol="_words", outputCol="_pairs"),
            SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
            HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
            StringIndexer(inputCol="sentiment", outputCol="sentiment_label", handleInvalid="keep", stringOrderType="alphabetAsc"),
        ]
    )


def classifiers(max_iter: int = 30) -> list[LogisticRegression]:
    """One logistic regression per label: sentiment (three classes), then each issue flag."""
    out = [
        LogisticRegression(
            labelCol="sentiment_label", predictionCol="sentiment_index", probabilityCol="_p0", rawPredictionCol="_r0",
            maxIter=max_iter, regParam=0.01, family="multinomial",
        )
    ]
    for i, f in enumerate(ISSUE_FLAGS, start=1):
        out.append(
            LogisticRegression(
                labelCol=f"{f}_label", predictionCol=f"{f}_prediction", probabilityCol=f"_p{i}", rawPredictionCol=f"_r{i}",
                maxIter=max_iter, regParam=0.01,
            )
        )
    return out


def train(labelled: DataFrame, model_dir: str) -> PipelineModel:
    """Count the terms of each text once, fit each classifier on the stored features, and store the model.

    Every step of a fit merges one set of coefficients per task, so the rows are dealt to no more tasks than
    they need. Features are kept on disk: a classifier keeps its own copy in memory while it learns.

    The stored model is read back before use: a read model carries no training summaries,
    which keeps its scoring closures small and serializable.
    """
    *text, idf, index = feature_pipeline().getStages()
    flags = [f"{f}_label" for f in ISSUE_FLAGS]
    counted = PipelineModel(text).transform(labelled).select("_tf", "sentiment", *flags)
    counted = counted.coalesce(tasks_for(labelled)).persist(StorageLevel.DISK_ONLY)
    weights = [idf.fit(counted), index.fit(counted)]
    data = PipelineModel(weights).transform(counted).select("features", "sentiment_label", *flags).persist(StorageLevel.DISK_ONLY)
    fitted = [c.fit(data) for c in classifiers()]
    data.unpersist()
    counted.unpersist()
    PipelineModel(stages=[*text, *weights, *fitted]).write().overwrite().save(model_dir)
    return PipelineModel.load(model_dir)


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("review_id", "last_updated", "review_text")) -> DataFrame:
    """Predicted sentiment and flags for rows with a review_text; `keep` names the columns to carry."""
    labels = model.stages[6].labelsArray[0]
    scored = model.transform(rows.withColumn("sentiment", F.lit(labels[0])))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        *keep,
        F.element_at(names, F.col("sentiment_index").cast("int") + 1).alias("sentiment"),
        *[(F.col(f"{f}_prediction") == 1.0).alias(f) for f in ISSUE_FLAGS],
    )


def accuracy(model: PipelineModel, holdout: DataFrame) -> DataFrame:
    """Held-out accuracy per label, one row per label."""
    p = predict(model, holdout.withColumnRenamed("sentiment", "_said"), ["_said", *[f"{f}_label" for f in ISSUE_FLAGS]])
    metrics = p.agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.avg((F.col("sentiment") == F.col("_said")).cast("double")).alias("sentiment"),
        *[F.avg((F.col(f).cast("double") == F.col(f"{f}_label")).cast("double")).alias(f) for f in ISSUE_FLAGS],
    )
    pairs = ", ".join(f"'{n}', `{n}`" for n in ("sentiment", *ISSUE_FLAGS))
    return metrics.select(F.expr(f"stack({1 + len(ISSUE_FLAGS)}, {pairs}) AS (label, accuracy)"), "evaluated")


def reason_for(text: F.Column, issue: str) -> F.Column:
    """Why an issue is flagged: the first sentence that names it, else how the text begins; never blank."""
    words = "|".join(ISSUE_WORDS[issue])
    # A match starts where a sentence does, so no other place of a long sentence is tried.
    sentence = F.regexp_extract(text, f"(?i)(?<![^.!?])([^.!?]*\\b(?:{words})[^.!?]*[.!?]?)", 1)
    short = lambda part: F.nullif(F.trim(F.regexp_replace(part, r"\s+", " ").substr(1, REASON_CHARS)), F.lit(""))
    return F.coalesce(short(sentence), short(text), F.lit("no reason given"))


def analysed(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Reviews with the model's sentiment, flags and reasons; works on streams too. Texts alone decide."""
    own = ["review_id", "order_id", "customer_id", "restaurant_id", "rating", "review_text", "review_timestamp", "last_updated"]
    scored = predict(model, reviews.select(*own), own)
    issues = [c for issue in ISSUES for c in (F.col(f"issue_{issue}"), F.when(F.col(f"issue_{issue}"), reason_for(F.col("review_text"), issue)).otherwise("").alias(f"issue_{issue}_reason"))]
    return scored.select(*own, "sentiment", *issues)


def analysis_reply(predictions: DataFrame) -> DataFrame:
    """The predictions as a reply in the model's JSON layout (reasons empty when not flagged)."""
    fields = [F.col("sentiment").alias("sentiment")]
    for issue in ISSUES:
        flag = F.col(f"issue_{issue}")
        fields.append(flag.alias(f"issue_{issue}"))
        fields.append(F.when(flag, reason_for(F.col("review_text"), issue)).otherwise(F.lit("")).alias(f"issue_{issue}_reason"))
    return predictions.withColumn("reply", F.to_json(F.struct(*fields)))


def score_with(prompts: DataFrame, model: Callable[[pd.Series], pd.Series], model_name: str) -> DataFrame:
    """Replies of a caller-supplied model for every prompt, computed in Arrow batches."""
    schema = T.StructType(prompts.schema.fields + [T.StructField("model", T.StringType()), T.StructField("reply", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = b.copy()
            out["model"] = model_name
            out["reply"] = model(b["prompt"]).astype(object).where(b["prompt"].notna(), None)
            yield out

    return prompts.mapInPandas(run, schema)
