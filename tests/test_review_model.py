"""The review classifier meets its held-out quality bar and labels every version."""

import time
from types import SimpleNamespace

import pandas as pd
from conftest import data_dir
from pyspark.sql import functions as F

from brasserie.jobs import review_model
from brasserie.operators import review_model as M
from brasserie.operators.reviews import with_prompt


def test_held_out_accuracy_and_full_labelling(spark):
    d = data_dir("sf0.01")
    model, acc = review_model.train_and_evaluate(spark, d)
    scores = {r.label: r.accuracy for r in acc.collect()}
    assert scores["sentiment"] >= 0.80
    assert all(scores[f] >= 0.90 for f in M.ISSUE_FLAGS)
    versions = M.versions(review_model.Inputs(spark, d).raw("reviews"))
    labelled = M.predict(model, versions)
    assert labelled.count() == versions.count()
    assert labelled.filter("sentiment IS NULL").count() == 0
    assert set(r.sentiment for r in labelled.select("sentiment").distinct().collect()) <= set(M.SENTIMENT_LABELS)


def test_caller_supplied_model_runs_in_batches(spark):
    df = with_prompt(spark.createDataFrame([("A", "Great"), ("B", None)], "review_id string, review_text string"))

    def fake_model(prompts: pd.Series) -> pd.Series:
        # A made-up model that always answers neutral.
        return prompts.map(lambda p: '{"sentiment": "neutral"}')

    got = {r.review_id: r.reply for r in M.score_with(df, fake_model, "fake").collect()}
    assert got == {"A": '{"sentiment": "neutral"}', "B": None}


def test_analysis_replies_parse_back_to_the_predictions(spark):
    d = data_dir("sf0.001")
    out = review_model.review_analysis_model(spark, d).cache()
    versions = M.versions(review_model.Inputs(spark, d).raw("reviews"))
    assert out.count() == versions.count()
    rows = out.collect()
    for r in rows:
        assert r.sentiment in M.SENTIMENT_LABELS
        for issue in ("delivery", "food_quality", "pricing", "portion_size"):
            flag, reason = r[f"issue_{issue}"], r[f"issue_{issue}_reason"]
            assert flag in (True, False) and reason is not None
            if not flag:
                assert reason == ""
    out.unpersist()


def test_training_deals_features_to_as_many_tasks_as_they_need(spark, scratch, monkeypatch):
    """The reviews and their labels are made up."""
    rows = [(f"{word} meal {i}", label, *[float(i % 2)] * len(M.ISSUE_FLAGS)) for i in range(10) for word, label in (("good", "positive"), ("bad", "negative"))]
    labelled = spark.createDataFrame(rows, ", ".join(["review_text string", "sentiment string", *[f"{f}_label double" for f in M.ISSUE_FLAGS]])).repartition(50)
    tasks, real = [], M.classifiers(1)
    counting = [SimpleNamespace(fit=lambda data, c=c: tasks.append(data.rdd.getNumPartitions()) or c.fit(data)) for c in real]
    monkeypatch.setattr(M, "classifiers", lambda: counting)
    M.train(labelled, scratch + "/model")
    assert len(tasks) == len(real) and max(tasks) <= spark.sparkContext.defaultParallelism


def test_reasons_quote_the_first_sentence_about_an_issue_even_in_very_long_texts(spark):
    """The reviews are made up."""
    endless = "so good " * 40_000
    texts = ["Nice. The driver was  late! Cold too.", "Undelivered. Waited", "Fine.", " ", None, endless]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    start = time.monotonic()
    got = [r.reason for r in df.select("i", M.reason_for(F.col("t"), "delivery").alias("reason")).orderBy("i").collect()]
    assert got == ["The driver was late!", "Waited", "Fine.", "no reason given", "no reason given", endless[:200].strip()]
    assert time.monotonic() - start < 30
