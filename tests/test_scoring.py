"""Sentiment scores: rescaling, the stand-in lexicon model, pluggable models, enrichment."""

from __future__ import annotations

import json
import math
import re

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlens.functions.sentiment import STANDIN_WEIGHTS, normalized_sentiment, standin_prediction
from marketlens.functions import json as J
from marketlens.operators.scoring import BatchModel, train_pipeline, with_prediction
from marketlens.operators.tweets import enrich_with_sentiment
from marketlens.plans import model_jobs, tweet_jobs


def test_normalized_sentiment(spark):
    cases = [("POSITIVE", 1.0, 1.0), ("POSITIVE", 0.5, 0.75), ("NEGATIVE", 0.5, 0.25),
             ("NEGATIVE", 1.0, 0.0), ("positive", 0.75, 0.125), ("OTHER", 0.75, 0.125)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "label string, score double")
    got = [r[0] for r in df.select(normalized_sentiment(F.col("label"), F.col("score"))).collect()]
    assert got == [c[2] for c in cases]


def python_standin(text):
    z = sum(STANDIN_WEIGHTS.get(tok, 0.0) for tok in re.findall("[a-z]+", text.lower()))
    return ("POSITIVE" if z >= 0 else "NEGATIVE"), 1 / (1 + math.exp(-abs(z)))


def test_standin_matches_python(spark):
    texts = ["The cat and the dog", "of to was", "", "THE THE of", "théatre the-end with",
             "nothing relevant 123", "Of the OF the of"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = df.select(standin_prediction(F.col("text")).alias("p")).collect()
    for text, row in zip(texts, got):
        label, score = python_standin(text)
        assert row.p.label == label and abs(row.p.score - score) < 1e-12


def test_batch_model_runs_a_python_classifier(spark):
    def loader():
        def classify(texts):
            return (["POSITIVE" if "up" in t else "NEGATIVE" for t in texts], [0.9 for _ in texts])
        return classify

    model = BatchModel("keyword-test", loader, batch_size=2)
    df = spark.createDataFrame([("going up",), ("down",), ("up up",)], "text string")
    got = [(r.p.label, r.p.score) for r in df.select(model.predict(F.col("text")).alias("p")).collect()]
    assert got == [("POSITIVE", 0.9), ("NEGATIVE", 0.9), ("POSITIVE", 0.9)]


def test_batch_model_loads_once_per_worker(spark, tmp_path):
    log = str(tmp_path / "loads")

    def loader():
        import os
        with open(log, "a") as f:
            f.write(f"{os.getpid()}\n")
        return lambda texts: (["POSITIVE"] * len(texts), [0.5] * len(texts))

    df = spark.range(64).repartition(32).select(F.col("id").cast("string").alias("text"))
    assert df.select(BatchModel("load-count-test", loader).predict(F.col("text")).alias("p")).where("p.score = 0.5").count() == 64
    loads = open(log).read().split()
    assert len(loads) == len(set(loads)) < 32


def test_enrichment_keeps_every_other_field(spark):
    original = '{"text":"é","id":1234567890123456789,"geo":null,"sentiment":9,"n":{"a":[1,2.5,"x"]}}'
    df = J.with_parsed(spark.createDataFrame([(original,)], "value string"), "value")
    out = df.select(enrich_with_sentiment(F.col("_doc"), F.lit(0.25)).alias("v")).first().v
    assert json.loads(out) == {**json.loads(original), "sentiment": 0.25}


def test_trained_model_agrees_with_the_labels_it_learned_from(spark, sf_small):
    got = model_jobs.sentiment_model_train(spark, sf_small)
    want = tweet_jobs.sentiment_normalize(spark, sf_small).select("partition", "offset", F.col("label").alias("want"))
    both = got.join(want, ["partition", "offset"])
    assert got.count() == want.count() == both.count()
    assert both.agg(F.avg((F.col("label") == F.col("want")).cast("int"))).first()[0] >= 0.9
    assert got.where(~F.col("score").between(0.5, 1)).count() == 0


def test_saved_pipeline_scores_like_the_trained_one(spark, tmp_path):
    # Made-up texts.
    texts = spark.createDataFrame([("up we go",), ("down we go",)] * 20, "text string")
    trained = train_pipeline(texts.withColumn("label", F.when(F.col("text").startswith("up"), "POSITIVE").otherwise("NEGATIVE")))
    trained.write().save(f"file://{tmp_path}/model")
    loaded = PipelineModel.load(f"file://{tmp_path}/model")
    rows = with_prediction(texts, loaded).collect()
    assert rows == with_prediction(texts, trained).collect()
    assert all(r.label == ("POSITIVE" if r.text.startswith("up") else "NEGATIVE") for r in rows)
