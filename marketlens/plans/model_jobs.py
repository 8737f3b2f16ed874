"""Train a sentiment model on stored tweets, save it and score the tweets topic with it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.sentiment import standin_prediction
from marketlens.operators import tweets as TW
from marketlens.operators.scoring import StandinModel, train_pipeline
from marketlens.plans.tweet_jobs import tweet_predictions
from marketlens.sinks.workspace import Workspace
from marketlens.sources.topic_log import read_topic


def labelled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of the scored tweets, one per record, with the label of the fixed stand-in model."""
    rows = read_topic(spark, tables_dir, "scored_tweet_log").select("partition", "offset", "arrival_time", "value")
    texts = TW.with_tweet_fields(rows).where(F.col("reason").isNull()).select("partition", "offset", "arrival_time", "text").distinct()
    return texts.select("arrival_time", "text", standin_prediction(F.col("text"))["label"].alias("label"))


def sentiment_model_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every tweet under a model trained on other tweets, saved and loaded again.

    The share of tweets whose label agrees with the stand-in model is stored in
    the table ``accuracy`` beside the model; tweets take no part in training.
    """
    ws = Workspace.new(spark, "sentiment_model_train")
    path = f"{ws.root}/models/sentiment"
    train_pipeline(ws.save(labelled_records(spark, tables_dir), "training_texts")).write().save(path)
    scored = ws.save(tweet_predictions(spark, tables_dir, PipelineModel.load(path)), "scored_tweets")
    expected = tweet_predictions(spark, tables_dir, StandinModel()).select("partition", "offset", F.col("label").alias("expected"))
    ws.save(scored.join(expected, ["partition", "offset"]).agg(
        F.count("*").alias("tweets"), F.avg((F.col("label") == F.col("expected")).cast("int")).alias("accuracy")), "accuracy")
    return scored
