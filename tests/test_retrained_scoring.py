"""The scorer that is retrained every day: model dates, waiting tweets, restarts."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from marketlens.functions.sentiment import standin_prediction
from marketlens.plans.model_jobs import labelled_records
from marketlens.sinks.workspace import Workspace
from marketlens.streaming import retrained_scoring as R
from marketlens.streaming.runner import drain
from marketlens.streaming.state import read_batch_outputs
from marketlens.tables import TOPIC_TABLE_SCHEMA, read_stream

from .conftest import data_root
from .helpers import BASE


def test_every_tweet_has_the_model_of_its_day(spark):
    tables = f"{data_root()}/sf0.1"
    rows = R.stream_scorer_retrain(spark, tables).persist()
    log = R.TW.with_tweet_fields(spark.read.parquet(f"{tables}/tweet_log.parquet")).where("reason IS NULL")
    records = log.select("partition", "offset", F.to_date("arrival_time").alias("arrived"), standin_prediction(F.col("text"))["label"].alias("expected")).distinct()
    training = labelled_records(spark, tables).groupBy(F.to_date("arrival_time").alias("day")).count().collect()
    first = min(r["day"] for r in training) + dt.timedelta(days=1)
    joined = rows.join(records, ["partition", "offset"]).persist()
    assert rows.count() == joined.count() == records.count()
    assert joined.where(F.col("model_date") != F.greatest("arrived", F.lit(first))).isEmpty()
    for row in rows.select("model_date", "trained_on").distinct().collect():
        assert row["trained_on"] == sum(r["count"] for r in training if r["day"] < row["model_date"])
    agrees = joined.where("trained_on >= 1000").agg(F.avg((F.col("label") == F.col("expected")).cast("int"))).first()[0]
    assert agrees >= 0.9


def test_tweets_wait_for_the_first_model_and_versions_change_without_a_restart(spark, tmp_path):
    """Invented tweets on three days; training records exist only from the second batch on."""
    def land(name: str, day: int, offsets: range) -> None:
        rows = [("tweets", 0, i, BASE + dt.timedelta(days=day, seconds=i), i, json.dumps({"text": ("the day", "of rain")[i % 2]})) for i in offsets]
        spark.createDataFrame(rows, TOPIC_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    def training():
        known = spark.read.schema(TOPIC_TABLE_SCHEMA).parquet(f"{tmp_path}/scored_tweet_log.parquet")
        return known.select("arrival_time", F.get_json_object("value", "$.text").alias("text"),
                            F.when(F.col("offset") % 2 == 0, "POSITIVE").otherwise("NEGATIVE").alias("label"))

    def scored():
        return {r["offset"]: (r["model_date"].day - BASE.day, r["trained_on"], r["label"])
                for r in read_batch_outputs(spark, ws.table("scored_tweets"), R.SCORED_COLUMNS).collect()}

    ws = Workspace(spark, str(tmp_path / "work"))
    land("scored_tweet_log", 0, range(0))
    land("tweet_log", 0, range(4))
    query = R.start_retrained_scoring(read_stream(spark, str(tmp_path), "tweet_log"), training, ws, available_now=False)
    try:
        query.processAllAvailable()
        assert scored() == {}
        land("scored_tweet_log", 0, range(20))
        land("scored_tweet_log", 1, range(20, 50))
        land("tweet_log", 1, range(4, 6))
        query.processAllAvailable()
        label = ("POSITIVE", "NEGATIVE")
        first_day = {i: (1, 20, label[i % 2]) for i in range(6)}
        assert scored() == first_day
        land("tweet_log", 2, range(6, 8))
        query.processAllAvailable()
        assert scored() == first_day | {i: (2, 50, label[i % 2]) for i in (6, 7)}
    finally:
        query.stop()
    # After a restart nothing is scored again or skipped, and saved versions are used as they are.
    land("scored_tweet_log", 0, range(50, 60))
    land("tweet_log", 2, range(7, 9))
    drain([R.start_retrained_scoring(read_stream(spark, str(tmp_path), "tweet_log"), training, ws)])
    assert scored() == first_day | {i: (2, 50, label[i % 2]) for i in (6, 7, 8)}
    assert spark.read.parquet(ws.table("scored_tweets")).count() == 9
