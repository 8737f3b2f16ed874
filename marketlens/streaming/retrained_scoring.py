"""A running scorer whose sentiment model is trained anew every day.

Each midnight (UTC) a new model learns from all training records that arrived
before it. Every version is saved and stays, so a tweet gets the same score
whenever it is scored. The scorer looks up the version of each tweet's arrival
date while it runs, and trains it if nobody has; no restart is needed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import tweets as TW
from marketlens.operators.scoring import train_pipeline
from marketlens.plans.model_jobs import labelled_records
from marketlens.plans.tweet_jobs import SCORED_TOPIC, score_tweets
from marketlens.session import exists
from marketlens.sinks.topic_writer import write_topic_batch
from marketlens.sinks.workspace import Workspace
from marketlens.streaming.runner import drain, start_batches
from marketlens.streaming.seen_offsets import SeenOffsets
from marketlens.streaming.state import VersionedTable, few_rows, read_batch_outputs, write_batch_output
from marketlens.tables import read_stream

TOPIC_ROW = ["partition", "offset", "arrival_time", "seq", "value"]


class DailyModels:
    """Saved model versions, one per date.

    ``training`` reads the training records as they are now: ``arrival_time, text, label``, one row per record.
    """

    def __init__(self, spark: SparkSession, training: Callable[[], DataFrame], root: str):
        self.spark, self.training, self.root = spark, training, root
        self._loaded: dict[dt.date, tuple[PipelineModel, int]] = {}
        self._first: dt.date | None = None

    def first_date(self) -> dt.date | None:
        """Date of the first model: the midnight after the first training record; None without any."""
        if self._first is None:
            self._first = self.training().agg(F.date_add(F.to_date(F.min("arrival_time")), 1)).first()[0]
        return self._first

    def on(self, date: dt.date) -> tuple[PipelineModel, int]:
        """The model of a date, and how many records it learned from."""
        if date not in self._loaded:
            entry = f"{self.root}/versions/{date}"
            # The entry is written last: a version without one was not finished and is trained again.
            if not exists(self.spark, f"{entry}/_SUCCESS"):
                self._train(date, entry)
            version = self.spark.read.parquet(entry).first()
            self._loaded = {**self._loaded, date: (PipelineModel.load(version["path"]), version["trained_on"])}
        return self._loaded[date]

    def _train(self, date: dt.date, entry: str) -> None:
        # What a version learned from is stored beside it. Fitting reads it many times, and packs small files into few tasks.
        name = f"{date}-{uuid.uuid4().hex}"
        texts, path = f"{self.root}/training_texts/{name}", f"{self.root}/models/{name}"
        self.training().where(F.to_date("arrival_time") < F.lit(date)).select("text", "label").write.parquet(texts)
        known = self.spark.read.parquet(texts)
        train_pipeline(known).write().save(path)
        few_rows(self.spark, [(path, known.count())], "path string, trained_on bigint").write.mode("overwrite").parquet(entry)


class RetrainedScoringBatches:
    """Score each tweet with the model of its arrival date; tweets from before the first model wait for it."""

    def __init__(self, ws: Workspace, models: DailyModels):
        self.ws, self.models = ws, models
        self.waiting = VersionedTable(ws.table("waiting_tweets"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waiting = self.waiting.below(spark, batch_id)
        rows = batch.select(TOPIC_ROW)
        fields = TW.with_tweet_fields(rows if waiting is None else rows.unionByName(waiting)).persist()
        try:
            write_batch_output(fields.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason"),
                               self.ws.table("rejected_tweets"), batch_id)
            good = fields.where(F.col("reason").isNull())
            first, arrival = self.models.first_date(), F.to_date("arrival_time")
            # A feed can be ahead of this machine's clock.
            today = max(filter(None, [dt.datetime.now(dt.timezone.utc).date(), fields.agg(F.max(arrival)).first()[0]]))
            if first is None or first > today:
                self.waiting.write(good.select(TOPIC_ROW), batch_id)
                return
            dated = good.withColumn("model_date", F.greatest(arrival, F.lit(first)))
            dates = [r[0] for r in dated.select("model_date").distinct().collect()]
            if dates:
                self._write(reduce(DataFrame.unionByName, [self._scored(dated, date) for date in sorted(dates)]), batch_id)
            if waiting is not None:
                self.waiting.write(good.select(TOPIC_ROW).limit(0), batch_id)
        finally:
            fields.unpersist()

    def _scored(self, dated: DataFrame, date: dt.date) -> DataFrame:
        model, trained_on = self.models.on(date)
        return score_tweets(dated.where(F.col("model_date") == F.lit(date)), model).select(
            "partition", "offset", "arrival_time", "seq", F.lit(date).alias("model_date"), F.lit(trained_on).cast("bigint").alias("trained_on"),
            "label", "sentiment", F.col("scored_value").alias("value"))

    def _write(self, scored: DataFrame, batch_id: int) -> None:
        path = self.ws.table("scored_tweets")
        write_batch_output(scored, path, batch_id)
        stored = scored.sparkSession.read.parquet(f"{path}/batch_id={batch_id}")
        write_topic_batch(scored.sparkSession, stored.select("value", "arrival_time", "seq"), self.ws.topic(SCORED_TOPIC),
                          SCORED_TOPIC, batch_id, order=["seq"])


def start_retrained_scoring(tweets: DataFrame, training: Callable[[], DataFrame], ws: Workspace, **trigger) -> StreamingQuery:
    """Score a stream of topic rows, from stored tables or a message broker, until stopped unless told otherwise.

    Started again on the same workspace, it goes on where it stopped, with the versions saved there.
    """
    models = DailyModels(tweets.sparkSession, training, f"{ws.root}/sentiment_models")
    return start_batches(tweets, RetrainedScoringBatches(ws, models), ws.checkpoint("retrained_scoring"),
                         SeenOffsets(ws.table("tweets_scored")), **trigger)


def stream_scorer_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tweet scored by the model of its day, learned from the tweets scored earlier."""
    ws = Workspace.new(spark, "stream_scorer_retrain")
    drain([start_retrained_scoring(read_stream(spark, tables_dir, "tweet_log"), lambda: labelled_records(spark, tables_dir), ws)])
    return read_batch_outputs(spark, ws.table("scored_tweets"), SCORED_COLUMNS).select(*RESULT_COLUMNS)


RESULT_COLUMNS = ["partition", "offset", "model_date", "trained_on", "label", "sentiment"]
SCORED_COLUMNS = "partition int, offset bigint, model_date date, trained_on bigint, label string, sentiment double"
