"""Streaming intake, relay, scoring and index loading.

Every job reads its input as a stream, drops copies of a record by their
coordinates (see ``seen_offsets``), and writes each micro-batch idempotently (``batch_id`` folders, batch-
based topic offsets), so a stop and restart from the checkpoint neither loses
nor repeats anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import index as IX
from marketlens.operators import polls as P
from marketlens.operators import tweets as TW
from marketlens.operators.scoring import DEFAULT_MODEL, SentimentModel
from marketlens.plans.index_jobs import TOPIC_TABLES
from marketlens.plans.tweet_jobs import score_tweets
from marketlens.sinks.ranged_index import RangedIndex
from marketlens.sinks.topic_writer import write_topic_batch
from marketlens.sinks.workspace import Workspace
from marketlens.sources.watchlist import watchlist_symbols
from marketlens.streaming.runner import drain, start_batches
from marketlens.streaming.seen_offsets import SeenOffsets
from marketlens.streaming.state import read_batch_outputs, write_batch_output
from marketlens.tables import read_stream, read_table

# ---- tweet intake ----------------------------------------------------------


class TweetIntakeBatches:
    """Append kept tweets, unchanged, to the tweets topic."""

    def __init__(self, ws: Workspace):
        self.ws = ws

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = self.ws.table("kept_tweets")
        write_batch_output(batch, kept, batch_id)
        stored = spark.read.parquet(f"{kept}/batch_id={batch_id}")
        write_topic_batch(spark, stored.select("value", "arrival_time", "seq"), self.ws.topic("tweets"),
                          "tweets", batch_id, order=["seq"])


def start_tweet_intake(rows: DataFrame, symbols: list[str], ws: Workspace, language: str | None = "en", **trigger) -> StreamingQuery:
    """Take in a stream of raw tweet rows, whatever its source."""
    def kept(batch: DataFrame) -> DataFrame:
        # Only what passes the filter is shuffled to drop copies.
        return (TW.intake_filter(TW.with_tweet_fields(batch), symbols, language)
                .select("partition", "offset", "arrival_time", "seq", "value").distinct())

    return start_batches(rows, TweetIntakeBatches(ws), ws.checkpoint("tweet_intake"), SeenOffsets(ws.table("tweets_read")), kept, **trigger)


def stream_tweet_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming intake of the raw tweet feed into the tweets topic."""
    ws = Workspace.new(spark, "stream_tweet_ingest")
    drain([start_tweet_intake(read_stream(spark, tables_dir, "tweet_log"), watchlist_symbols(spark, tables_dir), ws)])
    return read_batch_outputs(spark, ws.table("kept_tweets"), "partition int, offset bigint, arrival_time timestamp, seq bigint, value string")


# ---- quote intake ----------------------------------------------------------


class QuoteIntakeBatches:
    """Reject bad responses; split the rest into watchlist quotes for stock-quotes."""

    def __init__(self, ws: Workspace, symbols: list[str]):
        self.ws = ws
        self.symbols = symbols

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_output(P.rejected_polls(batch), self.ws.table("rejected_polls"), batch_id)
        split = self.ws.table("split_quotes")
        quotes = P.watchlist_quotes(P.elements(batch, ("poll_id", "polled_at")), self.symbols)
        write_batch_output(quotes.select("poll_id", "polled_at", "position", "symbol", "value"), split, batch_id)
        stored = spark.read.parquet(f"{split}/batch_id={batch_id}")
        write_topic_batch(spark, stored.select("value", F.col("polled_at").alias("arrival_time"),
                                               "poll_id", "position"),
                          self.ws.topic("stock-quotes"), "stock-quotes", batch_id,
                          order=["arrival_time", "poll_id", "position"])


def stream_quote_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming intake of quote-service responses into the stock-quotes topic."""
    ws = Workspace.new(spark, "stream_quote_ingest")
    symbols = watchlist_symbols(spark, tables_dir)
    query = start_batches(read_stream(spark, tables_dir, "quote_polls"), QuoteIntakeBatches(ws, symbols),
                          ws.checkpoint("quote_intake"), SeenOffsets(ws.table("polls_read"), within=(), number="poll_id"))
    drain([query])
    return read_batch_outputs(spark, ws.table("split_quotes")).select("poll_id", "position", "symbol", "value")


# ---- scoring ---------------------------------------------------------------


class ScoringBatches:
    """Score each record once; quarantine the rest; append to tweets-sentiment."""

    def __init__(self, ws: Workspace, model: SentimentModel = DEFAULT_MODEL):
        self.ws = ws
        self.model = model

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fields = TW.with_tweet_fields(batch).persist()
        try:
            write_batch_output(fields.where(F.col("reason").isNotNull())
                               .select("partition", "offset", "value", "reason"),
                               self.ws.table("rejected_tweets"), batch_id)
            scored_path = self.ws.table("scored_tweets")
            write_batch_output(score_tweets(fields, self.model).select(
                "partition", "offset", "arrival_time", "seq", "label", "score", "sentiment",
                F.col("scored_value").alias("value")), scored_path, batch_id)
            stored = spark.read.parquet(f"{scored_path}/batch_id={batch_id}")
            write_topic_batch(spark, stored.select("value", "arrival_time", "seq"),
                              self.ws.topic("tweets-sentiment"), "tweets-sentiment", batch_id, order=["seq"])
        finally:
            fields.unpersist()


def start_scoring(spark: SparkSession, tables_dir: str, ws: Workspace,
                  model: SentimentModel = DEFAULT_MODEL, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    rows = read_stream(spark, tables_dir, "tweet_log", max_files_per_trigger)
    return start_batches(rows, ScoringBatches(ws, model), ws.checkpoint("scoring"), SeenOffsets(ws.table("tweets_scored")),
                         available_now=available_now, processing_time="10 seconds")


def stream_tweets_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming scoring of the tweets topic into tweets-sentiment, resumable after a stop."""
    ws = Workspace.new(spark, "stream_tweets_scored")
    drain([start_scoring(spark, tables_dir, ws)])
    return read_batch_outputs(spark, ws.table("scored_tweets")).select(
        "partition", "offset", "label", "score", "sentiment", "value")


# ---- relay -----------------------------------------------------------------


class RelayBatches:
    """Copy each record's message, unkeyed, into the target topic."""

    def __init__(self, target: str, topic: str):
        self.target = target
        self.topic = topic

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_topic_batch(batch.sparkSession, batch.select("value", "arrival_time", "seq"),
                          self.target, self.topic, batch_id, order=["seq"])


class FeedRelay:
    """A restartable copy of a topic table into another topic; start it, stop it, start again."""

    def __init__(self, spark: SparkSession, tables_dir: str, source_table: str, ws: Workspace,
                 topic: str, max_files_per_trigger: int | None = None):
        self.spark, self.tables_dir, self.source_table = spark, tables_dir, source_table
        self.ws, self.topic, self.max_files = ws, topic, max_files_per_trigger
        self.query: StreamingQuery | None = None

    @property
    def target(self) -> str:
        return self.ws.topic(self.topic)

    def start(self, available_now: bool = True) -> StreamingQuery:
        rows = read_stream(self.spark, self.tables_dir, self.source_table, self.max_files)
        self.query = start_batches(rows, RelayBatches(self.target, self.topic), self.ws.checkpoint(f"relay_{self.topic}"),
                                   SeenOffsets(self.ws.table(f"relayed_{self.topic}")),
                                   available_now=available_now, processing_time="10 seconds")
        return self.query

    def stop(self) -> None:
        if self.query is not None:
            self.query.stop()

    def copied(self) -> DataFrame:
        return read_batch_outputs(self.spark, self.target)


def feed_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the tweet feed into a topic table and return the copied messages."""
    relay = FeedRelay(spark, tables_dir, "tweet_log", Workspace.new(spark, "feed_relay"), "tweets")
    drain([relay.start()])
    return relay.copied().select("value")


# ---- index loading ---------------------------------------------------------


class IndexLoadBatches:
    """Load each batch's documents into the index and set its unloadable records aside."""

    def __init__(self, ws: Workspace, index: RangedIndex):
        self.ws = ws
        self.index = index

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        routed = IX.with_load_status(IX.route(batch)).persist()
        try:
            write_batch_output(routed.where(F.col("reason").isNotNull())
                               .select("topic", "partition", "offset", "value", "reason"),
                               self.ws.table("load_errors"), batch_id)
            # Load 0 is what the index held at the start.
            self.index.upsert(routed.where(F.col("reason").isNull())
                              .select("doc_id", "index_name", F.col("value").alias("source")), batch_id + 1)
        finally:
            routed.unpersist()


def topic_streams(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic logs as one stream of rows."""
    logs = [read_stream(spark, tables_dir, t, max_files_per_trigger) for t in TOPIC_TABLES]
    return reduce(DataFrame.unionByName, logs)


def start_index_load(rows: DataFrame, index: RangedIndex, ws: Workspace, **trigger) -> StreamingQuery:
    """Load a stream of topic rows, of any topics, into the index; runs until stopped unless told otherwise."""
    return start_batches(rows, IndexLoadBatches(ws, index), ws.checkpoint("index_load"),
                         SeenOffsets(ws.table("records_loaded"), within=("topic", "partition")), **trigger)


def stream_index_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous load of the topic logs into the stored index; replays add nothing."""
    ws = Workspace.new(spark, "stream_index_load")
    index = RangedIndex(spark, ws.table("index"))
    index.upsert(read_table(spark, tables_dir, "index_documents"), 0)
    drain([start_index_load(topic_streams(spark, tables_dir), index, ws)])
    return index.documents()
