"""Streaming sentiment averages over the tweets-sentiment topic.

Mentions are found and parsed without state; copies of a record are dropped
by their coordinates. Invalid mentions go to a reject table with
their reason. Only valid mentions move the per-record watermark (30 seconds
behind the largest ``timestamp_ms`` seen, in epoch milliseconds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import mentions as M
from marketlens.operators.windows import MILLIS
from marketlens.sinks.workspace import Workspace
from marketlens.sources.clock import with_clock
from marketlens.sources.watchlist import watchlist_symbols
from marketlens.streaming.averages import AverageBatches, Feed
from marketlens.streaming.runner import drain, start_batches
from marketlens.streaming.seen_offsets import SeenOffsets
from marketlens.tables import read_stream

SENTIMENT_TOPICS = {15: "symbol-sentiment-ma-15-1", 5: "symbol-sentiment-ma-5-1"}
MENTIONS = Feed("sentiment", MILLIS, SENTIMENT_TOPICS, valid=M.valid_mentions, refused=M.invalid_mentions)
RESULT_COLUMNS = MENTIONS.columns


def start_sentiment_average(rows: DataFrame, symbols: list[str], length: int, ws: Workspace, by_arrival: bool = False,
                            fail_fast: bool = False, **trigger) -> tuple[AverageBatches, StreamingQuery]:
    """Start the average over a stream of tweets-sentiment topic rows, whatever its source."""
    handler = AverageBatches(MENTIONS, ws, length, by_arrival=by_arrival, fail_fast=fail_fast)
    name = f"sentiment_ma_{length}_1" + "_arrival" * by_arrival
    # Records without a mention stay in the stream, so that the offsets seen have no gaps.
    records = M.mentioning_records(with_clock(rows) if by_arrival else rows, symbols,
                                   keep=("partition", "offset", "seq", "arrival_time"), dedup=False, others=True)
    return handler, start_batches(records, handler, ws.checkpoint(name), SeenOffsets(ws.table(f"{name}_input")), **trigger)


def run_sentiment_stream(spark: SparkSession, tables_dir: str, length: int, ws: Workspace,
                         max_files_per_trigger: int | None = None) -> AverageBatches:
    """Average the mentions that are there and stop."""
    rows = read_stream(spark, tables_dir, "scored_tweet_log", max_files_per_trigger)
    handler, query = start_sentiment_average(rows, watchlist_symbols(spark, tables_dir), length, ws)
    drain([query])
    return handler


def stream_sentiment_ma_15_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming 15/1 sentiment average with a 30-second per-record watermark."""
    ws = Workspace.new(spark, "stream_sentiment_ma_15_1")
    return run_sentiment_stream(spark, tables_dir, 15, ws).results(spark)


def stream_sentiment_ma_5_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming 5/1 sentiment average (the averaging job's default length), per-record watermark."""
    ws = Workspace.new(spark, "stream_sentiment_ma_5_1")
    return run_sentiment_stream(spark, tables_dir, 5, ws).results(spark)


def stream_late_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions the streaming 15/1 sentiment average drops as late, per record and symbol."""
    ws = Workspace.new(spark, "stream_late_mentions")
    late = run_sentiment_stream(spark, tables_dir, 15, ws).late(spark)
    return late.select("partition", "offset", "symbol", "timestamp", "watermark", "windows_missed")
