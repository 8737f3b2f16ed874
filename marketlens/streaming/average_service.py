"""The moving averages of prices and sentiment as one service that runs until stopped."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.sinks.workspace import Workspace
from marketlens.sources.watchlist import watchlist_symbols
from marketlens.streaming.averages import AverageBatches
from marketlens.streaming.quote_streams import PRICE_TOPICS, start_price_averages
from marketlens.streaming.runner import drain
from marketlens.streaming.sentiment_streams import SENTIMENT_TOPICS, start_sentiment_average
from marketlens.tables import read_stream

PRICE_LENGTHS, SENTIMENT_LENGTH = (5, 15), 15


class MovingAverageService:
    """Averages two streams of topic rows into three topics.

    ``quotes`` and ``scored_tweets`` are streams in the topic-table shape, from
    stored topic tables (``tables.read_stream``) or from a message broker
    (``sources.kafka.kafka_topic_stream``). Progress, state and outputs live in
    the workspace: a service started again on it goes on where the last one
    stopped, without loss or repeats.

    ``by_arrival`` takes windows of arrival time: the clock closes them, also
    while the feeds are idle. ``fail_fast`` ends the service at the first record
    that it cannot use instead of setting it aside.
    """

    def __init__(self, spark: SparkSession, quotes: DataFrame, scored_tweets: DataFrame, symbols: list[str], ws: Workspace,
                 by_arrival: bool = False, fail_fast: bool = False):
        self.spark, self.quotes, self.scored_tweets, self.symbols, self.ws = spark, quotes, scored_tweets, symbols, ws
        self.policy = {"by_arrival": by_arrival, "fail_fast": fail_fast}
        self.prices: dict[int, AverageBatches] = {}
        self.sentiment: AverageBatches | None = None
        self.queries: list[StreamingQuery] = []

    def start(self, **trigger) -> "MovingAverageService":
        """Run until stopped; ``available_now=True`` processes what is there and ends."""
        trigger = {"available_now": False} | self.policy | trigger
        self.prices, prices = start_price_averages(self.quotes, PRICE_LENGTHS, self.ws, **trigger)
        self.sentiment, sentiment = start_sentiment_average(self.scored_tweets, self.symbols, SENTIMENT_LENGTH, self.ws, **trigger)
        self.queries = [prices, sentiment]
        return self

    def await_closed(self, timeout: float = 600.0) -> None:
        """With windows by arrival: wait until the clock has closed every window of the records that there are."""
        deadline = time.monotonic() + timeout
        while not all(handler.mean.all_closed for handler in [*self.prices.values(), self.sentiment]):
            for query in self.queries:
                if query.exception() is not None:
                    raise query.exception()
            if time.monotonic() > deadline:
                raise TimeoutError(f"windows still open after {timeout} seconds")
            time.sleep(0.1)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def results(self) -> DataFrame:
        """Every window sent so far, with its topic."""
        sent = [(PRICE_TOPICS[n], handler.results(self.spark).withColumnRenamed("price", "value")) for n, handler in self.prices.items()]
        sent.append((SENTIMENT_TOPICS[SENTIMENT_LENGTH], self.sentiment.results(self.spark).withColumnRenamed("sentiment", "value")))
        return reduce(DataFrame.unionByName, [rows.select(F.lit(topic).alias("topic"), "*") for topic, rows in sent])


def stream_moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three averages of the stored quote and scored-tweet topics."""
    service = MovingAverageService(
        spark, read_stream(spark, tables_dir, "quote_log"), read_stream(spark, tables_dir, "scored_tweet_log"),
        watchlist_symbols(spark, tables_dir), Workspace.new(spark, "stream_moving_averages")).start(available_now=True)
    drain(service.queries)
    return service.results()


def stream_moving_averages_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three averages by arrival time, from a service that runs until the clock has closed every window."""
    service = MovingAverageService(
        spark, read_stream(spark, tables_dir, "quote_log"), read_stream(spark, tables_dir, "scored_tweet_log"),
        watchlist_symbols(spark, tables_dir), Workspace.new(spark, "stream_moving_averages_arrival"), by_arrival=True).start()
    try:
        service.await_closed()
    finally:
        service.stop()
    return service.results()
