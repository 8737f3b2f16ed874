"""Streaming price averages over the stock-quotes topic.

The quote log is read as a stream and parsed without state; copies of a record
are dropped by their coordinates, refused records go to a reject table with
their reason, and each window length has its own handler and state (see
``averages``). All lengths share one query, so the topic is read and parsed
once. Closed windows are also written as compact ``{symbol, price, timestamp}``
messages to the length's output topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import quotes as Q
from marketlens.operators.windows import SECONDS
from marketlens.sinks.workspace import Workspace
from marketlens.sources.clock import with_clock
from marketlens.streaming.averages import AverageBatches, Feed
from marketlens.streaming.runner import drain, start_batches
from marketlens.streaming.seen_offsets import SeenOffsets
from marketlens.streaming.state import read_batch_outputs
from marketlens.tables import read_stream

PRICE_TOPICS = {5: "stock-quotes-ma-5-1", 15: "stock-quotes-ma-15-1"}
PRICES = Feed("price", SECONDS, PRICE_TOPICS,
              valid=lambda records: records.where(F.col("reason").isNull()).drop("value", "reason"),
              refused=lambda records: records.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason"))
RESULT_COLUMNS = PRICES.columns


def quote_records(rows: DataFrame) -> DataFrame:
    """Typed quote records of a stream of topic rows, whatever its source, with the reason of refused ones.

    Only refused records keep their message.
    """
    return Q.with_quote_fields(rows).select("partition", "offset", "seq", "arrival_time", "symbol", "price", "timestamp", "reason",
                                            F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))


def quote_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored quote log as a stream of typed records, copies included."""
    return quote_records(read_stream(spark, tables_dir, "quote_log", max_files_per_trigger))


def spark_watermark_averages(quotes: DataFrame, length: int, slide: int = 1,
                             delay: str = "30 seconds") -> DataFrame:
    """The same averages under Spark's own event-time watermark, for append-mode sinks.

    ``quotes`` is a stream from :func:`quote_stream` over a log without copies. Spark advances the watermark once per micro-batch (not per record), so a
    late record may still count when it shares a micro-batch with the record
    that would have made it late. Each window is emitted once, when the
    watermark passes its end, and its state is then dropped.
    """
    valid = (quotes.where(F.col("reason").isNull())
             .withColumn("event_time", Q.quote_event_time(F.col("timestamp")))
             .where(F.col("event_time").isNotNull()))
    windowed = (valid.withWatermark("event_time", delay)
                .groupBy(F.window("event_time", f"{length} minutes", f"{slide} minutes"), "symbol")
                .agg(F.avg("price").alias("price"), F.max_by("timestamp", "seq").alias("timestamp"),
                     F.count(F.lit(1)).alias("n")))
    return windowed.select("symbol", F.unix_seconds(F.col("window.start")).alias("window_start"),
                           F.unix_seconds(F.col("window.end")).alias("window_end"), "price", "timestamp", "n")


def start_price_averages(quotes: DataFrame, lengths: tuple[int, ...], ws: Workspace, by_arrival: bool = False,
                         fail_fast: bool = False, **trigger) -> tuple[dict[int, AverageBatches], StreamingQuery]:
    """Start one query over a stream of stock-quotes topic rows that feeds all lengths."""
    handlers = {length: AverageBatches(PRICES, ws, length, by_arrival=by_arrival, fail_fast=fail_fast) for length in lengths}

    def process(batch: DataFrame, batch_id: int) -> None:
        for handler in handlers.values():
            handler(batch, batch_id)

    name = f"price_ma_{'_'.join(map(str, lengths))}_1" + "_arrival" * by_arrival
    records = quote_records(with_clock(quotes) if by_arrival else quotes)
    return handlers, start_batches(records, process, ws.checkpoint(name), price_records_seen(ws, name), **trigger)


def price_records_seen(ws: Workspace, name: str) -> SeenOffsets:
    return SeenOffsets(ws.table(f"{name}_input"))


def run_price_streams(spark: SparkSession, tables_dir: str, lengths: tuple[int, ...], ws: Workspace,
                      max_files_per_trigger: int | None = None) -> dict[int, AverageBatches]:
    """Average the quotes that are there, for all window lengths, and stop."""
    handlers, query = start_price_averages(read_stream(spark, tables_dir, "quote_log", max_files_per_trigger), lengths, ws)
    drain([query])
    return handlers


def stream_price_ma_5_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming 5/1 price average with a 30-second per-record watermark."""
    ws = Workspace.new(spark, "stream_price_ma_5_1")
    return run_price_streams(spark, tables_dir, (5,), ws)[5].results(spark)


def stream_price_ma_15_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming 15/1 price average with a 30-second per-record watermark."""
    ws = Workspace.new(spark, "stream_price_ma_15_1")
    return run_price_streams(spark, tables_dir, (15,), ws)[15].results(spark)


def stream_price_ma_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quote stream feeding the 5/1 and 15/1 averages, each with its own state and topic."""
    ws = Workspace.new(spark, "stream_price_ma_fanout")
    handlers = run_price_streams(spark, tables_dir, (5, 15), ws)
    parts = [h.results(spark).select(F.lit(PRICE_TOPICS[n]).alias("topic"), *RESULT_COLUMNS)
             for n, h in handlers.items()]
    return parts[0].unionByName(parts[1])


def stream_late_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes the streaming 5/1 average drops as late, with how many windows they missed."""
    ws = Workspace.new(spark, "stream_late_quotes")
    late = run_price_streams(spark, tables_dir, (5,), ws)[5].late(spark)
    return late.select("partition", "offset", "symbol", "timestamp", "watermark", "windows_missed")


def stream_late_quotes_15_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes the streaming 15/1 average drops as late, with the first and last window they missed."""
    ws = Workspace.new(spark, "stream_late_quotes_15_1")
    late = run_price_streams(spark, tables_dir, (15,), ws)[15].late(spark)
    return late.select("partition", "offset", "symbol", "timestamp", "watermark", "windows_missed",
                       "first_missed_start", "last_missed_start")


def stream_observe(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Totals of the streaming 5/1 price job: rows read, records, rejects, late drops and windows emitted.

    The counts are stored per micro-batch, so on an earlier run's workspace
    they go on from there.
    """
    ws = ws or Workspace.new(spark, "stream_observe")
    handler = run_price_streams(spark, tables_dir, (5,), ws)[5]
    totals = read_batch_outputs(spark, handler.state.metrics).groupBy("metric").agg(F.sum("value").cast("bigint").alias("value"))
    landed = spark.createDataFrame([("input_rows", price_records_seen(ws, "price_ma_5_1").landed_rows(spark))], totals.schema)
    return landed.unionByName(totals)
