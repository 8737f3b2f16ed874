"""Handler of one streaming average, of prices or of sentiment, by event time or by arrival time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.windows import MILLIS, SlidingWindows
from marketlens.sinks.topic_writer import to_result_json, write_topic_batch
from marketlens.sinks.workspace import Workspace
from marketlens.sources.clock import is_tick
from marketlens.streaming.state import few_rows, read_batch_outputs, write_batch_output
from marketlens.streaming.windowed_average import ClockedWindowedMean, LateAwareWindowedMean, WindowedMeanState

WATERMARK_DELAY_SECONDS = 30
# How long a record may take from its arrival in the log until a stream reads it.
SETTLE_SECONDS = 60


class InvalidRecordError(RuntimeError):
    """A fail-fast stream met a record that it cannot use."""


@dataclass(frozen=True)
class Feed:
    """The kind of records that an average takes, classified: ``reason`` says why a record is refused."""

    measure: str
    per_second: int
    topics: dict[int, str]
    valid: Callable[[DataFrame], DataFrame]
    refused: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> list[str]:
        return ["symbol", "window_start", "window_end", self.measure, "timestamp", "n"]


class AverageBatches:
    """Averages micro-batches of one feed; they come persisted (see ``start_batches``).

    ``by_arrival`` takes windows of arrival time, which the clock closes; the
    stream then needs ticks (``sources.clock``). ``fail_fast`` stops at a batch
    with a refused record, before anything of the batch is counted, so that a
    restart under either policy goes on from there; otherwise refused records
    go to a table with their reasons.
    """

    def __init__(self, feed: Feed, ws: Workspace, length: int, slide: int = 1, by_arrival: bool = False,
                 fail_fast: bool = False, settle_seconds: int = SETTLE_SECONDS):
        self.feed, self.ws, self.by_arrival, self.fail_fast = feed, ws, by_arrival, fail_fast
        self.topic = feed.topics.get(length)
        self.state = WindowedMeanState(ws.table(f"{feed.measure}_ma_{length}_{slide}" + "_arrival" * by_arrival))
        spec = SlidingWindows(length, slide, feed.per_second)
        self.mean = (ClockedWindowedMean(spec, settle_seconds, self.state, feed.measure) if by_arrival else
                     LateAwareWindowedMean(spec, WATERMARK_DELAY_SECONDS * feed.per_second, self.state, feed.measure))

    def _stop_at_refused(self, records: DataFrame) -> None:
        first = (records.where(F.col("reason").isNotNull())
                 .agg(F.min_by(F.struct("partition", "offset", "reason"), "seq").alias("r")).first()["r"])
        if first is not None:
            raise InvalidRecordError(f"record at partition {first['partition']} offset {first['offset']} is {first['reason']}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.where(~is_tick()) if self.by_arrival else batch
        if self.fail_fast:
            self._stop_at_refused(records)
        if self.by_arrival:
            self._by_arrival(batch, records, batch_id)
        else:
            self._count(records, batch_id, lambda items: self.mean.process(items, batch_id))

    def _by_arrival(self, batch: DataFrame, records: DataFrame, batch_id: int) -> None:
        arrival = (F.unix_millis if self.feed.per_second == MILLIS else F.unix_seconds)(F.col("arrival_time"))
        times = batch.agg(F.max(F.when(is_tick(), arrival)).alias("clock"), F.min(F.when(~is_tick(), arrival)).alias("oldest")).first()
        close = lambda items: self.mean.process(items.withColumn("arrival", arrival), times["clock"], times["oldest"], batch_id)
        if times["oldest"] is None:
            self._publish(batch.sparkSession, close(self.feed.valid(records)), batch_id)
        else:
            self._count(records, batch_id, close)

    def _count(self, records: DataFrame, batch_id: int, add: Callable[[DataFrame], dict]) -> None:
        """Average the valid records; store the refused ones and how many there were of each."""
        spark, seen = records.sparkSession, Observation("records")
        counted = records.observe(seen, F.count(F.lit(1)).alias("records"), F.count("reason").alias("invalid"))
        # Each average keeps its own reject table: parallel queries never share a folder.
        write_batch_output(self.feed.refused(counted), self.state.rejects, batch_id)
        counts = add(self.feed.valid(records))
        metrics = [("records", seen.get["records"]), ("invalid_records", seen.get["invalid"]),
                   ("late_drops", counts["late_drops"]), ("windows_emitted", counts["windows_emitted"])]
        write_batch_output(few_rows(spark, metrics, "metric string, value bigint"), self.state.metrics, batch_id)
        self._publish(spark, counts, batch_id)

    def _publish(self, spark: SparkSession, counts: dict, batch_id: int) -> None:
        """Write closed windows as compact messages to the average's topic."""
        if self.topic is not None and counts["windows_emitted"] > 0:
            emitted = spark.read.parquet(f"{self.state.output}/batch_id={batch_id}")
            write_topic_batch(spark, to_result_json(emitted, self.feed.measure).select("value", "symbol", "window_start"),
                              self.ws.topic(self.topic), self.topic, batch_id, order=["symbol", "window_start"])

    def results(self, spark: SparkSession) -> DataFrame:
        """The windows sent so far.

        A restarted stream writes its last batch again; a reader that meets this must read again.
        """
        schema = f"symbol string, window_start bigint, window_end bigint, {self.feed.measure} double, timestamp bigint, n bigint"
        return read_batch_outputs(spark, self.state.output, schema).select(*self.feed.columns)

    def late(self, spark: SparkSession) -> DataFrame:
        return read_batch_outputs(spark, self.state.late)
