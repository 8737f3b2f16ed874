"""Streaming sliding-window means that close each window once.

A micro-batch's values are first summed per key, minute and number of windows
they are in time for; only these sums are copied into windows, merged into the
windows still open, and written out when their window closes. A value that
comes after some of its windows closed counts in the others and is reported.

What closes windows differs. By event time, the watermark before each record
(in arrival order) is the largest event time of earlier records minus a delay:
finer than Spark's own, which moves once per micro-batch. By arrival time, the
clock closes windows as soon as the stream has read what arrived in them, also
while the feed is idle.

The handlers run inside ``foreachBatch`` and keep their state next to the
stream checkpoint, as versioned tables of open windows and of how far time has
come.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timeconv import floor_to
from marketlens.operators.lateness import prior_maximum
from marketlens.operators.windows import SlidingWindows
from marketlens.streaming.state import VersionedTable, few_rows, write_batch_output


@dataclass
class WindowedMeanState:
    """Where one average keeps its state and writes its outputs."""

    root: str

    @property
    def open_windows(self) -> str:
        return f"{self.root}/state/open"

    @property
    def high_mark(self) -> str:
        return f"{self.root}/state/max"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def late(self) -> str:
        return f"{self.root}/late"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"


class OpenWindows:
    """Windows of one average that have not closed yet.

    Values come with the columns ``partition``, ``offset``, ``seq`` (arrival
    order), the key, ``timestamp`` (reported with a result) and the measure.
    """

    def __init__(self, spec: SlidingWindows, state: WindowedMeanState, measure: str, key: str = "symbol"):
        self.spec, self.state, self.measure, self.key = spec, state, measure, key
        self.table, self.marks = VersionedTable(state.open_windows), VersionedTable(state.high_mark)

    def mark(self, spark: SparkSession, batch_id: int) -> int | None:
        """How far time had come before a batch."""
        before = self.marks.below(spark, batch_id)
        return None if before is None else before.first()["max_time"]

    def _in_time(self, time: Column, watermark: Column) -> Column:
        """How many of a value's windows, from the newest down, end after the watermark."""
        all_, slide = self.spec.max_windows, self.spec.slide_units
        newest_end = F.try_add(floor_to(time, slide), F.lit(self.spec.length_units))
        oldest_end = F.try_subtract(newest_end, F.lit((all_ - 1) * slide))
        return (F.when(watermark.isNull() | (watermark < oldest_end), all_)
                .when(watermark >= newest_end, 0)
                .otherwise(F.ceil((newest_end - watermark) / F.lit(slide)))).cast("int")

    def advance(self, items: DataFrame, time: Column, watermark: Column, closed_until: int | None, mark: int | None,
                batch_id: int) -> dict[str, int]:
        """Add a batch's values, report late ones, write windows that end by ``closed_until``, and store the new state.

        ``time`` places a value in windows; ``watermark`` is the largest window end that had closed before it.
        """
        spark, key, spec = items.sparkSession, self.key, self.spec
        placed = (items.withColumn("_pane", floor_to(time, spec.pane_units)).withColumn("watermark", watermark)
                  .withColumn("_in_time", self._in_time(F.col("_pane"), F.col("watermark"))).where(F.col("_pane").isNotNull()))
        ends_in_range = lambda starts: F.filter(starts, lambda s: spec.end_of(s).isNotNull())
        starts = ends_in_range(spec.window_starts(F.col("_pane")))
        late = (placed.where(F.col("_in_time") < spec.max_windows)
                # Windows come newest first; those that closed are the last ones.
                .withColumn("_missed", F.filter(starts, lambda s: spec.end_of(s) <= F.col("watermark")))
                .where(F.size("_missed") > 0)
                .select("partition", "offset", key, "timestamp", "watermark", F.size("_missed").alias("windows_missed"),
                        F.array_min("_missed").alias("first_missed_start"), F.array_max("_missed").alias("last_missed_start"))
                .distinct())
        # Counts ride along with the writes as observed metrics: no extra jobs.
        late_seen = Observation("late")
        write_batch_output(late.observe(late_seen, F.sum("windows_missed").alias("pairs")), self.state.late, batch_id)
        sums = (placed.where(F.col("_in_time") > 0).groupBy(key, "_pane", "_in_time")
                .agg(F.sum(self.measure).alias("total"), F.count(F.lit(1)).alias("n"),
                     F.max("seq").alias("last_order"), F.max_by("timestamp", "seq").alias("last_time")))
        windows = (sums.withColumn("window_start", F.explode(F.slice(starts, F.lit(1), F.col("_in_time"))))
                   .withColumn("window_end", spec.end_of(F.col("window_start"))).drop("_pane", "_in_time"))
        before = self.table.below(spark, batch_id)
        if before is not None:
            windows = windows.unionByName(before)
        windows = (windows.groupBy(key, "window_start", "window_end")
                   .agg(F.sum("total").alias("total"), F.sum("n").alias("n"), F.max("last_order").alias("last_order"),
                        F.max_by("last_time", "last_order").alias("last_time"))).persist()
        try:
            closes = F.lit(False) if closed_until is None else F.col("window_end") <= F.lit(closed_until)
            emitted = windows.where(closes).select(
                key, "window_start", "window_end", (F.col("total") / F.col("n")).alias(self.measure),
                F.col("last_time").alias("timestamp"), "n")
            emitted_seen, open_seen = Observation("emitted"), Observation("open")
            write_batch_output(emitted.observe(emitted_seen, F.count(F.lit(1)).alias("rows")), self.state.output, batch_id)
            self.table.write(windows.where(~closes).observe(open_seen, F.min("window_end").alias("next_end")), batch_id)
            self.marks.write(few_rows(spark, [(mark,)], "max_time bigint"), batch_id)
        finally:
            windows.unpersist()
        return {"late_drops": int(late_seen.get.get("pairs") or 0), "windows_emitted": int(emitted_seen.get.get("rows") or 0),
                "next_end": open_seen.get.get("next_end")}


class LateAwareWindowedMean:
    """Means by event time under a per-record watermark.

    A record that yields several values (a tweet mentioning several symbols)
    repeats its seq and timestamp.
    """

    def __init__(self, spec: SlidingWindows, delay_units: int, state: WindowedMeanState, measure: str = "price"):
        self.delay, self.windows = delay_units, OpenWindows(spec, state, measure)

    def process(self, items: DataFrame, batch_id: int) -> dict[str, int]:
        """Take a batch's values; they are read several times and should be cached."""
        stats = items.agg(F.max("timestamp").alias("high"), F.count(F.lit(1)).alias("n")).first()
        if stats["high"] is None:
            return {"late_drops": 0, "windows_emitted": 0}
        carried = self.windows.mark(items.sparkSession, batch_id)
        high = stats["high"] if carried is None else max(carried, stats["high"])
        with_prior = prior_maximum(items, "seq", "timestamp", "_prior", carried=carried, row_count=stats["n"])
        return self.windows.advance(with_prior, F.col("timestamp"), F.col("_prior") - F.lit(self.delay),
                                    high - self.delay, high, batch_id)


class ClockedWindowedMean:
    """Means by arrival time, closed by the clock.

    ``settle_seconds`` is how long a record may take from its arrival in the
    log until the stream reads it. When all records of a batch arrived within
    that time of the clock, or there are none, the stream has caught up: every
    window that ended longer ago closes. While it works through older records,
    no window closes, so a backlog loses nothing whatever its order.
    """

    def __init__(self, spec: SlidingWindows, settle_seconds: int, state: WindowedMeanState, measure: str = "price"):
        self.settle, self.windows = settle_seconds * spec.per_second, OpenWindows(spec, state, measure)
        # The end of the next window to close; unknown until the first batch of a run.
        self.next_end: int | None = -(1 << 63)

    @property
    def all_closed(self) -> bool:
        return self.next_end is None

    def process(self, items: DataFrame, clock: int | None, oldest: int | None, batch_id: int) -> dict[str, int]:
        """Take a batch's values with their ``arrival``, the latest clock time and the arrival of its oldest record."""
        if oldest is None and (self.next_end is None or clock is None or self.next_end > clock - self.settle):
            return {"late_drops": 0, "windows_emitted": 0}  # a tick with nothing to close
        closed = self.windows.mark(items.sparkSession, batch_id)
        until = closed
        if clock is not None and (oldest is None or oldest >= clock - self.settle):
            until = clock - self.settle if closed is None else max(closed, clock - self.settle)
        counts = self.windows.advance(items, F.col("arrival"), F.lit(closed).cast("long"), until, until, batch_id)
        self.next_end = counts["next_end"]
        return counts
