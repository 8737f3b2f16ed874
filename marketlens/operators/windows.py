"""Sliding event-time windows and moving averages.

Windows are ``[window_start, window_end)`` on an integer epoch axis, with
starts on multiples of the slide. A value lies in every window that contains
its time, so with the slide dividing the length each value lies in
``length / slide`` windows.

Averages are computed by panes (Li et al., "No Pane, No Gain", 2005): values
are first summed per key and pane of ``gcd(length, slide)``, with Spark's
partial aggregation doing most of that before the shuffle, and only the pane
partials are copied into the windows that contain them. That makes the
window fan-out work independent of the input size and lets a hot key be
absorbed by map-side combining.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timeconv import floor_to

SECONDS = 1          # epoch seconds per second
MILLIS = 1000        # epoch milliseconds per second


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of ``length`` minutes sliding by ``slide`` minutes on an epoch axis.

    ``per_second`` is the number of axis units per second: 1 for epoch
    seconds, 1000 for epoch milliseconds.
    """

    length: int
    slide: int
    per_second: int = SECONDS

    def __post_init__(self):
        if self.length <= 0 or self.slide <= 0:
            raise ValueError("window length and slide must be positive")
        if self.slide > self.length:
            raise ValueError("the slide must not exceed the window length")

    @property
    def length_units(self) -> int:
        return self.length * 60 * self.per_second

    @property
    def slide_units(self) -> int:
        return self.slide * 60 * self.per_second

    @property
    def pane_units(self) -> int:
        return math.gcd(self.length, self.slide) * 60 * self.per_second

    @property
    def max_windows(self) -> int:
        return -(-self.length // self.slide)

    def window_starts(self, time: Column) -> Column:
        """Array of the starts of every window containing ``time``."""
        last = floor_to(time, self.slide_units)
        ks = F.sequence(F.lit(0), F.lit(self.max_windows - 1))
        starts = F.transform(ks, lambda k: F.try_subtract(last, k * F.lit(self.slide_units)))
        return F.filter(starts, lambda s: s.isNotNull() & (F.try_add(s, F.lit(self.length_units)) > time))

    def end_of(self, start: Column) -> Column:
        return F.try_add(start, F.lit(self.length_units))


def assign_windows(rows: DataFrame, spec: SlidingWindows, time: str) -> DataFrame:
    """One row per input row and window containing ``time``: adds window_start, window_end."""
    return (rows.withColumn("window_start", F.explode(spec.window_starts(F.col(time))))
            .withColumn("window_end", spec.end_of(F.col("window_start")))
            .where(F.col("window_end").isNotNull()))


def pane_partials(rows: DataFrame, spec: SlidingWindows, key: str, time: str,
                  measure: str, order: str | None, carry: str | None = None) -> DataFrame:
    """Per key and pane of ``time``: sum, count, largest ``carry`` and the ``carry`` of the last arrival.

    ``carry`` is the timestamp reported with the result; it defaults to ``time``.
    """
    carry = carry or time
    aggs = [F.sum(measure).alias("total"), F.count(F.lit(1)).alias("n"),
            F.max(carry).alias("max_time")]
    if order is not None:
        aggs += [F.max(order).alias("last_order"), F.max_by(carry, order).alias("last_time")]
    return (rows.withColumn("pane_start", floor_to(F.col(time), spec.pane_units))
            .where(F.col("pane_start").isNotNull())
            .groupBy(key, "pane_start").agg(*aggs))


def windows_from_panes(panes: DataFrame, spec: SlidingWindows, key: str,
                       ordered: bool = True) -> DataFrame:
    """Roll pane partials up into windows: key, window_start, window_end, total, n, ...

    A pane lies wholly inside every window that contains its start.
    """
    expanded = assign_windows(panes, spec, "pane_start")
    aggs = [F.sum("total").alias("total"), F.sum("n").alias("n"), F.max("max_time").alias("max_time")]
    if ordered:
        aggs += [F.max_by("last_time", "last_order").alias("last_time")]
    return expanded.groupBy(key, "window_start", "window_end").agg(*aggs)


def moving_average(rows: DataFrame, spec: SlidingWindows, key: str, time: str,
                   measure: str, order: str | None, out: str,
                   timestamp: str = "last", carry: str | None = None) -> DataFrame:
    """Per key and window: mean of ``measure``, count and a carried timestamp.

    ``rows`` holds one row per counted value. ``timestamp="last"`` carries the
    time of the value with the largest ``order`` (the last to arrive);
    ``timestamp="max"`` carries the largest time, as merging partials does.
    ``carry`` names the reported time when windows follow another clock
    (arrival time). Output columns: key, window_start, window_end, <out>, timestamp, n.
    """
    ordered = timestamp == "last"
    panes = pane_partials(rows, spec, key, time, measure, order if ordered else None, carry)
    windows = windows_from_panes(panes, spec, key, ordered=ordered)
    carried = F.col("last_time") if ordered else F.col("max_time")
    return windows.select(key, "window_start", "window_end",
                          (F.col("total") / F.col("n")).alias(out),
                          carried.alias("timestamp"), F.col("n"))
