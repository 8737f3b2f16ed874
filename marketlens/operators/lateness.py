"""Per-record event-time watermarks, computed without a single-task scan.

The averaging jobs follow a per-record watermark: records are taken in arrival
order (``seq``), and before each record the watermark is the largest event time
among earlier records minus a fixed delay. A record still counts in a window
only if the window ends after that watermark.

The watermark of every record is a prefix maximum over arrival order. It is
computed in three distributed steps: arrival order is cut into chunks at
approximate quantiles of ``seq`` (so chunks are balanced whatever the keys
look like); each chunk's own maximum is found, and a running maximum over the
small table of chunk maxima gives what precedes each chunk; inside a chunk a
window function gives the running maximum of earlier rows. Chunks are found
by a binary search over the quantile bounds, so the number of chunks can grow
with the input without making each row dearer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
MAX_CHUNKS = 4096
ROWS_PER_CHUNK = 1_000_000


def chunk_of(order: Column, bounds: list[int]) -> Column:
    """Index of the chunk holding ``order``: the number of bounds below it.

    Written out as a balanced tree of comparisons, so each row costs about
    log2(chunks) comparisons inside generated code.
    """
    def build(lo: int, hi: int) -> Column:
        # Chunks lo..hi remain; bounds[lo..hi-1] separate them.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(order <= F.lit(bounds[mid]).cast("bigint"), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def prior_maximum(rows: DataFrame, order: str, value: str, out: str,
                  carried: int | None = None, chunks: int | None = None,
                  row_count: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows with a smaller ``order``, and ``carried``.

    Rows sharing an ``order`` value never see each other. ``carried`` is the
    maximum from input that came before ``rows`` (earlier micro-batches).
    ``rows`` is read several times, so callers pass stored or cached rows.
    Without ``chunks``, there is one chunk per ``ROWS_PER_CHUNK`` rows
    (``row_count`` saves counting them).
    """
    if chunks is None:
        if row_count is None:
            row_count = rows.count()
        chunks = -(-row_count // ROWS_PER_CHUNK)
    chunks = max(1, min(chunks, MAX_CHUNKS))
    probs = [i / chunks for i in range(1, chunks)]
    bounds = []
    if probs:
        got = rows.agg(F.percentile_approx(order, probs, DEFAULT_ACCURACY).alias("b")).first()
        bounds = sorted(set(got["b"] or []))
    tagged = rows.withColumn("_chunk", chunk_of(F.col(order), bounds))
    earlier_chunks = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per chunk: a table whose size is bounded by ``chunks``.
    before = (tagged.groupBy("_chunk").agg(F.max(value).alias("_cmax"))
              .withColumn("_before", F.max("_cmax").over(earlier_chunks))
              .select("_chunk", "_before"))
    earlier_rows = (Window.partitionBy("_chunk").orderBy(F.col(order))
                    .rangeBetween(Window.unboundedPreceding, -1))
    result = (tagged.withColumn("_within", F.max(value).over(earlier_rows))
              .join(F.broadcast(before), "_chunk", "left"))
    prior = F.greatest(F.col("_before"), F.col("_within"), F.lit(carried).cast(rows.schema[value].dataType))
    return result.withColumn(out, prior).drop("_chunk", "_before", "_within")


def windows_missed(window_ends: Column, watermark: Column) -> Column:
    """Number of window ends at or before the watermark (0 when there is none)."""
    return F.when(watermark.isNull(), F.lit(0)).otherwise(
        F.size(F.filter(window_ends, lambda e: e <= watermark)))
