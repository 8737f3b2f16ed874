"""Start, drain and stop streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.streaming.seen_offsets import SeenOffsets


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  seen: SeenOffsets, prepare: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
                  name: str | None = None, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Run ``handler`` on the new records of every micro-batch, with progress kept at ``checkpoint``.

    Records that ``seen`` knows from earlier batches are dropped. ``prepare``
    turns the others into what the handler takes and drops copies within the
    batch, which are identical rows; a job that filters does so there, before
    anything is shuffled.

    ``available_now`` drains what is there and stops; otherwise the query keeps
    running with the given processing-time trigger until it is stopped.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        # The batch is computed once and reused by every output the handler
        # writes; batches with no rows (watermark-only batches) write nothing.
        batch = batch.persist()
        fresh = None
        try:
            rows, landed = batch.agg(F.count(F.lit(1)), F.count(seen.number)).first()
            if rows == 0:
                return
            fresh = prepare(seen.unseen(batch, batch_id)).persist()
            if not fresh.isEmpty():
                handler(fresh, batch_id)
            if landed:
                seen.add(batch, landed, batch_id)
        finally:
            for rows in (fresh, batch):
                if rows is not None:
                    rows.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def drain(queries: list[StreamingQuery]) -> None:
    """Wait until every available-now query has processed its input and stopped."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
