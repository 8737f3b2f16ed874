"""Write messages to a topic table, assigning partitions and gapless offsets.

Messages are unkeyed: the partition is a hash of the message text, so a rerun
over the same input puts every message in the same partition. Within a
partition, offsets run 0, 1, 2, ... (continuing after what is already stored
when appending) in the order of the given columns and then the text; ``seq``
rises in that order over all partitions.

Up to ``FEW_MESSAGES`` are numbered partition by partition. With more, no task
numbers a whole partition: the messages are cut into ranges of the order
columns and stored with their range; running sums over the small table of range
sizes give each range its first offsets, and rows are numbered inside their
range only. Both ways give the same rows.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import exists, run_dir
from marketlens.streaming.state import VersionedTable

DEFAULT_PARTITIONS = 8
FEW_MESSAGES = 500_000
# Messages of one range, about.
RANGE_MESSAGES = 250_000


def _in_ranges(messages: DataFrame, keys: list[str], ranges: int) -> DataFrame:
    """The messages stored with ``_range``, the number of their range in the order of ``keys``.

    Ranges are found by sampling, so they are stored: counting and numbering
    must see the same ones. Equal messages may be spread over several ranges.
    """
    path = run_dir(messages.sparkSession, "topic-ranges")
    (messages.withColumn("_tie", F.rand(0)).repartitionByRange(ranges, *keys, "_tie")
     .withColumn("_range", F.spark_partition_id()).drop("_tie").write.parquet(path))
    return messages.sparkSession.read.parquet(path)


def assign_coordinates(messages: DataFrame, topic: str, partitions: int = DEFAULT_PARTITIONS,
                       order: list[str] | None = None, start_offsets: DataFrame | None = None,
                       first_seq: int = 0) -> DataFrame:
    """topic, partition, offset, arrival_time, seq and value for each message.

    ``messages`` has a ``value`` column, and optionally the source's
    ``arrival_time``, ``seq`` and ``origin`` (what the message was made of),
    which are carried over; without a ``seq``, messages are numbered from
    ``first_seq``. ``start_offsets`` (partition, next_offset) continues
    existing partitions. Messages should be stored ones: they are counted first.
    """
    keys = [*(order or []), "value"]
    partition = F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int")
    count = messages.count()
    if count <= FEW_MESSAGES:
        numbered = messages.withColumn("partition", partition).withColumn("_base", F.lit(0).cast("bigint"))
        scope = []
        if "seq" not in messages.columns:
            numbered = numbered.withColumn("seq", F.row_number().over(Window.orderBy(*keys)) - 1 + F.lit(first_seq))
    else:
        scope = ["_range"]
        ranged = _in_ranges(messages, keys, -(-count // RANGE_MESSAGES)).withColumn("partition", partition)
        # One row per range and partition, however many messages there are.
        counts = ranged.groupBy("_range", "partition").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.partitionBy("partition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        earlier = Window.orderBy("_range").rangeBetween(Window.unboundedPreceding, -1)
        bases = (counts.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                 .withColumn("_seq_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + F.lit(first_seq)))
        numbered = ranged.join(F.broadcast(bases.select("_range", "partition", "_base", "_seq_base")), ["_range", "partition"])
        if "seq" not in messages.columns:
            in_range = Window.partitionBy("_range").orderBy(*keys)
            numbered = numbered.withColumn("seq", F.col("_seq_base") + F.row_number().over(in_range) - 1)
    if start_offsets is not None:
        numbered = (numbered.join(F.broadcast(start_offsets.select("partition", "next_offset")), "partition", "left")
                    .withColumn("_base", F.col("_base") + F.coalesce("next_offset", F.lit(0))))
    in_partition = Window.partitionBy(*scope, "partition").orderBy(*keys, "seq")
    numbered = numbered.withColumn("offset", F.col("_base") + F.row_number().over(in_partition) - 1)
    # Carry the arrival data of the source when it has any, so arrival order survives.
    arrival = F.col("arrival_time") if "arrival_time" in messages.columns else F.current_timestamp()
    return numbered.select(F.lit(topic).alias("topic"), "partition", F.col("offset").cast("bigint").alias("offset"),
                           arrival.alias("arrival_time"), F.col("seq").cast("bigint").alias("seq"), "value",
                           *[c for c in ("origin",) if c in messages.columns])


def end_offsets(spark: SparkSession, path: str) -> DataFrame | None:
    """Next free offset per partition of a stored topic table, or None if empty."""
    if not exists(spark, path):
        return None
    return (spark.read.parquet(path).groupBy("partition")
            .agg((F.max("offset") + 1).alias("next_offset")))


def write_topic(spark: SparkSession, messages: DataFrame, path: str, topic: str,
                partitions: int = DEFAULT_PARTITIONS, order: list[str] | None = None,
                mode: str = "append") -> None:
    """Append (or overwrite with) messages to the topic table stored at ``path``."""
    start = end_offsets(spark, path) if mode == "append" else None
    stored = 0 if start is None else start.agg(F.sum("next_offset")).first()[0] or 0
    assign_coordinates(messages, topic, partitions, order, start, first_seq=stored).write.mode(mode).parquet(path)


@lru_cache(maxsize=None)
def _batch_ends(path: str) -> VersionedTable:
    """Where each partition ends after a micro-batch; one object per topic, which knows the versions that it wrote."""
    return VersionedTable(f"{path}/_ends")


def write_topic_batch(spark: SparkSession, messages: DataFrame, path: str, topic: str, batch_id: int,
                      partitions: int = DEFAULT_PARTITIONS, order: list[str] | None = None) -> None:
    """Write one micro-batch of messages to a topic table, idempotently.

    The batch goes to its own ``batch_id=<b>`` folder (overwritten on replay).
    Its offsets go on where the batch before it ended, so a replayed batch
    lands at the same coordinates and partitions have no gaps.
    """
    ends = _batch_ends(path)
    before = ends.below(spark, batch_id)
    first_seq = 0 if before is None else before.agg(F.max("next_seq")).first()[0] or 0
    out = f"{path}/batch_id={batch_id}"
    assign_coordinates(messages, topic, partitions, order, before, first_seq).write.mode("overwrite").parquet(out)
    after = spark.read.parquet(out).select("partition", (F.col("offset") + 1).alias("next_offset"), (F.col("seq") + 1).alias("next_seq"))
    after = after if before is None else after.unionByName(before)
    ends.write(after.groupBy("partition").agg(F.max("next_offset").alias("next_offset"), F.max("next_seq").alias("next_seq")).coalesce(1), batch_id)


def to_result_json(results: DataFrame, measure: str) -> DataFrame:
    """Compact three-field JSON of a moving-average row: symbol, measure, timestamp."""
    return results.select(F.to_json(F.struct("symbol", measure, "timestamp")).alias("value"),
                          *[c for c in results.columns])
