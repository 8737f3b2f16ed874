"""Consumer positions: where each group resumes and how much work is left.

Commits are the history of a consumer group's positions. The position that
holds is the commit with the latest ``committed_at`` (ties to the larger
offset), even when it rewinds below earlier commits. The committed offset is
the next record to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.sizing import broadcast_if_small

POSITION_KEY = ["group_id", "topic", "partition"]


def resume_positions(commits: DataFrame) -> DataFrame:
    """group_id, topic, partition, committed_offset and committed_at of the commit that holds."""
    latest = (commits.groupBy(*POSITION_KEY)
              .agg(F.max(F.struct("committed_at", "committed_offset")).alias("c")))
    return latest.select(*POSITION_KEY, "c.committed_offset", "c.committed_at")


def pending_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after a partition's resume position; every record of a partition with none.

    ``records`` has topic, partition, offset; ``positions`` has topic,
    partition, committed_offset for a single consumer group.
    """
    # One row per consumer partition: broadcast after a size check, so a hot
    # log partition never lands in one join task.
    small = broadcast_if_small(positions.select("topic", "partition", "committed_offset"))
    joined = records.join(small, ["topic", "partition"], "left")
    return joined.where(F.col("committed_offset").isNull()
                        | (F.col("offset") >= F.col("committed_offset"))).drop("committed_offset")


def unconsumed_counts(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group, topic and partition present in the log: resume offset and pending records.

    ``records`` holds one row per distinct record (topic, partition, offset).
    Pairs of group and partition are few (groups x partitions); after a size
    check they are broadcast, so matching each record with the groups reading
    its topic needs no shuffle of the records, and the count is a partial
    aggregate.
    """
    positions = resume_positions(commits)
    groups = commits.select("group_id", "topic").distinct()
    partitions = records.select("topic", "partition").distinct()
    pairs = (groups.join(partitions, "topic")
             .join(positions.select("group_id", "topic", "partition",
                                    F.col("committed_offset").alias("resume_offset")),
                   POSITION_KEY, "left"))
    per_pair = (records.select("topic", "partition", "offset")
                .join(broadcast_if_small(pairs), ["topic", "partition"])
                .where(F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset")))
                .groupBy(*POSITION_KEY).agg(F.count(F.lit(1)).alias("pending")))
    return (pairs.join(per_pair, POSITION_KEY, "left")
            .select(*POSITION_KEY, "resume_offset",
                    F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending")))
