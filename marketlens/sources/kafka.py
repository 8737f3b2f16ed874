"""Kafka transport for the same jobs, where the Kafka connector is installed.

A Kafka topic read as a stream has the topic-table shape the jobs expect:
coordinates, the log append time as ``arrival_time``, and the message as a
string. Kafka keeps no table-wide arrival sequence, so ``seq`` is made of the
append time in milliseconds and the low bits of the offset, which order the
records of a partition that share a millisecond.
Writers send unkeyed messages with ``acks=all`` and three retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

# Bits of the offset in ``seq``. Only where a partition passes a multiple of 2**20 within one millisecond,
# the records of that millisecond are out of order.
OFFSET_BITS = 20

PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}


def reader_options(servers: str, topics: list[str], starting: str = "latest") -> dict[str, str]:
    """Options of a Kafka stream over ``topics``; a new stream starts at ``starting``."""
    return {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), "startingOffsets": starting}


def kafka_topic_stream(spark: SparkSession, servers: str, topics: list[str], starting: str = "latest") -> DataFrame:
    """Kafka topics as a stream of topic-table rows."""
    raw = spark.readStream.format("kafka").options(**reader_options(servers, topics, starting)).load()
    return as_topic_rows(raw)


def as_topic_rows(raw: DataFrame) -> DataFrame:
    """Kafka source rows in the topic-table shape."""
    return raw.select("topic", F.col("partition").cast("int"), F.col("offset").cast("bigint"),
                      F.col("timestamp").alias("arrival_time"),
                      F.shiftleft(F.unix_millis("timestamp"), OFFSET_BITS)
                      .bitwiseOR(F.col("offset").cast("bigint").bitwiseAND(F.lit((1 << OFFSET_BITS) - 1))).alias("seq"),
                      F.col("value").cast("string").alias("value"))


def kafka_topic_writer(messages: DataFrame, servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Stream writer sending ``messages.value`` unkeyed to ``topic``."""
    return (messages.select(F.col("value").cast("string"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .options(**PRODUCER_OPTIONS)
            .option("checkpointLocation", checkpoint))
