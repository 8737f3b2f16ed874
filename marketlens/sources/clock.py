"""A clock as a stream: rows that keep a query running while its feed is idle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.tables import TOPIC_TABLE_SCHEMA


def with_clock(rows: DataFrame, ticks_per_second: int = 1) -> DataFrame:
    """A stream of topic rows with the clock's ticks among them.

    A tick has the current time as ``arrival_time`` and nothing else, no
    coordinates either. After a stop the ticks of the time between follow at
    once, so a restarted query knows the time even if no record arrives.
    """
    ticks = rows.sparkSession.readStream.format("rate").options(rowsPerSecond=ticks_per_second, numPartitions=1).load()
    columns = [F.col("timestamp").alias(f.name) if f.name == "arrival_time" else F.lit(None).cast(f.dataType).alias(f.name)
               for f in TOPIC_TABLE_SCHEMA]
    return rows.select(TOPIC_TABLE_SCHEMA.names).unionByName(ticks.select(columns))


def is_tick() -> F.Column:
    return F.col("offset").isNull()
