"""Topic logs.

A topic log may hold a record more than once: a delivery retried by the log
writer lands the identical row again at the same coordinates. A *record* is
therefore a distinct (topic, partition, offset). Copies are identical rows, so
any one of them stands for the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.tables import read_table

RECORD_KEY = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """All landed rows of a topic table, copies included."""
    return read_table(spark, tables_dir, table)


def distinct_records(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per record coordinate.

    Copies are identical rows, so a distinct over the projected columns keeps
    one per record and runs as a hash aggregate. Callers project the narrow
    columns they need first, so the shuffle carries only those.
    """
    if key is not None:
        return rows.dropDuplicates(key)
    return rows.distinct()


def doc_id(topic: F.Column | str = "topic", partition: F.Column | str = "partition",
           offset: F.Column | str = "offset") -> F.Column:
    """Document id of a record: topic, partition and offset joined by '+'."""
    return F.concat_ws("+", F.col(topic) if isinstance(topic, str) else topic,
                       F.col(partition).cast("string") if isinstance(partition, str) else partition.cast("string"),
                       F.col(offset).cast("string") if isinstance(offset, str) else offset.cast("string"))
