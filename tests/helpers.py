"""Build small topic tables and tables folders for tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import DataFrame, SparkSession

from marketlens.tables import QUOTE_POLLS_SCHEMA, SCHEMAS, TOPIC_TABLE_SCHEMA

BASE = dt.datetime(2026, 3, 3, 0, 0, 0)


def topic_rows(spark: SparkSession, topic: str, messages: list, partition: int = 0) -> DataFrame:
    """A topic table: one row per message; a (offset, value) tuple fixes the offset.

    Offsets default to the list position and seq to ten times the position, so
    list order is arrival order.
    """
    rows = []
    for i, m in enumerate(messages):
        offset, value = (m if isinstance(m, tuple) else (i, m))
        rows.append((topic, partition, offset, BASE + dt.timedelta(seconds=i), 10 * i, value))
    return spark.createDataFrame(rows, TOPIC_TABLE_SCHEMA)


def polls(spark: SparkSession, bodies: list) -> DataFrame:
    rows = [(i + 1, "relay-1", "A,B", BASE + dt.timedelta(minutes=i), None if b is None else 200, b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, QUOTE_POLLS_SCHEMA)


def tables_folder(spark: SparkSession, tables: dict[str, DataFrame]) -> str:
    """Write each table as ``<name>.parquet`` in a new folder and return the folder."""
    root = tempfile.mkdtemp(prefix="run-tables-")
    for name, df in tables.items():
        df.select(*[f.name for f in SCHEMAS[name].fields]).write.parquet(f"{root}/{name}.parquet")
    return root


def watchlist(spark: SparkSession, symbols: list[str]) -> DataFrame:
    return spark.createDataFrame([(s, f"{s} Corp.", "NYSE", BASE) for s in symbols], SCHEMAS["watchlist"])
