"""A document index stored by ranges of record offsets.

Documents of one index, log partition and stretch of offsets lie together in a
*range*. A load reads and rewrites only the ranges that its documents belong to;
all others keep their files. Which version of each range counts is listed in a
small table, and writing the next version of that list is the one step that
makes a load visible: a load that fails half-way changes nothing, and one that
is repeated finds itself done.

Every range keeps a summary of its documents' fields, so the field types of the
whole index are put together without reading its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.index import INDEX_COLUMNS, field_summaries, merged_field_types
from marketlens.streaming.state import latest_version_below, read_version, write_version

# Offsets of one range (a power of two): some hundred megabytes of short messages.
RANGE_BITS = 18
NO_LOAD = 1 << 62


def range_of(doc_id: Column, index_name: Column, bits: int) -> Column:
    """The range of a document, from the numbers at the end of its id; documents without any share one per index."""
    numbers = F.regexp_extract(doc_id, r"(?:\+(\d{1,9}))?\+(\d{1,18})$", 1), F.regexp_extract(doc_id, r"\+(\d{1,18})$", 1)
    stretch = F.shiftright(numbers[1].try_cast("bigint"), bits).cast("string")
    return F.concat_ws(".", index_name, F.when(numbers[0] != "", numbers[0]), stretch)


class RangedIndex:
    """The index below one folder. Loads are numbered upwards and run one at a time."""

    def __init__(self, spark: SparkSession, root: str, range_bits: int = RANGE_BITS):
        self.spark, self.root, self.bits = spark, root, range_bits

    def _live(self, below: int = NO_LOAD) -> DataFrame | None:
        """``range`` and the ``load`` that wrote its current version."""
        version = latest_version_below(self.spark, f"{self.root}/live", below)
        return None if version is None else read_version(self.spark, f"{self.root}/live", version)

    def _current(self, table: str, live: DataFrame) -> DataFrame:
        # Both columns are folders, so only the live versions are scanned.
        return self.spark.read.option("basePath", f"{self.root}/{table}").parquet(f"{self.root}/{table}").join(
            F.broadcast(live), ["load", "range"])

    def documents(self) -> DataFrame:
        live = self._live()
        if live is None:
            return self.spark.createDataFrame([], "doc_id string, index_name string, source string")
        return self._current("documents", live).select(*INDEX_COLUMNS)

    def field_types(self) -> DataFrame:
        """Per index and top-level field: the JSON types seen (sorted, comma-joined) and the number of documents."""
        live = self._live()
        if live is None:
            return self.spark.createDataFrame([], "index_name string, field string, types string, docs bigint")
        return merged_field_types(self._current("fields", live))

    def upsert(self, docs: DataFrame, load: int) -> None:
        """Add documents, replacing those with the same id; ids occur once in ``docs``."""
        newest = latest_version_below(self.spark, f"{self.root}/live", NO_LOAD)
        if newest is not None and newest >= load:
            return
        place = range_of(F.col("doc_id"), F.col("index_name"), self.bits)
        docs.select(*INDEX_COLUMNS, place.alias("range")).write.mode("overwrite").parquet(f"{self.root}/incoming/load={load}")
        incoming = self.spark.read.parquet(f"{self.root}/incoming/load={load}")
        touched = incoming.select("range").distinct()
        before, merged = self._live(load), incoming
        if before is not None:
            stored = self._current("documents", before.join(touched, "range", "left_semi"))
            merged = (stored.select(incoming.columns).join(incoming.select("doc_id"), "doc_id", "left_anti")
                      .select(incoming.columns).unionByName(incoming))
        self._write(merged, "documents", load)
        written = self.spark.read.parquet(f"{self.root}/documents/load={load}")
        self._write(field_summaries(written, "range"), "fields", load)
        live = touched.withColumn("load", F.lit(load))
        if before is not None:
            live = live.unionByName(before.join(touched, "range", "left_anti").select("range", F.col("load").cast("int")))
        write_version(live.coalesce(1), f"{self.root}/live", load)

    def _write(self, rows: DataFrame, table: str, load: int) -> None:
        # A range goes to one task, and has a bounded number of documents.
        rows.repartition("range").write.mode("overwrite").partitionBy("range").parquet(f"{self.root}/{table}/load={load}")
