"""Which records of a log a stream has handled, as merged ranges of offsets.

A log can land a record more than once, hours apart, and files of its
partitions can land in any order. A stream therefore remembers what it has
handled: not record by record but as ranges, one per log partition for a log
without gaps, however long it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.streaming.state import VersionedTable, few_rows, read_batch_outputs, write_batch_output

# Ranges and records meet by stretches of this many offsets (a power of two), so no task holds a whole partition.
STRETCH_BITS = 16


class SeenOffsets:
    """The offsets handled so far, kept as a versioned table next to the stream's checkpoint.

    ``within`` are the columns that name a log partition and ``number`` counts
    its records. Rows without a number are not records and always count as new.
    """

    def __init__(self, root: str, within: tuple[str, ...] = ("partition",), number: str = "offset"):
        self.within, self.number = list(within), number
        self.ranges, self.counts = VersionedTable(f"{root}/ranges"), f"{root}/counts"

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a micro-batch whose records earlier batches did not hold.

        Copies within the batch stay. Mostly a batch starts after everything
        seen, which a look at the few ranges tells; only a batch that overlaps
        them is compared with them.
        """
        ranges = self.ranges.below(batch.sparkSession, batch_id)
        if ranges is None:
            return batch
        spans = batch.groupBy(*self.within).agg(F.min(self.number).alias("_from"), F.max(self.number).alias("_to"))
        joined = ranges.join(spans, self.within) if self.within else ranges.crossJoin(F.broadcast(spans))
        first, last = F.greatest("first", "_from"), F.least("last", "_to")
        overlaps = joined.where(first <= last).select(*self.within, first.alias("_first"), last.alias("_last"))
        if overlaps.isEmpty():
            return batch
        stretches = overlaps.withColumn("_stretch", F.explode(F.sequence(
            F.shiftright("_first", STRETCH_BITS), F.shiftright("_last", STRETCH_BITS))))
        rows = batch.withColumn("_stretch", F.shiftright(self.number, STRETCH_BITS))
        same = [rows[c] == stretches[c] for c in [*self.within, "_stretch"]]
        inside = rows[self.number].between(stretches["_first"], stretches["_last"])
        return rows.join(stretches, [*same, inside], "left_anti").select(batch.columns)

    def landed_rows(self, spark: SparkSession) -> int:
        """All rows the stream has read, copies included, over every run."""
        return read_batch_outputs(spark, self.counts, "input_rows bigint").agg(F.sum("input_rows")).first()[0] or 0

    def add(self, batch: DataFrame, landed: int, batch_id: int) -> None:
        """Store the ranges with those of a micro-batch merged in, and how many rows it had."""
        write_batch_output(few_rows(batch.sparkSession, [(landed,)], "input_rows bigint"), self.counts, batch_id)
        numbers = batch.where(F.col(self.number).isNotNull()).select(*self.within, self.number).distinct()
        in_stretch = Window.partitionBy(*self.within, F.shiftright(self.number, STRETCH_BITS)).orderBy(self.number)
        # Neighbouring offsets keep the same distance to their row number.
        runs = (numbers.withColumn("_stretch", F.shiftright(self.number, STRETCH_BITS))
                .withColumn("_run", F.col(self.number) - F.row_number().over(in_stretch))
                .groupBy(*self.within, "_stretch", "_run")
                .agg(F.min(self.number).alias("first"), F.max(self.number).alias("last")).drop("_stretch", "_run"))
        before = self.ranges.below(batch.sparkSession, batch_id)
        if before is not None:
            runs = runs.unionByName(before)
        in_partition = Window.partitionBy(*self.within).orderBy("first", "last")
        reached = F.max("last").over(in_partition.rowsBetween(Window.unboundedPreceding, -1))
        starts = F.when(F.col("first") > F.coalesce(reached + 1, F.col("first") - 1), 1).otherwise(0)
        merged = (runs.withColumn("_starts", starts).withColumn("_range", F.sum("_starts").over(in_partition))
                  .groupBy(*self.within, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range"))
        self.ranges.write(merged.coalesce(1), batch_id)
