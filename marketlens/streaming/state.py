"""Versioned tables kept by ``foreachBatch`` handlers next to a stream checkpoint.

A handler for micro-batch ``b`` reads the newest version below ``b`` and
writes version ``b`` (overwriting it). When Spark replays a batch after a
failure the handler computes and overwrites the same version, so a restart
neither loses nor repeats anything. Outputs per batch go to ``batch_id=<b>``
folders with the same overwrite rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import exists, list_dirs, remove_own_folder


def few_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A handful of rows written out in the plan, which needs no Python workers to read them."""
    fields = T.StructType.fromDDL(schema).fields
    literals = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows]
    return spark.range(1).coalesce(1).select(F.inline(F.array(*literals)))


def latest_version_below(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """Newest committed version (folder ``v=<n>`` with a ``_SUCCESS`` marker) below ``batch_id``."""
    versions = []
    for name in list_dirs(spark, root):
        if name.startswith("v="):
            n = int(name[2:])
            if n < batch_id and exists(spark, f"{root}/{name}/_SUCCESS"):
                versions.append(n)
    return max(versions) if versions else None


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/v={batch_id}")


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root}/v={version}")


class VersionedTable:
    """One table of a handler's state, with a version per micro-batch.

    Of the versions written through this object only the two newest are kept:
    a replayed batch needs the one just below it. Versions of an earlier run
    are never removed.
    """

    def __init__(self, root: str):
        self.root = root
        self._written: list[int] = []

    def below(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The newest version below ``batch_id``, or None at the start."""
        version = latest_version_below(spark, self.root, batch_id)
        return None if version is None else read_version(spark, self.root, version)

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_version(df, self.root, batch_id)
        if batch_id not in self._written:
            self._written.append(batch_id)
        while len(self._written) > 2:
            remove_own_folder(df.sparkSession, f"{self.root}/v={self._written.pop(0)}")


def write_batch_output(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batch_outputs(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All per-batch outputs of a stream, without the batch folder column."""
    if not exists(spark, root):
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(root)
    return df.drop("batch_id")
