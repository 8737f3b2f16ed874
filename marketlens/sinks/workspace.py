"""Where a job run keeps its side outputs: topic tables, reject tables, results.

A workspace is one folder below the shared work folder (``spark.checkpoint.dir``).
Topic tables are named after their topic; other tables after what they hold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import run_dir


@dataclass(frozen=True)
class Workspace:
    spark: SparkSession
    root: str

    @classmethod
    def new(cls, spark: SparkSession, job: str) -> "Workspace":
        return cls(spark, run_dir(spark, job))

    def topic(self, name: str) -> str:
        return f"{self.root}/topics/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def save(self, df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
        """Write a table and return it read back, so later steps reuse the stored rows."""
        path = self.table(name)
        df.write.mode(mode).parquet(path)
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table(name))
