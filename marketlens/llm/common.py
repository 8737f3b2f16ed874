"""What the corpus operators share: words, train/held-out splits, stored tables and joins to large groups."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import run_dir

# A word is a run of characters other than the six ASCII white-space characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder where the driver found it, and bound their batches.

    Texts can be long, so rows travel in batches of a few megabytes unless the session says otherwise.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "8m")
    folder, settings = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    known = settings.get("PYTHONPATH", "")
    if folder not in known.split(os.pathsep):
        settings["PYTHONPATH"] = os.pathsep.join(filter(None, [known, folder]))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    The table is computed once, and losing an executor afterwards costs
    nothing but a re-read.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def word_array(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def in_fold(id_col: Column, folds: int, fold: int) -> Column:
    """Whether a row falls in one of several folds, by the CRC-32 of its id as text (null id: never)."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join a table with one row per group to the rows of those groups, whatever the sizes.

    ``groups`` has the columns ``key`` and ``size`` (rows in the group) and
    more; both tables should be stored ones, as they are read twice. Groups
    that hold over a thousandth of all rows number under a thousand, so they
    are broadcast and their rows stay where they are; the rest shuffle with no
    key that could fill a task.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = groups.filter(F.col(size) > total / 1000)
    small = groups.filter(F.col(size) <= total / 1000)
    in_large = rows.join(F.broadcast(large), key)
    in_small = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(small, key)
    return in_large.unionByName(in_small)
