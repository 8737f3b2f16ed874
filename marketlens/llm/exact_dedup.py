"""Exact deduplication with a two-pass Bloom filter.

The first pass marks the bits of every text's hash and keeps those marked
twice. The second pass splits the rows: a text whose bits were not all marked
twice is unique and passes straight through; only the others are shuffled and
grouped by their full SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bit_filter import flag_possible, repeated_key_filter, rows_with_keys
from marketlens.llm.common import join_groups, stored


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal
    when they are identical; a null text counts as empty, and empty texts equal
    each other. The largest id of equal texts stays. A null id stays only where
    all ids of its text are null; rows that repeat the id that stays are all
    kept. Other columns are ignored, whatever their names.
    """
    keyed = stored(docs.select(F.col(id_col).alias("doc_id"),
                               F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256")),
                   "text-hashes")
    hashed = F.xxhash64("text_sha256")
    repeated = repeated_key_filter(keyed.select(hashed), keyed.count())
    flagged = flag_possible(keyed, hashed, repeated, "possible")
    alone = flagged.filter("not possible").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    candidates = stored(flagged.filter("possible").drop("possible"), "possible-copies")
    groups = stored(candidates.groupBy("text_sha256")
                    .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    grouped = join_groups(candidates, groups, "text_sha256", "group_size")
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; only possible copies are shuffled."""
    found = stored(exact_duplicates(docs, id_col, text_col).filter("not kept").select("doc_id", "text_sha256"), "copies")
    dropped = found.filter("doc_id is not null").select(F.col("doc_id").alias(id_col))
    left = rows_with_keys(docs, dropped, id_col, dropped.count(), "left_anti")
    # Rows without an id are known by their text.
    nameless = stored(found.filter("doc_id is null").select(F.col("text_sha256").alias("__text")).distinct(), "copies-without-id")
    if nameless.isEmpty():
        return left
    keyed = left.filter(F.col(id_col).isNull()).withColumn("__text", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    return left.filter(F.col(id_col).isNotNull()).unionByName(
        rows_with_keys(keyed, nameless, "__text", nameless.count(), "left_anti").drop("__text"))
