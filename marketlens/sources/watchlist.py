"""The configured watchlist of ticker symbols.

The watchlist is configuration, not data: someone chose its symbols, and it
does not grow with the feeds. Jobs embed it in their plans as a literal array
(duplicates included, because a symbol listed twice yields two mentions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.tables import read_table


def watchlist_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


def watchlist_symbols(spark: SparkSession, tables_dir: str | None = None,
                      table: DataFrame | None = None) -> list[str]:
    """Watchlist symbols as a list, one entry per watchlist row."""
    df = table if table is not None else watchlist_table(spark, tables_dir)
    return sorted(r["symbol"] for r in df.select("symbol").where("symbol IS NOT NULL").collect())
