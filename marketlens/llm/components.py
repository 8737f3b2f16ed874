"""Connected components of a graph given as a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import join_groups, stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Per node ``u`` of links ``(u, v)``: its links with the smallest of ``u`` and its neighbours, ``low``."""
    lowest = stored(links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"), F.count("*").alias("n")), "stars")
    return join_groups(links, lowest, "u", "n")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every node of ``links`` (two id columns): the smallest id it can reach.

    In turns, every node links its larger neighbours, then its smaller ones, to
    the smallest node it knows. The links end up as stars around the smallest
    node of each component, after a number of turns that grows with the
    logarithm of the component's size. Nodes without links are not listed.
    """
    a, b = links.columns
    edges = stored(links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .distinct(), "links")
    last = None
    while True:
        both = stored(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))), "links")
        large = stored(_to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .filter("u != v").distinct(), "links")
        small = _to_smallest(large)
        edges = stored(small.select("u", F.col("low").alias("v"))
                       .unionByName(small.filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v")))
                       .distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == last:
            roots = edges.select(F.col("v").alias("id")).distinct().withColumn("component_id", F.col("id"))
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)
        last = now
