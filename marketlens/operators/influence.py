"""Influence in a network of accounts that back one another (PageRank).

An account's influence is a fixed share for everyone plus what its backers pass
on, each in equal parts to all it backs; accounts that back nobody pass theirs
on to everyone. What everyone gets is the same number for all accounts, so the
influence is proportional to the sum of a wave that starts with 1 at every
account and runs along the links, damped at each step. Only accounts that the
wave still reaches take part in a step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sinks.workspace import Workspace

DAMPING = 0.85
# The wave ends when what is left of it, per account, is below this.
LEAST_LEFT = 1e-12


def influence(accounts: DataFrame, links: DataFrame, ws: Workspace) -> DataFrame:
    """``account, influence``, which sums to 1.

    ``accounts`` has distinct accounts, ``links`` distinct pairs of an
    ``account`` and another one that it ``backs``. Each step is stored in the workspace.
    """
    backed = links.groupBy("account").agg(F.count(F.lit(1)).alias("_backs"))
    shares = ws.save(links.join(backed, "account").select("account", "backs", (DAMPING / F.col("_backs")).alias("share")), "shares")
    waves = [ws.save(accounts.select("account", F.lit(1.0).alias("weight")), "wave_0")]
    started = left = waves[0].count()
    while left > LEAST_LEFT * started:
        waves.append(ws.save(shares.join(waves[-1], "account").groupBy(F.col("backs").alias("account"))
                             .agg(F.sum(F.col("share") * F.col("weight")).alias("weight")), f"wave_{len(waves)}"))
        left = waves[-1].agg(F.sum("weight")).first()[0] or 0.0
    reached = ws.save(reduce(DataFrame.unionByName, waves).groupBy("account").agg(F.sum("weight").alias("weight")), "reached")
    total = reached.agg(F.sum("weight")).first()[0] or 1.0
    return reached.select("account", (F.col("weight") / total).alias("influence"))
