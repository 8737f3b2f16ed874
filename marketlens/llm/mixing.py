"""Mixing overlapping sources to target weights with a min-cost flow.

Documents that belong to the same set of sources form one pattern. The flow
routes the words of the patterns to the quotas of their sources; each further
repetition of a pattern costs more than the one before, so no text is repeated
while fresh text is left. Then whole documents are selected by a seeded hash
until each pattern gives the words that the flow takes from it.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import prepare_workers, stored

# Documents of a pattern are drawn in this many steps of their hash. A step of a
# large pattern is a ten-thousandth of it, one of a small pattern a single document.
STEPS = 10_000
# Share of all words that the mix has, and how often a text may be repeated in it.
MIX_SHARE = 1.5
MAX_REPEATS = 2


# Weights of all sources, given their names in code-point order with null last.
Weights = Callable[[list[str | None]], list[float]]


def share_out(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
              max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Targets that add up to ``total`` in proportion to the weights.

    No target exceeds ``max_repeats`` times its source's size; what a full
    source cannot take is shared among the others by weight.
    """
    targets = dict.fromkeys(sizes, 0.0)
    open_sources, left = {s for s in sizes if weights[s] > 0}, total
    while open_sources and left > 0:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit >= max_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(max_repeats * sizes[s]) if full else weights[s] * unit
        left -= sum(targets[s] for s in full) if full else left
        open_sources -= full
    return targets


def route(patterns: list[tuple[tuple[int, ...], int]], quotas: list[int], max_repeats: int = MAX_REPEATS) -> list[int]:
    """Words to take from each pattern: the cheapest flow that fills the quotas as far as possible.

    A pattern is the numbers of its sources and its size in words. The r-th
    copy of its words costs r, so the flow augments along shortest paths; costs
    are small integers on arcs from the origin, and all other arcs are free.
    """
    taken = [0] * len(patterns)
    sent: dict[tuple[int, int], int] = {(p, s): 0 for p, (sources, _) in enumerate(patterns) for s in sources}
    members = [[p for p, (sources, _) in enumerate(patterns) if s in sources] for s in range(len(quotas))]
    left = list(quotas)
    for copy in range(1, max_repeats + 1):
        # All words of cheaper copies are used before this one, and flow once taken from a pattern only moves on.
        while True:
            came: dict[tuple[str, int], tuple[str, int] | None] = {
                ("p", p): None for p, (sources, size) in enumerate(patterns) if sources and taken[p] < copy * size}
            queue, end = deque(came), None
            while queue and end is None:
                kind, i = here = queue.popleft()
                ways = [("s", s) for s in patterns[i][0]] if kind == "p" else [("p", p) for p in members[i] if sent[p, i]]
                for way in ways:
                    if way not in came:
                        came[way] = here
                        queue.append(way)
                        if way[0] == "s" and left[way[1]]:
                            end = way
                            break
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            first = path[0][1]
            back = [sent[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "s"]
            amount = min([copy * patterns[first][1] - taken[first], left[end[1]], *back])
            for a, b in zip(path, path[1:]):
                if a[0] == "p":
                    sent[a[1], b[1]] += amount
                else:
                    sent[b[1], a[1]] -= amount
            taken[first] += amount
            left[end[1]] -= amount
    return taken


def _cut_points(steps: pd.DataFrame) -> pd.DataFrame:
    """For every size class of a pattern: copies that all its documents get, and the hash step below which one more."""
    want, size = int(steps["want"].iloc[0]), int(steps["words"].sum())
    copies = want // size if size else 0
    share, owed, rows = (want - copies * size) / size if size else 0.0, 0.0, []
    # Large documents first: what they miss or exceed is made up by smaller ones.
    ordered = steps.sort_values(["size_class", "step"], ascending=[False, True])
    for size_class, own in ordered.groupby("size_class", sort=False):
        sums = np.concatenate([[0], own["words"].to_numpy().cumsum()])
        goal = share * sums[-1] + owed
        best = int(np.abs(sums - goal).argmin())
        owed = goal - sums[best]
        cut = int(own["step"].iloc[best - 1]) + 1 if best else 0
        rows.append((steps["pattern"].iloc[0], int(size_class), copies, cut))
    return pd.DataFrame(rows, columns=["pattern", "size_class", "copies", "cut"])


def _keys(sources: Column, size: Column, id_col: str, seed: int) -> list[Column]:
    """What decides how often a row is taken: its set of sources, its size class and a step from its id."""
    return [F.coalesce(F.to_json(sources), F.lit("[]")).alias("pattern"), F.length(F.bin(size)).alias("size_class"),
            F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(STEPS)).alias("step")]


def _copies() -> Column:
    return F.col("copies") + (F.col("step") < F.col("cut")).cast("int")


def mix_sources(docs: DataFrame, sources: Column, size: Column, weights: Weights, id_col: str = "doc_id",
                mix_share: float = MIX_SHARE, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """How often each document enters the mix.

    ``sources`` is an array with the names of a document's sources, ``size`` its
    size in words. The number of different source
    sets must fit the driver, as must the weights that someone chose for them.

    Returns ``id_col, source_names, size, copies, target`` with the target of
    the document's first source. Null names form a source of their own; a
    document without sources is never taken. Documents of the same id, size and
    sources are taken together. Reruns give the same rows.
    """
    sized, cuts, wanted = _decide(docs, sources, size, weights, id_col, mix_share, max_repeats, seed)
    chosen = sized.join(F.broadcast(cuts), ["pattern", "size_class"]).join(F.broadcast(wanted), "pattern")
    return chosen.select(F.col("doc_id").alias(id_col), "source_names", "size", "source_size", "target", _copies().alias("copies"))


def take_mix(docs: DataFrame, sources: Column, size: Column, weights: Weights, id_col: str = "doc_id",
             mix_share: float = MIX_SHARE, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """The rows of the mix with all their columns, each as often as :func:`mix_sources` takes it; no row is shuffled."""
    _, cuts, _ = _decide(docs, sources, size, weights, id_col, mix_share, max_repeats, seed)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *_keys(sources, size, id_col, seed))
    taken = rows.join(F.broadcast(stored(cuts, "mix-cuts")), ["pattern", "size_class"]).withColumn("times", _copies())
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")


def _decide(docs: DataFrame, sources: Column, size: Column, weights: Weights, id_col: str, mix_share: float, max_repeats: int,
            seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sizes of all documents, the copies by source set and size class, and the words wanted by source set."""
    prepare_workers(docs.sparkSession)
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), sources.alias("source_names"), size.alias("size"),
                               *_keys(sources, size, id_col, seed)), "sized-documents")
    found = sized.groupBy("pattern").agg(F.first("source_names").alias("source_names"), F.sum("size").alias("words")).collect()
    found.sort(key=lambda r: r["pattern"])
    sizes: dict[str | None, int] = {}
    for row in found:
        for name in set(row["source_names"] or []):
            sizes[name] = sizes.get(name, 0) + row["words"]
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    targets = share_out(sizes, dict(zip(names, weights(names))), mix_share * sum(r["words"] for r in found), max_repeats)
    number = {name: i for i, name in enumerate(names)}
    taken = route([(tuple(sorted({number[n] for n in r["source_names"] or []})), r["words"]) for r in found],
                  [round(targets[n]) for n in names], max_repeats)
    spark = docs.sparkSession
    wanted = spark.createDataFrame(
        [(r["pattern"], w, targets[r["source_names"][0]] if r["source_names"] else 0.0,
          sizes[r["source_names"][0]] if r["source_names"] else 0) for r, w in zip(found, taken)],
        "pattern string, want long, target double, source_size long")
    steps = sized.groupBy("pattern", "size_class", "step").agg(F.sum("size").alias("words"))
    cuts = (steps.join(F.broadcast(wanted.select("pattern", "want")), "pattern").groupBy("pattern")
            .applyInPandas(_cut_points, "pattern string, size_class int, copies int, cut int"))
    return sized, cuts, wanted
