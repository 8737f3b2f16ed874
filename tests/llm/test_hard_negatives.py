"""Hard negatives against a plain comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives as H
from marketlens.llm.cover_tree import CoverTree, Window

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score double"


def plain_negatives(rows, every, wanted=H.Negatives()):
    kept = {}
    for i, x, label, *_ in rows:
        if None in (i, x, label) or any(v is None or not math.isfinite(v) for v in x):
            continue
        row = (label, [math.floor(256 * float(np.float32(v))) for v in x])
        kept[i] = min(kept.get(i, row), row)
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    out = set()
    for a in [i for i in kept if i % every == 0]:
        ranked = sorted((-score(a, b), b) for b in kept if b != a)
        positives = [(-s, b) for s, b in ranked if kept[b][0] == kept[a][0]][:wanted.positives]
        for p, b in positives:
            fits = [(-s, c) for s, c in ranked if kept[c][0] != kept[a][0]
                    and wanted.low_percent * p <= -100 * s <= wanted.high_percent * p]
            out |= {(a, b, rank, c, p, s) for rank, (s, c) in enumerate(fits[:wanted.negatives], 1)}
    return out


def made_up_rows():
    """Clusters, many copies of one vector, and rows that miss something or are too short."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, .3) for c in centres[i % 6]], rng.randrange(3), "x", 0.0) for i in range(400)]
    rows += [(i, centres[0], i % 3, "x", 0.0) for i in range(400, 600)]
    rows += [(600, None, 1, "x", 0.0), (601, [1.0, None], 1, "x", 0.0), (602, [1.0, float("nan")], 1, "x", 0.0),
             (603, [float("-inf")], 1, "x", 0.0), (604, centres[1], None, "x", 0.0), (None, centres[1], 1, "x", 0.0),
             (605, centres[2][:3], 1, "x", 0.0), (610, [], 1, "x", 0.0), (620, [0.0] * 8, 1, "x", 0.0), rows[10], rows[10]]
    return rows


@pytest.mark.parametrize("block_rows, anchors_at_once", [(4096, 32_768), (8, 20)])
def test_equals_all_pairs(spark, monkeypatch, block_rows, anchors_at_once):
    # Small blocks and groups take the way of large tables: floors first, several groups of anchors.
    monkeypatch.setattr(H, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(H, "ANCHORS_AT_ONCE", anchors_at_once)
    rows = made_up_rows()
    got = H.mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_negatives(rows, 10)


def test_tables_without_anchors_or_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert H.mine_negatives(empty, F.col("id") % 10 == 0).collect() == []
    one = spark.createDataFrame([(7, [1.0], 1, "x", 0.0)], SCHEMA)
    assert H.mine_negatives(one, F.col("id") % 10 == 0).collect() == []
    assert H.mine_negatives(one, F.col("id") == 7).collect() == []


def test_tree_skips_nodes_outside_the_window():
    """A search in clustered vectors looks at few rows and still finds the best."""
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * (np.repeat(rng.normal(size=(20, 16)), 300, axis=0) + rng.normal(size=(6000, 16)) * .01)).astype("i8")
    tree, looked_at = CoverTree(np.arange(6000), np.zeros(6000, "i8"), vectors), []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            looked_at.append(len(self))
            return np.asarray(self) @ other

    tree.doubles = tree.doubles.view(Counted)
    [(ids, scores)] = tree.search(vectors[5], 5, 0, [Window(H.LOWEST, H.HIGHEST, 5, True)])
    expected = sorted((-s, i) for i, s in enumerate((vectors @ vectors[5]).tolist()) if i != 5)[:5]
    assert list(zip((-scores).tolist(), ids.tolist())) == expected
    assert sum(looked_at) < 2000


def test_products_beyond_doubles_are_exact():
    big = np.array([[1 << 30, 3]], "i8")
    assert H.CoverTree(np.array([1]), np.array([1]), big).search(big[0], 2, 1, [Window(H.LOWEST, H.HIGHEST, 1, True)])[0][1] == [(1 << 60) + 9]
