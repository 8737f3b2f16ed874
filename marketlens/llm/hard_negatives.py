"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Candidates are dealt to blocks of bounded size, each kept as one row of a
stored table. Anchors are taken in groups of bounded size; each group is sent
to all blocks, where cover trees find its best rows. A first look at a share of
the blocks gives every search a score to beat, so the other blocks return few
rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as Over
from pyspark.sql import functions as F

from marketlens.llm.common import prepare_workers, stored
from marketlens.llm.cover_tree import CoverTree, Window

BLOCK_ROWS = 4096
# Anchors sent to the workers at once: about 17 MB at 64 components.
ANCHORS_AT_ONCE = 32_768
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
FOUND = pa.schema([("anchor", pa.int64()), ("window", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])


@dataclass(frozen=True)
class Negatives:
    """Which rows count: per anchor the best ``positives`` of its label, and for each of them the best ``negatives``
    of other labels that score between two percentages of the positive's score."""

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90


def _whole_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, label, vector`` with whole components, one row per id, without rows that miss anything."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.struct(
                F.col(label_col).cast("long").alias("label"),
                F.transform(x, lambda v: F.floor(v * scale)).alias("vector")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))


def _blocks(vectors: DataFrame) -> DataFrame:
    """The rows in blocks, each a row of its own: ``ids, labels, vectors`` (one after another, padded with zeros)."""
    size = BLOCK_ROWS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            matrix = padded(table["vector"].combine_chunks())
            return pa.RecordBatch.from_pydict({
                "ids": [table["id"].to_numpy()], "labels": [table["label"].to_numpy()],
                "vectors": [matrix.ravel()], "width": pa.array([matrix.shape[1]], pa.int32())})

        for batch in batches:
            while batch.num_rows:
                space = size - sum(b.num_rows for b in held)
                held.append(batch.slice(0, space))
                batch = batch.slice(space)
                if sum(b.num_rows for b in held) == size:
                    yield block(held)
                    held = []
        if held:
            yield block(held)

    return vectors.mapInArrow(pack, "ids array<long>, labels array<long>, vectors array<long>, width int")


def padded(lists: pa.ListArray) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end in zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))), "i8")
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


@dataclass
class Searches:
    """Anchors with their windows; ``low``, ``high`` and ``floor`` have one column per window (no window: low > high)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    k: int
    same_label: bool


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two sets of rows with zeros added to the shorter."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def _search(blocks: DataFrame, searches: Searches) -> DataFrame:
    """The best rows of every block for all windows: ``anchor, window, id, score``."""
    sent = blocks.sparkSession.sparkContext.broadcast(searches)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = sent.value
        for batch in batches:
            for ids, labels, flat, width in zip(*(batch[c] for c in ("ids", "labels", "vectors", "width"))):
                ids = ids.values.to_numpy()
                rows, queries = _same_width(flat.values.to_numpy().reshape(len(ids), width.as_py()), s.vectors)
                tree, out = CoverTree(ids, labels.values.to_numpy(), rows), []
                for i, query in enumerate(queries):
                    used = np.flatnonzero(s.low[i] <= s.high[i])
                    windows = [Window(int(s.low[i, w]), int(s.high[i, w]), s.k, s.same_label) for w in used]
                    if windows:
                        for w, (found, scores) in zip(used, tree.search(query, s.ids[i], s.labels[i], windows)):
                            out.append((np.full(len(found), i), np.full(len(found), w, "i4"), found, scores))
                columns = map(np.concatenate, zip(*out)) if out else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOUND)], schema=FOUND)

    return blocks.mapInArrow(find, "anchor long, window int, id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    ranked = F.row_number().over(Over.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", ranked).filter(F.col("rank") <= k)


def _search_all(blocks: DataFrame, n_blocks: int, searches: Searches) -> DataFrame:
    """The best rows of all blocks, ranked.

    With many blocks, the root of their number is searched first. The score
    that each window's last row reaches there is a floor for the full search,
    which then returns about that many rows for each one wanted.
    """
    if n_blocks >= 64:
        few = blocks.sample(n_blocks ** -0.5, seed=1)
        last = _best(_search(few, searches), searches.k).filter(F.col("rank") == searches.k)
        at = last.select("anchor", "window", "score").toArrow()
        floor = searches.low.copy()
        floor[at["anchor"].to_numpy(), at["window"].to_numpy()] = at["score"].to_numpy()
        searches = Searches(**{**vars(searches), "low": floor})
    return stored(_best(_search(blocks, searches), searches.k), "best-rows")


def mine_negatives(rows: DataFrame, anchors: F.Column, wanted: Negatives = Negatives(), scale: int = 256,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``anchors`` is a condition on ``id``. Components count as ``floor(scale * x)``
    and scores are their inner products, exact in 64 bits; higher scores come
    first, equal ones by smaller id. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows without an id, a label or a vector, or with a null or non-finite
    component, take no part. Of rows that share an id the smallest counts. A
    shorter vector counts as if it went on with zeros. Positives without a
    row in their range give no result. Other columns are ignored.
    """
    spark = rows.sparkSession
    prepare_workers(spark)
    vectors = stored(_whole_vectors(rows, id_col, label_col, vector_col, scale), "whole-vectors")
    n_blocks = -(-vectors.count() // BLOCK_ROWS)
    blocks = stored(_blocks(vectors.repartition(max(1, n_blocks))), "vector-blocks")
    queries = stored(vectors.filter(anchors), "anchors")
    groups = max(1, -(-queries.count() // ANCHORS_AT_ONCE))
    group = F.pmod(F.xxhash64("id"), F.lit(groups))
    results = [_mine_group(blocks, n_blocks, queries.filter(group == g), wanted) for g in range(groups)]
    every = results[0]
    for result in results[1:]:
        every = every.unionByName(result)
    return every


def _mine_group(blocks: DataFrame, n_blocks: int, anchors: DataFrame, wanted: Negatives) -> DataFrame:
    table = anchors.toArrow().combine_chunks()
    ids, labels, vectors = table["id"].to_numpy(), table["label"].to_numpy(), padded(table["vector"])
    n = len(ids)
    positives = _search_all(blocks, n_blocks, Searches(
        ids, labels, vectors, np.full((n, 1), LOWEST), np.full((n, 1), HIGHEST), wanted.positives, True))
    # At most a few rows per anchor of the group.
    at = positives.select("anchor", "rank", "score").toArrow()
    low, high = np.ones((n, wanted.positives), "i8"), np.zeros((n, wanted.positives), "i8")
    where, score = (at["anchor"].to_numpy(), at["rank"].to_numpy() - 1), at["score"].to_numpy()
    low[where] = -(-wanted.low_percent * score // 100)
    high[where] = wanted.high_percent * score // 100
    negatives = _search_all(blocks, n_blocks, Searches(ids, labels, vectors, low, high, wanted.negatives, False))
    names = anchors.sparkSession.createDataFrame(pa.table({"anchor": np.arange(n), "anchor_id": ids}))
    positives = positives.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                                 F.col("score").alias("positive_score"))
    return negatives.join(positives, ["anchor", "window"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
