"""Ranked lexical search of many queries at once over a whole corpus, exact to the last place.

Documents are reduced to the terms that queries use. Each task then takes a
batch of documents and arranges them, like the queries, in a tree whose nodes
hold the largest weight of every term below. The product of two nodes bounds the
score of every document and query under them; a pair of nodes is skipped if
that bound is below the weakest last place of its queries. A first search over a
share of the documents gives every query a score to beat.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import prepare_workers, stored

# Bytes that part terms (ASCII other than digits and letters) become blanks, A to Z become lower case.
BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Queries searched at once: at most so many, with at most so many different terms. Below 2**17 terms every
# score is a whole number that doubles hold exactly.
QUERIES_AT_ONCE, TERMS_AT_ONCE = 20_000, 1 << 16
# Documents times terms of one batch: 32 MB of weights.
BATCH_CELLS = 1 << 22
LEAF_DOCS, LEAF_QUERIES = 32, 16
# A first search looks at about this many documents to find scores to beat.
FIRST_DOCS = 20_000
FOUND = pa.schema([("query", pa.int32()), ("score", pa.int64()), ("doc_id", pa.int64())])


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(BYTES).split()


@dataclass
class Queries:
    """A group of queries: their ids, and their terms as numbers in ``vocabulary``."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]


def query_groups(rows: Iterator[tuple[object, str | None]]) -> Iterator[Queries]:
    """Queries in groups of bounded size; ``rows`` come ordered by id, and rows of one id make one query."""
    group = Queries([], [], {})
    for query_id, text in rows:
        terms = set(terms_of(text))
        same = bool(group.ids) and group.ids[-1] == query_id
        if not same and group.ids and (len(group.ids) >= QUERIES_AT_ONCE or len(group.vocabulary) + len(terms) > TERMS_AT_ONCE):
            yield group
            group = Queries([], [], {})
        numbers = np.array(sorted(group.vocabulary.setdefault(t, len(group.vocabulary)) for t in terms), "i4")
        if same:
            group.terms[-1] = np.union1d(group.terms[-1], numbers)
        else:
            group.ids.append(query_id)
            group.terms.append(numbers)
    if group.ids:
        yield group


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms`` (all, with repeats) and the query terms in each document with their counts."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                found = terms_of(text.as_py())
                seen = [(known[t], n) for t, n in Counter(found).items() if t in known]
                sizes.append(len(found))
                terms.append([t for t, _ in seen])
                counts.append([n for _, n in seen])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<long>")


@dataclass
class Weights:
    """What turns term counts into whole-number weights."""

    term: np.ndarray
    n_docs: int
    n_terms: int

    def of(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Weights of terms that occur ``counts`` times in documents of ``sizes`` terms."""
        length = 100 - 90 + (90 * sizes * self.n_docs) // self.n_terms
        return self.term[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * length))


class BestDocs:
    """The best documents of every query so far; equal scores by smaller id, documents without an id last."""

    LAST = (1 << 63) - 1

    def __init__(self, n_queries: int, k: int, floor: np.ndarray):
        self.k, self.floor = k, floor.copy()
        self.scores = [np.zeros(0, "i8")] * n_queries
        self.ids = [np.zeros(0, "i8")] * n_queries

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[query], scores), np.append(self.ids[query], ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]
        if len(order) == self.k:
            self.floor[query] = max(self.floor[query], scores[order[-1]])


class MaximaTree:
    """A binary tree over the rows of a matrix, neighbours together; nodes hold the maxima of their rows' columns."""

    def __init__(self, rows: np.ndarray, leaf_rows: int):
        self.rows, self.maxima, self.ranges, self.children = rows, [], [], []
        if len(rows):
            self._add(0, len(rows), leaf_rows)

    def _add(self, first: int, last: int, leaf_rows: int) -> int:
        node = len(self.ranges)
        self.ranges.append((first, last))
        self.children.append(())
        self.maxima.append(None)
        if last - first <= leaf_rows:
            self.maxima[node] = self.rows[first:last].max(axis=0)
        else:
            middle = (first + last) // 2
            a, b = self._add(first, middle, leaf_rows), self._add(middle, last, leaf_rows)
            self.children[node] = (a, b)
            self.maxima[node] = np.maximum(self.maxima[a], self.maxima[b])
        return node


def search_batch(queries: MaximaTree, docs: MaximaTree, doc_ids: np.ndarray, best: BestDocs) -> None:
    """Add to ``best`` every document that belongs there, comparing pairs of nodes from the top."""
    if not len(doc_ids) or not len(queries.rows):
        return
    pairs = [(0, 0)]
    while pairs:
        q, d = pairs.pop()
        (q0, q1), (d0, d1) = queries.ranges[q], docs.ranges[d]
        if queries.maxima[q] @ docs.maxima[d] < max(best.floor[q0:q1].min(), 1):
            continue
        below_q, below_d = queries.children[q], docs.children[d]
        if not below_q and not below_d:
            scores = docs.rows[d0:d1] @ queries.rows[q0:q1].T
            for i in np.flatnonzero((scores >= np.maximum(best.floor[q0:q1], 1)).any(axis=0)):
                hit = scores[:, i] >= max(best.floor[q0 + i], 1)
                best.add(q0 + i, scores[hit, i].astype("i8"), doc_ids[d0:d1][hit])
        elif below_q and (not below_d or q1 - q0 >= d1 - d0):
            pairs += [(child, d) for child in below_q]
        else:
            # The more promising half comes last and is taken first.
            pairs += sorted(((q, child) for child in below_d), key=lambda pair: queries.maxima[q] @ docs.maxima[pair[1]])


def _similar_first(queries: Queries) -> np.ndarray:
    """An order that puts queries with common terms next to each other."""
    common = np.bincount(np.concatenate([*queries.terms, np.zeros(0, "i4")]), minlength=len(queries.vocabulary))
    # Sorted by their most common terms, queries of one language meet.
    keys = [tuple(t[np.argsort(-common[t], kind="stable")[:4]].tolist()) for t in queries.terms]
    return np.array(sorted(range(len(keys)), key=keys.__getitem__), "i8")


def _search(counted: DataFrame, queries: Queries, weights: Weights, k: int, floor: np.ndarray) -> DataFrame:
    """The best documents of every task: ``query, score, doc_id``."""
    order = _similar_first(queries)
    sent = counted.sparkSession.sparkContext.broadcast((queries.terms, len(queries.vocabulary), order, weights, floor))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, width, order, weights, floor = sent.value
        wanted = np.zeros((len(terms), width))
        for row, query in enumerate(order):
            wanted[row, terms[query]] = 1
        tree, best = MaximaTree(wanted, LEAF_QUERIES), BestDocs(len(terms), k, floor[order])
        groups = np.array([tree.maxima[n] for n, below in enumerate(tree.children) if not below])
        at_once = max(1, BATCH_CELLS // max(width, 1))
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                part = batch.slice(first, at_once)
                sizes, found = part["n_terms"].to_numpy(), np.diff(part["terms"].offsets.to_numpy())
                where, numbers = np.repeat(np.arange(part.num_rows), found), part["terms"].flatten().to_numpy()
                rows = np.zeros((part.num_rows, width))
                rows[where, numbers] = weights.of(numbers, part["counts"].flatten().to_numpy(), sizes[where])
                ids = part["doc_id"].fill_null(BestDocs.LAST).to_numpy()
                # Documents that suit the same queries become neighbours.
                fit = rows @ groups.T
                near = np.lexsort((fit.max(axis=1), fit.argmax(axis=1)))
                search_batch(tree, MaximaTree(rows[near], LEAF_DOCS), ids[near], best)
        for row, query in enumerate(order):
            if len(best.ids[row]):
                ids = pa.array(best.ids[row], mask=best.ids[row] == BestDocs.LAST)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), query, "i4")), pa.array(best.scores[row]), ids], schema=FOUND)

    return counted.select("doc_id", "n_terms", "terms", "counts").mapInArrow(search, "query int, score long, doc_id long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).filter(F.col("rank") <= k)


def _search_group(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark = docs.sparkSession
    counted = stored(_count_terms(docs, queries.vocabulary), "query-terms")
    totals = counted.filter("n_terms > 0").agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
    # One row per query term.
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    docs_with = np.zeros(len(queries.vocabulary), "i8")
    docs_with[held["term"].to_numpy()] = held["n"].to_numpy()
    n = totals["docs"]
    weights = Weights(np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in docs_with.tolist()], "i8"),
                      n, totals["terms"] or 1)
    matching = counted.filter(F.size("terms") > 0)
    floor = np.zeros(len(queries.ids), "i8")
    if n > 2 * FIRST_DOCS:
        first = _ranked(_search(matching.sample(FIRST_DOCS / n, seed=1), queries, weights, k, floor), k)
        last = first.filter(F.col("rank") == k).select("query", "score").toArrow()
        floor[last["query"].to_numpy()] = last["score"].to_numpy()
    names = spark.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    best = stored(_ranked(_search(matching, queries, weights, k, floor), k), "best-documents")
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id",
                   text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of every item: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII digits, letters (in lower case) and non-ASCII
    characters. Scores add up whole-number weights of an item's different
    terms, which grow with a term's rarity and its count and shrink with the
    document's length. Equal scores are ranked by ascending id.

    A null text has no terms; documents and items without terms never match.
    Items that share an id (a null one too) count as one item with all their
    terms. Repeated documents each take a place of their own; documents
    without an id come last among equal scores. Other columns are ignored.

    Items are taken in groups of bounded size, each searched in all documents.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = items.select(F.col(item_id).cast("long"), F.col(text_col)).orderBy(item_id).toLocalIterator()
    results = [_search_group(texts, queries, k) for queries in query_groups(map(tuple, rows))]
    every = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for result in results:
        every = every.unionByName(result)
    return every
