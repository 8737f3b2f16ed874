"""A quality classifier that is a generalised additive model with pairwise interactions.

Every feature of a text has a lookup table over its bins, and so have a few
pairs of features. The tables are learned by boosting: shallow trees are added
to one table after another, in cycles. A text's score is the sum of its entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import prepare_workers

# Labelled documents that the model is fitted to, at most; further ones are left out by the hash of their id.
MAX_LABELLED = 200_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
CYCLES, RATE = 120, 0.15
# What a leaf's sums are divided by is at least this much, which keeps rare bins near zero.
CALM = 5.0

FEATURES = ("words", "word_length", "long_words", "distinct_words", "commonest_word", "symbols", "punctuation",
            "upper_case", "digits", "non_ascii", "lines", "distinct_lines", "short_lines", "repeated_pairs")
CLASSES = np.zeros((256, 5))
CLASSES[list(b"#*$%&|<>{}[]\\^~=+@_"), 0] = 1
CLASSES[list(b".,;:!?'\"-()"), 1] = 1
CLASSES[65:91, 2] = 1
CLASSES[48:58, 3] = 1
CLASSES[128:, 4] = 1


def features(text: str | None) -> list[float]:
    """What the model knows about a text, in the order of ``FEATURES``; an empty text has zeros."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(data)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in data.split(b"\n") if line.strip()]
    shares = np.bincount(np.frombuffer(data, "u1"), minlength=256) @ CLASSES / size
    return [float(np.log1p(n)), sum(map(len, words)) / n, sum(len(w) > 12 for w in words) / n, len(counts) / n,
            max(counts.values()) / n, *shares.tolist(), float(np.log1p(len(lines))), len(set(lines)) / len(lines),
            sum(len(line) < 30 for line in lines) / len(lines), 1 - len(set(zip(words, words[1:]))) / max(1, n - 1)]


@dataclass
class AdditiveModel:
    """Bin edges per feature, and the lookup tables of features and of pairs."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(self.edges)], 1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        if self.edges:
            bins = self.bins(rows)
            for i, table in enumerate(self.tables):
                total += table[bins[:, i]]
            for (a, b), table in zip(self.pairs, self.pair_tables):
                total += table[_coarse(bins[:, a]), _coarse(bins[:, b])]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _leaf(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope / (weight + CALM)


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope * _leaf(slope, weight)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over the bins of one feature: the value of each bin."""
    left_slope, left_weight = slope.cumsum()[:-1], weight.cumsum()[:-1]
    if depth == 0 or not len(left_slope):
        return np.full(len(slope), _leaf(slope.sum(), weight.sum()))
    gains = _gain(left_slope, left_weight) + _gain(slope.sum() - left_slope, weight.sum() - left_weight)
    cut = int(gains.argmax()) + 1
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts both features of a pair once: its gain and the value of each cell."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    corner = lambda t: np.stack([t[:-1, :-1], t[:-1, -1:] - t[:-1, :-1], t[-1:, :-1] - t[:-1, :-1],
                                 t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1]])
    slopes, weights = corner(s), corner(w)
    gains = _gain(slopes, weights).sum(0)
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    cells, values = np.empty_like(slope), _leaf(slopes[:, i, j], weights[:, i, j])
    cells[:i + 1, :j + 1], cells[:i + 1, j + 1:], cells[i + 1:, :j + 1], cells[i + 1:, j + 1:] = values
    return float(gains[i, j]), cells


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables by cyclic boosting, first those of features, then those of the best pairs."""
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(start=float(np.log(mean / (1 - mean))))
    if len(np.unique(labels)) < 2:
        return model
    model.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    bins, total = model.bins(rows), np.full(len(rows), model.start)
    model.tables = [np.zeros(BINS) for _ in model.edges]

    def sums(at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - chance, n), np.bincount(at, chance * (1 - chance), n)

    for _ in range(CYCLES):
        for i, table in enumerate(model.tables):
            step = RATE * _tree(*sums(bins[:, i], BINS))
            table += step
            total += step[bins[:, i]]
    cells = {(a, b): _coarse(bins[:, a]) * PAIR_BINS + _coarse(bins[:, b]) for a, b in combinations(range(len(model.edges)), 2)}
    grid = lambda at: [x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(at, PAIR_BINS * PAIR_BINS)]
    model.pairs = sorted(cells, key=lambda pair: -_pair_tree(*grid(cells[pair]))[0])[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(CYCLES // 2):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = RATE * _pair_tree(*grid(cells[pair]))[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    return pa.array((features(t.as_py()) for t in texts), pa.list_(pa.float64()))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> AdditiveModel:
    """Fit the model to the documents that have a label, 0 or 1; null labels and ids teach nothing."""
    prepare_workers(docs.sparkSession)
    known = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).alias("label"))
    share = min(1.0, MAX_LABELLED / max(1, known.count()))
    # The sample has a known bound, so it can be sent to where the texts are.
    sampled = known.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30))
    rows = (docs.select(id_col, text_col).join(F.broadcast(sampled), id_col)
            .select(text_features(text_col).alias("row"), "label").toPandas())
    return fit(np.array(rows["row"].tolist()).reshape(-1, len(FEATURES)), rows["label"].to_numpy("f8"))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The chance, 0 to 1, that a whole text is of good quality; a null text scores as an empty one."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([features(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))
        return pa.array(model.probability(rows))

    return score(text)
