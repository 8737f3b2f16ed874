"""Sentiment scores: the signed, rescaled score and a fixed stand-in model.

A classifier gives a label and the winning class's confidence ``c`` (0.5 to
1). The stored sentiment is ``(1 + c) / 2`` for the label ``POSITIVE`` and
``(1 - c) / 2`` for any other label, so scores lie in [0, 0.25] or [0.75, 1].
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"

# Token weights of the stand-in lexicon model (lower-cased runs of a-z).
STANDIN_WEIGHTS = {"the": 1.0, "and": 0.5, "with": 0.25, "of": -1.0, "to": -0.5, "was": -0.25}


def normalized_sentiment(label: Column, score: Column) -> Column:
    """(1 + score) / 2 for exactly 'POSITIVE', else (1 - score) / 2."""
    return F.when(F.coalesce(label == F.lit(POSITIVE), F.lit(False)), (1 + score) / 2).otherwise((1 - score) / 2)


def standin_logit(text: Column) -> Column:
    """Sum of lexicon weights over the lower-cased a-z tokens of ``text``."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)
    weighted = F.transform(tokens, lambda tok: _weight_of(tok))
    return F.aggregate(weighted, F.lit(0.0), lambda acc, w: acc + w)


def _weight_of(tok: Column) -> Column:
    expr = None
    for token, w in STANDIN_WEIGHTS.items():
        expr = F.when(tok == token, F.lit(w)) if expr is None else expr.when(tok == token, F.lit(w))
    return expr.otherwise(F.lit(0.0))


def standin_prediction(text: Column) -> Column:
    """struct<label, score> of the stand-in model: POSITIVE when the logit is >= 0."""
    z = standin_logit(text)
    label = F.when(z >= 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))
    score = 1 / (1 + F.exp(-F.abs(z)))
    return F.struct(label.alias("label"), score.alias("score"))
