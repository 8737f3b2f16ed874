"""Pluggable sentiment classifiers.

A classifier turns a text column into ``struct<label STRING, score DOUBLE>``:
the top label (``POSITIVE`` or ``NEGATIVE``) and its confidence. Three kinds
plug in:

* :class:`StandinModel` is a fixed lexicon model written as column
  expressions; it runs inside whole-stage code generation with no Python.
* :class:`BatchModel` wraps any Python classifier (for example a pretrained
  network exported to ONNX). It runs as an Arrow-batched pandas UDF and loads
  the model once per Python worker, never per row.
* A Spark ML ``PipelineModel``, trained by :func:`train_pipeline` or elsewhere,
  that reads ``text`` and gives the ``probability`` of both classes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.sentiment import NEGATIVE, POSITIVE, standin_prediction

PREDICTION_TYPE = T.StructType([T.StructField("label", T.StringType()),
                                T.StructField("score", T.DoubleType())])


class SentimentModel(Protocol):
    def predict(self, text: Column) -> Column:
        """struct<label, score> for each text."""


class StandinModel:
    """Lexicon stand-in: exact and deterministic, for end-to-end checks."""

    def predict(self, text: Column) -> Column:
        return standin_prediction(text)


# Loaded models, one per Python worker process and model key.
_LOADED: dict[str, Callable[[Sequence[str]], tuple[Sequence[str], Sequence[float]]]] = {}


def loaded_model(key: str, loader: Callable[[], Callable]) -> Callable:
    """The worker's model of that key, loaded on first use.

    Tasks get their own copy of a nested function and of what it refers to, but
    they share this module, so the model is kept here.
    """
    if key not in _LOADED:
        _LOADED[key] = loader()
    return _LOADED[key]


class BatchModel:
    """A Python classifier applied to Arrow batches of texts.

    ``loader`` returns a function from a list of texts to (labels, scores). It
    runs once per worker process; ``key`` names the model in the worker cache.
    """

    def __init__(self, key: str, loader: Callable[[], Callable], batch_size: int = 256):
        self.key = key
        self.loader = loader
        self.batch_size = batch_size

    def predict(self, text: Column) -> Column:
        key, loader, batch_size = self.key, self.loader, self.batch_size

        @F.pandas_udf(PREDICTION_TYPE)
        def classify(texts: pd.Series) -> pd.DataFrame:
            model = loaded_model(key, loader)
            labels, scores = [], []
            values = texts.tolist()
            for start in range(0, len(values), batch_size):
                got_labels, got_scores = model(values[start:start + batch_size])
                labels.extend(got_labels)
                scores.extend(float(s) for s in got_scores)
            return pd.DataFrame({"label": labels, "score": scores})

        return classify(text)


DEFAULT_MODEL = StandinModel()


def with_prediction(texts: DataFrame, model: SentimentModel | PipelineModel) -> DataFrame:
    """Add ``label`` and ``score``, the model's top label for ``text`` and its confidence."""
    if isinstance(model, PipelineModel):
        positive = vector_to_array("probability")[1]
        found = model.transform(texts).withColumn("_pred", F.struct(
            F.when(positive >= 0.5, POSITIVE).otherwise(NEGATIVE).alias("label"),
            F.greatest(positive, 1 - positive).alias("score")))
    else:
        found = texts.withColumn("_pred", model.predict(F.col("text")))
    kept = [c for c in texts.columns if c not in ("label", "score")]
    return found.select(*kept, F.col("_pred.label").alias("label"), F.col("_pred.score").alias("score"))


# A word enters a trained model when this share of the texts has it, up to so many words.
LEAST_TEXTS, MOST_WORDS = 0.01, 1 << 14


def train_pipeline(labelled: DataFrame) -> PipelineModel:
    """A logistic model of word counts, learned from the columns ``text`` and ``label``.

    The penalty on weights leaves most words without one, so that a few hundred
    texts are enough to find the words that matter.
    """
    examples = labelled.select("text", (F.col("label") == POSITIVE).cast("double").alias("positive"))
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[a-z]+", gaps=False),
        CountVectorizer(inputCol="words", outputCol="counts", minDF=LEAST_TEXTS, vocabSize=MOST_WORDS),
        LogisticRegression(featuresCol="counts", labelCol="positive", regParam=0.003, elasticNetParam=1.0, maxIter=200),
    ]).fit(examples)
