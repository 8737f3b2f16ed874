"""Tweet messages: scoreability, the intake filters and the sentiment enrichment.

A tweet is *scoreable* when its message is one strict-JSON object whose
top-level ``text`` is a JSON string (an empty string included). Otherwise the
first reason that applies is reported: ``malformed``, ``not_object``,
``no_text`` (limit, delete and stall notices) or ``wrong_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import json as J
from marketlens.functions.matching import matches_track_terms

TWEET_REASONS = ("malformed", "not_object", "no_text", "wrong_type")


def with_tweet_fields(rows: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_doc`` (parsed message), ``json_type``, ``text``, ``lang`` and ``reason``."""
    parsed = J.with_parsed(rows, value)
    doc = F.col("_doc")
    kind = J.value_kind(value, doc)
    text = J.field(doc, "text")
    lang = J.field(doc, "lang")
    reason = (F.when(doc.isNull(), F.lit("malformed"))
              .when(kind != "object", F.lit("not_object"))
              .when(text.isNull(), F.lit("no_text"))
              .when(~J.is_json_string(text), F.lit("wrong_type")))
    return (parsed.withColumn("json_type", kind)
            .withColumn("reason", reason)
            .withColumn("text", F.when(F.col("reason").isNull(), J.as_string(text)))
            .withColumn("lang", F.when(kind == "object",
                                       F.when(J.is_json_string(lang), J.as_string(lang)))))


def lang_is(lang_col: Column, language: str | None) -> Column:
    """Language filter; ``None`` keeps every record."""
    if language is None:
        return F.lit(True)
    return F.coalesce(lang_col == F.lit(language), F.lit(False))


def intake_filter(fields: DataFrame, symbols: list[str], language: str | None = "en",
                  track: bool = True) -> DataFrame:
    """Tweets a stream intake keeps: text matches a tracked term, and the language."""
    keep = F.col("reason").isNull() & lang_is(F.col("lang"), language)
    if track:
        keep = keep & matches_track_terms(F.col("text"), symbols)
    return fields.where(keep)


def enrich_with_sentiment(doc: Column, sentiment: Column) -> Column:
    """JSON text of the object with top-level ``sentiment`` set; every other field unchanged.

    Fields are handled as VARIANT, so nested values, nulls, big integers and
    non-ASCII strings come back as they were parsed.
    """
    fields = doc.try_cast("map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: k != F.lit("sentiment"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("sentiment"), sentiment.cast("variant"))))
