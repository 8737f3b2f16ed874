"""Quote-service responses: accept arrays, split them, keep watchlist quotes.

A poll's body is accepted when it is one strict-JSON array; an empty array is
accepted and yields nothing. Other polls are rejected with the first reason
that applies: ``no_body`` (timeout), ``malformed`` (cut off or not JSON) or
``not_array`` (an error object, for example). Each element of an accepted
array becomes one compact JSON message, in array order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import json as J

POLL_REASONS = ("no_body", "malformed", "not_array")


def with_body(polls: DataFrame) -> DataFrame:
    """Add ``_doc`` (parsed body) and ``reason`` (NULL for an accepted array)."""
    parsed = J.with_parsed(polls, "body")
    reason = (F.when(F.col("body").isNull(), F.lit("no_body"))
              .when(F.col("_doc").isNull(), F.lit("malformed"))
              .when(J.value_kind("body", F.col("_doc")) != "array", F.lit("not_array")))
    return parsed.withColumn("reason", reason)


def rejected_polls(polls: DataFrame) -> DataFrame:
    return with_body(polls).where(F.col("reason").isNotNull()).select("poll_id", "http_status", "reason")


def elements(polls: DataFrame, keep: tuple[str, ...] = ("poll_id",)) -> DataFrame:
    """One row per element of every accepted body.

    Columns: ``keep``, position, element (VARIANT) and text, the element as
    compact JSON. Objects and arrays are re-encoded from the parsed body with
    their number types intact (``53.0`` stays a float), scalars from the
    VARIANT value.
    """
    accepted = with_body(polls).where(F.col("reason").isNull())
    exploded = accepted.select(*keep, F.from_json("body", "array<string>").alias("_texts"),
                               F.posexplode(F.col("_doc").try_cast("array<variant>")).alias("position", "element"))
    nested = F.coalesce(J.field_type(F.col("element")).rlike("^(OBJECT|ARRAY)"), F.lit(False))
    text = F.when(nested, F.element_at("_texts", F.col("position") + 1)).otherwise(F.to_json("element"))
    return exploded.withColumn("text", text).drop("_texts")


def watchlist_quotes(elems: DataFrame, symbols: list[str]) -> DataFrame:
    """Elements that are objects with a string symbol on the watchlist; adds symbol and value."""
    sym = J.field(F.col("element"), "symbol")
    is_object = F.coalesce(J.field_type(F.col("element")).startswith("OBJECT"), F.lit(False))
    symbol = F.when(is_object & J.is_json_string(sym), J.as_string(sym))
    return (elems.withColumn("symbol", symbol)
            .where(F.col("symbol").isin(sorted(set(symbols))))
            .withColumn("value", F.col("text")))


def typed_quotes(quotes: DataFrame) -> DataFrame:
    """Watchlist quotes with numeric price and timestamp: adds price and timestamp (seconds)."""
    price, ts = J.field(F.col("element"), "price"), J.field(F.col("element"), "timestamp")
    t = J.as_bigint_truncated(ts)
    ok = J.is_json_number(price) & J.is_json_number(ts) & t.isNotNull()
    return (quotes.where(ok).withColumn("price", J.as_double(price))
            .withColumn("timestamp", t))
