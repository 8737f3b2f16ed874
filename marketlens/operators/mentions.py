"""Symbol mentions in scored tweets.

A scored-tweet record gives one mention per watchlist row whose symbol occurs
in the raw message (case-sensitive substring): a symbol listed twice gives two
mentions, a symbol occurring twice in the message gives one. Only records that
mention something are parsed, so a malformed message that mentions nothing
is ignored silently. A mention is valid when the message is one strict-JSON
object with ``sentiment`` a JSON number and ``timestamp_ms`` a JSON string of
optional sign and ASCII digits within BIGINT (epoch milliseconds). Otherwise
the first reason that applies is reported: ``malformed``, ``not_object``,
``missing_field``, ``wrong_type`` or ``bad_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import json as J
from marketlens.functions.matching import mentioned_symbols

MENTION_REASONS = ("malformed", "not_object", "missing_field", "wrong_type", "bad_timestamp")


def mentioning_records(rows: DataFrame, symbols: list[str],
                       keep: tuple[str, ...] = ("partition", "offset", "seq"),
                       key: tuple[str, ...] = ("partition", "offset"), dedup: bool = True,
                       others: bool = False) -> DataFrame:
    """One row per record mentioning a symbol: ``keep`` columns, symbols, sentiment, timestamp, reason.

    ``symbols`` is the array of matched watchlist rows; sentiment and timestamp
    are NULL and reason is set when the record's mentions are invalid.
    ``dedup=False`` leaves copies to the caller. With ``others``, records that
    mention nothing stay too, with no symbols and no reason, so that a stream
    sees every coordinate.
    """
    found = J.staged(rows, {"symbols": mentioned_symbols(F.col("value"), symbols)})
    mentions = F.size("symbols") > 0
    # What mentions nothing is never parsed.
    found = J.with_parsed(found.withColumn("value", F.when(mentions, F.col("value"))) if others else found.where(mentions), "value")
    doc = F.col("_doc")
    sent, ts = J.field(doc, "sentiment"), J.field(doc, "timestamp_ms")
    millis = J.digits_to_bigint(J.as_string(ts))
    reason = (F.when(~mentions, F.lit(None).cast("string"))
              .when(doc.isNull(), F.lit("malformed"))
              .when(J.value_kind("value", doc) != "object", F.lit("not_object"))
              .when(sent.isNull() | ts.isNull(), F.lit("missing_field"))
              .when(~J.is_json_number(sent) | ~J.is_json_string(ts), F.lit("wrong_type"))
              .when(millis.isNull(), F.lit("bad_timestamp")))
    cols = list(dict.fromkeys([*keep, *key]))
    out = (found.withColumn("reason", reason)
           .select(*cols, "symbols", "reason",
                   F.when(F.col("reason").isNull(), J.as_double(sent)).alias("sentiment"),
                   F.when(F.col("reason").isNull(), millis).alias("timestamp")))
    # Copies of a record are identical rows: a distinct over the narrow columns drops them.
    return out.distinct() if dedup else out


def explode_mentions(records: DataFrame) -> DataFrame:
    """One row per mention (multiset: a symbol listed twice gives two rows)."""
    return records.withColumn("symbol", F.explode("symbols")).drop("symbols")


def valid_mentions(records: DataFrame) -> DataFrame:
    return explode_mentions(records.where(F.col("reason").isNull()))


def first_invalid_mention(records: DataFrame) -> DataFrame:
    """The invalid mentioning record that arrives first (smallest seq), as one row or none."""
    first = (records.where(F.col("reason").isNotNull())
             .agg(F.min_by(F.struct("partition", "offset", "seq", "reason"), "seq").alias("r")))
    return first.where(F.col("r").isNotNull()).select("r.*")


def invalid_mentions(records: DataFrame) -> DataFrame:
    """One row per record and distinct mentioned symbol whose mention is invalid."""
    return (records.where(F.col("reason").isNotNull())
            .withColumn("symbol", F.explode(F.array_distinct("symbols")))
            .select("partition", "offset", "symbol", "reason"))
