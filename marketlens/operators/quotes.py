"""Quote messages: parse, validate, split service responses, limit to the watchlist.

A quote message is one strict-JSON object with ``symbol`` a JSON string and
``price`` and ``timestamp`` JSON numbers, the timestamp in BIGINT range and
counted in epoch seconds (a fractional value is truncated toward zero). Any
other message is refused with the first reason that applies:

* ``malformed``: not exactly one strict-JSON value (cut off, NaN, trailing text);
* ``not_object``: valid JSON of another type;
* ``missing_field``: symbol, price or timestamp absent;
* ``wrong_type``: symbol not a string, price or timestamp not a number (null
  included), or timestamp outside BIGINT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import json as J

QUOTE_REASONS = ("malformed", "not_object", "missing_field", "wrong_type")


def with_quote_fields(rows: DataFrame, value: str = "value") -> DataFrame:
    """Add ``symbol``, ``price``, ``timestamp`` and ``reason`` (NULL when valid).

    The message is parsed once; the typed fields are NULL for refused messages.
    """
    parsed = J.with_parsed(rows, value)
    doc = F.col("_doc")
    sym, price, ts = J.field(doc, "symbol"), J.field(doc, "price"), J.field(doc, "timestamp")
    t = J.as_bigint_truncated(ts)
    reason = (F.when(doc.isNull(), F.lit("malformed"))
              .when(J.value_kind(value, doc) != "object", F.lit("not_object"))
              .when(sym.isNull() | price.isNull() | ts.isNull(), F.lit("missing_field"))
              .when(~J.is_json_string(sym) | ~J.is_json_number(price)
                    | ~J.is_json_number(ts) | t.isNull(), F.lit("wrong_type")))
    out = (parsed.withColumn("reason", reason)
           .withColumn("symbol", F.when(F.col("reason").isNull(), J.as_string(sym)))
           .withColumn("price", F.when(F.col("reason").isNull(), J.as_double(price)))
           .withColumn("timestamp", F.when(F.col("reason").isNull(), t)))
    return out.drop("_doc")


def classified_quotes(rows: DataFrame) -> DataFrame:
    """Every landed row once parsed: coordinates, arrival data, typed fields, reason.

    The message text is kept only for refused rows (it is what a reject table
    stores), so the result stays narrow and can be stored once per job and
    read by both the averages and the reject table without parsing again.
    """
    fields = with_quote_fields(rows)
    return fields.select("partition", "offset", "seq", "arrival_time", "symbol", "price", "timestamp",
                         "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))


def split_classified(classified: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "seq")
                     ) -> tuple[DataFrame, DataFrame]:
    """(valid records, refused records) from :func:`classified_quotes`, copies removed."""
    valid = (classified.where(F.col("reason").isNull())
             .select(*keep, "symbol", "price", "timestamp").distinct())
    refused = (classified.where(F.col("reason").isNotNull())
               .select("partition", "offset", "value", "reason").distinct())
    return valid, refused


def valid_quotes(rows: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "seq"),
                 key: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per valid quote record: the ``keep`` columns plus symbol, price, timestamp.

    Parsing happens before deduplication so that the record shuffle carries
    only narrow typed columns, never the message text.
    """
    cols = list(dict.fromkeys([*keep, *key]))
    # Copies of a record are identical rows, so their typed projections are too:
    # a distinct over the narrow columns removes them with a hash aggregate.
    return (with_quote_fields(rows)
            .where(F.col("reason").isNull())
            .select(*cols, "symbol", "price", "timestamp")
            .distinct())


def invalid_quotes(rows: DataFrame, key: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per refused quote record: partition, offset, value and reason."""
    return (with_quote_fields(rows)
            .where(F.col("reason").isNotNull())
            .select(*key, "value", "reason")
            .distinct())


def first_invalid_quote(rows: DataFrame) -> DataFrame:
    """The refused record that arrives first (smallest seq), as one row or none.

    ``min_by`` over a single global aggregate keeps one small buffer per task,
    so no task ever holds more than one candidate row.
    """
    bad = with_quote_fields(rows).where(F.col("reason").isNotNull())
    first = bad.agg(F.min_by(F.struct("partition", "offset", "seq", "reason"), "seq").alias("r"))
    return first.where(F.col("r").isNotNull()).select("r.*")


def quote_event_time(seconds: Column) -> Column:
    """Epoch seconds to a UTC instant; NULL outside years 0001 to 9999."""
    micros = F.try_multiply(seconds, F.lit(1_000_000))
    lo, hi = -62135596800 * 1_000_000, 253402300799 * 1_000_000 + 999_999
    return F.when((micros >= lo) & (micros <= hi), F.timestamp_micros(micros))


def on_watchlist(rows: DataFrame, symbols: list[str], value: str = "value") -> DataFrame:
    """Rows whose message is a JSON object with a string symbol on the watchlist.

    Other fields are not checked. A symbol listed twice keeps one row.
    """
    parsed = J.with_parsed(rows, value)
    doc = F.col("_doc")
    sym = J.field(doc, "symbol")
    symbol = F.when(J.value_kind(value, doc) == "object",
                    F.when(J.is_json_string(sym), J.as_string(sym)))
    return (parsed.withColumn("symbol", symbol)
            .where(F.col("symbol").isin(sorted(set(symbols))))
            .drop("_doc"))
