"""Batch jobs over raw quote-service responses.

The quote intake splits every accepted response into one message per quote,
keeps watchlist symbols and writes them in array order to the stock-quotes
topic; rejected responses go to a reject table. The quote branch then averages
prices per symbol over 5/1 event-time windows, taking arrival order as poll
time, then poll id, then array position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import polls as P
from marketlens.operators.windows import SlidingWindows, moving_average
from marketlens.sinks.topic_writer import to_result_json, write_topic
from marketlens.sinks.workspace import Workspace
from marketlens.sources.watchlist import watchlist_symbols
from marketlens.tables import read_table

QUOTES_TOPIC = "stock-quotes"


def quote_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_polls")


def quote_response_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that are not one JSON array, with the reason."""
    return P.rejected_polls(quote_polls(spark, tables_dir))


def quote_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element of each accepted response as compact JSON, with its array position."""
    elems = P.elements(quote_polls(spark, tables_dir))
    return elems.select("poll_id", "position", F.col("text").alias("message"))


def ingest_quotes(spark: SparkSession, polls: DataFrame, symbols: list[str], ws: Workspace,
                  mode: str = "overwrite") -> DataFrame:
    """Reject bad responses, split the rest and write watchlist quotes to stock-quotes."""
    ws.save(P.rejected_polls(polls), "rejected_polls", mode="append")
    quotes = ws.save(P.watchlist_quotes(P.elements(polls, ("poll_id", "polled_at")), symbols)
                     .select("poll_id", "polled_at", "position", "symbol", "value"), "split_quotes")
    write_topic(spark, quotes.select("value", F.col("polled_at").alias("arrival_time"), "poll_id", "position",
                                     F.concat_ws("+", F.lit("polls"), "position", "poll_id").alias("origin")),
                ws.topic(QUOTES_TOPIC), QUOTES_TOPIC, order=["arrival_time", "poll_id", "position"],
                mode=mode)
    return quotes


def quote_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split responses into watchlist quote messages for the stock-quotes topic."""
    ws = Workspace.new(spark, "quote_ingest")
    quotes = ingest_quotes(spark, quote_polls(spark, tables_dir), watchlist_symbols(spark, tables_dir), ws)
    return quotes.select("poll_id", "position", "symbol", "value")


def poll_price_averages(elems: DataFrame, length: int = 5, slide: int = 1) -> DataFrame:
    """Sliding mean price of typed watchlist quotes, last arrival by poll time, id, position."""
    typed = P.typed_quotes(elems).withColumn("_arrival", F.struct("polled_at", "poll_id", "position"))
    out = moving_average(typed, SlidingWindows(length, slide), "symbol", "timestamp", "price",
                         "_arrival", "price")
    return out.select("symbol", "window_start", "window_end", "price", "timestamp", "n")


def poll_price_job(spark: SparkSession, tables_dir: str, length: int) -> DataFrame:
    """The whole quote branch from raw responses to length/1 averages on their topic."""
    ws = Workspace.new(spark, f"poll_price_ma_{length}_1")
    symbols = watchlist_symbols(spark, tables_dir)
    polls = quote_polls(spark, tables_dir)
    ingest_quotes(spark, polls, symbols, ws)
    elems = P.watchlist_quotes(P.elements(polls, ("poll_id", "polled_at")), symbols)
    result = ws.save(poll_price_averages(elems, length), "averages")
    topic = f"stock-quotes-ma-{length}-1"
    write_topic(spark, to_result_json(result, "price").select("value", "symbol", "window_start"),
                ws.topic(topic), topic, order=["symbol", "window_start"])
    return result


def poll_price_ma_5_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw responses to watchlist quotes to 5/1 event-time averages on stock-quotes-ma-5-1."""
    return poll_price_job(spark, tables_dir, 5)


def poll_price_ma_15_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw responses to watchlist quotes to 15/1 event-time averages on stock-quotes-ma-15-1."""
    return poll_price_job(spark, tables_dir, 15)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the response queries return. The tests compare each query with it.

_POLL_KINDS_SQL = r"""
WITH kinds AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body)
                      AND NOT regexp_matches(body, '[\[:,]\s*-?(NaN|Infinity)\s*[,\]}]')
                 THEN json_type(body) END AS kind
  FROM quote_polls
)
"""

QUOTE_RESPONSE_REJECTS_SQL = _POLL_KINDS_SQL + """
SELECT poll_id, http_status,
       CASE WHEN body IS NULL THEN 'no_body' WHEN kind IS NULL THEN 'malformed' ELSE 'not_array' END AS reason
FROM kinds WHERE kind IS NULL OR kind <> 'ARRAY'
"""

POLL_PRICE_MA_5_1_SQL = _POLL_KINDS_SQL + """
, elements AS (
  SELECT poll_id, polled_at, position, json_extract(body, '$[' || position || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position FROM kinds WHERE kind = 'ARRAY')
), quotes AS (
  SELECT poll_id, polled_at, position, json_extract_string(e, '$.symbol') AS symbol,
         CAST(json_extract(e, '$.price') AS DOUBLE) AS price,
         CASE WHEN json_type(e, '$.timestamp') = 'DOUBLE'
              THEN TRY_CAST(trunc(CAST(json_extract(e, '$.timestamp') AS DOUBLE)) AS BIGINT)
              ELSE TRY_CAST(json_extract(e, '$.timestamp') AS BIGINT) END AS t
  FROM elements
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.symbol') = 'VARCHAR'
    AND json_extract_string(e, '$.symbol') IN (SELECT symbol FROM watchlist)
    AND json_type(e, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(e, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT symbol, (t - ((t % 60) + 60) % 60) - 60 * k AS window_start,
       (t - ((t % 60) + 60) % 60) - 60 * k + 300 AS window_end,
       avg(price) AS price, arg_max(t, (polled_at, poll_id, position)) AS "timestamp", count(*) AS n
FROM quotes, range(5) r(k)
WHERE t IS NOT NULL
GROUP BY ALL
"""
