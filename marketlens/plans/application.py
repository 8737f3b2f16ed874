"""The whole application as batch jobs: raw feeds to moving averages to indexes.

Tweet branch: the raw feed is filtered (English, a tracked watchlist term),
written to the tweets topic, scored into the tweets-sentiment topic, and the
mentions of the scored tweets are averaged over 15/1 windows into
symbol-sentiment-ma-15-1. Quote branch: service responses are split into
watchlist quotes on stock-quotes and averaged over 5/1 and 15/1 windows.
Finally all six topics are loaded into the document index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import mentions as M
from marketlens.operators import polls as P
from marketlens.operators import quotes as Q
from marketlens.operators import tweets as TW
from marketlens.operators.scoring import DEFAULT_MODEL, SentimentModel, StandinModel
from marketlens.plans.concurrent import side_by_side
from marketlens.plans.index_jobs import all_topics, load_index, stored_index
from marketlens.plans.poll_jobs import ingest_quotes, poll_price_averages, quote_polls
from marketlens.plans.quote_jobs import price_averages, quote_rows
from marketlens.plans.sentiment_jobs import mention_records, sentiment_averages
from marketlens.plans.tweet_jobs import ingest_tweets, score_tweets
from marketlens.sinks.topic_writer import to_result_json, write_topic
from marketlens.sinks.workspace import Workspace
from marketlens.sources.topic_log import read_topic
from marketlens.sources.watchlist import watchlist_symbols


def window_origin(per_minute: int) -> Column:
    """What an average's message was made of: its symbol and the minute when its window starts."""
    return F.concat_ws("+", "symbol", F.floor(F.col("window_start") / per_minute)).alias("origin")


def tweet_branch(spark: SparkSession, tables_dir: str, ws: Workspace, symbols: list[str],
                 model: SentimentModel = DEFAULT_MODEL, length: int = 15) -> DataFrame:
    """Intake, scoring, mentions and sentiment averages; writes the three tweet topics."""
    kept = ws.save(ingest_tweets(spark, read_topic(spark, tables_dir, "tweet_log"), symbols), "kept_tweets")
    source = F.concat_ws("+", "partition", "offset")
    write_topic(spark, kept.select("value", "arrival_time", "seq", source.alias("origin")), ws.topic("tweets"), "tweets",
                order=["seq"], mode="overwrite")
    scored = ws.save(score_tweets(TW.with_tweet_fields(kept), model).select(
        "partition", "offset", "arrival_time", "seq", "scored_value", "sentiment"), "scored_tweets")
    write_topic(spark, scored.select(F.col("scored_value").alias("value"), "arrival_time", "seq",
                                     F.concat_ws("+", F.lit("tweets"), source).alias("origin")),
                ws.topic("tweets-sentiment"), "tweets-sentiment", order=["seq"], mode="overwrite")
    records = M.mentioning_records(scored.select("partition", "offset", "seq", F.col("scored_value").alias("value")),
                                   symbols)
    averages = ws.save(sentiment_averages(M.valid_mentions(records), length), f"sentiment_ma_{length}_1")
    topic = f"symbol-sentiment-ma-{length}-1"
    write_topic(spark, to_result_json(averages, "sentiment").select("value", "symbol", "window_start", window_origin(60_000)),
                ws.topic(topic), topic, order=["symbol", "window_start"], mode="overwrite")
    return averages


def tweet_sentiment_ma_15_1_standin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tweet branch end to end with the fixed stand-in scorer: 15/1 sentiment averages."""
    ws = Workspace.new(spark, "tweet_sentiment_ma_15_1_standin")
    return tweet_branch(spark, tables_dir, ws, watchlist_symbols(spark, tables_dir), StandinModel())


def quote_branch(spark: SparkSession, tables_dir: str, ws: Workspace, symbols: list[str]) -> dict[int, DataFrame]:
    """Split responses to stock-quotes, then 5/1 and 15/1 price averages to their topics."""
    polls = quote_polls(spark, tables_dir)
    ingest_quotes(spark, polls, symbols, ws)
    elems = ws.save(P.watchlist_quotes(P.elements(polls, ("poll_id", "polled_at")), symbols)
                    .select("poll_id", "polled_at", "position", "symbol", "element"), "watchlist_quotes")
    out = {}
    for length in (5, 15):
        averages = ws.save(poll_price_averages(elems, length), f"price_ma_{length}_1")
        topic = f"stock-quotes-ma-{length}-1"
        write_topic(spark, to_result_json(averages, "price").select("value", "symbol", "window_start", window_origin(60)),
                    ws.topic(topic), topic, order=["symbol", "window_start"], mode="overwrite")
        out[length] = averages
    return out


APPLICATION_TOPICS = ("tweets", "tweets-sentiment", "symbol-sentiment-ma-15-1",
                      "stock-quotes", "stock-quotes-ma-5-1", "stock-quotes-ma-15-1")


def feeds_to_indexes(spark: SparkSession, tables_dir: str,
                     model: SentimentModel = DEFAULT_MODEL, index: DataFrame | None = None) -> DataFrame:
    """Raw tweets and quote responses through both branches into six indexes.

    Returns the document index after the load. Documents are named after the
    tweet, response or window that they come from, so a feed loaded again, on
    top of the ``index`` of an earlier run, adds none.
    """
    ws = Workspace.new(spark, "feeds_to_indexes")
    symbols = watchlist_symbols(spark, tables_dir)
    # The branches share no data, so their Spark jobs are submitted side by side.
    side_by_side(lambda: tweet_branch(spark, tables_dir, ws, symbols, model),
                 lambda: quote_branch(spark, tables_dir, ws, symbols))
    topics = reduce(DataFrame.unionByName,
                    [spark.read.parquet(ws.topic(t)).select("topic", "partition", "offset", "arrival_time",
                                                            "seq", "value", "origin")
                     for t in APPLICATION_TOPICS])
    return load_index(spark, topics, index if index is not None else stored_index(spark, tables_dir), ws)


def index_field_types_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field types per index after loading the topic logs and the averages made of them into the stored index."""
    ws = Workspace.new(spark, "index_field_types_after_load")
    quotes = ws.save(Q.valid_quotes(quote_rows(spark, tables_dir)), "quotes")
    averages = {"stock-quotes-ma-5-1": (price_averages(quotes, 5), "price"),
                "stock-quotes-ma-15-1": (price_averages(quotes, 15), "price"),
                "symbol-sentiment-ma-15-1": (sentiment_averages(M.valid_mentions(mention_records(spark, tables_dir)), 15), "sentiment")}
    topics = all_topics(spark, tables_dir)
    for topic, (rows, measure) in averages.items():
        # Stored first, since the writer reads its rows more than once.
        write_topic(spark, to_result_json(ws.save(rows, topic), measure).select("value", "symbol", "window_start"),
                    ws.topic(topic), topic, order=["symbol", "window_start"])
        topics = topics.unionByName(spark.read.parquet(ws.topic(topic)))
    load_index(spark, topics, stored_index(spark, tables_dir), ws)
    return ws.read("field_types")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the stand-in tweet branch returns. The tests compare the job with it.

TWEET_SENTIMENT_MA_15_1_STANDIN_SQL = r"""
WITH records AS (
  SELECT DISTINCT "partition", "offset", seq, value FROM tweet_log
), typed AS (
  SELECT *, CASE WHEN json_valid(value) AND NOT regexp_matches(value, '[\[:,]\s*-?(NaN|Infinity)\s*[,\]}]')
                 THEN json_type(value) END AS kind
  FROM records
), fields AS (
  SELECT *,
         CASE WHEN kind = 'OBJECT' AND json_type(value, '$.text') = 'VARCHAR'
              THEN json_extract_string(value, '$.text') END AS text,
         CASE WHEN kind = 'OBJECT' AND json_type(value, '$.lang') = 'VARCHAR'
              THEN json_extract_string(value, '$.lang') END AS lang,
         CASE WHEN kind = 'OBJECT' AND json_type(value, '$.timestamp_ms') = 'VARCHAR'
              THEN json_extract_string(value, '$.timestamp_ms') END AS ts_text
  FROM typed
), pattern AS (
  SELECT '(?i)(^|[^\pL\pN_])(' || string_agg(symbol, '|') || ')([^\pL\pN_]|$)' AS p FROM watchlist
), kept AS (
  SELECT f.* FROM fields f, pattern WHERE text IS NOT NULL AND lang = 'en' AND regexp_matches(text, p)
), scored AS (
  SELECT *, coalesce(list_sum(list_transform(regexp_extract_all(lower(text), '[a-z]+'),
           lambda x: CASE x WHEN 'the' THEN 1.0 WHEN 'and' THEN 0.5 WHEN 'with' THEN 0.25
                       WHEN 'of' THEN -1.0 WHEN 'to' THEN -0.5 WHEN 'was' THEN -0.25 ELSE 0.0 END)), 0.0) AS z
  FROM kept
), mentions AS (
  SELECT s.seq, w.symbol, TRY_CAST(s.ts_text AS BIGINT) AS t,
         CASE WHEN z >= 0 THEN (1 + 1 / (1 + exp(-abs(z)))) / 2 ELSE (1 - 1 / (1 + exp(-abs(z)))) / 2 END AS sentiment
  FROM scored s JOIN watchlist w ON contains(s.value, w.symbol)
  WHERE regexp_full_match(s.ts_text, '[+-]?[0-9]+') AND TRY_CAST(s.ts_text AS BIGINT) IS NOT NULL
)
SELECT symbol, (t - ((t % 60000) + 60000) % 60000) - 60000 * k AS window_start,
       (t - ((t % 60000) + 60000) % 60000) - 60000 * k + 900000 AS window_end,
       avg(sentiment) AS sentiment, arg_max(t, seq) AS "timestamp", count(*) AS n
FROM mentions, range(15) r(k)
GROUP BY ALL
"""
