"""Batch jobs over the tweets topic log: intake filters, scoring and enrichment.

The scoring job reads the tweets topic from the earliest offset, classifies the
top-level ``text`` of each scoreable record with a pluggable model, turns the
label and confidence into a sentiment in [0, 1] and writes the tweet with its
top-level ``sentiment`` set to the tweets-sentiment topic. Records that cannot
be scored go to a reject table with the reason instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.sentiment import normalized_sentiment
from marketlens.operators import tweets as TW
from marketlens.operators.scoring import DEFAULT_MODEL, SentimentModel, StandinModel, with_prediction
from marketlens.sinks.topic_writer import write_topic
from marketlens.sinks.workspace import Workspace
from marketlens.sources.topic_log import read_topic
from marketlens.sources.watchlist import watchlist_symbols

TWEETS_TABLE = "tweet_log"
TWEETS_TOPIC = "tweets"
SCORED_TOPIC = "tweets-sentiment"


def tweet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tweets-topic record, every column kept."""
    return read_topic(spark, tables_dir, TWEETS_TABLE).distinct()


def score_tweets(fields: DataFrame, model: SentimentModel = DEFAULT_MODEL) -> DataFrame:
    """Add label, score, sentiment and the enriched message ``scored_value`` to scoreable tweets."""
    scored = with_prediction(fields.where(F.col("reason").isNull()), model).withColumn(
        "sentiment", normalized_sentiment(F.col("label"), F.col("score")))
    return scored.withColumn("scored_value", TW.enrich_with_sentiment(F.col("_doc"), F.col("sentiment")))


def tweet_predictions(spark: SparkSession, tables_dir: str, model: SentimentModel) -> DataFrame:
    """Label, confidence and sentiment of each scoreable record.

    Copies are removed after scoring: only the narrow result is shuffled, not
    the messages.
    """
    fields = TW.with_tweet_fields(read_topic(spark, tables_dir, TWEETS_TABLE).select("partition", "offset", "value"))
    scored = with_prediction(fields.where(F.col("reason").isNull()).select("partition", "offset", "text"), model)
    return (scored.select("partition", "offset", "label", "score").dropDuplicates(["partition", "offset"])
            .withColumn("sentiment", normalized_sentiment(F.col("label"), F.col("score"))))


def sentiment_classify(spark: SparkSession, tables_dir: str,
                       model: SentimentModel = DEFAULT_MODEL) -> DataFrame:
    """Top label and confidence of the model for each scoreable tweet."""
    return tweet_predictions(spark, tables_dir, model).drop("sentiment")


def sentiment_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, confidence and the rescaled sentiment under the fixed stand-in model."""
    return tweet_predictions(spark, tables_dir, StandinModel())


def sentiment_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scoreable tweet with its top-level sentiment set (stand-in model)."""
    fields = TW.with_tweet_fields(tweet_records(spark, tables_dir).select("partition", "offset", "value"))
    scored = score_tweets(fields, StandinModel())
    return scored.select("partition", "offset", F.col("scored_value").alias("value"))


def run_scoring(spark: SparkSession, rows: DataFrame, ws: Workspace,
                model: SentimentModel = DEFAULT_MODEL) -> DataFrame:
    """Score landed rows once per record, quarantine the rest, append scored tweets to tweets-sentiment."""
    # The few refused messages are found before copies are removed, so all text is shuffled once only.
    ws.save(TW.with_tweet_fields(rows).where(F.col("reason").isNotNull())
            .select("partition", "offset", "value", "reason").distinct(), "rejected_tweets", mode="append")
    records = rows.select("partition", "offset", "arrival_time", "seq", "value").distinct()
    scored = ws.save(score_tweets(TW.with_tweet_fields(records), model).select(
        "partition", "offset", "arrival_time", "seq", "label", "score", "sentiment", "scored_value"),
        "scored_tweets")
    write_topic(spark, scored.select(F.col("scored_value").alias("value"), "arrival_time", "seq"),
                ws.topic(SCORED_TOPIC), SCORED_TOPIC, order=["seq"])
    return scored


def tweets_scored(spark: SparkSession, tables_dir: str,
                  model: SentimentModel = DEFAULT_MODEL) -> DataFrame:
    """Score every tweet once and write the enriched tweets to the tweets-sentiment topic."""
    ws = Workspace.new(spark, "tweets_scored")
    scored = run_scoring(spark, read_topic(spark, tables_dir, TWEETS_TABLE), ws, model)
    return scored.select("partition", "offset", "label", "score", "sentiment",
                         F.col("scored_value").alias("value"))


def tweet_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets-topic records the scorer cannot score, with the reason."""
    rows = read_topic(spark, tables_dir, TWEETS_TABLE).select("partition", "offset", "value")
    fields = TW.with_tweet_fields(rows)
    return (fields.where(F.col("reason").isNotNull())
            .select("partition", "offset", "value", "reason")
            .distinct())


def track_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets whose text mentions a watchlist symbol as a whole term, any case."""
    symbols = watchlist_symbols(spark, tables_dir)
    fields = TW.with_tweet_fields(read_topic(spark, tables_dir, TWEETS_TABLE).select("partition", "offset", "value"))
    # Filter first: only kept messages are shuffled to remove copies.
    return TW.intake_filter(fields, symbols, language=None).select("partition", "offset", "value").distinct()


def lang_filter(spark: SparkSession, tables_dir: str, language: str | None = "en") -> DataFrame:
    """Tweets whose top-level lang is the given language; ``None`` keeps all records."""
    rows = read_topic(spark, tables_dir, TWEETS_TABLE).select("partition", "offset", "value")
    if language is not None:
        rows = TW.with_tweet_fields(rows).where(TW.lang_is(F.col("lang"), language)).select("partition", "offset", "value")
    return rows.distinct()


def ingest_tweets(spark: SparkSession, raw: DataFrame, symbols: list[str],
                  language: str | None = "en") -> DataFrame:
    """Records an intake keeps of the landed rows: English tweets whose text tracks a symbol.

    Only kept messages are shuffled to remove copies.
    """
    fields = TW.with_tweet_fields(raw)
    return TW.intake_filter(fields, symbols, language).select(
        "partition", "offset", "arrival_time", "seq", "value").distinct()


def tweet_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in the landed raw tweet feed and write kept tweets unchanged to the tweets topic."""
    ws = Workspace.new(spark, "tweet_ingest")
    symbols = watchlist_symbols(spark, tables_dir)
    kept = ws.save(ingest_tweets(spark, read_topic(spark, tables_dir, TWEETS_TABLE), symbols), "kept_tweets")
    write_topic(spark, kept.select("value", "arrival_time", "seq"), ws.topic(TWEETS_TOPIC),
                TWEETS_TOPIC, order=["seq"], mode="overwrite")
    return kept


def topic_scan(spark: SparkSession, tables_dir: str, table: str = "quote_log") -> DataFrame:
    """A topic log read as a batch: one row per record, message unchanged."""
    return (read_topic(spark, tables_dir, table)
            .select("partition", "offset", "arrival_time", "seq", "value")
            .distinct())


def topic_scan_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets topic from the earliest offset, each message's JSON type and top-level text."""
    rows = read_topic(spark, tables_dir, TWEETS_TABLE).select("partition", "offset", "value")
    fields = TW.with_tweet_fields(rows)
    return (fields.select("partition", "offset", "json_type", "text")
            .distinct())


def topic_sink_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-encode each tweet object as JSON text and write it to a target topic."""
    ws = Workspace.new(spark, "topic_sink_json")
    rows = tweet_records(spark, tables_dir).select("partition", "offset", "seq", "value")
    fields = TW.with_tweet_fields(rows)
    docs = ws.save(fields.where(F.col("json_type") == "object")
                   .select("partition", "offset", "seq", F.to_json("_doc").alias("json")), "documents")
    write_topic(spark, docs.select(F.col("json").alias("value"), "seq"), ws.topic(TWEETS_TOPIC),
                TWEETS_TOPIC, order=["seq"], mode="overwrite")
    return docs.select("partition", "offset", "json")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the tweet queries return. The tests compare each query with it.

_TWEET_FIELDS_SQL = r"""
WITH records AS (
  SELECT DISTINCT "partition", "offset", arrival_time, seq, value FROM tweet_log
), typed AS (
  SELECT *, CASE WHEN json_valid(value) AND NOT regexp_matches(value, '[\[:,]\s*-?(NaN|Infinity)\s*[,\]}]')
                 THEN json_type(value) END AS kind
  FROM records
), fields AS (
  SELECT *,
         CASE WHEN kind = 'OBJECT' THEN json_type(value, '$.text') END AS text_type,
         CASE WHEN kind = 'OBJECT' AND json_type(value, '$.text') = 'VARCHAR'
              THEN json_extract_string(value, '$.text') END AS text,
         CASE WHEN kind = 'OBJECT' AND json_type(value, '$.lang') = 'VARCHAR'
              THEN json_extract_string(value, '$.lang') END AS lang
  FROM typed
)
"""

TWEET_VALIDATE_SQL = _TWEET_FIELDS_SQL + """
SELECT "partition", "offset", value,
       CASE WHEN kind IS NULL THEN 'malformed' WHEN kind <> 'OBJECT' THEN 'not_object'
            WHEN text_type IS NULL THEN 'no_text' ELSE 'wrong_type' END AS reason
FROM fields WHERE text IS NULL
"""

LANG_FILTER_SQL = _TWEET_FIELDS_SQL + """
SELECT "partition", "offset", value FROM fields WHERE lang = 'en'
"""

TOPIC_SCAN_JSON_SQL = _TWEET_FIELDS_SQL + """
SELECT "partition", "offset",
       CASE WHEN kind IS NULL THEN NULL WHEN kind = 'OBJECT' THEN 'object' WHEN kind = 'ARRAY' THEN 'array'
            WHEN kind = 'VARCHAR' THEN 'string' WHEN kind = 'BOOLEAN' THEN 'boolean' WHEN kind = 'NULL' THEN 'null'
            ELSE 'number' END AS json_type,
       text
FROM fields
"""

_TRACKED_SQL = """
, pattern AS (
  SELECT '(?i)(^|[^\\pL\\pN_])(' || string_agg(symbol, '|') || ')([^\\pL\\pN_]|$)' AS p FROM watchlist
)
"""

TRACK_FILTER_SQL = _TWEET_FIELDS_SQL + _TRACKED_SQL + """
SELECT "partition", "offset", value FROM fields, pattern WHERE text IS NOT NULL AND regexp_matches(text, p)
"""

TWEET_INGEST_SQL = _TWEET_FIELDS_SQL + _TRACKED_SQL + """
SELECT "partition", "offset", arrival_time, seq, value FROM fields, pattern
WHERE text IS NOT NULL AND lang = 'en' AND regexp_matches(text, p)
"""

SENTIMENT_NORMALIZE_SQL = _TWEET_FIELDS_SQL + """
, scored AS (
  SELECT "partition", "offset",
         coalesce(list_sum(list_transform(regexp_extract_all(lower(text), '[a-z]+'),
           lambda x: CASE x WHEN 'the' THEN 1.0 WHEN 'and' THEN 0.5 WHEN 'with' THEN 0.25
                       WHEN 'of' THEN -1.0 WHEN 'to' THEN -0.5 WHEN 'was' THEN -0.25 ELSE 0.0 END)), 0.0) AS z
  FROM fields WHERE text IS NOT NULL
)
SELECT "partition", "offset", CASE WHEN z >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS label,
       1 / (1 + exp(-abs(z))) AS score,
       CASE WHEN z >= 0 THEN (1 + 1 / (1 + exp(-abs(z)))) / 2 ELSE (1 - 1 / (1 + exp(-abs(z)))) / 2 END AS sentiment
FROM scored
"""

TOPIC_SCAN_SQL = """
SELECT DISTINCT "partition", "offset", arrival_time, seq, value FROM quote_log
"""
