"""Batch jobs over the tweets-sentiment topic log and the watchlist.

The sentiment averages count every valid mention: a tweet counts in full for
each symbol it mentions. Windows run on the tweet's ``timestamp_ms`` (epoch
milliseconds) or on the log append time, and carry the ``timestamp_ms`` of the
mention whose record arrived last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timeconv import epoch_millis_floor, millis_event_time
from marketlens.functions import json as J
from marketlens.operators import mentions as M
from marketlens.operators.windows import MILLIS, SlidingWindows, moving_average
from marketlens.sinks.topic_writer import to_result_json, write_topic
from marketlens.sinks.workspace import Workspace
from marketlens.sources.topic_log import read_topic
from marketlens.sources.watchlist import watchlist_symbols

SCORED_TABLE = "scored_tweet_log"
SENTIMENT_TOPICS = {15: "symbol-sentiment-ma-15-1", 5: "symbol-sentiment-ma-5-1"}
RESULT_COLUMNS = ["symbol", "window_start", "window_end", "sentiment", "timestamp", "n"]


def mention_records(spark: SparkSession, tables_dir: str,
                    keep: tuple[str, ...] = ("partition", "offset", "seq")) -> DataFrame:
    symbols = watchlist_symbols(spark, tables_dir)
    return M.mentioning_records(read_topic(spark, tables_dir, SCORED_TABLE), symbols, keep=keep)


def sentiment_averages(mentions: DataFrame, length: int, slide: int = 1,
                       clock: str = "event") -> DataFrame:
    """Per-symbol sliding mean sentiment over valid mentions (epoch-millisecond windows)."""
    spec = SlidingWindows(length, slide, MILLIS)
    if clock == "arrival":
        mentions = mentions.withColumn("_arrival", epoch_millis_floor(F.col("arrival_time")))
        out = moving_average(mentions, spec, "symbol", "_arrival", "sentiment", "seq", "sentiment",
                             carry="timestamp")
    else:
        out = moving_average(mentions, spec, "symbol", "timestamp", "sentiment", "seq", "sentiment")
    return out.select(*RESULT_COLUMNS)


def _sentiment_job(spark: SparkSession, tables_dir: str, length: int, clock: str,
                   topic: str | None, job: str) -> DataFrame:
    ws = Workspace.new(spark, job)
    keep = ("partition", "offset", "seq", "arrival_time") if clock == "arrival" else ("partition", "offset", "seq")
    records = ws.save(mention_records(spark, tables_dir, keep), "mention_records")
    ws.save(M.invalid_mentions(records), "rejected_mentions")
    result = ws.save(sentiment_averages(M.valid_mentions(records), length, 1, clock), "averages")
    if topic is not None:
        write_topic(spark, to_result_json(result, "sentiment").select("value", "symbol", "window_start"),
                    ws.topic(topic), topic, order=["symbol", "window_start"])
    return result


def sentiment_ma_15_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15/1 sentiment averages, to topic symbol-sentiment-ma-15-1."""
    return _sentiment_job(spark, tables_dir, 15, "event", SENTIMENT_TOPICS[15], "sentiment_ma_15_1")


def sentiment_ma_5_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5/1 sentiment averages (the averaging job's default length), to symbol-sentiment-ma-5-1."""
    return _sentiment_job(spark, tables_dir, 5, "event", SENTIMENT_TOPICS[5], "sentiment_ma_5_1")


def sentiment_ma_15_1_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15/1 sentiment averages windowed by the log append time."""
    return _sentiment_job(spark, tables_dir, 15, "arrival", None, "sentiment_ma_15_1_arrival")


def sentiment_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentiment and mention count per symbol over all valid mentions."""
    mentions = M.valid_mentions(mention_records(spark, tables_dir))
    return mentions.groupBy("symbol").agg(F.avg("sentiment").alias("sentiment"),
                                          F.count(F.lit(1)).alias("n"))


def mention_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per mention: record coordinates and the matched watchlist symbol."""
    records = mention_records(spark, tables_dir, keep=("partition", "offset"))
    return M.explode_mentions(records).select("partition", "offset", "symbol")


def mention_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid mention as symbol, sentiment and millisecond timestamp."""
    records = mention_records(spark, tables_dir, keep=("partition", "offset"))
    return M.valid_mentions(records).select("partition", "offset", "symbol", "sentiment", "timestamp")


def mention_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that mention a symbol but cannot be read, per distinct symbol, with the reason."""
    return M.invalid_mentions(mention_records(spark, tables_dir, keep=("partition", "offset")))


class InvalidMentionError(RuntimeError):
    """Raised by the fail-fast policy; names the first invalid mentioning record."""


def mention_fail_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first invalid mention in arrival order, which stops a fail-fast sentiment job."""
    return M.first_invalid_mention(mention_records(spark, tables_dir))


def run_sentiment_job_fail_fast(spark: SparkSession, tables_dir: str, length: int = 15) -> DataFrame:
    """Sentiment averages under the default policy: stop at the first invalid mention.

    Windows of the records before it are written to the output topic, then the
    job raises naming that record.
    """
    ws = Workspace.new(spark, f"sentiment_ma_{length}_1_fail_fast")
    records = ws.save(mention_records(spark, tables_dir), "mention_records")
    first = M.first_invalid_mention(records).first()
    valid = M.valid_mentions(records)
    if first:
        valid = valid.where(F.col("seq") < F.lit(first["seq"]))
    result = ws.save(sentiment_averages(valid, length), "averages")
    topic = f"symbol-sentiment-ma-{length}-1"
    write_topic(spark, to_result_json(result, "sentiment").select("value", "symbol", "window_start"),
                ws.topic(topic), topic, order=["symbol", "window_start"])
    if first:
        raise InvalidMentionError(f"mention at partition {first['partition']} offset {first['offset']} "
                                  f"(seq {first['seq']}) is {first['reason']}")
    return result


def scored_topic_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scored message per tweet, the latest; messages without a tweet id all stay."""
    ws = Workspace.new(spark, "scored_topic_compact")
    rows = read_topic(spark, tables_dir, SCORED_TABLE).select("partition", "offset", "seq", "value")
    tweet_id = J.exact_integer(J.field(F.col("_doc"), "id")).alias("tweet_id")
    ids = ws.save(J.with_parsed(rows, "value").select("partition", "offset", "seq", tweet_id)
                  .where(F.col("tweet_id").isNotNull()).distinct(), "tweet_ids")
    latest = ids.groupBy("tweet_id").agg(F.max("seq").alias("latest"))
    # Only the few coordinates of replaced messages meet the log with its texts.
    replaced = ids.join(latest, "tweet_id").where(F.col("seq") < F.col("latest")).select("partition", "offset")
    kept = rows.join(replaced, ["partition", "offset"], "left_anti").select("partition", "offset", "value").distinct()
    return ws.save(kept, "compacted")


def mention_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time instant of each record with a valid mention (milliseconds clock)."""
    records = mention_records(spark, tables_dir, keep=("partition", "offset"))
    return (records.where(F.col("reason").isNull())
            .select("partition", "offset", "timestamp",
                    millis_event_time(F.col("timestamp")).alias("event_time")))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the mention queries return. The tests compare each query with it.

VALID_MENTIONS_SQL = r"""
WITH records AS (
  SELECT DISTINCT "partition", "offset", seq, arrival_time, value FROM scored_tweet_log
), mentioned AS (
  SELECT r.*, w.symbol FROM records r JOIN watchlist w ON contains(r.value, w.symbol)
), typed AS (
  SELECT *, CASE WHEN json_valid(value) AND NOT regexp_matches(value, '[\[:,]\s*-?(NaN|Infinity)\s*[,\]}]')
                 THEN json_type(value) END AS kind
  FROM mentioned
), fields AS (
  SELECT "partition", "offset", seq, arrival_time, symbol,
         CASE WHEN kind = 'OBJECT' THEN json_type(value, '$.sentiment') END AS sentiment_type,
         CASE WHEN kind = 'OBJECT' THEN json_type(value, '$.timestamp_ms') END AS ts_type,
         CASE WHEN kind = 'OBJECT' THEN json_extract(value, '$.sentiment') END AS sentiment_json,
         CASE WHEN kind = 'OBJECT' THEN json_extract_string(value, '$.timestamp_ms') END AS ts_text
  FROM typed
), valid AS (
  SELECT "partition", "offset", seq, arrival_time, symbol, CAST(sentiment_json AS DOUBLE) AS sentiment,
         TRY_CAST(ts_text AS BIGINT) AS t
  FROM fields
  WHERE sentiment_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND ts_type = 'VARCHAR'
    AND regexp_full_match(ts_text, '[+-]?[0-9]+') AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL
)
"""


def _sentiment_ma_sql(length: int) -> str:
    return VALID_MENTIONS_SQL + f"""
SELECT symbol, (t - ((t % 60000) + 60000) % 60000) - 60000 * k AS window_start,
       (t - ((t % 60000) + 60000) % 60000) - 60000 * k + {60000 * length} AS window_end,
       avg(sentiment) AS sentiment, arg_max(t, seq) AS "timestamp", count(*) AS n
FROM valid, range({length}) r(k)
GROUP BY ALL
"""


SENTIMENT_MA_15_1_SQL = _sentiment_ma_sql(15)
SENTIMENT_MA_5_1_SQL = _sentiment_ma_sql(5)

SENTIMENT_MEAN_SQL = VALID_MENTIONS_SQL + """
SELECT symbol, avg(sentiment) AS sentiment, count(*) AS n FROM valid GROUP BY symbol
"""

MENTION_PARSE_SQL = VALID_MENTIONS_SQL + """
SELECT "partition", "offset", symbol, sentiment, t AS "timestamp" FROM valid
"""

MENTION_EXPLODE_SQL = """
WITH records AS (SELECT DISTINCT "partition", "offset", value FROM scored_tweet_log)
SELECT r."partition", r."offset", w.symbol FROM records r JOIN watchlist w ON contains(r.value, w.symbol)
"""

SENTIMENT_MA_15_1_ARRIVAL_SQL = VALID_MENTIONS_SQL + """
, arrived AS (SELECT *, CAST(floor(epoch_us(arrival_time) / 1000) AS BIGINT) AS a FROM valid)
SELECT symbol, (a - ((a % 60000) + 60000) % 60000) - 60000 * k AS window_start,
       (a - ((a % 60000) + 60000) % 60000) - 60000 * k + 900000 AS window_end,
       avg(sentiment) AS sentiment, arg_max(t, seq) AS "timestamp", count(*) AS n
FROM arrived, range(15) r(k)
GROUP BY ALL
"""

MENTION_EVENT_TIME_SQL = VALID_MENTIONS_SQL + """
SELECT DISTINCT "partition", "offset", t AS "timestamp",
       CASE WHEN t BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(t * 1000) END AS event_time
FROM valid
"""

_MENTION_REASONS_SQL = r"""
WITH records AS (
  SELECT DISTINCT "partition", "offset", seq, value FROM scored_tweet_log
), mentioned AS (
  SELECT DISTINCT r.*, w.symbol FROM records r JOIN watchlist w ON contains(r.value, w.symbol)
), typed AS (
  SELECT *, CASE WHEN json_valid(value) AND NOT regexp_matches(value, '[\[:,]\s*-?(NaN|Infinity)\s*[,\]}]')
                 THEN json_type(value) END AS kind
  FROM mentioned
), fields AS (
  SELECT *,
         CASE WHEN kind = 'OBJECT' THEN json_type(value, '$.sentiment') END AS sentiment_type,
         CASE WHEN kind = 'OBJECT' THEN json_type(value, '$.timestamp_ms') END AS ts_type,
         CASE WHEN kind = 'OBJECT' THEN json_extract_string(value, '$.timestamp_ms') END AS ts_text
  FROM typed
), classified AS (
  SELECT "partition", "offset", seq, symbol,
    CASE WHEN kind IS NULL THEN 'malformed'
         WHEN kind <> 'OBJECT' THEN 'not_object'
         WHEN sentiment_type IS NULL OR ts_type IS NULL THEN 'missing_field'
         WHEN sentiment_type NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR ts_type <> 'VARCHAR' THEN 'wrong_type'
         WHEN NOT regexp_full_match(ts_text, '[+-]?[0-9]+') OR TRY_CAST(ts_text AS BIGINT) IS NULL
              THEN 'bad_timestamp' END AS reason
  FROM fields
)
"""

MENTION_VALIDATE_SQL = _MENTION_REASONS_SQL + """
SELECT "partition", "offset", symbol, reason FROM classified WHERE reason IS NOT NULL
"""

MENTION_FAIL_FAST_SQL = _MENTION_REASONS_SQL + """
SELECT "partition", "offset", seq, reason FROM classified WHERE reason IS NOT NULL ORDER BY seq LIMIT 1
"""

SCORED_TOPIC_COMPACT_SQL = r"""
WITH records AS (
  SELECT DISTINCT "partition", "offset", seq, value FROM scored_tweet_log
), typed AS (
  SELECT *, CASE WHEN json_valid(value) AND NOT regexp_matches(value, '[\[:,]\s*-?(NaN|Infinity)\s*[,\]}]')
                 THEN json_type(value) END AS kind
  FROM records
), ids AS (
  SELECT *, CASE WHEN kind = 'OBJECT' AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT')
                 THEN TRY_CAST(json_extract(value, '$.id') AS BIGINT) END AS id
  FROM typed
)
SELECT "partition", "offset", value FROM ids
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

STREAM_SENTIMENT_MA_15_1_SQL = VALID_MENTIONS_SQL + """
, record_times AS (SELECT DISTINCT "partition", "offset", seq, t FROM valid)
, marks AS (
  SELECT "partition", "offset",
         max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000 AS w
  FROM record_times
), placed AS (
  SELECT v.*, m.w, (v.t - ((v.t % 60000) + 60000) % 60000) - 60000 * k AS window_start
  FROM valid v JOIN marks m USING ("partition", "offset"), range(15) r(k)
)
SELECT symbol, window_start, window_start + 900000 AS window_end, avg(sentiment) AS sentiment,
       arg_max(t, seq) AS "timestamp", count(*) AS n
FROM placed
WHERE (w IS NULL OR window_start + 900000 > w)
  AND window_start + 900000 <= (SELECT max(t) FROM valid) - 30000
GROUP BY ALL
"""
