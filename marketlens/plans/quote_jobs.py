"""Batch jobs over the stock-quotes topic log.

The moving-average jobs compute, per symbol, the mean price over sliding
windows on the quote's own time (event time, in epoch seconds) or on the log's
append time, and carry the quote time of the last record to arrive. Refused
quote records go to a reject table with their reason, and each result row is
written as a compact ``{symbol, price, timestamp}`` message to its output topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timeconv import epoch_seconds_floor, floor_to
from marketlens.operators import quotes as Q
from marketlens.operators.lateness import prior_maximum
from marketlens.operators.windows import (SlidingWindows, assign_windows, moving_average, pane_partials,
                                          windows_from_panes)
from marketlens.sinks.topic_writer import to_result_json, write_topic
from marketlens.sinks.workspace import Workspace
from marketlens.sources.topic_log import read_topic
from marketlens.sources.watchlist import watchlist_symbols

QUOTES_TABLE = "quote_log"
PRICE_TOPICS = {5: "stock-quotes-ma-5-1", 15: "stock-quotes-ma-15-1"}
WATERMARK_DELAY_SECONDS = 30
RESULT_COLUMNS = ["symbol", "window_start", "window_end", "price", "timestamp", "n"]


def quote_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, QUOTES_TABLE)


def price_averages(valid: DataFrame, length: int, slide: int = 1, clock: str = "event") -> DataFrame:
    """Per-symbol sliding mean price over valid quote records.

    ``clock="event"`` windows by the quote's timestamp; ``clock="arrival"`` by
    the whole epoch second of the log append time. Either way the reported
    timestamp is the quote time of the last record to arrive.
    """
    spec = SlidingWindows(length, slide)
    if clock == "arrival":
        valid = valid.withColumn("_arrival", epoch_seconds_floor(F.col("arrival_time")))
        out = moving_average(valid, spec, "symbol", "_arrival", "price", "seq", "price",
                             carry="timestamp")
    else:
        out = moving_average(valid, spec, "symbol", "timestamp", "price", "seq", "price")
    return out.select(*RESULT_COLUMNS)


def _price_job(spark: SparkSession, tables_dir: str, length: int, clock: str,
               topic: str | None, job: str) -> DataFrame:
    ws = Workspace.new(spark, job)
    classified = ws.save(Q.classified_quotes(quote_rows(spark, tables_dir)), "classified_quotes")
    keep = ("partition", "offset", "seq", "arrival_time") if clock == "arrival" else ("partition", "offset", "seq")
    valid, refused = Q.split_classified(classified, keep)
    ws.save(refused, "rejected_quotes")
    result = ws.save(price_averages(valid, length, 1, clock), "averages")
    if topic is not None:
        write_topic(spark, to_result_json(result, "price").select("value", "symbol", "window_start"),
                    ws.topic(topic), topic, order=["symbol", "window_start"])
    return result


def price_ma_5_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute event-time windows sliding by 1 minute, to topic stock-quotes-ma-5-1."""
    return _price_job(spark, tables_dir, 5, "event", PRICE_TOPICS[5], "price_ma_5_1")


def price_ma_15_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute event-time windows sliding by 1 minute, to topic stock-quotes-ma-15-1."""
    return _price_job(spark, tables_dir, 15, "event", PRICE_TOPICS[15], "price_ma_15_1")


def price_ma_1_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute tumbling windows (length equal to slide)."""
    return _price_job(spark, tables_dir, 1, "event", None, "price_ma_1_1")


def price_ma_5_1_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5/1 windows on the log append time, the behaviour of a processing-time job."""
    return _price_job(spark, tables_dir, 5, "arrival", None, "price_ma_5_1_arrival")


def price_ma_15_1_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15/1 windows on the log append time."""
    return _price_job(spark, tables_dir, 15, "arrival", None, "price_ma_15_1_arrival")


def price_ma_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One read of the quote log feeding the 5/1 and 15/1 averages, each to its topic.

    The quotes are parsed and deduplicated once, summed per symbol and minute
    once, and both window lengths are rolled up from the stored minute panes.
    """
    ws = Workspace.new(spark, "price_ma_fanout")
    classified = ws.save(Q.classified_quotes(quote_rows(spark, tables_dir)), "classified_quotes")
    valid, refused = Q.split_classified(classified)
    ws.save(refused, "rejected_quotes")
    panes = ws.save(pane_partials(valid, SlidingWindows(1, 1), "symbol", "timestamp", "price", "seq"),
                    "minute_panes")
    parts = []
    for length, topic in PRICE_TOPICS.items():
        windows = windows_from_panes(panes, SlidingWindows(length, 1), "symbol")
        result = ws.save(windows.select("symbol", "window_start", "window_end",
                                        (F.col("total") / F.col("n")).alias("price"),
                                        F.col("last_time").alias("timestamp"), "n"), f"averages_{length}_1")
        write_topic(spark, to_result_json(result, "price").select("value", "symbol", "window_start"),
                    ws.topic(topic), topic, order=["symbol", "window_start"])
        parts.append(result.select(F.lit(topic).alias("topic"), *RESULT_COLUMNS))
    return parts[0].unionByName(parts[1])


def price_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and record count per symbol over the whole log."""
    valid = Q.valid_quotes(quote_rows(spark, tables_dir))
    return valid.groupBy("symbol").agg(F.avg("price").alias("price"), F.count(F.lit(1)).alias("n"))


def last_arrival_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: quote time of the last record to arrive, the largest quote time, count."""
    valid = Q.valid_quotes(quote_rows(spark, tables_dir))
    return valid.groupBy("symbol").agg(F.max_by("timestamp", "seq").alias("last_timestamp"),
                                       F.max("timestamp").alias("max_timestamp"),
                                       F.count(F.lit(1)).alias("n"))


def sliding_window(spark: SparkSession, tables_dir: str, length: int = 5, slide: int = 1) -> DataFrame:
    """Every window of the given length and slide that contains each valid quote."""
    valid = Q.valid_quotes(quote_rows(spark, tables_dir), keep=("partition", "offset"))
    return (assign_windows(valid, SlidingWindows(length, slide), "timestamp")
            .select("partition", "offset", "window_start", "window_end"))


def quote_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed symbol, price and seconds timestamp of each valid quote record."""
    return (Q.valid_quotes(quote_rows(spark, tables_dir), keep=("partition", "offset"))
            .select("partition", "offset", "symbol", "price", "timestamp"))


def quote_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused quote records with the reason, the rows a quarantine table receives."""
    return Q.invalid_quotes(quote_rows(spark, tables_dir))


def quote_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time instant of each valid quote (NULL when outside years 1 to 9999)."""
    valid = Q.valid_quotes(quote_rows(spark, tables_dir), keep=("partition", "offset"))
    return valid.select("partition", "offset", "timestamp",
                        Q.quote_event_time(F.col("timestamp")).alias("event_time"))


def quote_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote records whose string symbol is on the watchlist, message unchanged."""
    symbols = watchlist_symbols(spark, tables_dir)
    rows = quote_rows(spark, tables_dir).select("partition", "offset", "value")
    return (Q.on_watchlist(rows, symbols).select("partition", "offset", "symbol", "value")
            .distinct())


class InvalidQuoteError(RuntimeError):
    """Raised by the fail-fast policy; names the first refused record."""


def quote_fail_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first refused quote in arrival order, which stops a fail-fast price job."""
    return Q.first_invalid_quote(quote_rows(spark, tables_dir))


def run_price_job_fail_fast(spark: SparkSession, tables_dir: str, length: int = 5) -> DataFrame:
    """Price averages under the default policy: refuse the whole input on a bad record.

    Windows built only from records before the first refused one are written
    to the output topic first, then the job raises naming that record.
    """
    ws = Workspace.new(spark, f"price_ma_{length}_1_fail_fast")
    rows = quote_rows(spark, tables_dir)
    first = Q.first_invalid_quote(rows).collect()
    valid = Q.valid_quotes(rows)
    if first:
        valid = valid.where(F.col("seq") < F.lit(first[0]["seq"]))
    result = ws.save(price_averages(valid, length), "averages")
    topic = PRICE_TOPICS.get(length, f"stock-quotes-ma-{length}-1")
    write_topic(spark, to_result_json(result, "price").select("value", "symbol", "window_start"),
                ws.topic(topic), topic, order=["symbol", "window_start"])
    if first:
        r = first[0]
        raise InvalidQuoteError(f"quote at partition {r['partition']} offset {r['offset']} "
                                f"(seq {r['seq']}) is {r['reason']}")
    return result


def minute_partials(spark: SparkSession, tables_dir: str, store: str | None = None, run: str = "first") -> DataFrame:
    """Per symbol and minute: price sum, count and largest quote time, over all runs so far.

    Each run adds its partials to ``store``, a table that later runs add to
    (without one, a new workspace table). ``run`` names the run's input, for
    example its day: a run that is repeated replaces its own partials.
    """
    valid = Q.valid_quotes(quote_rows(spark, tables_dir), keep=("partition", "offset"))
    partials = (valid.withColumn("minute_start", floor_to(F.col("timestamp"), 60))
                .groupBy("symbol", "minute_start")
                .agg(F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("n"),
                     F.max("timestamp").alias("max_timestamp")))
    path = store or Workspace.new(spark, "minute_partials").table("minute_partials")
    partials.write.mode("overwrite").parquet(f"{path}/run={run}")
    return stored_partials(spark, path)


def stored_partials(spark: SparkSession, store: str) -> DataFrame:
    """One row per symbol and minute from the partials of all runs."""
    return (spark.read.parquet(store).groupBy("symbol", "minute_start")
            .agg(F.sum("price_sum").alias("price_sum"), F.sum("n").alias("n"),
                 F.max("max_timestamp").alias("max_timestamp")))


def windows_from_partials(partials: DataFrame, length: int, slide: int = 1) -> DataFrame:
    """Roll stored per-minute partials into sliding windows, merging as partial merges do."""
    spec = SlidingWindows(length, slide)
    expanded = assign_windows(partials, spec, "minute_start")
    merged = (expanded.groupBy("symbol", "window_start", "window_end")
              .agg(F.sum("price_sum").alias("total"), F.sum("n").alias("n"),
                   F.max("max_timestamp").alias("timestamp")))
    return merged.select("symbol", "window_start", "window_end",
                         (F.col("total") / F.col("n")).alias("price"), "timestamp", "n")


def price_ma_from_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5/1 price averages built only from stored per-minute partials (timestamp = max)."""
    partials = minute_partials(spark, tables_dir)
    return windows_from_partials(partials, 5)


def price_ma_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 5/1 windows whose streamed average missed late quotes, with the sent and the complete average.

    The corrected averages go to the topic that carries the streamed ones.
    """
    ws, spec = Workspace.new(spark, "price_ma_corrections"), SlidingWindows(5, 1)
    valid = ws.save(Q.valid_quotes(quote_rows(spark, tables_dir)), "valid_quotes")
    newest = valid.agg(F.max("timestamp")).first()[0]
    watermark = F.col("_prior") - F.lit(WATERMARK_DELAY_SECONDS)
    windows = assign_windows(prior_maximum(valid, "seq", "timestamp", "_prior"), spec, "timestamp").where(
        F.col("window_end") <= F.lit(newest).cast("bigint") - F.lit(WATERMARK_DELAY_SECONDS))
    sent = F.when(watermark.isNull() | (F.col("window_end") > watermark), F.col("price"))
    result = ws.save(windows.groupBy("symbol", "window_start", "window_end")
                     .agg(F.avg(sent).alias("sent_price"), F.count(sent).alias("sent_n"), F.avg("price").alias("price"),
                          F.count(F.lit(1)).alias("n"), F.max_by("timestamp", "seq").alias("timestamp"))
                     .where(F.col("sent_n") < F.col("n")), "corrections")
    write_topic(spark, to_result_json(result, "price").select("value", "symbol", "window_start"),
                ws.topic(PRICE_TOPICS[5]), PRICE_TOPICS[5], order=["symbol", "window_start"])
    return result


def result_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5/1 results as the compact three-field messages the output topic carries."""
    valid = Q.valid_quotes(quote_rows(spark, tables_dir))
    result = price_averages(valid, 5)
    return to_result_json(result, "price").select("symbol", "window_start", F.col("value").alias("json"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the quote queries return. The tests compare each query with it.

VALID_QUOTES_SQL = r"""
WITH records AS (
  SELECT DISTINCT "partition", "offset", seq, arrival_time, value FROM quote_log
), typed AS (
  SELECT "partition", "offset", seq, arrival_time, value,
         CASE WHEN json_valid(value) AND NOT regexp_matches(value, '[\[:,]\s*-?(NaN|Infinity)\s*[,\]}]')
              THEN json_type(value) END AS kind
  FROM records
), fields AS (
  SELECT "partition", "offset", seq, arrival_time,
         CASE WHEN kind = 'OBJECT' THEN json_type(value, '$.symbol') END AS symbol_type,
         CASE WHEN kind = 'OBJECT' THEN json_type(value, '$.price') END AS price_type,
         CASE WHEN kind = 'OBJECT' THEN json_type(value, '$.timestamp') END AS ts_type,
         CASE WHEN kind = 'OBJECT' THEN json_extract_string(value, '$.symbol') END AS symbol,
         CASE WHEN kind = 'OBJECT' THEN json_extract(value, '$.price') END AS price_json,
         CASE WHEN kind = 'OBJECT' THEN json_extract(value, '$.timestamp') END AS ts_json
  FROM typed
), quotes AS (
  SELECT "partition", "offset", seq, arrival_time, symbol,
         CAST(price_json AS DOUBLE) AS price,
         CASE WHEN ts_type = 'DOUBLE' THEN TRY_CAST(trunc(CAST(ts_json AS DOUBLE)) AS BIGINT)
              ELSE TRY_CAST(ts_json AS BIGINT) END AS t
  FROM fields
  WHERE symbol_type = 'VARCHAR' AND price_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND ts_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
), valid AS (
  SELECT *, CAST(floor(epoch_us(arrival_time) / 1000000) AS BIGINT) AS a FROM quotes WHERE t IS NOT NULL
)
"""


def _price_ma_sql(length: int, clock: str = "event") -> str:
    at = "t" if clock == "event" else "a"
    return VALID_QUOTES_SQL + f"""
SELECT symbol, ({at} - (({at} % 60) + 60) % 60) - 60 * k AS window_start,
       ({at} - (({at} % 60) + 60) % 60) - 60 * k + {60 * length} AS window_end,
       avg(price) AS price, arg_max(t, seq) AS "timestamp", count(*) AS n
FROM valid, range({length}) r(k)
GROUP BY ALL
"""


PRICE_MA_5_1_SQL = _price_ma_sql(5)
PRICE_MA_15_1_SQL = _price_ma_sql(15)
PRICE_MA_1_1_SQL = _price_ma_sql(1)
PRICE_MA_5_1_ARRIVAL_SQL = _price_ma_sql(5, "arrival")
PRICE_MA_15_1_ARRIVAL_SQL = _price_ma_sql(15, "arrival")

PRICE_MEAN_SQL = VALID_QUOTES_SQL + """
SELECT symbol, avg(price) AS price, count(*) AS n FROM valid GROUP BY symbol
"""

LAST_ARRIVAL_TIMESTAMP_SQL = VALID_QUOTES_SQL + """
SELECT symbol, arg_max(t, seq) AS last_timestamp, max(t) AS max_timestamp, count(*) AS n
FROM valid GROUP BY symbol
"""

QUOTE_PARSE_SQL = VALID_QUOTES_SQL + """
SELECT "partition", "offset", symbol, price, t AS "timestamp" FROM valid
"""

SLIDING_WINDOW_SQL = VALID_QUOTES_SQL + """
SELECT "partition", "offset", (t - ((t % 60) + 60) % 60) - 60 * k AS window_start,
       (t - ((t % 60) + 60) % 60) - 60 * k + 300 AS window_end
FROM valid, range(5) r(k)
"""

MINUTE_PARTIALS_SQL = VALID_QUOTES_SQL + """
SELECT symbol, t - ((t % 60) + 60) % 60 AS minute_start, sum(price) AS price_sum, count(*) AS n,
       max(t) AS max_timestamp
FROM valid GROUP BY ALL
"""

PRICE_MA_FROM_PARTIALS_SQL = VALID_QUOTES_SQL + """
SELECT symbol, (t - ((t % 60) + 60) % 60) - 60 * k AS window_start,
       (t - ((t % 60) + 60) % 60) - 60 * k + 300 AS window_end,
       sum(price) / count(*) AS price, max(t) AS "timestamp", count(*) AS n
FROM valid, range(5) r(k)
GROUP BY ALL
"""

_QUOTE_REASONS_SQL = r"""
WITH records AS (
  SELECT DISTINCT "partition", "offset", seq, value FROM quote_log
), typed AS (
  SELECT *, CASE WHEN json_valid(value) AND NOT regexp_matches(value, '[\[:,]\s*-?(NaN|Infinity)\s*[,\]}]')
                 THEN json_type(value) END AS kind
  FROM records
), fields AS (
  SELECT *,
         CASE WHEN kind = 'OBJECT' THEN json_type(value, '$.symbol') END AS symbol_type,
         CASE WHEN kind = 'OBJECT' THEN json_type(value, '$.price') END AS price_type,
         CASE WHEN kind = 'OBJECT' THEN json_type(value, '$.timestamp') END AS ts_type,
         CASE WHEN kind = 'OBJECT' THEN json_extract(value, '$.timestamp') END AS ts_json
  FROM typed
), classified AS (
  SELECT "partition", "offset", seq, value,
    CASE WHEN kind IS NULL THEN 'malformed'
         WHEN kind <> 'OBJECT' THEN 'not_object'
         WHEN symbol_type IS NULL OR price_type IS NULL OR ts_type IS NULL THEN 'missing_field'
         WHEN symbol_type <> 'VARCHAR' OR price_type NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              OR ts_type NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              OR (CASE WHEN ts_type = 'DOUBLE' THEN TRY_CAST(trunc(CAST(ts_json AS DOUBLE)) AS BIGINT)
                       WHEN ts_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(ts_json AS BIGINT) END) IS NULL
              THEN 'wrong_type' END AS reason
  FROM fields
)
"""

QUOTE_VALIDATE_SQL = _QUOTE_REASONS_SQL + """
SELECT "partition", "offset", value, reason FROM classified WHERE reason IS NOT NULL
"""

QUOTE_FAIL_FAST_SQL = _QUOTE_REASONS_SQL + """
SELECT "partition", "offset", seq, reason FROM classified WHERE reason IS NOT NULL
ORDER BY seq LIMIT 1
"""

QUOTE_EVENT_TIME_SQL = VALID_QUOTES_SQL + """
SELECT "partition", "offset", t AS "timestamp",
       CASE WHEN t BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(t * 1000000) END AS event_time
FROM valid
"""

QUOTE_WATCHLIST_SQL = r"""
WITH records AS (SELECT DISTINCT "partition", "offset", value FROM quote_log),
typed AS (
  SELECT *, CASE WHEN json_valid(value) AND NOT regexp_matches(value, '[\[:,]\s*-?(NaN|Infinity)\s*[,\]}]')
                 THEN json_type(value) END AS kind FROM records
)
SELECT "partition", "offset", json_extract_string(value, '$.symbol') AS symbol, value
FROM typed
WHERE kind = 'OBJECT' AND json_type(value, '$.symbol') = 'VARCHAR'
  AND json_extract_string(value, '$.symbol') IN (SELECT symbol FROM watchlist)
"""

PRICE_MA_FANOUT_SQL = (
    "SELECT 'stock-quotes-ma-5-1' AS topic, * FROM (" + _price_ma_sql(5) + ") UNION ALL "
    "SELECT 'stock-quotes-ma-15-1' AS topic, * FROM (" + _price_ma_sql(15) + ")")


def _stream_price_sql(length: int) -> str:
    """Per-record watermark: before each record in seq order, the largest earlier t minus 30."""
    return VALID_QUOTES_SQL + f"""
, marked AS (
  SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30 AS w FROM valid
), placed AS (
  SELECT *, (t - ((t % 60) + 60) % 60) - 60 * k AS window_start FROM marked, range({length}) r(k)
)
SELECT symbol, window_start, window_start + {60 * length} AS window_end, avg(price) AS price,
       arg_max(t, seq) AS "timestamp", count(*) AS n
FROM placed
WHERE (w IS NULL OR window_start + {60 * length} > w)
  AND window_start + {60 * length} <= (SELECT max(t) FROM valid) - 30
GROUP BY ALL
"""


STREAM_PRICE_MA_5_1_SQL = _stream_price_sql(5)
STREAM_PRICE_MA_15_1_SQL = _stream_price_sql(15)

STREAM_LATE_QUOTES_15_1_SQL = VALID_QUOTES_SQL + """
, marked AS (
  SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30 AS w FROM valid
), placed AS (
  SELECT *, (t - ((t % 60) + 60) % 60) - 60 * k AS window_start FROM marked, range(15) r(k)
)
SELECT "partition", "offset", symbol, t AS "timestamp", w AS watermark, CAST(count(*) AS INTEGER) AS windows_missed,
       min(window_start) AS first_missed_start, max(window_start) AS last_missed_start
FROM placed WHERE window_start + 900 <= w
GROUP BY ALL
"""

PRICE_MA_CORRECTIONS_SQL = VALID_QUOTES_SQL + """
, marked AS (
  SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30 AS w FROM valid
), placed AS (
  SELECT *, (t - ((t % 60) + 60) % 60) - 60 * k AS window_start FROM marked, range(5) r(k)
), counted AS (SELECT *, w IS NULL OR window_start + 300 > w AS in_time FROM placed)
SELECT symbol, window_start, window_start + 300 AS window_end,
       avg(price) FILTER (in_time) AS sent_price, count(*) FILTER (in_time) AS sent_n,
       avg(price) AS price, count(*) AS n, arg_max(t, seq) AS "timestamp"
FROM counted
WHERE window_start + 300 <= (SELECT max(t) FROM valid) - 30
GROUP BY ALL
HAVING count(*) FILTER (in_time) < count(*)
"""

STREAM_LATE_QUOTES_SQL = VALID_QUOTES_SQL + """
, marked AS (
  SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30 AS w FROM valid
), placed AS (
  SELECT *, (t - ((t % 60) + 60) % 60) - 60 * k + 300 AS window_end FROM marked, range(5) r(k)
)
SELECT "partition", "offset", symbol, t AS "timestamp", w AS watermark, CAST(count(*) AS INTEGER) AS windows_missed
FROM placed WHERE window_end <= w
GROUP BY ALL
"""
