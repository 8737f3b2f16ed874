"""Reference SQL of the queries that SQL can state, keyed by query name.

Each statement runs on DuckDB over the input tables registered as views
under their table names; the tests compare the Spark query with it.
"""

from __future__ import annotations

from marketlens.plans import (application, index_jobs, poll_jobs, position_jobs, quote_jobs,
                              sentiment_jobs, tweet_jobs)

REFERENCE_SQL = {
    "price_ma_5_1": quote_jobs.PRICE_MA_5_1_SQL,
    "price_ma_15_1": quote_jobs.PRICE_MA_15_1_SQL,
    "price_ma_1_1": quote_jobs.PRICE_MA_1_1_SQL,
    "price_ma_5_1_arrival": quote_jobs.PRICE_MA_5_1_ARRIVAL_SQL,
    "price_ma_15_1_arrival": quote_jobs.PRICE_MA_15_1_ARRIVAL_SQL,
    "price_mean": quote_jobs.PRICE_MEAN_SQL,
    "last_arrival_timestamp": quote_jobs.LAST_ARRIVAL_TIMESTAMP_SQL,
    "quote_parse": quote_jobs.QUOTE_PARSE_SQL,
    "sliding_window": quote_jobs.SLIDING_WINDOW_SQL,
    "minute_partials": quote_jobs.MINUTE_PARTIALS_SQL,
    "price_ma_from_partials": quote_jobs.PRICE_MA_FROM_PARTIALS_SQL,
    "sentiment_ma_15_1": sentiment_jobs.SENTIMENT_MA_15_1_SQL,
    "sentiment_ma_5_1": sentiment_jobs.SENTIMENT_MA_5_1_SQL,
    "sentiment_mean": sentiment_jobs.SENTIMENT_MEAN_SQL,
    "mention_parse": sentiment_jobs.MENTION_PARSE_SQL,
    "mention_explode": sentiment_jobs.MENTION_EXPLODE_SQL,
    "index_route": index_jobs.INDEX_ROUTE_SQL,
    "resume_positions": position_jobs.RESUME_POSITIONS_SQL,
    "unconsumed_records": position_jobs.UNCONSUMED_RECORDS_SQL,
    "quote_validate": quote_jobs.QUOTE_VALIDATE_SQL,
    "quote_fail_fast": quote_jobs.QUOTE_FAIL_FAST_SQL,
    "quote_event_time": quote_jobs.QUOTE_EVENT_TIME_SQL,
    "quote_watchlist": quote_jobs.QUOTE_WATCHLIST_SQL,
    "price_ma_fanout": quote_jobs.PRICE_MA_FANOUT_SQL,
    "stream_price_ma_5_1": quote_jobs.STREAM_PRICE_MA_5_1_SQL,
    "stream_price_ma_15_1": quote_jobs.STREAM_PRICE_MA_15_1_SQL,
    "stream_late_quotes": quote_jobs.STREAM_LATE_QUOTES_SQL,
    "sentiment_ma_15_1_arrival": sentiment_jobs.SENTIMENT_MA_15_1_ARRIVAL_SQL,
    "mention_event_time": sentiment_jobs.MENTION_EVENT_TIME_SQL,
    "mention_validate": sentiment_jobs.MENTION_VALIDATE_SQL,
    "stream_sentiment_ma_15_1": sentiment_jobs.STREAM_SENTIMENT_MA_15_1_SQL,
    "tweet_validate": tweet_jobs.TWEET_VALIDATE_SQL,
    "lang_filter": tweet_jobs.LANG_FILTER_SQL,
    "topic_scan_json": tweet_jobs.TOPIC_SCAN_JSON_SQL,
    "track_filter": tweet_jobs.TRACK_FILTER_SQL,
    "tweet_ingest": tweet_jobs.TWEET_INGEST_SQL,
    "sentiment_normalize": tweet_jobs.SENTIMENT_NORMALIZE_SQL,
    "topic_scan": tweet_jobs.TOPIC_SCAN_SQL,
    "index_errors": index_jobs.INDEX_ERRORS_SQL,
    "index_new_documents": index_jobs.INDEX_NEW_DOCUMENTS_SQL,
    "index_load": index_jobs.INDEX_LOAD_SQL,
    "index_upsert": index_jobs.INDEX_UPSERT_SQL,
    "quote_response_rejects": poll_jobs.QUOTE_RESPONSE_REJECTS_SQL,
    "poll_price_ma_5_1": poll_jobs.POLL_PRICE_MA_5_1_SQL,
    "mention_fail_fast": sentiment_jobs.MENTION_FAIL_FAST_SQL,
    "scored_topic_compact": sentiment_jobs.SCORED_TOPIC_COMPACT_SQL,
    "price_ma_corrections": quote_jobs.PRICE_MA_CORRECTIONS_SQL,
    "index_purge_deleted": index_jobs.INDEX_PURGE_DELETED_SQL,
    "stream_late_quotes_15_1": quote_jobs.STREAM_LATE_QUOTES_15_1_SQL,
    "tweet_sentiment_ma_15_1_standin": application.TWEET_SENTIMENT_MA_15_1_STANDIN_SQL,
}
