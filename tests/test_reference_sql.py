"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from marketlens.plans import (application, index_jobs, poll_jobs, position_jobs, quote_jobs, sentiment_jobs,
                              tweet_jobs)
from marketlens.streaming import quote_streams, sentiment_streams
from marketlens.reference_sql import REFERENCE_SQL

from .compare import duck_rows, same_rows
from .conftest import data_root

QUERIES = {
    "price_ma_5_1": quote_jobs.price_ma_5_1,
    "price_ma_15_1": quote_jobs.price_ma_15_1,
    "price_ma_1_1": quote_jobs.price_ma_1_1,
    "price_ma_5_1_arrival": quote_jobs.price_ma_5_1_arrival,
    "price_ma_15_1_arrival": quote_jobs.price_ma_15_1_arrival,
    "price_mean": quote_jobs.price_mean,
    "last_arrival_timestamp": quote_jobs.last_arrival_timestamp,
    "quote_parse": quote_jobs.quote_parse,
    "sliding_window": quote_jobs.sliding_window,
    "minute_partials": quote_jobs.minute_partials,
    "price_ma_from_partials": quote_jobs.price_ma_from_partials,
    "sentiment_ma_15_1": sentiment_jobs.sentiment_ma_15_1,
    "sentiment_ma_5_1": sentiment_jobs.sentiment_ma_5_1,
    "sentiment_mean": sentiment_jobs.sentiment_mean,
    "mention_parse": sentiment_jobs.mention_parse,
    "mention_explode": sentiment_jobs.mention_explode,
    "index_route": index_jobs.index_route,
    "resume_positions": position_jobs.resume_positions_job,
    "unconsumed_records": position_jobs.unconsumed_records,
    "quote_validate": quote_jobs.quote_validate,
    "quote_fail_fast": quote_jobs.quote_fail_fast,
    "quote_event_time": quote_jobs.quote_event_time,
    "quote_watchlist": quote_jobs.quote_watchlist,
    "price_ma_fanout": quote_jobs.price_ma_fanout,
    "stream_price_ma_5_1": quote_streams.stream_price_ma_5_1,
    "stream_price_ma_15_1": quote_streams.stream_price_ma_15_1,
    "stream_late_quotes": quote_streams.stream_late_quotes,
    "sentiment_ma_15_1_arrival": sentiment_jobs.sentiment_ma_15_1_arrival,
    "mention_event_time": sentiment_jobs.mention_event_time,
    "mention_validate": sentiment_jobs.mention_validate,
    "stream_sentiment_ma_15_1": sentiment_streams.stream_sentiment_ma_15_1,
    "tweet_validate": tweet_jobs.tweet_validate,
    "lang_filter": tweet_jobs.lang_filter,
    "topic_scan_json": tweet_jobs.topic_scan_json,
    "track_filter": tweet_jobs.track_filter,
    "tweet_ingest": tweet_jobs.tweet_ingest,
    "sentiment_normalize": tweet_jobs.sentiment_normalize,
    "topic_scan": tweet_jobs.topic_scan,
    "index_errors": index_jobs.index_errors,
    "index_new_documents": index_jobs.index_new_documents,
    "index_load": index_jobs.index_load,
    "index_upsert": index_jobs.index_upsert,
    "quote_response_rejects": poll_jobs.quote_response_rejects,
    "poll_price_ma_5_1": poll_jobs.poll_price_ma_5_1,
    "mention_fail_fast": sentiment_jobs.mention_fail_fast,
    "scored_topic_compact": sentiment_jobs.scored_topic_compact,
    "price_ma_corrections": quote_jobs.price_ma_corrections,
    "index_purge_deleted": index_jobs.index_purge_deleted,
    "stream_late_quotes_15_1": quote_streams.stream_late_quotes_15_1,
    "tweet_sentiment_ma_15_1_standin": application.tweet_sentiment_ma_15_1_standin,
}


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, folder):
    tables = f"{data_root()}/{folder}"
    df = QUERIES[name](spark, tables)
    got = [tuple(r) for r in df.collect()]
    want = duck_rows(tables, REFERENCE_SQL[name], df.columns)
    ok, why = same_rows(got, want)
    assert ok, f"{name}: {why}"
