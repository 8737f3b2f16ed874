"""Mentions are case-sensitive substrings of the raw message; only mentioning records are read."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from marketlens.functions.matching import mentioned_symbols
from marketlens.operators import mentions as M
from marketlens.plans import sentiment_jobs
from marketlens.sources.watchlist import watchlist_symbols

from .helpers import tables_folder, topic_rows, watchlist

WATCH = ["AAPL", "MSFT", "FB", "TSLA", "AAPL"]


def msg(text, screen_name="user_1", **extra):
    doc = {"text": text, "user": {"screen_name": screen_name}, "timestamp_ms": "1704067200000",
           "sentiment": 0.75}
    doc.update(extra)
    return json.dumps(doc)


def records(spark, messages):
    return M.mentioning_records(topic_rows(spark, "tweets-sentiment", messages), WATCH,
                                keep=("partition", "offset"))


def test_mentions(spark):
    messages = [msg("$AAPL and $MSFT"), msg("AAPL AAPL"), msg("aapl"), msg("FBI"),
                msg("hello", screen_name="TSLA_fan_1"), msg("nothing here")]
    got = sorted((r.offset, r.symbol) for r in M.explode_mentions(records(spark, messages)).collect())
    assert got == [(0, "AAPL"), (0, "AAPL"), (0, "MSFT"), (1, "AAPL"), (1, "AAPL"),
                   (3, "FB"), (4, "TSLA")]


def test_invalid_mentions_and_silent_drops(spark):
    # Made-up messages for the test; several are deliberately broken.
    bad_ts = [msg("AAPL", timestamp_ms=12), msg("AAPL", timestamp_ms="12.5"), msg("AAPL", timestamp_ms=" 12 ")]
    no_sent = json.dumps({"text": "AAPL", "timestamp_ms": "1"})
    messages = bad_ts + [no_sent, "{bad", "{bad AAPL", msg("MSFT", sentiment=None),
                         '{"text":"TSLA","timestamp_ms":"1","sentiment":NaN}', '["AAPL"]']
    got = {(r.offset, r.symbol): r.reason for r in M.invalid_mentions(records(spark, messages)).collect()}
    assert got == {(0, "AAPL"): "wrong_type", (1, "AAPL"): "bad_timestamp", (2, "AAPL"): "bad_timestamp",
                   (3, "AAPL"): "missing_field", (5, "AAPL"): "malformed", (6, "MSFT"): "wrong_type",
                   (7, "TSLA"): "malformed", (8, "AAPL"): "not_object"}


def test_valid_mentions_are_typed(spark):
    got = M.valid_mentions(records(spark, [msg("$TSLA", timestamp_ms="+1704067200123")])).collect()
    assert [(r.symbol, r.sentiment, r.timestamp) for r in got] == [("TSLA", 0.75, 1704067200123)]


def test_fail_fast_job_writes_earlier_windows_then_stops(spark):
    # Made-up messages for the test; the third is deliberately broken.
    rows = topic_rows(spark, "tweets-sentiment", [msg("$TSLA"), "{bad", "{bad TSLA", msg("$TSLA")])
    folder = tables_folder(spark, {"scored_tweet_log": rows, "watchlist": watchlist(spark, ["TSLA"])})
    with pytest.raises(sentiment_jobs.InvalidMentionError, match="offset 2"):
        sentiment_jobs.run_sentiment_job_fail_fast(spark, folder)


def test_long_watchlists_find_the_same_mentions(spark):
    # Made-up symbols, one of them listed twice.
    table = watchlist(spark, [f"S{i}X" for i in range(12_000)] + ["S7X"])
    symbols = watchlist_symbols(spark, table=table)
    assert len(symbols) == 12_001
    rows = spark.createDataFrame([("buy S7X and S11999X now",), ("s7x S12000X",), (None,)], "value string")
    got = [sorted(r[0] or []) for r in rows.select(mentioned_symbols(F.col("value"), symbols)).collect()]
    assert got == [["S11999X", "S7X", "S7X"], [], []]


def test_lookup_in_a_long_watchlist_equals_a_search_for_every_symbol(spark):
    # Made-up symbols of several lengths: overlapping, listed twice, with special characters and outside ASCII.
    symbols = [f"{a}{b}{c}" for a in "ABCDEFGHIJ" for b in "KLMNOPQRST" for c in "UVWXYZ"] + ["AKU", "K", "AKUBL", "B.K", "^]-", "é€", "𝒳Y"]
    texts = ["AKUBLV", "akuAKVBLU^]-", "é€𝒳Y 𝒳K", "B.K BxK", "", "nothing", "A" * 5000 + "KU"]
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [sorted(r[0]) for r in rows.select(mentioned_symbols(F.col("value"), symbols)).collect()]
    assert got == [sorted(s for s in symbols if s in t) for t in texts]
