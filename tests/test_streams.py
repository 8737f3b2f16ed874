"""Streaming jobs: per-record watermark semantics, restart safety, agreement with batch jobs."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
import time
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketlens.operators import mentions as M
from marketlens.operators import quotes as Q
from marketlens.plans import index_jobs, poll_jobs, quote_jobs, sentiment_jobs, tweet_jobs
from marketlens.sinks.workspace import Workspace
from marketlens.sources.kafka import as_topic_rows
from marketlens.streaming import average_service, intake_streams, quote_streams, sentiment_streams
from marketlens.streaming.average_service import MovingAverageService
from marketlens.streaming.seen_offsets import SeenOffsets
from marketlens.streaming.state import latest_version_below, read_batch_outputs, read_version
from marketlens.tables import TOPIC_TABLE_SCHEMA, read_stream, read_table

from .compare import same_rows

T0 = 1704067200  # 2024-01-01 00:00:00 UTC

# seq, symbol, price, seconds after T0: in order, out of order, late for one window,
# a far-future record closing everything, and one late for all of its windows.
HAND_ROWS = [(0, "A", 10, 10), (1, "A", 20, 50), (2, "A", 30, 40), (3, "B", 5, 89), (4, "B", 7, 90),
             (5, "A", 100, 20), (6, "Z", 1, 2000), (7, "A", 999, 30)]


def quote_row(seq, symbol, price, t):
    value = json.dumps({"symbol": symbol, "price": price, "timestamp": T0 + t})
    return ("stock-quotes", 0, seq, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seq), seq, value)


def write_parts(spark, parts):
    """A tables folder whose quote_log is one file per part, in order."""
    root = tempfile.mkdtemp(prefix="run-stream-")
    for rows in parts:
        spark.createDataFrame(rows, TOPIC_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{root}/quote_log.parquet")
    return root


def test_hand_written_lateness_case(spark):
    root = write_parts(spark, [[quote_row(*r)] for r in HAND_ROWS])
    ws = Workspace.new(spark, "test-hand")
    handler = quote_streams.run_price_streams(spark, root, (5,), ws, max_files_per_trigger=1)[5]
    got = {(r.symbol, r.window_end - T0): (r.price, r.timestamp - T0, r.n) for r in handler.results(spark).collect()}
    want = {("A", 60): (20.0, 40, 3)}
    want.update({("A", e): (40.0, 20, 4) for e in (120, 180, 240, 300)})
    want.update({("B", e): (6.0, 90, 2) for e in (120, 180, 240, 300, 360)})
    assert got == want
    late = {(r.offset, r.windows_missed) for r in handler.late(spark).collect()}
    assert late == {(5, 1), (7, 5)}


def simulate(records, length, delay=30):
    """Sequential per-record watermark over (seq, symbol, price, t) in arrival order."""
    high = None
    acc = defaultdict(list)
    late = {}
    for seq, symbol, price, t, coords in sorted(records):
        watermark = None if high is None else high - delay
        s = (t // 60) * 60
        for k in range(length):
            start = s - 60 * k
            if watermark is not None and start + 60 * length <= watermark:
                late[coords] = late.get(coords, 0) + 1
            else:
                acc[(symbol, start)].append((seq, t, price))
        high = t if high is None else max(high, t)
    out = []
    for (symbol, start), items in acc.items():
        if start + 60 * length <= high - delay:
            out.append((symbol, start, start + 60 * length, sum(p for _, _, p in items) / len(items),
                        max(items)[1], len(items)))
    return out, late


def test_stream_matches_sequential_simulation_and_survives_restart(spark, sf_small):
    rows = read_table(spark, sf_small, "quote_log").orderBy("seq").collect()
    quarter = len(rows) // 4
    parts = [rows[i * quarter:(i + 1) * quarter if i < 3 else len(rows)] for i in range(4)]
    valid = Q.valid_quotes(read_table(spark, sf_small, "quote_log")).collect()
    records = [(r.seq, r.symbol, r.price, r.timestamp, (r.partition, r.offset)) for r in valid]
    want, want_late = simulate(records, 5)

    root = write_parts(spark, parts[:2])
    ws = Workspace.new(spark, "test-restart")
    quote_streams.run_price_streams(spark, root, (5,), ws)
    # The log keeps growing in arrival order: one new file per part.
    for part in parts[2:]:
        spark.createDataFrame(part, TOPIC_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{root}/quote_log.parquet")
    handler = quote_streams.run_price_streams(spark, root, (5,), ws, max_files_per_trigger=1)[5]
    got = [tuple(r) for r in handler.results(spark).collect()]
    ok, why = same_rows(got, want)
    assert ok, why
    got_late = {(r.partition, r.offset): r.windows_missed for r in handler.late(spark).collect()}
    assert got_late == want_late


def test_intake_streams_equal_batch_jobs(spark, sf_small):
    pairs = [
        (intake_streams.stream_tweet_ingest, tweet_jobs.tweet_ingest),
        (intake_streams.stream_quote_ingest, poll_jobs.quote_ingest),
        (intake_streams.stream_tweets_scored, tweet_jobs.tweets_scored),
        (intake_streams.stream_index_load, index_jobs.index_load),
    ]
    for streamed, batch in pairs:
        s = streamed(spark, sf_small)
        b = batch(spark, sf_small).select(*s.columns)
        assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0, streamed.__name__


def test_relay_copies_each_record_once_across_a_restart(spark, sf_small):
    rows = read_table(spark, sf_small, "tweet_log").orderBy("seq").collect()
    half = len(rows) // 2
    root = tempfile.mkdtemp(prefix="run-relay-")
    spark.createDataFrame(rows[:half], TOPIC_TABLE_SCHEMA).write.parquet(f"{root}/tweet_log.parquet")
    relay = intake_streams.FeedRelay(spark, root, "tweet_log", Workspace.new(spark, "test-relay"), "tweets")
    relay.start().awaitTermination()
    relay.stop()
    spark.createDataFrame(rows[half:], TOPIC_TABLE_SCHEMA).write.mode("append").parquet(f"{root}/tweet_log.parquet")
    relay.start().awaitTermination()
    copied = relay.copied()
    source = read_table(spark, sf_small, "tweet_log").select("partition", "offset", "value").distinct()
    assert sorted(r.value for r in copied.collect()) == sorted(r.value for r in source.collect())
    per_partition = copied.groupBy("partition", "offset").count().where("count > 1").count()
    assert per_partition == 0
    assert copied.where(F.col("topic") != "tweets").count() == 0


def test_spark_watermark_lags_one_micro_batch(spark):
    """Spark's own watermark moves per micro-batch: with one file per batch it lags one record."""
    root = write_parts(spark, [[quote_row(*r)] for r in HAND_ROWS])
    out = tempfile.mkdtemp(prefix="run-native-")
    averages = quote_streams.spark_watermark_averages(
        quote_streams.quote_stream(spark, root, 1), 5)
    query = (averages.writeStream.outputMode("append").format("parquet")
             .option("path", f"{out}/rows").option("checkpointLocation", f"{out}/cp")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    got = {(r.symbol, r.window_end - T0): (round(r.price, 6), r.timestamp - T0, r.n)
           for r in spark.read.parquet(f"{out}/rows").collect()}
    want = {("A", 60): (40.0, 20, 4)}
    want.update({("A", e): (231.8, 30, 5) for e in (120, 180, 240, 300)})
    want.update({("B", e): (6.0, 90, 2) for e in (120, 180, 240, 300, 360)})
    assert got == want


def test_state_keeps_only_recent_versions(spark, sf_small):
    from marketlens.session import list_dirs

    rows = read_table(spark, sf_small, "quote_log").orderBy("seq").collect()
    step = len(rows) // 5
    root = write_parts(spark, [rows[i * step:(i + 1) * step] for i in range(5)])
    ws = Workspace.new(spark, "test-versions")
    handler = quote_streams.run_price_streams(spark, root, (5,), ws, max_files_per_trigger=1)[5]
    versions = sorted(int(v[2:]) for v in list_dirs(spark, handler.state.high_mark))
    assert versions == [3, 4]


def by_log_partition(spark, tables_dir, table):
    """The rows of each log partition, as they would land one partition after another."""
    parts = defaultdict(list)
    for row in read_table(spark, tables_dir, table).orderBy("seq").collect():
        parts[row["partition"]].append(row)
    return [parts[p] for p in sorted(parts)]


def test_relay_keeps_records_of_log_partitions_that_land_late(spark, sf_small):
    parts = by_log_partition(spark, sf_small, "tweet_log")
    root = tempfile.mkdtemp(prefix="run-relay-")
    write = lambda rows: spark.createDataFrame(rows, TOPIC_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/tweet_log.parquet")
    write(parts[-1])
    relay = intake_streams.FeedRelay(spark, root, "tweet_log", Workspace.new(spark, "test-relay"), "tweets",
                                     max_files_per_trigger=1)
    relay.start().awaitTermination()
    for rows in parts[:-1]:
        write(rows)
    relay.start().awaitTermination()
    source = read_table(spark, sf_small, "tweet_log").select("partition", "offset", "value").distinct()
    assert sorted(r.value for r in relay.copied().collect()) == sorted(r.value for r in source.collect())


def test_price_stream_sees_every_record_once_when_log_partitions_land_late(spark, sf_small):
    root = write_parts(spark, by_log_partition(spark, sf_small, "quote_log")[::-1])
    ws = Workspace.new(spark, "test-late-partitions")
    handler = quote_streams.run_price_streams(spark, root, (5,), ws, max_files_per_trigger=1)[5]
    seen = {r.metric: r.n for r in read_batch_outputs(spark, handler.state.metrics).groupBy("metric")
            .agg(F.sum("value").alias("n")).collect()}
    valid = Q.valid_quotes(read_table(spark, sf_small, "quote_log")).count()
    assert seen["records"] - seen["invalid_records"] == valid
    # Every window of a valid quote was counted in the average or reported as missed.
    open_windows = read_version(spark, handler.state.open_windows,
                                latest_version_below(spark, handler.state.open_windows, 1 << 30))
    counted = (handler.results(spark).agg(F.sum("n")).first()[0] or 0) + (open_windows.agg(F.sum("n")).first()[0] or 0)
    assert counted + seen["late_drops"] == 5 * valid
    assert handler.late(spark).count() > 0


def test_arrival_windows_close_by_the_clock_while_the_feeds_are_idle(spark):
    """Windows of records that just arrived close later, with no record after them and across a restart."""
    root = tempfile.mkdtemp(prefix="run-clock-")
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    start = int(now.timestamp())
    land = lambda table, rows: spark.createDataFrame(rows, TOPIC_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
    quote = lambda seq, price, arrived: (*quote_row(seq, "A", price, seq)[:3], arrived, seq, quote_row(seq, "A", price, seq)[-1])
    # An old record whose windows are long over, and one whose first window ends at the next full minute.
    land("quote_log", [quote(0, 10, now - dt.timedelta(hours=1)), quote(1, 30, now)])
    land("scored_tweet_log", [("tweets-sentiment", 0, 0, now, 0, "no symbol here")])

    def run(until):
        handlers, query = quote_streams.start_price_averages(
            read_stream(spark, root, "quote_log"), (5,), ws, by_arrival=True, available_now=False, processing_time="1 second")
        handlers[5].mean.settle = 1
        deadline = time.monotonic() + 100
        while not until(handlers[5].mean.next_end):
            assert query.exception() is None and time.monotonic() < deadline
            time.sleep(0.1)
        query.stop()
        return {r.window_end: (r.price, r.n) for r in handlers[5].results(spark).collect()}

    ws = Workspace.new(spark, "test-clock")
    old = {(start - 3600) // 60 * 60 + 60 * k: (10.0, 1) for k in range(1, 6)}
    assert run(lambda next_end: next_end is None or next_end > start - 60) in (old, old | {start // 60 * 60 + 60: (30.0, 1)})
    # Stopped here. The minute ends; a copy of the first record is no news.
    land("quote_log", [quote(0, 10, now - dt.timedelta(hours=1))])
    assert run(lambda next_end: next_end is None or next_end > start // 60 * 60 + 60) == old | {start // 60 * 60 + 60: (30.0, 1)}


def test_arrival_service_equals_the_batch_jobs(spark, sf_small):
    got = average_service.stream_moving_averages_arrival(spark, sf_small).collect()
    jobs = [("stock-quotes-ma-5-1", quote_jobs.price_ma_5_1_arrival), ("stock-quotes-ma-15-1", quote_jobs.price_ma_15_1_arrival),
            ("symbol-sentiment-ma-15-1", sentiment_jobs.sentiment_ma_15_1_arrival)]
    for topic, job in jobs:
        ok, why = same_rows([tuple(r)[1:] for r in got if r.topic == topic], [tuple(r) for r in job(spark, sf_small).collect()])
        assert ok, (topic, why)


def test_fail_fast_stream_names_the_record_and_goes_on_after_a_change_of_policy(spark):
    bad = ("stock-quotes", 3, 7, dt.datetime(2024, 1, 1), 50, "not json")  # made up for the test
    root = write_parts(spark, [[quote_row(*r) for r in HAND_ROWS[:3]], [bad, *(quote_row(*r) for r in HAND_ROWS[3:])]])
    ws, quotes = Workspace.new(spark, "test-fail-fast"), lambda: read_stream(spark, root, "quote_log", 1)
    _, query = quote_streams.start_price_averages(quotes(), (5,), ws, fail_fast=True)
    with pytest.raises(StreamingQueryException, match="partition 3 offset 7 is malformed"):
        query.awaitTermination()
    handlers, query = quote_streams.start_price_averages(quotes(), (5,), ws)
    query.awaitTermination()
    got = {(r.symbol, r.window_end - T0): r.n for r in handlers[5].results(spark).collect()}
    assert len(got) == 10 and got["A", 300] == 4
    assert [r.offset for r in spark.read.parquet(handlers[5].state.rejects).collect()] == [7]


def test_seen_offsets_stay_few_and_lose_nothing(spark):
    """Batches that overlap, leave gaps and come out of order, against a plain set."""
    rng, seen = random.Random(4), SeenOffsets(Workspace.new(spark, "test-offsets").table("seen"))
    far = 1 << 40
    batches = [[(0, o) for o in range(0, 100)], [(0, o) for o in range(150, 70_000, 1)], [(0, o) for o in range(50, 160)],
               [(1, far + o) for o in range(10)], [(rng.randrange(2), rng.randrange(200) + rng.choice((0, far))) for _ in range(300)],
               [(None, None)], [(1, far + o) for o in range(-5, 70_000)]]
    known = set()
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "partition int, offset bigint")
        for _ in range(2):  # a replayed batch finds the same
            new = {tuple(r) for r in seen.unseen(batch, i).collect()}
            assert new == {r for r in rows if r not in known}, i
            seen.add(batch, len(rows), i)
        known |= {r for r in rows if r[1] is not None}
    last = seen.ranges.below(spark, len(batches)).collect()
    covered = {(r["partition"], o) for r in last for o in range(r["first"], r["last"] + 1)}
    assert covered == known and len(last) == sum((p, o - 1) not in known for p, o in known)


def test_service_resumes_on_broker_rows_after_a_stop(spark):
    """The three averages over streams in the broker's row shape, stopped and started again half-way."""
    root = tempfile.mkdtemp(prefix="run-service-")
    shape = "topic string, partition int, offset long, timestamp timestamp, value binary"
    # Made-up scored tweets, and the quotes of the lateness case.
    tweets = [(seq, json.dumps({"text": "$A up", "sentiment": s, "timestamp_ms": str((T0 + t) * 1000)}))
              for seq, s, t in [(0, 0.8, 10), (1, 0.9, 70), (2, 0.1, 5000)]]
    feeds = {"quotes": [(r[0], quote_row(*r)[-1]) for r in HAND_ROWS], "tweets": tweets}

    def land(feed, messages):
        rows = [(feed, 0, seq, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seq), value.encode()) for seq, value in messages]
        spark.createDataFrame(rows, shape).coalesce(1).write.mode("append").parquet(f"{root}/{feed}")

    ws = Workspace.new(spark, "test-service")
    for part in (slice(0, 2), slice(2, None)):
        for feed, messages in feeds.items():
            land(feed, messages[part])
        quotes, scored = (as_topic_rows(spark.readStream.schema(shape).parquet(f"{root}/{feed}")) for feed in feeds)
        service = MovingAverageService(spark, quotes, scored, ["A"], ws).start()
        for query in service.queries:
            query.processAllAvailable()
        service.stop()
    got = defaultdict(dict)
    for r in service.results().collect():
        assert (r.symbol, r.window_end) not in got[r.topic]
        got[r.topic][r.symbol, r.window_end] = (round(r.value, 9), r.n)
    prices = got["stock-quotes-ma-5-1"]
    assert prices["A", T0 + 60] == (20.0, 3) and prices["A", T0 + 300] == (40.0, 4) and prices["B", T0 + 360] == (6.0, 2)
    assert len(prices) == 10 and len(got["stock-quotes-ma-15-1"]) == 30
    sentiment = got["symbol-sentiment-ma-15-1"]
    assert sentiment["A", (T0 + 60) * 1000] == (0.8, 1) and sentiment["A", (T0 + 120) * 1000] == (0.85, 2)


def test_remaining_stream_jobs_equal_a_sequential_simulation(spark, sf_tiny):
    quotes = [(r.seq, r.symbol, r.price, r.timestamp, (r.partition, r.offset))
              for r in Q.valid_quotes(read_table(spark, sf_tiny, "quote_log")).collect()]
    fanout = quote_streams.stream_price_ma_fanout(spark, sf_tiny).collect()
    for length, topic in quote_streams.PRICE_TOPICS.items():
        ok, why = same_rows([tuple(r)[1:] for r in fanout if r.topic == topic], simulate(quotes, length)[0])
        assert ok, (topic, why)

    # Mentions in milliseconds; a symbol listed twice counts twice in averages and once in the report of late ones.
    mentions = [(r.seq, r.symbol, r.sentiment, r.timestamp, (r.partition, r.offset, r.symbol))
                for r in M.valid_mentions(sentiment_jobs.mention_records(spark, sf_tiny)).collect()]
    by_record = defaultdict(list)
    for m in mentions:
        by_record[m[0]].append(m)
    high, windows, late = None, defaultdict(list), {}
    for seq in sorted(by_record):
        mark = None if high is None else high - 30_000
        for _, symbol, sentiment, t, coords in by_record[seq]:
            for length in (5, 15):
                starts = [t // 60_000 * 60_000 - 60_000 * k for k in range(length)]
                missed = [s for s in starts if mark is not None and s + 60_000 * length <= mark]
                for s in set(starts) - set(missed):
                    windows[length, symbol, s].append((seq, t, sentiment))
                if missed and length == 15:
                    late[coords] = (t, mark, len(missed))
        high = max(t for *_, t, _ in by_record[seq]) if high is None else max(high, *(t for *_, t, _ in by_record[seq]))
    want = [(symbol, s, s + 300_000, sum(x for *_, x in got) / len(got), max(got)[1], len(got))
            for (length, symbol, s), got in windows.items() if length == 5 and s + 300_000 <= high - 30_000]
    ok, why = same_rows([tuple(r) for r in sentiment_streams.stream_sentiment_ma_5_1(spark, sf_tiny).collect()], want)
    assert ok, why
    got_late = {(r.partition, r.offset, r.symbol): (r.timestamp, r.watermark, r.windows_missed)
                for r in sentiment_streams.stream_late_mentions(spark, sf_tiny).collect()}
    assert got_late == late


def test_stream_counts_stay_right_across_a_restart(spark, sf_tiny):
    rows = read_table(spark, sf_tiny, "quote_log").orderBy("seq").collect()
    root, ws = write_parts(spark, [rows[:700]]), Workspace.new(spark, "test-counts")
    quote_streams.stream_observe(spark, root, ws)
    spark.createDataFrame(rows[700:], TOPIC_TABLE_SCHEMA).write.mode("append").parquet(f"{root}/quote_log.parquet")
    got = {r.metric: r.value for r in quote_streams.stream_observe(spark, root, ws).collect()}
    records = {(r.partition, r.offset) for r in rows}
    valid = Q.valid_quotes(read_table(spark, sf_tiny, "quote_log")).collect()
    windows, late = simulate([(r.seq, r.symbol, r.price, r.timestamp, (r.partition, r.offset)) for r in valid], 5)
    assert got == {"input_rows": len(rows), "records": len(records), "invalid_records": len(records) - len(valid),
                   "late_drops": sum(late.values()), "windows_emitted": len(windows)}
