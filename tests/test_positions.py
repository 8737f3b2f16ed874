"""Consumer positions: the latest commit holds, even a rewind; pending work per partition."""

from __future__ import annotations

import datetime as dt

from marketlens.operators.positions import pending_records, resume_positions, unconsumed_counts
from marketlens.plans import quote_jobs
from marketlens.tables import CONSUMER_OFFSETS_SCHEMA

T0 = dt.datetime(2026, 3, 3)


def commits(spark, rows):
    return spark.createDataFrame([(g, t, p, o, T0 + dt.timedelta(minutes=m), None) for g, t, p, o, m in rows],
                                 CONSUMER_OFFSETS_SCHEMA)


def test_latest_commit_wins_even_when_it_rewinds(spark):
    c = commits(spark, [("g", "tweets", 0, 50, 1), ("g", "tweets", 0, 90, 2), ("g", "tweets", 0, 10, 3),
                        ("g", "tweets", 1, 5, 1), ("g", "tweets", 1, 7, 1)])
    got = {r.partition: r.committed_offset for r in resume_positions(c).collect()}
    assert got == {0: 10, 1: 7}


def test_pending_and_unconsumed(spark):
    records = spark.createDataFrame([("tweets", p, o) for p in (0, 1, 2) for o in range(10, 20)],
                                    "topic string, partition int, offset bigint")
    c = commits(spark, [("g", "tweets", 0, 15, 1), ("g", "tweets", 1, 25, 1), ("h", "tweets", 0, 0, 1)])
    positions = resume_positions(c).where("group_id = 'g'")
    pend = {(r.partition, r.offset) for r in pending_records(records, positions).collect()}
    assert pend == {(0, o) for o in range(15, 20)} | {(2, o) for o in range(10, 20)}
    got = {(r.group_id, r.partition): (r.resume_offset, r.pending) for r in unconsumed_counts(records, c).collect()}
    assert got == {("g", 0): (15, 5), ("g", 1): (25, 0), ("g", 2): (None, 10),
                   ("h", 0): (0, 10), ("h", 1): (None, 10), ("h", 2): (None, 10)}


def test_a_repeated_partials_run_replaces_its_own(spark, sf_tiny, tmp_path):
    store = str(tmp_path / "partials")
    once = quote_jobs.minute_partials(spark, sf_tiny, store, run="a").agg({"n": "sum", "*": "count"}).first()
    again = quote_jobs.minute_partials(spark, sf_tiny, store, run="a").agg({"n": "sum", "*": "count"}).first()
    both = quote_jobs.minute_partials(spark, sf_tiny, store, run="b").agg({"n": "sum", "*": "count"}).first()
    assert again == once
    assert (both["count(1)"], both["sum(n)"]) == (once["count(1)"], 2 * once["sum(n)"])
