"""Queries without reference SQL, checked by exact JSON round trips and brute force."""

from __future__ import annotations

import json
from collections import defaultdict

from marketlens.plans import index_jobs, poll_jobs, quote_jobs, tweet_jobs
from marketlens.tables import read_table


def strict(text):
    """Python's strict reading of one message: last repeated key wins, no NaN."""
    def no_constants(name):
        raise ValueError(name)
    try:
        return json.loads(text, parse_constant=no_constants)
    except (ValueError, TypeError):
        return None


def test_enrichment_round_trip(spark, sf_small):
    originals = {(r.partition, r.offset): r.value for r in read_table(spark, sf_small, "tweet_log").collect()}
    scores = {(r.partition, r.offset): r.sentiment for r in tweet_jobs.sentiment_normalize(spark, sf_small).collect()}
    enriched = tweet_jobs.sentiment_enrich(spark, sf_small).collect()
    assert len(enriched) == len(scores)
    for r in enriched:
        want = strict(originals[(r.partition, r.offset)])
        want["sentiment"] = scores[(r.partition, r.offset)]
        assert strict(r.value) == want


def test_json_sink_round_trip(spark, sf_small):
    originals = {(r.partition, r.offset): r.value for r in read_table(spark, sf_small, "tweet_log").collect()}
    got = tweet_jobs.topic_sink_json(spark, sf_small).collect()
    objects = {k for k, v in originals.items() if isinstance(strict(v), dict)}
    assert {(r.partition, r.offset) for r in got} == objects
    for r in got:
        assert strict(r.json) == strict(originals[(r.partition, r.offset)])


def test_quote_explode_round_trip(spark, sf_small):
    polls = read_table(spark, sf_small, "quote_polls").collect()
    got = defaultdict(list)
    for r in quote_jobs_explode(spark, sf_small):
        got[r.poll_id].append((r.position, strict(r.message)))
    for p in polls:
        body = strict(p.body) if p.body is not None else None
        want = [(i, typed(e)) for i, e in enumerate(body)] if isinstance(body, list) else []
        assert sorted(((i, typed(m)) for i, m in got.get(p.poll_id, [])), key=lambda x: x[0]) == want


def quote_jobs_explode(spark, folder):
    return poll_jobs.quote_explode(spark, folder).collect()


def typed(v):
    """A JSON value with the type of every leaf, so 53 and 53.0 differ."""
    if isinstance(v, dict):
        return {k: typed(x) for k, x in v.items()}
    if isinstance(v, list):
        return [typed(x) for x in v]
    return (type(v).__name__, v)


def test_quote_ingest_keeps_watchlist_objects(spark, sf_small):
    symbols = {r.symbol for r in read_table(spark, sf_small, "watchlist").collect()}
    want = {}
    for p in read_table(spark, sf_small, "quote_polls").collect():
        body = strict(p.body) if p.body is not None else None
        if isinstance(body, list):
            for i, e in enumerate(body):
                if isinstance(e, dict) and isinstance(e.get("symbol"), str) and e["symbol"] in symbols:
                    want[(p.poll_id, i)] = (e["symbol"], typed(e))
    got = {(r.poll_id, r.position): (r.symbol, typed(strict(r.value)))
           for r in poll_jobs.quote_ingest(spark, sf_small).collect()}
    assert got == want


def test_result_json_round_trip(spark, sf_small):
    rows = {(r.symbol, r.window_start): r for r in quote_jobs.price_ma_5_1(spark, sf_small).collect()}
    got = quote_jobs.result_json(spark, sf_small).collect()
    assert len(got) == len(rows)
    for r in got:
        want = rows[(r.symbol, r.window_start)]
        doc = strict(r.json)
        assert set(doc) == {"symbol", "price", "timestamp"}
        assert doc["symbol"] == want.symbol and doc["timestamp"] == want.timestamp
        assert abs(doc["price"] - want.price) <= 1e-9 * max(1.0, abs(want.price))


def python_type(v):
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    return {str: "string", list: "array", dict: "object"}[type(v)]


def test_field_types_match_brute_force(spark, sf_small):
    want = defaultdict(lambda: [set(), 0])
    for r in read_table(spark, sf_small, "index_documents").collect():
        doc = strict(r.source)
        if isinstance(doc, dict):
            for k, v in doc.items():
                want[(r.index_name, k)][0].add(python_type(v))
                want[(r.index_name, k)][1] += 1
    got = {(r.index_name, r.field): (r.types, r.docs) for r in index_jobs.index_schema_infer(spark, sf_small).collect()}
    assert got == {k: (",".join(sorted(t)), n) for k, (t, n) in want.items()}


def test_classifier_contract(spark, sf_small):
    got = tweet_jobs.sentiment_classify(spark, sf_small).collect()
    assert got and all(r.label in ("POSITIVE", "NEGATIVE") and 0.5 <= r.score <= 1.0 for r in got)
