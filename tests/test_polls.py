"""Quote-service responses: accepted arrays are split, other bodies rejected with a reason."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from marketlens.operators import polls as P

from .helpers import polls


def test_rejected_bodies(spark):
    # Made-up responses for the test; two are deliberately broken.
    df = polls(spark, ['[]', '{"Error Message" : "limit"}', None, '[{"symbol":"A"', '[1] x'])
    got = {r.poll_id: r.reason for r in P.rejected_polls(df).collect()}
    assert got == {2: "not_array", 3: "no_body", 4: "malformed", 5: "malformed"}


def test_elements_in_array_order(spark):
    df = polls(spark, ['[]', '[{"a":1}, 3, "s", null]'])
    got = P.elements(df).select("poll_id", "position", F.to_json("element").alias("m")).collect()
    assert [(r.poll_id, r.position, json.loads(r.m)) for r in got] == [
        (2, 0, {"a": 1}), (2, 1, 3), (2, 2, "s"), (2, 3, None)]


def test_watchlist_quotes(spark):
    body = json.dumps([{"symbol": "A", "price": 1, "timestamp": 60, "pe": None},
                       {"symbol": "Z", "price": 1, "timestamp": 60}, None, 5,
                       {"symbol": 3}, {"symbol": "B", "price": "x", "timestamp": 60}])
    quotes = P.watchlist_quotes(P.elements(polls(spark, [body])), ["A", "B", "A"])
    got = [(r.position, r.symbol, json.loads(r.value)) for r in quotes.collect()]
    assert got == [(0, "A", {"symbol": "A", "price": 1, "timestamp": 60, "pe": None}),
                   (5, "B", {"symbol": "B", "price": "x", "timestamp": 60})]
    typed = P.typed_quotes(quotes).collect()
    assert [(r.symbol, r.price, r.timestamp) for r in typed] == [("A", 1.0, 60)]
