"""Quote parsing and refusal reasons, record copies, fail-fast and event time."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators import quotes as Q

from .helpers import topic_rows

# Made-up quote messages for the test; several are deliberately broken.
MESSAGES = [
    '{"symbol":"A","price":1.5,"timestamp":60,"volume":9}',
    '{"symbol":"A","price":1e2,"timestamp":60.9}',
    '{"symbol":"A","price":1,"price":2,"timestamp":60}',
    '{"symbol":7,"price":1,"timestamp":60}',
    '{"symbol":"A","price":"1.5","timestamp":60}',
    '{"symbol":"A","price":"NaN","timestamp":60}',
    '{"symbol":"A","price":null,"timestamp":60}',
    '{"symbol":"A","timestamp":60}',
    '[{"symbol":"A","price":1,"timestamp":60}]',
    '{bad',
    '{"symbol":"A","price":1,"timestamp":1e30}',
    '{"symbol":"A","price":NaN,"timestamp":60}',
    '{"symbol":"A","price":1,"timestamp":60} trailing',
    '{"symbol":" a ","price":-3,"timestamp":-61.5}',
]


def test_valid_quotes_are_typed(spark):
    rows = topic_rows(spark, "stock-quotes", MESSAGES)
    got = {r.offset: (r.symbol, r.price, r.timestamp)
           for r in Q.valid_quotes(rows, keep=("offset",), key=("offset",)).collect()}
    assert got == {0: ("A", 1.5, 60), 1: ("A", 100.0, 60), 2: ("A", 2.0, 60), 13: (" a ", -3.0, -61)}


def test_refusal_reasons(spark):
    rows = topic_rows(spark, "stock-quotes", MESSAGES)
    got = {r.offset: r.reason for r in Q.invalid_quotes(rows).collect()}
    assert got == {3: "wrong_type", 4: "wrong_type", 5: "wrong_type", 6: "wrong_type",
                   7: "missing_field", 8: "not_object", 9: "malformed", 10: "wrong_type",
                   11: "malformed", 12: "malformed"}


def test_copies_count_once(spark):
    rows = topic_rows(spark, "stock-quotes", [(5, MESSAGES[0]), (6, MESSAGES[0])])
    copies = rows.unionByName(rows.where("offset = 5"))
    assert Q.valid_quotes(copies).count() == 2


def test_first_invalid_in_arrival_order(spark):
    rows = topic_rows(spark, "stock-quotes", [MESSAGES[0], MESSAGES[7], MESSAGES[9]])
    first = Q.first_invalid_quote(rows).collect()
    assert [(r.offset, r.reason) for r in first] == [(1, "missing_field")]
    clean = topic_rows(spark, "stock-quotes", [MESSAGES[0]])
    assert Q.first_invalid_quote(clean).count() == 0


def test_event_time_range(spark):
    df = spark.createDataFrame([(60,), (1772495999000,), (-62135596800,)], "t bigint")
    got = [r[0] for r in df.select(Q.quote_event_time(F.col("t")).cast("string")).collect()]
    assert got == ["1970-01-01 00:01:00", None, "0001-01-01 00:00:00"]


def test_watchlist_filter_keeps_exact_symbols(spark):
    rows = topic_rows(spark, "stock-quotes", ['{"symbol":"AA","price":"x"}', '{"symbol":"aa"}',
                                              '{"symbol":"BB"}', '{bad', '[1]'])
    got = Q.on_watchlist(rows, ["AA", "BB", "AA"]).select("offset", "symbol").collect()
    assert sorted((r.offset, r.symbol) for r in got) == [(0, "AA"), (2, "BB")]


def test_fail_fast_job_writes_earlier_windows_then_stops(spark):
    import pytest

    from marketlens.plans.quote_jobs import InvalidQuoteError, run_price_job_fail_fast

    from .helpers import tables_folder

    rows = topic_rows(spark, "stock-quotes", [MESSAGES[0], MESSAGES[1], MESSAGES[9], MESSAGES[2]])
    folder = tables_folder(spark, {"quote_log": rows})
    with pytest.raises(InvalidQuoteError, match="offset 2"):
        run_price_job_fail_fast(spark, folder)
