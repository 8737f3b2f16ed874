"""Kafka wiring: options and the mapping of Kafka rows to topic-table rows.

The Kafka connector is not installed here, so only the wiring is checked.
"""

from __future__ import annotations

import datetime as dt

from marketlens.sources import kafka


def test_reader_options():
    opts = kafka.reader_options("broker:29092", ["tweets", "stock-quotes"], "earliest")
    assert opts == {"kafka.bootstrap.servers": "broker:29092", "subscribe": "tweets,stock-quotes",
                    "startingOffsets": "earliest"}
    assert kafka.PRODUCER_OPTIONS == {"kafka.acks": "all", "kafka.retries": "3"}


def test_kafka_rows_become_topic_rows(spark):
    raw = spark.createDataFrame(
        [(None, bytearray(b'{"a":1}'), "tweets", 2, 7, dt.datetime(2026, 3, 3, 0, 0, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int")
    row = kafka.as_topic_rows(raw).first()
    assert (row.topic, row.partition, row.offset, row.value) == ("tweets", 2, 7, '{"a":1}')


def test_records_of_one_millisecond_keep_their_order(spark):
    at = [dt.datetime(2026, 3, 3, 0, 0, 1)] * 3 + [dt.datetime(2026, 3, 3, 0, 0, 1, 1000)]
    raw = spark.createDataFrame([(bytearray(b"{}"), "tweets", 2, (1 << 20) * 5 + i, t) for i, t in enumerate(at)],
                                "value binary, topic string, partition int, offset bigint, timestamp timestamp")
    rows = kafka.as_topic_rows(raw).orderBy("seq").collect()
    assert [r.offset % 1000 for r in rows] == [r.offset % 1000 for r in sorted(rows, key=lambda r: r.offset)]
    assert len({r.seq for r in rows}) == 4
