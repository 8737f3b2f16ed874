"""Topic writes: hash partitions, gapless offsets, repeatable coordinates, duplicates kept."""

from __future__ import annotations

from collections import defaultdict

import pytest

from marketlens.sinks import topic_writer
from marketlens.sinks.topic_writer import assign_coordinates, write_topic, write_topic_batch


@pytest.fixture(autouse=True, params=["few messages", "ranges"])
def way(request, monkeypatch):
    """Every test runs with messages numbered at once and in ranges."""
    if request.param == "ranges":
        monkeypatch.setattr(topic_writer, "FEW_MESSAGES", 0)
        monkeypatch.setattr(topic_writer, "RANGE_MESSAGES", 100)


def test_gapless_repeatable_offsets(spark):
    values = [f'{{"n":{i % 37}}}' for i in range(500)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "value string, k bigint")
    first = assign_coordinates(df, "t", partitions=4, order=["k"]).collect()
    again = assign_coordinates(df, "t", partitions=4, order=["k"]).collect()
    assert sorted((r.partition, r.offset, r.value) for r in first) == sorted(
        (r.partition, r.offset, r.value) for r in again)
    offsets = defaultdict(list)
    for r in first:
        offsets[r.partition].append(r.offset)
    for part, offs in offsets.items():
        assert sorted(offs) == list(range(len(offs))), part
    assert sorted(r.value for r in first) == sorted(values)
    assert {r.topic for r in first} == {"t"}


def test_offsets_and_seq_follow_the_order(spark):
    df = spark.range(5000).selectExpr("concat('m', id) as value", "(id * 7919) % 5000 as k").repartition(7)
    rows = assign_coordinates(df, "t", partitions=3, order=["k"], first_seq=100).collect()
    key = {f"m{i}": (i * 7919) % 5000 for i in range(5000)}
    assert [key[r.value] for r in sorted(rows, key=lambda r: r.seq)] == list(range(5000))
    assert sorted(r.seq for r in rows) == list(range(100, 5100))
    for part in range(3):
        mine = sorted((r for r in rows if r.partition == part), key=lambda r: r.offset)
        assert [r.offset for r in mine] == list(range(len(mine)))
        assert [r.seq for r in mine] == sorted(r.seq for r in mine)


def test_appending_continues_offsets_and_seq(spark, tmp_path):
    path = str(tmp_path / "topic")
    for start in (0, 50):
        write_topic(spark, spark.range(start, start + 50).selectExpr("concat('m', id) as value", "id as k"), path, "t", order=["k"])
    rows = spark.read.parquet(path).orderBy("seq").collect()
    assert [r.value for r in rows] == [f"m{i}" for i in range(100)]
    assert len({(r.partition, r.offset) for r in rows}) == 100


def test_batches_go_on_where_the_last_one_ended(spark, tmp_path):
    """Micro-batches with any number, one of them replayed, leave no gaps and no repeats."""
    path = str(tmp_path / "topic")
    batches = {0: (0, 40), 1: (40, 45), 10_000_000: (45, 130)}
    for number, (start, end) in [*batches.items(), (10_000_000, batches[10_000_000])]:
        write_topic_batch(spark, spark.range(start, end).selectExpr("concat('m', id) as value", "id as k"), path, "t", number, order=["k"])
    rows = spark.read.parquet(path).orderBy("seq").collect()
    assert [r.value for r in rows] == [f"m{i}" for i in range(130)]
    for part in range(8):
        assert [r.offset for r in rows if r.partition == part] == list(range(sum(r.partition == part for r in rows)))
