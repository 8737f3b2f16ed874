"""Index loading: coordinate ids, replays replace, errors are kept, field types."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators import index as IX
from marketlens.sinks.ranged_index import RangedIndex
from marketlens.tables import INDEX_DOCUMENTS_SCHEMA

from .helpers import BASE, topic_rows


def test_ids_replays_and_errors(spark):
    # Made-up records for the test; offset 9 is deliberately broken.
    rows = topic_rows(spark, "tweets", [(7, '{"a":1}'), (7, '{"a":1}'), (8, '{"a":1}'), (9, "{bad"), (10, "[1]")])
    docs = IX.documents(rows).collect()
    assert sorted(r.doc_id for r in docs) == ["tweets+0+7", "tweets+0+8"]
    assert {r.index_name for r in docs} == {"tweets-index"}
    errors = sorted((r.offset, r.reason, r.value) for r in IX.load_errors(rows).collect())
    assert errors == [(9, "malformed", "{bad"), (10, "not_object", "[1]")]


def test_upsert_replaces_and_is_idempotent(spark):
    stored = spark.createDataFrame([
        ("tweets+0+7", "tweets-index", '{"old":true}', BASE, 1),
        ("stock-quotes+0+1", "stock-quotes-index", '{"q":1}', BASE, 1)], INDEX_DOCUMENTS_SCHEMA)
    docs = IX.documents(topic_rows(spark, "tweets", [(7, '{"new":true}'), (8, '{"b":2}')]))
    once = IX.upsert(stored, docs)
    got = {r.doc_id: r.source for r in once.collect()}
    assert got == {"tweets+0+7": '{"new":true}', "tweets+0+8": '{"b":2}', "stock-quotes+0+1": '{"q":1}'}
    twice = {r.doc_id: r.source for r in IX.upsert(once, docs).collect()}
    assert twice == got
    assert sorted(r.doc_id for r in IX.new_documents(stored, docs).collect()) == ["tweets+0+8"]


def test_field_types(spark):
    stored = spark.createDataFrame([
        ("1", "i", '{"a":1,"b":"x","c":[1],"d":{"e":1},"f":null,"g":true}', BASE, 1),
        ("2", "i", '{"a":1.5,"b":2,"h":1e3,"k":99999999999999999999}', BASE, 1),
        ("3", "i", '[1,2]', BASE, 1), ("4", "i", "{bad", BASE, 1)], INDEX_DOCUMENTS_SCHEMA)
    got = {r.field: (r.types, r.docs) for r in IX.field_types(stored).collect()}
    assert got == {"a": ("float,integer", 2), "b": ("integer,string", 2), "c": ("array", 1),
                   "d": ("object", 1), "f": ("null", 1), "g": ("boolean", 1), "h": ("float", 1),
                   "k": ("integer", 1)}


def test_index_replay_adds_nothing(spark, tmp_path):
    base = spark.createDataFrame([("tweets+0+1", "tweets-index", '{"v":0}', BASE, 1)], INDEX_DOCUMENTS_SCHEMA)
    index = RangedIndex(spark, str(tmp_path / "index"))
    index.upsert(base, 0)
    docs = IX.documents(topic_rows(spark, "tweets", [(1, '{"v":1}'), (2, '{"v":2}')]))
    index.upsert(docs, 1)
    first = sorted(tuple(r) for r in index.documents().collect())
    index.upsert(docs, 2)      # the same records delivered again
    index.upsert(docs, 1)      # load 1 replayed after a restart
    assert sorted(tuple(r) for r in index.documents().collect()) == first
    assert first == [("tweets+0+1", "tweets-index", '{"v":1}'), ("tweets+0+2", "tweets-index", '{"v":2}')]


def files_below(root):
    return {str(p.relative_to(root)): p.stat().st_mtime_ns for p in root.rglob("*.parquet")}


def test_ranged_index_rewrites_only_the_ranges_of_a_load(spark, tmp_path):
    """Small loads into an index of many ranges: untouched files stay, documents and field types equal a full upsert."""
    index, plain = RangedIndex(spark, str(tmp_path), range_bits=4), None
    loads = [topic_rows(spark, "tweets", [(i, f'{{"v":{i}}}') for i in range(100)])
             .unionByName(topic_rows(spark, "stock-quotes", [(i, '{"price":1.5}') for i in range(40)], partition=2)),
             topic_rows(spark, "tweets", [(17, '{"v":"new"}'), (18, '{"w":null}'), (200, '{"v":1.0}')]),
             topic_rows(spark, "tweets-sentiment", [(0, '{"sentiment":1}')])]
    files = {}
    for n, rows in enumerate(loads):
        docs = IX.documents(rows)
        plain = docs if plain is None else IX.upsert(plain, docs)
        for _ in range(2):  # a repeated load finds itself done
            index.upsert(docs, n)
        assert sorted(map(tuple, index.documents().collect())) == sorted(map(tuple, plain.collect()))
        assert sorted(map(tuple, index.field_types().collect())) == sorted(map(tuple, IX.field_types(plain).collect()))
        now = files_below(tmp_path)
        assert files.items() <= now.items()
        files = now
    ranges = {p.split("range=")[1].split("/")[0] for p in files if p.startswith("documents/load=1/")}
    assert ranges == {"tweets-index.0.1", "tweets-index.0.12"}


def test_ranged_index_survives_a_load_that_failed_half_way(spark, tmp_path):
    index = RangedIndex(spark, str(tmp_path))
    assert index.documents().collect() == [] and index.field_types().collect() == []
    index.upsert(IX.documents(topic_rows(spark, "tweets", ['{"v":1}', '{"v":2}'])), 0)
    before = sorted(map(tuple, index.documents().collect()))
    new = IX.documents(topic_rows(spark, "tweets", [(1, '{"v":3}'), (2, '{"v":4}')]))
    # The documents of load 1 were written, but not the list that makes them count.
    index._write(new.withColumn("range", F.lit("tweets-index.0.0")), "documents", 1)
    assert sorted(map(tuple, index.documents().collect())) == before
    index.upsert(new, 1)
    assert sorted(r.source for r in index.documents().collect()) == ['{"v":1}', '{"v":3}', '{"v":4}']


def test_long_numbers_with_a_fraction_are_floats(spark):
    stored = spark.createDataFrame([
        ("1", "i", '{"a":12345678901234567890.0,"b":12345678901234567890,"c":1234567890123456789}', BASE, 1)], INDEX_DOCUMENTS_SCHEMA)
    assert {r.field: r.types for r in IX.field_types(stored).collect()} == {"a": "float", "b": "integer", "c": "integer"}


def test_fields_are_summed_up_without_their_documents(spark):
    """Rows per field must not carry the document along, or its text is searched once for every field."""
    stored = spark.createDataFrame([("1", "i", '{"a":1,"b":"x"}', BASE, 1)], INDEX_DOCUMENTS_SCHEMA)
    plan = IX.field_summaries(stored)._jdf.queryExecution().optimizedPlan().toString()
    above_fields = plan[:plan.index("Generate inline")]
    assert "Aggregate" in above_fields and "source#" not in above_fields and "from_json" not in above_fields
