"""The whole application loads every topic it produces into its index."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators import index as IX
from marketlens.plans import application, index_jobs, quote_jobs, sentiment_jobs
from marketlens.plans.index_jobs import stored_index


def test_feeds_reach_all_six_indexes(spark, sf_tiny):
    index = application.feeds_to_indexes(spark, sf_tiny)
    names = {r.index_name for r in index.select("index_name").distinct().collect()}
    assert {f"{t}-index" for t in application.APPLICATION_TOPICS} <= names
    assert index.groupBy("doc_id").count().where("count > 1").count() == 0
    stored = stored_index(spark, sf_tiny).select("doc_id", "source")
    assert stored.exceptAll(index.select("doc_id", "source")).count() == 0
    averages = index.where(F.col("index_name") == "symbol-sentiment-ma-15-1-index")
    assert averages.count() > 0
    keys = {tuple(sorted(r.k)) for r in averages.select(F.json_object_keys("source").alias("k")).collect()}
    assert keys == {("sentiment", "symbol", "timestamp")}


def test_loading_the_same_feeds_again_adds_nothing(spark, sf_tiny):
    once = application.feeds_to_indexes(spark, sf_tiny)
    twice = application.feeds_to_indexes(spark, sf_tiny, index=once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_field_types_include_the_averages(spark, sf_tiny):
    got = {(r.index_name, r.field): (r.types, r.docs) for r in application.index_field_types_after_load(spark, sf_tiny).collect()}
    for name, measure, job in (("stock-quotes-ma-5-1-index", "price", quote_jobs.price_ma_5_1),
                               ("symbol-sentiment-ma-15-1-index", "sentiment", sentiment_jobs.sentiment_ma_15_1)):
        n = job(spark, sf_tiny).count()
        assert {field: v for (index, field), v in got.items() if index == name} == {
            "symbol": ("string", n), measure: ("float", n), "timestamp": ("integer", n)}
    loaded = index_jobs.index_load(spark, sf_tiny)
    for r in IX.field_types(loaded).collect():
        assert got[r.index_name, r.field] == (r.types, r.docs)


def test_averages_are_worked_out_once_before_they_become_messages(spark, sf_tiny, monkeypatch):
    plans, write = [], application.write_topic

    def watched(session, rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return write(session, rows, *args, **kwargs)

    monkeypatch.setattr(application, "write_topic", watched)
    application.index_field_types_after_load(spark, sf_tiny)
    assert len(plans) == 3 and not any("Aggregate" in plan for plan in plans)
