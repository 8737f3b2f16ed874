"""Batch jobs of the index loader.

The loader reads every topic log in one job, routes each record to its
topic's index with a coordinate-based id, upserts the documents into the
stored index, writes unloadable records to an error table and keeps a table of
field types per index, as a schemaless index maps them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import index as IX
from marketlens.sinks.workspace import Workspace
from marketlens.sources.topic_log import read_topic
from marketlens.tables import read_table

# Topic log tables and the topic each holds.
TOPIC_TABLES = {"tweet_log": "tweets", "scored_tweet_log": "tweets-sentiment", "quote_log": "stock-quotes"}


def all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic logs as one union (landed rows, copies included)."""
    logs = [read_topic(spark, tables_dir, t).select("topic", "partition", "offset", "arrival_time", "seq", "value")
            for t in TOPIC_TABLES]
    return reduce(DataFrame.unionByName, logs)


def stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_documents")


def index_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record of the topic logs with its document id and index."""
    return IX.route(all_topics(spark, tables_dir))


def index_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records the loader cannot convert, with coordinates, payload and reason."""
    ws = Workspace.new(spark, "index_errors")
    return ws.save(IX.load_errors(all_topics(spark, tables_dir)), "load_errors")


def index_new_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable topic records whose document is not in the stored index yet."""
    return IX.new_documents(stored_index(spark, tables_dir), IX.documents(all_topics(spark, tables_dir)))


def index_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored index after merging the tweets topic into tweets-index."""
    ws = Workspace.new(spark, "index_upsert")
    tweets = read_topic(spark, tables_dir, "tweet_log")
    merged = IX.upsert(stored_index(spark, tables_dir), IX.documents(tweets))
    return ws.save(merged, "index")


def index_purge_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored index without tweets that the feed's delete notices name, in any index."""
    ws = Workspace.new(spark, "index_purge_deleted")
    deleted = IX.deleted_tweets(read_topic(spark, tables_dir, "tweet_log"))
    return ws.save(IX.purge(stored_index(spark, tables_dir), deleted), "index")


def index_schema_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index and top-level field of the stored index: value types and document count."""
    return IX.field_types(stored_index(spark, tables_dir))


def load_index(spark: SparkSession, topics: DataFrame, index: DataFrame, ws: Workspace) -> DataFrame:
    """Route, upsert and record errors and field types; returns the stored index after the load.

    The error table and the documents are two filtered passes over the topic
    records rather than one pass stored in full: parsing twice costs less
    than writing and re-reading a copy of every message.
    """
    ws.save(IX.load_errors(topics), "load_errors")
    merged = ws.save(IX.upsert(index, IX.documents(topics)), "index")
    ws.save(IX.field_types(merged), "field_types")
    return merged


def index_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole loader over the three topic logs and the stored index."""
    ws = Workspace.new(spark, "index_load")
    return load_index(spark, all_topics(spark, tables_dir), stored_index(spark, tables_dir), ws)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the index and position queries return. The tests compare each query with it.

ALL_RECORDS_CTE = """
WITH landed AS (
  SELECT topic, "partition", "offset", value FROM tweet_log
  UNION ALL SELECT topic, "partition", "offset", value FROM scored_tweet_log
  UNION ALL SELECT topic, "partition", "offset", value FROM quote_log
), records AS (SELECT DISTINCT topic, "partition", "offset", value FROM landed)
"""

INDEX_ROUTE_SQL = ALL_RECORDS_CTE + """
SELECT concat_ws('+', topic, CAST("partition" AS VARCHAR), CAST("offset" AS VARCHAR)) AS doc_id,
       topic || '-index' AS index_name, topic, "partition", "offset", value
FROM records
"""


_LOADABLE_SQL = r"""
, typed AS (
  SELECT *, CASE WHEN json_valid(value) AND NOT regexp_matches(value, '[\[:,]\s*-?(NaN|Infinity)\s*[,\]}]')
                 THEN json_type(value) END AS kind
  FROM records
), docs AS (
  SELECT concat_ws('+', topic, CAST("partition" AS VARCHAR), CAST("offset" AS VARCHAR)) AS doc_id,
         topic || '-index' AS index_name, value AS source
  FROM typed WHERE kind = 'OBJECT'
)
"""

INDEX_ERRORS_SQL = ALL_RECORDS_CTE + _LOADABLE_SQL + """
SELECT topic, "partition", "offset", value,
       CASE WHEN kind IS NULL THEN 'malformed' ELSE 'not_object' END AS reason
FROM typed WHERE kind IS NULL OR kind <> 'OBJECT'
"""

INDEX_NEW_DOCUMENTS_SQL = ALL_RECORDS_CTE + _LOADABLE_SQL + """
SELECT doc_id, index_name, source FROM docs WHERE doc_id NOT IN (SELECT doc_id FROM index_documents)
"""

INDEX_LOAD_SQL = ALL_RECORDS_CTE + _LOADABLE_SQL + """
SELECT doc_id, index_name, source FROM docs
UNION ALL
SELECT doc_id, index_name, source FROM index_documents WHERE doc_id NOT IN (SELECT doc_id FROM docs)
"""

INDEX_UPSERT_SQL = """
WITH records AS (SELECT DISTINCT topic, "partition", "offset", value FROM tweet_log)
""" + _LOADABLE_SQL + """
SELECT doc_id, index_name, source FROM docs
UNION ALL
SELECT doc_id, index_name, source FROM index_documents WHERE doc_id NOT IN (SELECT doc_id FROM docs)
"""

INDEX_PURGE_DELETED_SQL = r"""
WITH deleted AS (
  SELECT TRY_CAST(json_extract(value, '$.delete.status.id') AS BIGINT) AS id FROM tweet_log
  WHERE json_valid(value) AND json_type(value, '$.delete.status.id') IN ('UBIGINT', 'BIGINT')
), stored AS (
  SELECT *, CASE WHEN json_valid(source) AND json_type(source, '$.id') IN ('UBIGINT', 'BIGINT')
                 THEN TRY_CAST(json_extract(source, '$.id') AS BIGINT) END AS id
  FROM index_documents
)
SELECT doc_id, index_name, source FROM stored
WHERE id IS NULL OR id NOT IN (SELECT id FROM deleted WHERE id IS NOT NULL)
"""
