"""Document index: routing, upsert by record coordinates, errors and field types.

Every topic goes to its own index (``<topic>-index``). A record becomes a
document with id ``topic+partition+offset``, so a redelivered record replaces
its document instead of adding one, and replaying a log adds nothing. A record
whose message is not one strict-JSON object cannot be loaded; it goes to an
error table with its coordinates, payload and reason (``malformed`` or
``not_object``) and the load goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import json as J
from marketlens.sources.topic_log import doc_id

# Topics the index loader reads, each with its index.
TOPIC_INDEX = {
    "tweets": "tweets-index",
    "tweets-sentiment": "tweets-sentiment-index",
    "symbol-sentiment-ma-15-1": "symbol-sentiment-ma-15-1-index",
    "stock-quotes": "stock-quotes-index",
    "stock-quotes-ma-5-1": "stock-quotes-ma-5-1-index",
    "stock-quotes-ma-15-1": "stock-quotes-ma-15-1-index",
}
INDEX_COLUMNS = ["doc_id", "index_name", "source"]


def index_name(topic: Column) -> Column:
    """Index of a topic: the configured mapping, else ``<topic>-index``."""
    mapping = F.create_map(*[F.lit(x) for kv in TOPIC_INDEX.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, topic), F.concat(topic, F.lit("-index")))


def route(records: DataFrame) -> DataFrame:
    """doc_id, index_name, topic, partition, offset and value of each distinct record.

    A record with an ``origin`` is named after it instead of its coordinates:
    a topic that is made anew from the same feeds then gives the same documents.
    """
    keys = [c for c in ("origin",) if c in records.columns]
    own = F.coalesce(F.concat("topic", F.lit("+"), "origin"), doc_id()) if keys else doc_id()
    return (records.select("topic", "partition", "offset", "value", *keys)
            .distinct()
            .select(own.alias("doc_id"), index_name(F.col("topic")).alias("index_name"),
                    "topic", "partition", "offset", "value"))


def with_load_status(records: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a loadable record, else malformed or not_object."""
    parsed = J.with_parsed(records, "value")
    doc = F.col("_doc")
    kind = J.value_kind("value", doc)
    return (parsed.withColumn("reason", F.when(doc.isNull(), F.lit("malformed"))
                              .when(kind != "object", F.lit("not_object")))
            .drop("_doc"))


def documents(records: DataFrame) -> DataFrame:
    """Loadable records as index documents: doc_id, index_name, source."""
    routed = with_load_status(route(records))
    return routed.where(F.col("reason").isNull()).select(
        "doc_id", "index_name", F.col("value").alias("source"))


def load_errors(records: DataFrame) -> DataFrame:
    """Records that cannot be loaded: coordinates, payload and reason."""
    routed = with_load_status(route(records))
    return routed.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "value", "reason")


def upsert(index: DataFrame, docs: DataFrame) -> DataFrame:
    """The index after loading ``docs``: new ids added, existing ids replaced.

    The stored documents meet only the ids of the loaded ones. Unless those are
    few enough to broadcast, the stored documents are shuffled once.
    """
    kept = index.select(*INDEX_COLUMNS).join(docs.select("doc_id"), "doc_id", "left_anti")
    return kept.unionByName(docs.select(*INDEX_COLUMNS))


def deleted_tweets(tweets: DataFrame) -> DataFrame:
    """``tweet_id`` of every tweet that a delete notice in the feed names."""
    status = F.try_variant_get(F.col("_doc"), "$.delete.status.id", "variant")
    return (J.with_parsed(tweets.select("value"), "value").select(J.exact_integer(status).alias("tweet_id"))
            .where(F.col("tweet_id").isNotNull()).distinct())


def purge(index: DataFrame, deleted: DataFrame) -> DataFrame:
    """The index without the documents whose top-level ``id`` is a deleted tweet's."""
    own = J.exact_integer(J.field(F.col("_doc"), "id"))
    return (J.with_parsed(index.select(*INDEX_COLUMNS), "source").withColumn("tweet_id", own).drop("_doc")
            .join(deleted, "tweet_id", "left_anti").select(*INDEX_COLUMNS))


def new_documents(index: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents whose id is not in the index yet: what a load must add."""
    return docs.join(index.select("doc_id"), "doc_id", "left_anti")


def field_summaries(index: DataFrame, *within: str) -> DataFrame:
    """Per index and top-level field, and per value of the ``within`` columns: the set of JSON types seen and doc count.

    Types come from the stored value: array, boolean, float, integer, null,
    object or string, where integer is a number written without '.', 'e' or 'E'.
    """
    objects = (J.with_parsed(index.select(*within, "index_name", "source"), "source")
               .where(J.value_kind("source", F.col("_doc")) == "object"))
    # Worked out once per document: expressions beside ``inline`` would run again for every field.
    fields = (J.staged(objects, {"_floats": J.long_float_fields(F.col("source")), "_fields": J.field_schemas(F.col("_doc"))})
              .select(*within, "index_name", "_floats", F.inline("_fields")))
    is_float = F.coalesce(F.array_contains("_floats", F.col("field")), F.lit(False))
    # Values are counted by schema first, so that only a few rows per field are given a type.
    counted = fields.groupBy(*within, "index_name", "field", "schema", is_float.alias("is_float")).agg(F.count(F.lit(1)).alias("n"))
    kind = J.type_name(F.col("schema"))
    return (counted.groupBy(*within, "index_name", "field")
            .agg(F.collect_set(F.when(F.col("is_float") & (kind == "integer"), "float").otherwise(kind)).alias("kinds"),
                 F.sum("n").alias("docs")))


def merged_field_types(summaries: DataFrame) -> DataFrame:
    """Field types of a whole index from summaries of its parts; types are sorted and comma-joined."""
    kinds = F.array_distinct(F.flatten(F.collect_set("kinds")))
    return summaries.groupBy("index_name", "field").agg(
        F.array_join(F.array_sort(kinds), ",").alias("types"), F.sum("docs").alias("docs"))


def field_types(index: DataFrame) -> DataFrame:
    """Per index and top-level field: the JSON types seen (sorted, comma-joined) and doc count."""
    return field_summaries(index).select(
        "index_name", "field", F.array_join(F.array_sort("kinds"), ",").alias("types"), "docs")
