"""Named tables in a folder, and the declared schemas of the inputs.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``. Topic logs are stored as topic tables: one row per landed
record with its coordinates (topic, partition, offset), its arrival data
(arrival_time, seq) and the message text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.session import configure, is_dir, total_bytes

TOPIC_TABLE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
])

QUOTE_POLLS_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("relay", T.StringType()),
    T.StructField("requested_symbols", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

INDEX_DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("indexed_at", T.TimestampType()),
    T.StructField("version", T.LongType()),
])

CONSUMER_OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

SCHEMAS = {
    "tweet_log": TOPIC_TABLE_SCHEMA,
    "scored_tweet_log": TOPIC_TABLE_SCHEMA,
    "quote_log": TOPIC_TABLE_SCHEMA,
    "quote_polls": QUOTE_POLLS_SCHEMA,
    "index_documents": INDEX_DOCUMENTS_SCHEMA,
    "consumer_offsets": CONSUMER_OFFSETS_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a named table with its declared schema when it has one.

    Every job reads its inputs through here, so the session settings the jobs
    rely on (UTC, last-wins JSON keys) are applied here too.
    """
    configure(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return spread(reader.parquet(table_path(tables_dir, name)))


# A scan is spread only when it is this large, into pieces of about this size.
SPREAD_MIN_BYTES = 1 << 20
SPREAD_PIECE_BYTES = 256 << 10


def spread(df: DataFrame) -> DataFrame:
    """Give a scan of a large file with few row groups enough tasks.

    Parquet splits only at row-group boundaries, so a table stored as a few
    large row groups scans in a few tasks, and the JSON parsing that follows
    every scan would run in those tasks alone. Such a scan is spread
    round-robin, up to the default parallelism. A table that already has that
    many splits (any large table) or is small is left as it is and costs no
    shuffle.
    """
    wanted = df.sparkSession.sparkContext.defaultParallelism
    have = df.rdd.getNumPartitions()
    if have >= wanted:
        return df
    size = total_bytes(df.sparkSession, df.inputFiles())
    if size < SPREAD_MIN_BYTES:
        return df
    target = min(wanted, -(-size // SPREAD_PIECE_BYTES))
    return df.repartition(target) if target > have else df


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a named table; new files in its folder are new input.

    A table stored as a folder is watched as that folder. A table stored as a
    single file is watched through its parent folder, filtered to that name.
    """
    configure(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A single stored file never grows; its rows arrive in one micro-batch
    # from one split, so they are spread like a batch scan before parsing.
    single = reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    if total_bytes(spark, [path]) < SPREAD_MIN_BYTES:
        return single
    return single.repartition(spark.sparkContext.defaultParallelism)

