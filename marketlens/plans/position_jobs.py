"""Batch jobs over consumer-group commits: resume positions and the work left.

A consumer group resumes each topic partition at the offset of its latest
commit. These jobs find those positions, count the records a restart still
has to read, and select the tweets the scoring job must score after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.positions import pending_records, resume_positions, unconsumed_counts
from marketlens.plans.index_jobs import ALL_RECORDS_CTE, all_topics
from marketlens.sources.topic_log import read_topic
from marketlens.tables import read_table


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumer_offsets")


def resume_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each consumer group resumes on each topic partition."""
    return resume_positions(commits(spark, tables_dir))


def unconsumed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and topic partition: resume offset and records still to read."""
    records = all_topics(spark, tables_dir).select("topic", "partition", "offset").distinct()
    return unconsumed_counts(records, commits(spark, tables_dir))


def group_positions(committed: DataFrame, group: str, topic: str) -> DataFrame:
    """Where one consumer group resumes on each partition of one topic."""
    return resume_positions(committed).where((F.col("group_id") == group) & (F.col("topic") == topic))


def pending_tweets(spark: SparkSession, tables_dir: str, positions: DataFrame) -> DataFrame:
    """Tweet records at or after the given positions."""
    return pending_records(read_topic(spark, tables_dir, "tweet_log").distinct(), positions)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the position queries return. The tests compare each query with it.

RESUME_POSITIONS_SQL = """
SELECT group_id, topic, "partition", committed_offset, committed_at FROM consumer_offsets
QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                           ORDER BY committed_at DESC, committed_offset DESC) = 1
"""

UNCONSUMED_RECORDS_SQL = ALL_RECORDS_CTE + """
, positions AS (""" + RESUME_POSITIONS_SQL + """)
, pairs AS (
  SELECT DISTINCT c.group_id, c.topic, p."partition"
  FROM consumer_offsets c JOIN (SELECT DISTINCT topic, "partition" FROM records) p ON c.topic = p.topic
)
SELECT pairs.group_id, pairs.topic, pairs."partition", positions.committed_offset AS resume_offset,
       (SELECT count(*) FROM records r
        WHERE r.topic = pairs.topic AND r."partition" = pairs."partition"
          AND (positions.committed_offset IS NULL OR r."offset" >= positions.committed_offset)) AS pending
FROM pairs LEFT JOIN positions USING (group_id, topic, "partition")
"""

SCORER_RESUME_SQL = """
WITH positions AS (""" + RESUME_POSITIONS_SQL + """)
SELECT DISTINCT t."partition", t."offset", t.value
FROM tweet_log t
LEFT JOIN (SELECT "partition", committed_offset FROM positions
           WHERE group_id = 'sentiment-scorer' AND topic = 'tweets') p USING ("partition")
WHERE p.committed_offset IS NULL OR t."offset" >= p.committed_offset
"""

SCORER_CATCH_UP_SQL = r"""
WITH positions AS (""" + RESUME_POSITIONS_SQL + """)
, records AS (SELECT DISTINCT "partition", "offset", value FROM tweet_log)
, resume AS (
  SELECT DISTINCT r."partition", p.committed_offset AS resume_offset FROM records r
  LEFT JOIN (SELECT * FROM positions WHERE group_id = 'sentiment-scorer' AND topic = 'tweets') p USING ("partition")
)
SELECT s."partition", s.resume_offset, count(r."offset") AS records_read,
       count(CASE WHEN json_valid(r.value) AND json_type(r.value) = 'OBJECT'
                       AND json_type(r.value, '$.text') = 'VARCHAR' THEN 1 END) AS scored,
       coalesce(max(r."offset") + 1, s.resume_offset) AS committed_offset
FROM resume s LEFT JOIN records r
  ON r."partition" = s."partition" AND (s.resume_offset IS NULL OR r."offset" >= s.resume_offset)
GROUP BY s."partition", s.resume_offset
"""
