"""From raw documents to token ids: the corpus operators applied one after another.

Each stage takes the documents that the one before it kept, as Parquet, and
returns what the next one works on. The first four return documents with all
their columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, exact_dedup, jobs, language_id, near_dedup
from marketlens.llm.common import stored


def clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; texts without letters and texts between languages go."""
    return language_id.drop_rejected(docs, language_id.learn_dictionaries(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts; rows that repeat its id as well all stay."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the source mix takes, a repeated document as repeated rows."""
    return jobs.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    encode = bpe.BpeColumns(spark, bpe.vocabulary_path()).encode
    return docs.select("doc_id", encode(F.col("text")).alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", clear_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
