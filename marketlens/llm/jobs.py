"""The corpus operators applied to whole tables in a folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (bpe, chat_views, exact_dedup, language_id, lexical_search, license_scan, mixing, near_dedup,
                            quality_model, quality_rules, repeated_passages, suffix_tree_lm)
from marketlens.llm.common import WORD, in_fold
from marketlens.tables import table_path

# Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def repeating_weights(names: list[str | None]) -> list[float]:
    return [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(names))]


def _n_words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix the documents of all sources; a document without a source belongs to the source ``null``."""
    return mixing.mix_sources(docs, F.array("source"), _n_words(), repeating_weights)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the same mix with all their columns, repeated ones as repeated rows."""
    return mixing.take_mix(docs, F.array("source"), _n_words(), repeating_weights)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    return mix_documents(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    columns = bpe.BpeColumns(spark, bpe.vocabulary_path())
    coded = documents(spark, tables_dir).select("doc_id", columns.round_trip(F.col("text")).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four documents."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang",
                                               in_fold(F.col("doc_id"), 4, 2).alias("held_out"))
    dictionaries = language_id.learn_dictionaries(docs.filter("not held_out"))
    return docs.select("doc_id", "held_out", language_id.guess_language(F.col("text"), dictionaries).alias("guess")) \
        .select("doc_id", "held_out", "guess.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, by shingles of four words."""
    return near_dedup.near_duplicates(documents(spark, tables_dir), words_each=4)


def ruled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdicts of every document and its source."""
    return quality_rules.judge_documents(documents(spark, tables_dir))


def conversation_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, rendered from each participant's point of view."""
    return chat_views.participant_views(spark.read.parquet(table_path(tables_dir, "conversations")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from two of three labelled ones."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = quality_model.learn_quality(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model learned from six of seven documents."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    return suffix_tree_lm.score_texts(docs, docs.filter(~held_out)).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    return repeated_passages.remove_repeats(documents(spark, tables_dir)).drop("kept_bytes")


def named_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan.scan_licenses(documents(spark, tables_dir))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_documents(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
