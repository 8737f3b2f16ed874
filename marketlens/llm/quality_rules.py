"""Rule-based quality filtering of documents and of the hosts that they come from.

Documents are judged by counts of words, symbols and repetitions. The share of
failing documents of a host is shrunk towards the corpus by a beta prior
fitted to all hosts, so that a small host needs more than a few failures to be
rejected. A host's verdict then holds for all its documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import join_groups, stored, word_array

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
# Words in repeated windows, in percent of all words, from which a document fails.
MOST_REPEATED_PERCENT = 20
WINDOW = 5
# A host is rejected when its shrunken share of failing documents exceeds this.
MOST_FAILING = 0.5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of five words that occur at least twice."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(placed, lambda s: F.filter(
            s, lambda e, i: F.coalesce(F.get(s, i - 1)["h"] == e["h"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["h"] == e["h"], F.lit(False))))
        starts = F.sort_array(F.transform(twice, lambda e: e["i"]))
        # Each window adds the words up to the next repeated one, five at most.
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - start, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    counted = _let(F.when(F.size(words) > WINDOW, _let(words, windows)), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)))
    return F.coalesce(counted, F.lit(0)).cast("long")


def text_counts(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """Counts over whole texts: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return docs.select(
        F.col(id_col).alias("doc_id"), *more, word_array(text).alias("words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
    ).withColumn("n_words", F.size("words").cast("long")).withColumn("n_repeat_words", _repeated_words(F.col("words"))).drop("words")


def shrunken_rates(hosts: DataFrame) -> DataFrame:
    """Add ``rate`` to a table of hosts with ``n`` documents and ``failed`` ones among them.

    The prior's mean is the corpus's share of failures, and its weight follows
    from how much more the hosts' shares differ than chance alone would have it.
    """
    all_hosts = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum("failed").alias("failed"),
                          F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares")).first()
    total = all_hosts["n"] or 0
    mean = all_hosts["failed"] / total if total else 0.0
    chance = mean * (1 - mean)
    spread = (all_hosts["squares"] / total - mean * mean - chance * all_hosts["hosts"] / total) if total else 0.0
    weight = min(max(chance / spread - 1, 1.0), float(total)) if spread > 0 else float(total)
    return hosts.withColumn("rate", (F.col("failed") + F.lit(mean * weight)) / (F.col("n") + F.lit(weight)))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts and verdicts of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, host_rate``. A null text has no words and
    fails; documents without a host form one host. Ids are only carried along.
    """
    host = F.coalesce(F.concat(F.lit("="), F.col(host_col)), F.lit("")).alias("host")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = stored(text_counts(docs, id_col, text_col, host).withColumn("base_failed", failed), "text-counts")
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rates = stored(shrunken_rates(stored(hosts, "hosts")).select("host", "n", "rate"), "host-rates")
    return join_groups(judged, rates, "host", "n").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("rate") <= MOST_FAILING)).alias("kept"), F.col("rate").alias("host_rate"))
