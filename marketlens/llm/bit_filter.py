"""Blocked Bloom filters as small tables, built and probed with column expressions.

A filter is a table of 64-bit words. A key sets two bits of one word, so a
probe is one lookup in a broadcast table. The number of words follows the
number of keys up to ``MAX_WORDS`` (a broadcast of at most about 50 MB);
beyond that the filter lets more keys through, which costs its users time but
never changes their results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MIN_WORDS = 1 << 10
MAX_WORDS = 1 << 20


@dataclass(frozen=True)
class BitFilter:
    """Words with at least one bit set: ``word`` (its number) and ``bits``."""

    table: DataFrame
    n_words: int


def _n_words(n_keys: int) -> int:
    wanted = 1 << max(0, n_keys * BITS_PER_KEY // 64 - 1).bit_length()
    return min(MAX_WORDS, max(MIN_WORDS, wanted))


def _word(hashed: Column, n_words: int) -> Column:
    return hashed.bitwiseAND(F.lit(n_words - 1).cast("long"))


def _bits(hashed: Column) -> list[Column]:
    """Two different bit numbers of a key, from hash bits that the word number does not use."""
    first = F.shiftrightunsigned(hashed, 40).bitwiseAND(F.lit(63).cast("long"))
    step = F.shiftrightunsigned(hashed, 48) % 63 + 1
    return [first.cast("int"), ((first + step) % 64).cast("int")]


def _set_bit(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def key_filter(hashes: DataFrame, n_keys: int) -> BitFilter:
    """A filter that every given key passes; ``hashes`` has one column of 64-bit hashes."""
    n_words, hashed = _n_words(n_keys), F.col(hashes.columns[0])
    a, b = _bits(hashed)
    words = (hashes.select(_word(hashed, n_words).alias("word"), _set_bit(a).bitwiseOR(_set_bit(b)).alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")))
    return BitFilter(words, n_words)


def repeated_key_filter(hashes: DataFrame, n_keys: int) -> BitFilter:
    """A filter that every key occurring more than once passes, and few others.

    Bits are counted before they are packed: only bits set at least twice
    enter. The counts are a table of bounded size however many keys there are.
    """
    n_words, hashed = _n_words(n_keys), F.col(hashes.columns[0])
    twice = (hashes.select(_word(hashed, n_words).alias("word"), F.explode(F.array(*_bits(hashed))).alias("bit"))
             .groupBy("word", "bit").agg(F.count("*").alias("n")).filter("n > 1"))
    return BitFilter(twice.groupBy("word").agg(F.bit_or(_set_bit(F.col("bit"))).alias("bits")), n_words)


def filter_words(keys: BitFilter) -> np.ndarray:
    """The words of a filter as an array for Python workers."""
    found, words = keys.table.toArrow(), np.zeros(keys.n_words, "u8")
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view("u8")
    return words


def possible(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only where a key, given as a hash without sign, is surely not in the filter."""
    first = (hashes >> np.uint64(40)) & np.uint64(63)
    second = (first + (hashes >> np.uint64(48)) % np.uint64(63) + np.uint64(1)) & np.uint64(63)
    bits = words[(hashes & np.uint64(len(words) - 1)).astype("i8")]
    return ((bits >> first) & (bits >> second) & np.uint64(1)).astype(bool)


def flag_possible(rows: DataFrame, hashed: Column, keys: BitFilter, flag: str) -> DataFrame:
    """Add a boolean column: false only where the row's key is surely not in the filter."""
    a, b = _bits(hashed)
    mask = _set_bit(a).bitwiseOR(_set_bit(b))
    words = keys.table.select(F.col("word").alias("__word"), F.col("bits").alias("__bits"))
    joined = rows.join(F.broadcast(words), _word(hashed, keys.n_words) == F.col("__word"), "left")
    found = F.coalesce(F.col("__bits").bitwiseAND(mask) == mask, F.lit(False))
    return joined.withColumn(flag, found).drop("__word", "__bits")


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str, n_keys: int, how: str = "left_semi") -> DataFrame:
    """Rows whose ``key`` is among ``keys`` (``left_semi``) or is not (``left_anti``).

    Only rows that pass a filter of the keys are shuffled to the exact join.
    Null keys match nothing. ``keys`` should be a stored table with the one
    column ``key``.
    """
    hashed = F.xxhash64(F.col(key))
    flagged = flag_possible(rows, hashed, key_filter(keys.select(hashed), n_keys), "__possible")
    checked = flagged.filter("__possible").join(keys, key, how)
    if how == "left_anti":
        checked = checked.unionByName(flagged.filter("not __possible"))
    return checked.drop("__possible").select(rows.columns)
