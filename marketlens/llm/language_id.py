"""Language identification by compression.

Every language has a dictionary of raw text. A document is compressed once with
each dictionary, and the language whose dictionary gives the shortest result
wins: text compresses best against text of its own language. Case, digits and
punctuation say little about a language, so only the lower-case words are
compressed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import prepare_workers

# The dictionary of a language is filled from a sample of its documents: this
# many bytes in all, a passage of at most so many characters from each of them.
DICTIONARY_BYTES = 64_000
PIECE_CHARS = 1_500
# Documents sampled per language; several times what fills a dictionary of short texts.
SAMPLED_DOCUMENTS = 400
# Every worker holds the dictionaries of all languages, of so many bytes together; many languages have smaller ones.
ALL_DICTIONARIES_BYTES = 12_800_000
LEVEL = 6
# How a byte of difference between two results counts: odds of two to one.
ODDS_PER_BYTE = 2.0
# A text is rejected when the second-best language needs less than this share
# more bytes than the best. On held-out documents, under one in a hundred clean
# ones has so narrow a margin, and most texts made of two languages do.
LEAST_MARGIN = 0.08
# The margin stops growing once a text is compressed against its own beginning,
# so it is taken of at most so many compressed bytes.
MARGIN_BYTES = 1_500
# A text with fewer bytes of words gives too little evidence to be rejected for.
LEAST_BYTES = 60
# Texts compressed together with one dictionary after another.
TOGETHER = 500
UNDETERMINED = "und"

GUESS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                      T.StructField("rejected", T.BooleanType())])


def only_words(text: Column) -> Column:
    """The lower-case words of a text: its letters, and one space for anything between them."""
    return F.lower(F.trim(F.regexp_replace(text, r"\P{L}+", " ")))


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A dictionary of raw text for each language value, the most frequent language first.

    The dictionaries come from a bounded sample of the labelled documents that
    follows the hash of the texts, whatever the order of the rows; the hash also
    decides where in a long text its passage lies. Rows without a text or a
    language teach nothing.
    """
    prepare_workers(labelled.sparkSession)
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        "text is not null and lang is not null")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not counts:
        return {}
    size = min(DICTIONARY_BYTES, ALL_DICTIONARIES_BYTES // len(counts))
    # Keep the share of each language's rows that gives about so many of them; a few at least, as a share can miss them all.
    sampled = max(20, SAMPLED_DOCUMENTS * size // DICTIONARY_BYTES)
    shares = labelled.sparkSession.createDataFrame([(row["lang"], sampled / row["count"]) for row in counts], "lang string, share double")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.length("text") - PIECE_CHARS + 1)).cast("int") + 1
    pieces: dict[str, list[tuple[int, str]]] = {row["lang"]: [] for row in counts}
    for row in (known.join(F.broadcast(shares), "lang").filter(place < F.col("share"))
                .select("lang", F.xxhash64("text").alias("place"),
                        only_words(F.substring("text", start, PIECE_CHARS)).alias("piece"))
                .distinct().collect()):
        pieces[row["lang"]].append((row["place"], row["piece"]))
    filled = {lang: " ".join(p for _, p in sorted(found)).encode()[:size] for lang, found in pieces.items()}
    return {lang: words for lang, words in filled.items() if words}


def guess_all(texts: list[str | None], dictionaries: dict[str, bytes]) -> list[tuple[str, float, bool]]:
    """For each text the best language, its share of the odds, and whether the margin is too narrow."""
    data, names = [(t or "").encode() for t in texts], list(dictionaries)
    sizes = np.empty((len(data), len(names)), "i4")
    # One compressor at a time: each takes far more memory than its dictionary.
    for i, words in enumerate(dictionaries.values()):
        compress = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
            words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
        sizes[:, i] = [len(compress(d)) if d else 0 for d in data]
    return [_judge(names, row, len(d)) if d and names else (UNDETERMINED, 0.0, True) for d, row in zip(data, sizes)]


def _judge(names: list[str], sizes: np.ndarray, n_bytes: int) -> tuple[str, float, bool]:
    best = int(sizes.argmin())
    score = float(1 / (ODDS_PER_BYTE ** np.maximum(sizes[best] - sizes, -1000.0)).sum())
    margin = np.partition(sizes, 1)[1] - sizes[best] if len(sizes) > 1 else np.inf
    narrow = margin < LEAST_MARGIN * min(sizes[best], MARGIN_BYTES)
    return names[best], score, bool(narrow and n_bytes >= LEAST_BYTES)


def guess_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``lang_pred``, ``score`` (0 to 1) and ``rejected`` of whole texts.

    A null text and a text without letters are ``und`` with score 0 and
    rejected, as is any text where no language was learned. A text that fits two
    languages about equally well is rejected too: it mixes them or is in neither.
    Where only one language was learned there is no margin to judge by. Equal sizes go to
    the language that was most frequent; the score shows the tie.
    """
    @F.arrow_udf(GUESS)
    def guess(texts: pa.Array) -> pa.Array:
        # A few hundred texts at a time keep memory low.
        judged = [one for i in range(0, len(texts), TOGETHER) for one in guess_all(texts[i:i + TOGETHER].to_pylist(), dictionaries)]
        names, scores, rejected = zip(*judged) if judged else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            names=["lang_pred", "score", "rejected"])

    return guess(only_words(text))


def drop_rejected(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """The documents whose language is clear enough, with all their columns."""
    return docs.filter(~guess_language(F.col(text_col), dictionaries)["rejected"])
