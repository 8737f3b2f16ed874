"""Licence notices in texts, found word for word and by set similarity.

Short phrases are looked up as they stand. Longer notices are also found where
their wording differs a little: texts are cut into overlapping blocks of
words, and an exact set-similarity join pairs every block with the notices of
which it contains the wanted share. Words are ordered by how many documents
hold them, rarest first, so that a block and a notice are only paired if they
meet in their few rarest words, at positions that leave room for the rest.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.json import staged
from marketlens.llm.common import ascii_lower, stored

# Words are runs of digits, letters and non-ASCII characters of lower-cased text.
GAP_CHARACTERS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
WORD, GAP = f"[^{GAP_CHARACTERS}]+", f"[{GAP_CHARACTERS}]+"

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

# The sentences by which works commonly name their licence.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
]

# Share of a notice's different words that a block must contain.
CONTAINMENT = 0.9


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.translate({c: c + 32 for c in range(65, 91)}))


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _n_words(text: Column) -> Column:
    # Splitting is several times faster than counting matches; a gap at either end adds an empty piece.
    at_ends = [F.substring(text, at, 1).rlike(GAP).cast("long") for at in (1, -1)]
    return F.when(text == "", 0).otherwise(F.size(F.split(text, GAP)) - at_ends[0] - at_ends[1]).cast("long")


def _contains(used: Column, words: list[str], least: int) -> Column:
    """Whether at least so many of the given words are among those that a text uses."""
    return F.size(F.array_intersect(used, _strings(sorted(set(words))))) >= least


def phrase_places(text: Column, n_words: Column, used: Column, phrase: str) -> tuple[Column, Column, Column]:
    """Where a phrase's words stand one after another: how often, and the first and last start (words from 0).

    Only texts that use all of its words are searched; ``used`` has those of the phrase that the text uses, or more.
    """
    first, *rest = map(re.escape, _words(phrase))
    # Only the first word is consumed, so that places may overlap.
    pattern = f"(?<![^{GAP_CHARACTERS}]){first}(?={''.join(GAP + w for w in rest)}(?![^{GAP_CHARACTERS}]))"
    count = F.when(_contains(used, _words(phrase), len(set(_words(phrase)))), F.regexp_count(text, F.lit(pattern))).otherwise(0).cast("long")
    before = _n_words(F.split(text, pattern, 2)[0])
    after = _n_words(F.element_at(F.split(text, pattern, -1), -1))
    return count, F.when(count > 0, before), F.when(count > 0, n_words - after - 1)


def _needed(words: set[str], containment: float) -> int:
    return math.ceil(containment * len(words) - 1e-9)


def matching_notices(blocks: DataFrame, notices: list[tuple[str, str]], frequency_order: list[str],
                     containment: float) -> DataFrame:
    """All pairs of a block and a notice of which it contains the wanted share.

    ``blocks`` has ``words``, the block's words that any notice uses, in
    ``frequency_order``. Adds ``label``, ``found`` (the shared words) and
    ``contained`` (their share of the notice).
    """
    rank = {word: i for i, word in enumerate(frequency_order)}
    index = []
    for label, notice in notices:
        ordered = sorted(set(_words(notice)), key=rank.__getitem__)
        needed = _needed(set(ordered), containment)
        index += [(word, at, needed, label, ordered) for at, word in enumerate(ordered[:len(ordered) - needed + 1])]
    index = blocks.sparkSession.createDataFrame(
        index, "word string, notice_at int, needed int, label string, notice array<string>")
    least = min(_needed(set(_words(notice)), containment) for _, notice in notices)
    n, size = F.size("words"), F.size("notice")
    # Length filter, then prefix filter: of all shared words, the rarest stands in both prefixes.
    probes = (blocks.filter(n >= least)
              .select("*", F.posexplode(F.slice("words", F.lit(1), n - least + 1)).alias("at", "word")))
    met = (probes.join(F.broadcast(index), "word")
           .filter((n >= F.col("needed")) & (F.col("at") <= n - F.col("needed")))
           .filter(F.least(n - F.col("at"), size - F.col("notice_at")) >= F.col("needed"))
           .withColumn("found", F.array_intersect("notice", "words"))
           # A pair can meet in several words of its prefixes; it counts at the first.
           .filter((F.size("found") >= F.col("needed")) & (F.col("found")[0] == F.col("word"))))
    return met.select(*blocks.columns, "label", "found", (F.size("found") / size).alias("contained"))


def _best_explained(matches: Column) -> Column:
    """Matches of one block without those whose words another match explains better.

    The words of a general notice also stand in its more specific variants, and most of a variant in the general one.
    """
    def explains(a: Column, b: Column) -> Column:
        more = (F.size(b["found"]) > F.size(a["found"])) | (b["contained"] > a["contained"])
        return (a["label"] != b["label"]) & (F.size(F.array_except(a["found"], b["found"])) == 0) & more

    return F.filter(matches, lambda a: ~F.exists(matches, lambda b: explains(a, b)))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licences it names.

    Returns ``doc_id, n_words, n_base`` (places of phrases), ``first_word,
    last_word`` (their smallest and largest start, null without one),
    ``base_labels`` (of phrases), ``labels`` (of phrases and notices) and
    ``score``: 1 where a phrase stands word for word, else the largest share
    of a notice found, 0 without any. A null text counts as empty and has no
    labels. Rows are judged one by one, repeated or without an id alike; other
    columns are ignored.

    Blocks are twice as long as the longest notice and start every such
    length, so a passage as long as a notice always lies within one.
    """
    vocabulary = sorted({word for _, notice in notices for word in _words(notice)})
    known = sorted({*vocabulary, *(word for phrase in phrases.values() for word in _words(phrase))})
    # Each step is worked out once per text, though the next ones refer to it many times.
    texts = staged(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("given")),
                   {"text": ascii_lower(F.coalesce("given", F.lit("")))}).drop("given")
    texts = staged(texts, {"n_words": _n_words(F.col("text")), "used": F.array_intersect(_strings(known), F.split("text", GAP))})
    places = {label: phrase_places(F.col("text"), F.col("n_words"), F.col("used"), phrase) for label, phrase in phrases.items()}
    enough = reduce(Column.__or__, [_contains(F.col("used"), _words(notice), _needed(set(_words(notice)), containment))
                                    for _, notice in notices])
    # Only texts that hold enough words of a notice anywhere are kept for the join.
    table = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", "used",
        F.array(*[F.struct(F.lit(label).alias("label"), n.alias("n"), first.alias("first"), last.alias("last"))
                  for label, (n, first, last) in places.items()]).alias("places"),
        F.when(enough, F.col("text")).alias("text")), "license-words")
    seen = {r["word"]: r["n"] for r in
            table.select(F.explode("used").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    frequency_order = sorted(vocabulary, key=lambda word: (seen.get(word, 0), word))

    step = max(len(_words(notice)) for _, notice in notices)
    words = F.filter(F.split("text", GAP), lambda w: w != "")
    starts = F.sequence(F.lit(0), F.greatest(F.size("all_words") - step - 1, F.lit(0)), F.lit(step))
    blocks = (table.filter("text is not null").select("row", words.alias("all_words"))
              .select("row", "all_words", F.explode(starts).alias("start"))
              .select("row", "start", F.array_intersect(_strings(frequency_order),
                                                        F.slice("all_words", F.col("start") + 1, 2 * step)).alias("words")))
    matches = matching_notices(blocks, notices, frequency_order, containment)
    per_block = matches.groupBy("row", "start").agg(F.collect_list(F.struct("label", "found", "contained")).alias("m"))
    found = (per_block.select("row", F.explode(_best_explained(F.col("m"))).alias("m"))
             .groupBy("row").agg(F.collect_set("m.label").alias("noticed"), F.max("m.contained").alias("contained")))

    judged = table.filter("text is not null").drop("text", "used").join(found, "row", "left").unionByName(
        table.filter("text is null").drop("text", "used").withColumns(
            {"noticed": F.lit(None).cast("array<string>"), "contained": F.lit(None).cast("double")}))
    standing = F.filter("places", lambda p: p["n"] > 0)
    base = F.transform(standing, lambda p: p["label"])
    every = F.array_distinct(F.concat(base, F.coalesce("noticed", F.array().cast("array<string>"))))
    return judged.select(
        "doc_id", "n_words", F.aggregate("places", F.lit(0).cast("long"), lambda total, p: total + p["n"]).alias("n_base"),
        F.array_min(standing["first"]).alias("first_word"), F.array_max(standing["last"]).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size(standing) > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"))
