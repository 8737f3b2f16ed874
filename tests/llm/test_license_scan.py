"""The licence scan against a plain search over the same texts."""

from __future__ import annotations

import math
import re

import pytest

from marketlens.llm import license_scan as L

WORD = re.compile(L.WORD)
COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

# Texts made up for the test, some with licence sentences as people write them.
TEXTS = [
    None, "", " \n", "no licence here", "Under the MIT License", "xunder the mit license", "under the mit licensed",
    "Ünder the mit license", "a b under   THE\nMIT-license, under the mit license.", "CC BY-NC 4.0 and cc by nc cc by nc",
    "Licensed under the Apache License, Version 2.0 (the \"License\")", "apache license version 20", "apache license version 2é",
    "This work is licensed under the GNU General Public License, version 3.",
    "It comes under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "It comes under the terms of the GNU General Public License\nas published by the Free Software Foundation",
    "word " * 5_000 + "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
    "that following conditions are met" + " word" * 5_000,
    "Redistribution and use in " + "filler " * 90 + "source and binary forms",
]


def plain_places(words):
    places = []
    for label, phrase in L.PHRASES.items():
        wanted = phrase.split()
        places += [(label, i) for i in range(len(words)) if words[i:i + len(wanted)] == wanted]
    return places


def plain_labels(words):
    """Notices contained in any block, without those that another one explains better."""
    notices = [(label, frozenset(WORD.findall(n.lower()))) for label, n in L.NOTICES]
    step, labels, best = max(len(WORD.findall(n.lower())) for _, n in L.NOTICES), set(), 0.0
    for start in range(0, max(len(words) - step, 1), step):
        block = set(words[start:start + 2 * step])
        hits = [(label, n & block, len(n & block) / len(n)) for label, n in notices
                if len(n & block) >= math.ceil(L.CONTAINMENT * len(n) - 1e-9)]
        for label, found, share in hits:
            if not any(other != label and found <= more and (len(more) > len(found) or s > share) for other, more, s in hits):
                labels.add(label)
                best = max(best, share)
    return labels, best


def test_scan_equals_a_plain_search(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "x", 1), (None, TEXTS[4], "x", 1)]
    got = L.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string, start int"))
    assert got.columns == COLUMNS
    expected = []
    for i, text, *_ in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        places, (labels, best) = plain_places(words), plain_labels(words)
        base, starts = {label for label, _ in places}, [at for _, at in places]
        expected.append((i, len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if places else best))
    order = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(expected, key=order)


@pytest.mark.parametrize("text, labels", [
    (TEXTS[13], "gpl"), (TEXTS[14], "lgpl"), (TEXTS[15], "gpl"), (TEXTS[16], "bsd"), (TEXTS[17], ""), (TEXTS[10], "apache-2")])
def test_reworded_and_wrapped_notices(spark, text, labels):
    assert L.scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()["labels"] == labels


def test_no_documents(spark, no_docs):
    assert L.scan_licenses(no_docs).collect() == []


def test_texts_are_prepared_once(spark, monkeypatch):
    """Lower-casing and splitting a text for every phrase and notice anew would take most of the time."""
    plans, store = [], L.stored

    def watched(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(L, "stored", watched)
    L.scan_licenses(spark.createDataFrame([(1, "Under the MIT License")], "doc_id long, text string"))
    assert plans[0].count("translate(") == 1
