"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from marketlens.llm import lexical_search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, items, k):
    terms = lambda text: TERM.findall((text or "").translate(UPPER))
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n = sum(1 for _, c in counted if c)
    length = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    wanted = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(terms(text))
    out = []
    for item, query in wanted.items():
        scored = []
        for i, c in counted:
            m = 100 - 90 + (90 * sum(c.values()) * n) // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
                        for t in query if c[t])
            if score:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def made_up_texts():
    rng = random.Random(2)
    words = [["".join(rng.choice(letters) for _ in range(rng.randint(1, 3))) for _ in range(150)] for letters in ("abcdeÉ", "VWXYZé9")]
    prose = lambda n: " ".join(rng.choice(rng.choice(words) if rng.random() < .1 else words[n % 2]) for _ in range(n))
    docs = [(i, prose(rng.randint(1, 120))) for i in range(700)]
    docs += [(i, docs[3][1]) for i in range(700, 800)] + [docs[5], docs[5], (None, docs[3][1]), (None, docs[9][1])]
    docs += [(900, None), (901, ""), (902, "-- !"), (903, prose(9_000)), (904, "\x00a\x7fb_c")]
    items = [(i, prose(20)) for i in range(60)] + [(60, docs[3][1]), (61, None), (62, "?"), (63, "unseenterm"), (5, "a b c"), (None, "c9")]
    return docs, items


@pytest.mark.parametrize("at_once, first_docs", [(20_000, 20_000), (25, 100)])
def test_equals_scoring_every_document(spark, monkeypatch, at_once, first_docs):
    monkeypatch.setattr(S, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(S, "FIRST_DOCS", first_docs)
    docs, items = made_up_texts()
    got = S.best_documents(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5),
                           spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, rank string"))
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(docs, items, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert S.best_documents(docs.limit(0), items).collect() == []
    assert S.best_documents(docs, items.limit(0)).collect() == []
    assert S.best_documents(docs, items.withColumn("text", items.text.substr(9, 1))).collect() == []
    assert [r["doc_id"] for r in S.best_documents(docs, items).collect()] == [1]
