"""Documents that the corpus tests share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, size string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, ties, copies, a very long text and columns named like results."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, long_text = prose(60), prose(9_000)
    base = prose(80).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(5, 75, 10)]
    texts = [None, "", " \n\t", "one", "one", "Two Words", "123 !!", long_text, long_text, "é" * 300, "x" * 5_000,
             passage + " " + prose(30), prose(30) + " " + passage, *near, " ".join(base), *(prose(40) for _ in range(30))]
    rows = [(i, t, None if i % 7 == 0 else "en" if i % 2 else "fr", None if i % 5 == 0 else f"s{i % 3}", None, False, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
