"""The distributed prefix maximum equals a sequential scan in arrival order."""

from __future__ import annotations

import random

from marketlens.operators.lateness import prior_maximum


def test_prior_maximum_matches_scan(spark):
    rng = random.Random(7)
    data = [(rng.randrange(0, 300), rng.randrange(-1000, 1000)) for _ in range(400)]
    df = spark.createDataFrame(data, "seq bigint, t bigint")
    for chunks, carried in [(1, None), (5, None), (16, 500), (64, None)]:
        got = prior_maximum(df, "seq", "t", "prior", carried=carried, chunks=chunks).collect()
        for row in got:
            earlier = [t for s, t in data if s < row.seq]
            if carried is not None:
                earlier.append(carried)
            assert row.prior == (max(earlier) if earlier else None), (chunks, row)
