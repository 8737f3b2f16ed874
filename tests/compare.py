"""Compare a Spark result with rows from DuckDB, as multisets, floats with a tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

INPUT_TABLES = ["tweet_log", "scored_tweet_log", "quote_log", "quote_polls", "index_documents",
                "consumer_offsets", "watchlist"]


def duck_rows(tables_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, v) for v in row)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    if len(got) != len(want):
        return False, f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""
