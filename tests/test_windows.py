"""Sliding windows and pane-based moving averages against a brute-force count."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators.windows import SlidingWindows, assign_windows, moving_average

SPECS = [(5, 1), (15, 1), (1, 1), (10, 5), (6, 4), (3, 2)]


def brute_force(rows, length, slide):
    """Per (key, window_start): (mean, timestamp of largest order, n), windows by definition."""
    acc = defaultdict(list)
    for key, t, v, order in rows:
        s = (t // (60 * slide)) * 60 * slide
        while s + 60 * length > t:
            acc[(key, s)].append((order, t, v))
            s -= 60 * slide
    out = {}
    for (key, s), items in acc.items():
        last = max(items)[1]
        out[(key, s)] = (sum(v for _, _, v in items) / len(items), last, len(items))
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", "HOT"]), st.integers(-400, 4000),
              st.integers(1, 400).map(lambda x: x / 4.0)),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, spec=st.sampled_from(SPECS))
def test_moving_average_matches_brute_force(spark, rows, spec):
    length, slide = spec
    data = [(k, t, v, i) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "symbol string, t bigint, price double, seq bigint")
    got = moving_average(df, SlidingWindows(length, slide), "symbol", "t", "price", "seq", "price").collect()
    want = brute_force(data, length, slide)
    assert {(r.symbol, r.window_start) for r in got} == set(want)
    for r in got:
        mean, last, n = want[(r.symbol, r.window_start)]
        assert r.window_end == r.window_start + 60 * length
        assert abs(r.price - mean) < 1e-9 and r.timestamp == last and r.n == n


def test_each_value_lies_in_length_over_slide_windows(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate([0, 59, 60, 61, 899, -1, -61, 123456])],
                               "id int, t bigint")
    for length, slide in [(5, 1), (15, 1), (1, 1), (10, 5)]:
        out = assign_windows(df, SlidingWindows(length, slide), "t")
        counts = {r.id: r["count"] for r in out.groupBy("id").count().collect()}
        assert set(counts.values()) == {length // slide}
        bad = out.where("NOT (window_start <= t AND t < window_end) OR pmod(window_start, {0}) != 0"
                        .format(60 * slide)).count()
        assert bad == 0


def test_slide_longer_than_length_is_refused():
    try:
        SlidingWindows(1, 5)
    except ValueError:
        return
    raise AssertionError("expected ValueError")


def test_repartitioning_changes_nothing(spark):
    data = [(["A", "B", "HOT", "HOT", "HOT"][i % 5], (i * 37) % 2000, float(i % 13), i) for i in range(300)]
    df = spark.createDataFrame(data, "symbol string, t bigint, price double, seq bigint")
    spec = SlidingWindows(15, 1)

    def run(frame):
        out = moving_average(frame, spec, "symbol", "t", "price", "seq", "price")
        return sorted((r.symbol, r.window_start, round(r.price, 9), r.timestamp, r.n) for r in out.collect())

    assert run(df) == run(df.repartition(7)) == run(df.repartition(3, "symbol"))
