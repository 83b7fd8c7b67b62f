"""Distributed operators checked against small brute-force computations in plain Python."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlake.operators import approx, clickstream, graph, ordering, quality

EVENT_DDL = "event_id long, customer_id long, event_timestamp string, page_url string, device_type string"
BASE = dt.datetime(2024, 1, 1)


def _brute_sessions(rows):
    """Plain-Python sessionization: sort, compare gaps, number sessions globally."""
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    out, last, sid = [], {}, 0
    for eid, cust, ts, page in ordered:
        prev = last.get(cust)
        new = prev is None or ts - prev > dt.timedelta(minutes=30)
        sid += int(new)
        out.append((eid, cust, ts, None if prev is None else ts - prev, new, sid))
        last[cust] = ts
    return out


event_rows = st.lists(
    st.tuples(st.integers(1, 40), st.sampled_from([1, 2, 3, 7]),
              st.integers(0, 6 * 3600 * 1000) .map(lambda ms: BASE + dt.timedelta(milliseconds=ms * 7))),
    min_size=0, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(event_rows)
def test_sessionize_matches_brute_force(spark, rows):
    # copies of an event (same id) must be exact copies, as in a redelivered clickstream
    by_id = {}
    for eid, cust, ts in rows:
        by_id.setdefault(eid, (cust, ts))
    data = [(eid, *by_id[eid]) for eid, _, _ in rows]
    df = spark.createDataFrame([(e, c, t.strftime("%Y-%m-%d %H:%M:%S.%f"), f"/p{e % 3}", "mobile")
                                for e, c, t in data], EVENT_DDL)
    got = [(r.event_id, r.customer_id, r.event_timestamp, r.time_diff, r.new_session, r.session_id)
           for r in clickstream.sessionize(quality.clean_web_events(df)).collect()]
    want = _brute_sessions([(e, c, t, None) for e, c, t in data])
    # exact copies are interchangeable: compare as multisets of (id, ts, diff-or-zero, session)
    norm = lambda rows_: sorted((r[0], r[1], r[2], r[5]) for r in rows_)
    assert norm(got) == norm(want)
    assert sorted(r[3] for r in got if r[3] is not None) == sorted(r[3] for r in want if r[3] is not None)
    count = clickstream.session_count(quality.clean_web_events(df)).first().total_sessions
    assert count == (want[-1][5] if want else 0)


def test_hot_customer_sessions_and_sizes(spark):
    rnd = random.Random(5)
    rows, eid = [], 0
    for cust, n in ((1, 3000), (2, 40), (3, 5)):
        t = BASE
        for _ in range(n):
            t += dt.timedelta(seconds=rnd.choice([5, 60, 900, 1800, 1801, 7200]))
            eid += 1
            rows.append((eid, cust, t, None))
    df = spark.createDataFrame([(e, c, t.strftime("%Y-%m-%d %H:%M:%S"), "/x", "desktop") for e, c, t, _ in rows],
                               EVENT_DDL)
    clean = quality.clean_web_events(df)
    want = _brute_sessions(rows)
    sizes = {}
    for r in want:
        sizes[r[5]] = sizes.get(r[5], 0) + 1
    got = {r.session_id: r.events for r in clickstream.events_per_session(clean).collect()}
    assert got == sizes
    bounce = clickstream.bounce_rate(clean).first()
    assert bounce.total_sessions == len(sizes)
    assert bounce.bounced_sessions == sum(1 for v in sizes.values() if v == 1)


def test_running_offsets_equal_cumulative_sums(spark):
    rnd = random.Random(3)
    values = [(i * 3, rnd.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(values, "k long, w long")
    got = {r.k: r.offset for r in ordering.running_offsets(df, [F.col("k").asc()], "w").collect()}
    acc, want = 0, {}
    for k, w in values:
        want[k] = acc
        acc += w
    assert got == want


def test_page_rank_matches_dense_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("c", "d", 1), ("a", "a", 1), ("e", "a", 4)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.page: r.rank for r in graph.page_rank(df).collect()}
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[s], idx[d]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                spread += r[i] * m[i] / out[i]
        lost = sum(r[i] for i in range(n) if out[i] == 0)
        r = 0.15 / n + 0.85 * (spread + lost / n)
    for p in nodes:
        assert got[p] == pytest.approx(r[idx[p]], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0)


def test_heavy_hitters_are_exact_above_threshold(spark):
    rnd = random.Random(11)
    items = [f"/hot{i}" for i in range(5) for _ in range(300 + 40 * i)]
    items += [f"/tail{rnd.randint(0, 3000)}" for _ in range(6000)] + [None] * 50
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "page_url string").repartition(6)
    got = {r.page_url: r.visits_estimate for r in approx.heavy_hitters(df, "page_url", 0.01).collect()}
    present = [x for x in items if x is not None]
    counts = {}
    for x in present:
        counts[x] = counts.get(x, 0) + 1
    want = {k: float(v) for k, v in counts.items() if v >= 0.01 * len(present)}
    assert got == want


def test_quantiles_and_distinct_estimates_within_bounds(spark):
    rnd = random.Random(2)
    values = [rnd.random() * 100 for _ in range(20000)]
    df = spark.createDataFrame([(v, i % 37 if i < 10000 else i) for i, v in enumerate(values)], "x double, g long")
    ordered = sorted(values)
    for r in approx.approx_quantiles(df, "x").collect():
        rank = ordered.index(r.x)
        assert abs(rank - r.quantile * len(values)) <= 0.001 * len(values) + 1
    small = df.where("g < 37").withColumn("day", F.lit(1))
    est = approx.approx_distinct_per_group(small, "day", "g").first().estimate
    assert est == 37.0
    big = df.withColumn("day", F.lit(1))
    est_big = approx.approx_distinct_per_group(big, "day", "g").first().estimate
    assert abs(est_big - 10037) <= 0.05 * 10037
