"""Estimates, graph iterations, models and sinks, each against a brute-force
version computed in plain Python or DuckDB."""

from __future__ import annotations

import collections
import glob
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.functions.dates import month_from_characters
from contrail.operators.graph import connected_components, pagerank, shortest_legs
from contrail.operators.sketches import heavy_hitters
from contrail.plans import cotravel, models, traffic
from contrail.sources import sinks
from contrail.sources.tables import read_bookings, read_passengers


def test_heavy_hitters_guarantees(spark):
    rnd = random.Random(5)
    keys = [1000] * 3000 + [rnd.randint(1, 500) for _ in range(7000)] + [None] * 50
    df = spark.createDataFrame([(k,) for k in keys], "passengerId bigint").repartition(6)
    phi = 0.01
    got = {r[0]: r[1] for r in heavy_hitters(df, "passengerId", phi).collect()}
    counts = collections.Counter(k for k in keys if k is not None)
    n = sum(counts.values())
    for k, c in counts.items():
        if c > phi * n:
            assert k in got
        if c <= phi * n / 2:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= phi * n / 2


def test_quantiles_within_rank_error(spark, sf_medium):
    b = read_bookings(spark, sf_medium)
    sizes = sorted(r["n"] for r in cotravel.manifest_sizes(b).collect())
    f = len(sizes)
    for r in cotravel.approx_manifest_size_quantiles(b).collect():
        lo = max(0, math.floor((r["quantile"] - 0.01) * f) - 1)
        hi = min(f - 1, math.ceil((r["quantile"] + 0.01) * f))
        assert sizes[lo] <= r["passengers"] <= sizes[hi]


def test_sample_is_reproducible_and_proportional(spark, sf_medium):
    b = read_bookings(spark, sf_medium)
    one = traffic.sample_bookings_by_month(b, 0.01, seed=3)
    two = traffic.sample_bookings_by_month(b.repartition(5), 0.01, seed=3)
    assert sorted(r["seq"] for r in one.collect()) == sorted(r["seq"] for r in two.collect())
    per_month = {r[0]: r[1] for r in b.groupBy(month_from_characters("date")).count().collect()}
    kept = {r[0]: r[1] for r in one.groupBy(month_from_characters("date")).count().collect()}
    for m, n in per_month.items():
        assert abs(kept.get(m, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 7), (7, 8), (8, 6), (10, 11), (11, 12), (12, 13), (13, 14)]
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r[0]: r[1] for r in connected_components(df, "a", "b").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = collections.defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    assert got == expected


def test_pagerank_makes_its_edges_once(spark):
    made = spark.sparkContext.accumulator(0)

    def edges(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    df = spark.createDataFrame([(1, 2, 5.0), (2, 3, 4.0), (1, 3, 6.0)], "a bigint, b bigint, w double")
    pagerank(df.mapInArrow(edges, df.schema), "a", "b", "w")
    assert made.value == 3


def test_pagerank_matches_linear_solve(spark):
    edges = [(1, 2, 5.0), (2, 3, 4.0), (1, 3, 6.0), (4, 5, 7.0), (3, 6, 4.0)]
    df = spark.createDataFrame(edges, "a bigint, b bigint, w double")
    got = {r[0]: r[1] for r in pagerank(df, "a", "b", "w").collect()}
    nodes = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    p = w / w.sum(axis=1, keepdims=True)
    n, d = len(nodes), 0.85
    exact = np.linalg.solve(np.eye(n) - d * p.T, np.full(n, (1 - d) / n))
    for node, i in idx.items():
        assert abs(got[node] - exact[i]) <= 1e-4 * exact[i]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_shortest_legs_match_bfs(spark):
    edges = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "F"), ("A", "A")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {(r[0], r[1]): r[2] for r in shortest_legs(df, "a", "b").collect()}
    adj = collections.defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
    expected = {}
    for s in list(adj):
        dist, frontier = {s: 0}, [s]
        while frontier:
            nxt = []
            for u in frontier:
                for v in adj[u]:
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        nxt.append(v)
            frontier = nxt
        expected.update({(s, t): k for t, k in dist.items() if t != s})
    assert got == expected


def test_forecast_extends_a_linear_series(spark):
    rows, seq = [], 0
    for m in range(1, 13):
        for _ in range(2 * m + 3):
            seq += 1
            rows.append((1, seq, "UK", "FR", f"2018-{m:02d}-10", seq))
    df = spark.createDataFrame(rows, "passengerId bigint, flightId bigint, from string, to string, date string, seq bigint")
    r = models.booking_volume_forecast(df).collect()[0]
    assert (r["year"], r["month"]) == (2019, 1)
    assert r["forecast"] == pytest.approx(2 * 13 + 3)


def test_segments_cover_every_flying_passenger(spark, sf_small):
    b, p = read_bookings(spark, sf_small), read_passengers(spark, sf_small)
    seg = models.passenger_segments(b, p)
    flying = b.where(F.col("passengerId").isNotNull()).select("passengerId").distinct().count()
    assert seg.count() == flying
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_sinks_round_trip(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, 10), (2, 5)], "passengerId bigint, longestRun int")
    sinks.write_report(df, os.path.join(out, "report"), ["Passenger ID", "Longest Run"], [F.desc("longestRun")])
    files = glob.glob(os.path.join(out, "report", "part-*"))
    assert len(files) == 1
    assert open(files[0]).read().splitlines() == ["Passenger ID, Longest Run", "1, 10", "2, 5"]
    sinks.write_csv_single(df, os.path.join(out, "single"), ["Passenger 1 ID", "Number of flights together"])
    back = spark.read.option("header", True).csv(os.path.join(out, "single"))
    assert back.columns == ["Passenger 1 ID", "Number of flights together"]
    assert sorted(tuple(r) for r in back.collect()) == [("1", "10"), ("2", "5")]
    assert len(glob.glob(os.path.join(out, "single", "part-*"))) == 1
