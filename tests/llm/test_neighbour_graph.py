"""Nearest neighbours on a graph against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm import neighbour_graph as graph
from contrail.llm.tables import whole_groups


def test_finds_nearly_all_neighbours_of_scattered_vectors(spark, monkeypatch):
    # Small blocks and samples, so that most links have to come from neighbours' neighbours.
    monkeypatch.setattr(graph, "BLOCK", 64)
    r = np.random.default_rng(5)
    v = r.normal(size=(2000, 16)) * r.uniform(0.5, 2, size=(2000, 1))
    v[1990:] = v[7]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, []), (None, [9.0] * 16)]
    rows = [(i, [float(x) for x in vector], "mine") for i, vector in enumerate(v)] + [(i, e, "mine") for i, e in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = graph.nearest_products(table, table.where("vec_id % 20 == 0"), k=10, beam=100).collect()
    hits = 0
    for q in range(0, 2000, 20):
        score = v @ v[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(2000), -score))[:10].tolist()
        mine = sorted((x for x in found if x["query_id"] == q), key=lambda x: x["rank"])
        assert [x["rank"] for x in mine] == list(range(1, 11))
        assert np.allclose([x["score"] for x in mine], [score[x["vec_id"]] for x in mine])
        assert mine == sorted(mine, key=lambda x: (-x["score"], x["vec_id"]))
        hits += len({x["vec_id"] for x in mine} & set(best))
    assert hits >= 950 and len(found) == 1000


def test_few_vectors_copies_and_no_rows(spark):
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(40, [1.0]), (40, [1.0]), (41, [-3.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = graph.nearest_products(table, table.where("vec_id in (3, 41)"), k=5).collect()
    assert sorted((x["query_id"], x["rank"], x["vec_id"], x["score"]) for x in found) == [
        *[(3, i + 1, n, 5.0) for i, n in enumerate((0, 1, 2, 4, 5))],
        *[(41, i + 1, i, -3.0) for i in range(5)],
    ]
    assert graph.nearest_products(table.limit(0), table.limit(0)).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 10])
def test_groups_stay_whole(size):
    values = [1, 1, 1, 2, 3, 3, 3, 3, 3, 4]
    batches = [pa.record_batch({"x": values[i : i + size]}) for i in range(0, 10, size)]
    parts = [t["x"].to_pylist() for t in whole_groups(iter([*batches, batches[0].slice(0, 0)]), "x")]
    assert sum(parts, []) == values and all(a[-1] != b[0] for a, b in zip(parts, parts[1:]))
