"""Distributed graph iterations over edge DataFrames.

* ``connected_components``: contraction. Each round puts all nodes in a random
  order and merges each into the first of itself and its neighbours. What is left
  is a graph that shrinks by a constant share a round, until no edge remains.
* ``pagerank``: conjugate gradients on the symmetrised PageRank system of a
  weighted undirected graph.
* ``shortest_legs``: breadth-first expansion from every node at once; each
  round extends only the pairs first reached in the round before.

Each round is one or two joins keyed by node id; adaptive execution splits a
hub node's edges across tasks when its partition is skewed.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.lineage import RoundKeeper, written


def undirected(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Edges in both directions as ``(src, dst)``, self-loops removed."""
    e = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).where(
        F.col("src") != F.col("dst")
    ).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)``: the smallest node id of each node's component,
    for every node on at least one edge."""
    # Both directions read the edges: make them once.
    left = written(undirected(written(edges.select(a, b), "edges"), a, b), "edges")
    merged = []
    while not left.isEmpty():
        # A new order in each round keeps long chains from merging link by link.
        order = F.xxhash64(F.lit(len(merged)), "dst")
        own = F.struct(F.xxhash64(F.lit(len(merged)), "src").alias("order"), F.col("src").alias("dst"))
        nearest = F.min(F.struct(order.alias("order"), "dst"))
        into = written(left.groupBy("src").agg(nearest.alias("to")).select("src", F.least("to", own)["dst"].alias("into")), "merged")
        merged.append(into)
        ends = left.join(into, "src").select(F.col("into").alias("a"), "dst")
        ends = ends.join(into.select(F.col("src").alias("dst"), F.col("into").alias("b")), "dst")
        left = written(ends.where("a != b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct(), "edges")
    if not merged:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    labels = merged.pop().toDF("node", "label")
    while merged:
        later = labels.select(F.col("node").alias("into"), "label")
        labels = merged.pop().join(later, "into", "left").select(F.col("src").alias("node"), F.coalesce("label", "into").alias("label"))
    labels = written(labels, "labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")


def pagerank(
    edges: DataFrame,
    a: str,
    b: str,
    weight: str,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 200,
    cut_every: int = 1,
) -> DataFrame:
    """``(node, rank)`` on an undirected weighted graph with no isolated
    nodes: rank(v) = (1 - d) / N + d * sum_u rank(u) * w(u, v) / W(u).

    The ranks solve (I - d W D^-1) r = (1 - d) / N, D = diag(W). With
    r = D^1/2 y the system becomes (I - d D^-1/2 W D^-1/2) y = D^-1/2 b, which
    is symmetric positive definite with condition number at most
    (1 + d) / (1 - d), so conjugate gradients converge in a few dozen rounds
    (power iteration needs over a hundred for the same accuracy). Each round
    is one join of the edges with the residual and one aggregation by node
    (the single-reduction form of conjugate gradients), persisted, and every
    ``cut_every`` rounds written to the checkpoint folder; the two dot
    products of a round are read on the driver in one aggregation. Iteration
    stops when the residual norm falls below ``tol`` times the right-hand
    side's; if it has not after ``max_rounds``, an error is raised.
    """
    spark = edges.sparkSession
    keeper = RoundKeeper(spark)
    # Both directions, degrees and weights read the edges: make them once.
    e = keeper.keep(edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), F.col(weight).cast("double").alias("w")))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")).groupBy(
        "src", "dst"
    ).agg(F.sum("w").alias("w"))
    degree = keeper.keep(both.groupBy("src").agg(F.sum("w").alias("deg")).withColumnRenamed("src", "node"))
    n = degree.count()
    if n == 0:
        return degree.select("node", F.lit(0.0).alias("rank"))
    ds = degree.select(F.col("node").alias("src"), F.col("deg").alias("ds"))
    dd = degree.select(F.col("node").alias("dst"), F.col("deg").alias("dd"))
    # Symmetric normalised weights s(u, v) = w / sqrt(W(u) W(v)).
    sym = keeper.keep(
        both.join(ds, "src").join(dd, "dst").select("src", "dst", (F.col("w") / F.sqrt(F.col("ds") * F.col("dd"))).alias("s"))
    )
    base = (1.0 - damping) / n

    def with_product(state: DataFrame, col: str, cut: bool) -> DataFrame:
        """``state`` with ``s = A col`` (A = I - d S) added, materialised."""
        sv = sym.join(state.select(F.col("node").alias("src"), F.col(col).alias("v")), "src").groupBy("dst").agg(
            F.sum(F.col("s") * F.col("v")).alias("sv")
        )
        return keeper.keep(
            state.join(sv.withColumnRenamed("dst", "node"), "node", "left").withColumn(
                "s", F.col(col) - F.lit(damping) * F.coalesce(F.col("sv"), F.lit(0.0))
            ).drop("sv"),
            cut=cut,
        )

    # Start from x0 = c = D^-1/2 b; residual r0 = c - A c.
    c = F.lit(base) / F.sqrt(F.col("deg"))
    state = with_product(degree.select("node", "deg", c.alias("x")), "x", True)
    state = state.select("node", "deg", "x", (c - F.col("s")).alias("r"))
    c_norm = math.sqrt(degree.agg(F.sum((F.lit(base) ** 2) / F.col("deg"))).first()[0])
    # Conjugate gradients in the single-reduction form (Chronopoulos-Gear):
    # per round one product s = A r and one aggregation for (r.r, r.s).
    state = state.withColumn("p", F.lit(0.0)).withColumn("q", F.lit(0.0))
    gamma_old = alpha_old = None
    for k in range(1, max_rounds + 1):
        with_s = with_product(state, "r", k % cut_every == 0)
        gamma, delta = with_s.agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * F.col("s"))).first()
        if math.sqrt(gamma) <= tol * c_norm:
            state = with_s
            break
        if k == max_rounds or not delta or delta <= 0.0:
            raise ArithmeticError(f"PageRank did not converge in {k} rounds: residual {math.sqrt(gamma) / c_norm:.1e}")
        if gamma_old is None:
            beta, alpha = 0.0, gamma / delta
        else:
            beta = gamma / gamma_old
            alpha = gamma / (delta - beta * gamma / alpha_old)
        gamma_old, alpha_old = gamma, alpha
        p_new = F.col("r") + F.lit(beta) * F.col("p")
        q_new = F.col("s") + F.lit(beta) * F.col("q")
        state = with_s.select(
            "node",
            "deg",
            (F.col("x") + F.lit(alpha) * p_new).alias("x"),
            (F.col("r") - F.lit(alpha) * q_new).alias("r"),
            p_new.alias("p"),
            q_new.alias("q"),
        )
    return state.select("node", (F.col("x") * F.sqrt(F.col("deg"))).alias("rank"))


def shortest_legs(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(origin, destination, legs)``: fewest directed edges from origin to
    each other node it reaches."""
    spark = edges.sparkSession
    keeper = RoundKeeper(spark)
    e = keeper.keep(
        edges.select(F.col(a).alias("src"), F.col(b).alias("dst")).where(F.col("src") != F.col("dst")).distinct()
    )
    reached = keeper.keep(
        e.select(F.col("src").alias("origin"), F.col("dst").alias("destination"), F.lit(1).alias("legs"))
    )
    frontier = reached
    for step in count(2):
        nxt = (
            frontier.join(e, frontier["destination"] == e["src"])
            .select("origin", F.col("dst").alias("destination"))
            .where(F.col("origin") != F.col("destination"))
            .distinct()
            .join(reached.select("origin", "destination"), ["origin", "destination"], "left_anti")
            .withColumn("legs", F.lit(step))
        )
        nxt = keeper.keep(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = keeper.keep(reached.unionByName(nxt))
        frontier = nxt
    return reached
