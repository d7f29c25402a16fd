"""Approximate nearest neighbours by inner product, on a neighbour graph.

``neighbour_graph`` links every vector to its nearest ones by NN-descent:

1. vectors are sorted by the order in which they are near to a few pivots. Blocks of
   neighbours in that order are compared with each other, for several sets of pivots;
2. then, round by round, every vector brings the two sides of its links together, as
   neighbours of neighbours are often neighbours. Pairs that have met are not compared
   again, and each vector compares a bounded sample of its links a round; the others
   follow in later rounds. It ends when few links are still new.

``nearest_products`` searches that graph for any number of queries at once: each
starts at its neighbours in the sorted order of step 1, and in every round follows the
links of the best vectors it has found but not yet left, until none of its ``beam`` best
is left. What it found is scored again in double precision.

Vectors are compared as 8-bit whole numbers on the way. One more component,
sqrt(m - |x|^2) with m the largest squared length, puts them all on a sphere, where
near vectors are those with high products. Equal vectors are one node, so copies crowd
nothing out. All vectors are indexed. Links are kept in tables, none on the driver; only
``PIVOTS`` vectors reach it.

Vectors that are null, zero or hold a null or non-finite component take no part.
Shorter vectors count as if filled up with zeros. Rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tables import read_table, whole_groups
from contrail.llm.vectors import usable
from contrail.operators.lineage import written

PIVOTS, PASSES = 256, 4
BLOCK = 1024
LINKS = 32
SAMPLE = 16
# Links a round opens for each query.
STEPS = 48


def _product(x: str, y: str):
    terms = F.zip_with(x, y, lambda a, b: F.coalesce(a.cast("double") * b.cast("double"), F.lit(0.0)))
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def _unpacked(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The vectors of the columns ``code`` and ``scale``."""
    codes = np.frombuffer(b"".join(table.column("code").to_pylist()), np.int8).reshape(table.num_rows, -1)
    return codes * table.column("scale").to_numpy()[:, None]


class Packing:
    """Vectors on the sphere, as 8-bit numbers and a scale."""

    def __init__(self, width: int, largest: float):
        self.width, self.largest = width, largest

    def sphere(self, lists: list, lifted: bool) -> np.ndarray:
        out = np.zeros((len(lists), self.width + 1))
        for row, values in zip(out, lists):
            row[: len(values)] = values
        if lifted:
            out[:, -1] = np.sqrt(np.maximum(self.largest - (out**2).sum(axis=1), 0))
        return out

    def __call__(self, vectors: np.ndarray) -> tuple[pa.Array, pa.Array]:
        scale = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scale[:, None]).astype(np.int8)
        return pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale.astype(np.float32))


def packed(nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """``(id, asks, code, scale, orders)`` for all rows of both tables, ``(id, v)``;
    ``orders`` holds one number a pass, whose neighbours are near to the same pivots."""
    squared = _product("v", "v")
    width, largest = nodes.union(queries).agg(F.max(F.size("v")), F.max(squared)).first()
    packing = Packing(width or 0, largest or 0.0)
    chosen = nodes.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("v").toArrow()["v"].to_pylist()
    pivots = packing.sphere(chosen, True)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            vectors = packing.sphere(batch.column("v").to_pylist(), True)
            order = []
            for i in range(PASSES):
                mine = pivots[i::PASSES]
                near = np.argsort(-(vectors @ mine.T), axis=1, kind="stable")[:, :3]
                order.append(near @ (len(pivots) + 1) ** np.arange(near.shape[1] - 1, -1, -1))
            vectors[asks, -1] = 0
            orders = pa.array(list(np.stack(order, axis=1)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("asks"), *packing(vectors), orders], ["id", "asks", "code", "scale", "orders"]
            )

    both = nodes.select("id", "v", F.lit(False).alias("asks")).union(queries.select("id", "v", F.lit(True)))
    return written(both.mapInArrow(pack, "id long, asks boolean, code binary, scale float, orders array<long>"), "packed-vectors")


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest finite scores of each row."""
    k = min(k, scores.shape[1])
    columns = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    rows = np.repeat(np.arange(len(scores)), k)
    columns = columns.ravel()
    finite = np.isfinite(scores[rows, columns])
    return rows[finite], columns[finite]


def block_neighbours(points: DataFrame, k: int) -> DataFrame:
    """``(id, asks, other, score)``: the best nodes for every row of ``points`` among its
    neighbours in the order of each set of pivots."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        waiting = 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(rest)
            vectors, asks = _unpacked(table), table["asks"].to_numpy()
            ids = table["id"].to_numpy()
            scores = vectors @ vectors.T
            scores[:, asks] = -np.inf
            scores[np.arange(len(ids)), np.arange(len(ids))] = -np.inf
            a, b = _best(scores, k)
            columns = [ids[a], asks[a], ids[b], scores[a, b].astype(np.float32)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "asks", "other", "score"])

        for batch in batches:
            while len(batch):
                part = batch.slice(0, BLOCK - waiting)
                rest.append(part)
                waiting += len(part)
                batch = batch.slice(len(part))
                if waiting == BLOCK:
                    yield block()
                    rest, waiting = [], 0
        if rest:
            yield block()

    placed = points.select("id", "asks", "code", "scale", F.posexplode("orders").alias("turn", "place"))
    order = ["turn", "place", F.xxhash64("id")]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "id long, asks boolean, other long, score float")


def _longest(links: DataFrame, k: int) -> DataFrame:
    """The ``k`` best links of every node."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "other"))
    return links.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that their common neighbour brings together, where one side gains."""
    for table in whole_groups(batches, "centre"):
        centre, ids, fresh, bar = (table[c].to_numpy() for c in ("centre", "member", "fresh", "bar"))
        vectors = _unpacked(table)
        edges = np.flatnonzero(np.append(True, centre[1:] != centre[:-1])).tolist()
        out = []
        for i, j in zip(edges, [*edges[1:], len(ids)]):
            scores = vectors[i:j] @ vectors[i:j].T
            new = fresh[i:j]
            gains = (scores > bar[i:j, None]) & (new[:, None] | new) & (ids[i:j, None] != ids[i:j])
            a, b = _best(np.where(gains, scores, -np.inf), SAMPLE)
            out.append((ids[i:j][a], ids[i:j][b], scores[a, b]))
        node, other, score = (np.concatenate(x) for x in zip(*out))
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(score.astype(np.float32))], ["node", "other", "score"])


def neighbour_graph(points: DataFrame, first: DataFrame, k: int = LINKS, least_new: float = 0.05, rounds: int = 12) -> DataFrame:
    """``(node, other, score)``: about the ``k`` nearest others of every node. ``points``
    is ``(id, code, scale)``, ``first`` the links to begin with."""
    graph = written(_longest(first.groupBy("node", "other").agg(F.max("score").alias("score")), k).withColumn("fresh", F.lit(True)), "links")
    total = graph.count()
    for turn in range(rounds):

        def sampled(centre: str) -> DataFrame:
            rank = F.row_number().over(Window.partitionBy(centre, "fresh").orderBy(F.xxhash64("node", "other", F.lit(turn))))
            return graph.select("node", "other", "fresh", rank.alias("rank")).where(F.col("rank") <= SAMPLE)

        onward = written(sampled("node").drop("rank"), "opened-links")
        members = (
            onward.select(F.col("node").alias("centre"), F.col("other").alias("member"), "fresh")
            .union(sampled("other").select(F.col("other").alias("centre"), F.col("node").alias("member"), "fresh"))
            .groupBy("centre", "member")
            .agg(F.max("fresh").alias("fresh"))
        )
        bars = graph.groupBy(F.col("node").alias("id")).agg(
            F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(float("-inf"))).cast("float").alias("bar")
        )
        known = points.select("id", "code", "scale").join(bars, "id").withColumnRenamed("id", "member")
        proposed = (
            members.join(known, "member")
            .repartition("centre")
            .sortWithinPartitions("centre")
            .mapInArrow(_met, "node long, other long, score float")
        )
        # Links that were compared in this round are no longer new.
        compared = onward.where("fresh").select("node", "other", F.lit(True).alias("compared"))
        before = graph.join(compared, ["node", "other"], "left").select(
            "node", "other", "score", (F.col("fresh") & F.col("compared").isNull()).alias("fresh")
        )
        links = before.union(proposed.withColumn("fresh", F.lit(True))).groupBy("node", "other")
        graph = written(_longest(links.agg(F.max("score").alias("score"), F.min("fresh").alias("fresh")), k), "links")
        if graph.where("fresh").count() <= least_new * total:
            break
    return graph.select("node", "other", "score")


def with_linked_codes(graph: DataFrame, points: DataFrame, most: int = 2 * LINKS) -> DataFrame:
    """``(node, links)``: the nodes linked with each node, either way, with their packed
    vectors. Of very many links to one node, those to the nearest stay."""
    back = graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "score")
    codes = points.select(F.col("id").alias("other"), "code", "scale")
    both = _longest(graph.union(back).distinct(), most).join(codes, "other")
    return both.groupBy("node").agg(F.collect_list(F.struct("other", "code", "scale")).alias("links"))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each opened node leads its query to, if better than the query's bar."""
    kind = pa.list_(pa.struct([("score", pa.float32()), ("node", pa.int64())]))
    for batch in batches:
        out = []
        for vector, bar, links in zip(_unpacked(batch), batch.column("bar").to_numpy(), batch.column("links")):
            there = pa.RecordBatch.from_struct_array(links.values)
            scores = (_unpacked(there) @ vector).astype(np.float32)
            better = np.flatnonzero(scores > bar)
            nodes = there.column("other").to_numpy()[better]
            out.append([{"score": s, "node": n} for s, n in zip(scores[better].tolist(), nodes.tolist())])
        yield pa.RecordBatch.from_arrays([batch.column("query"), pa.array(out, kind)], ["query", "found"])


def beam_search(asked: DataFrame, starts: DataFrame, linked: DataFrame, beam: int) -> DataFrame:
    """``(query, nodes)``: the ``beam`` best nodes found for every query, best first.
    ``asked`` is ``(id, code, scale)``, ``starts`` ``(query, found)``, ``linked`` the graph."""
    lists = {"nodes": pa.int64(), "scores": pa.float32(), "open": pa.bool_()}

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for *known, found in zip(*(batch.column(c) for c in (*lists, "found"))):
                nodes, scores, unread = (x.values.to_numpy(zero_copy_only=False) for x in known)
                unread = unread & (np.cumsum(unread) > STEPS)
                if found.is_valid:
                    score, node = found.values.flatten()
                    nodes, scores = np.append(nodes, node), np.append(scores, score)
                    unread = np.append(unread, np.ones(len(node), bool))
                # Of equal nodes the first is the one already known.
                first = np.unique(nodes, return_index=True)[1]
                best = first[np.lexsort((nodes[first], -scores[first]))[:beam]]
                rows.append((nodes[best], scores[best], unread[best]))
            columns = [pa.array([row[i] for row in rows], pa.list_(kind)) for i, kind in enumerate(lists.values())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("query", "code", "scale")), *columns], ["query", "code", "scale", *lists])

    types = ("array<bigint>", "array<float>", "array<boolean>")
    state = asked.select(F.col("id").alias("query"), "code", "scale", *[F.array().cast(t).alias(n) for n, t in zip(lists, types)])
    found = starts
    while True:
        merged = state.join(found, "query", "left").mapInArrow(merge, state.schema)
        state = written(merged, "beams")
        unread = F.transform(F.filter(F.arrays_zip("nodes", "open"), lambda x: x["open"]), lambda x: x["nodes"])
        bar = F.when(F.size("scores") >= beam, F.element_at("scores", -1)).otherwise(F.lit(float("-inf"))).cast("float")
        opened = state.select("query", "code", "scale", bar.alias("bar"), F.explode(F.slice(unread, 1, STEPS)).alias("node"))
        if opened.isEmpty():
            return state.select("query", "nodes")
        reached = opened.join(linked, "node").mapInArrow(_follow, "query bigint, found array<struct<score:float,node:bigint>>")
        found = reached.groupBy("query").agg(F.flatten(F.collect_list("found")).alias("found"))


def nearest_products(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 320) -> DataFrame:
    """For each row of ``queries`` about the ``k`` rows of ``vectors`` (other than itself)
    with the highest inner product, as ``(query_id, rank, vec_id, score)``; ties go to the
    smaller id. Both tables are ``(vec_id, embedding)``. Of queries that share an id, the
    smallest vector counts. A wider ``beam`` finds more and takes longer."""

    def taking_part(df: DataFrame) -> DataFrame:
        some = usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
        return df.where(some).select("vec_id", F.col("embedding").alias("v"))

    # No query needs more than k copies of a vector besides itself.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    copies = taking_part(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1)
    nodes = written(copies.groupBy("v").agg(F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("ids")), "nodes")
    asked = written(taking_part(queries).groupBy(F.col("vec_id").alias("id")).agg(F.min("v").alias("v")), "queries")
    points = packed(nodes.select("id", "v"), asked)
    near = written(block_neighbours(points, SAMPLE), "block-neighbours")
    known = points.where("NOT asks").select("id", "code", "scale")
    graph = neighbour_graph(known, near.where("NOT asks").select(F.col("id").alias("node"), "other", "score"))
    starts = near.where("asks").groupBy(F.col("id").alias("query")).agg(F.collect_set(F.struct("score", F.col("other").alias("node"))).alias("found"))
    found = beam_search(points.where("asks").select("id", "code", "scale"), starts, written(with_linked_codes(graph, known), "graph"), beam)
    # The best of the beam by packed vectors hold the best by the vectors themselves.
    likely = found.select("query", F.explode(F.slice("nodes", 1, 3 * k)).alias("id"))
    scored = (
        likely.join(nodes, "id")
        .join(asked.select(F.col("id").alias("query_id"), F.col("v").alias("q")), F.col("query") == F.col("query_id"))
        .select("query_id", F.explode("ids").alias("vec_id"), _product("q", "v").alias("score"))
        .where("vec_id != query_id")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_products_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, among all embeddings of a folder."""
    rows = read_table(spark, folder, "embeddings")
    return nearest_products(rows, rows.where(F.col("vec_id") % 20 == 0))
