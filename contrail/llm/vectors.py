"""Exact pair and top-k searches over a column of embeddings.

``linked_vectors`` finds every pair at or above a cosine with int8 tile products:
each vector is quantised to 8 bits with a known error bound, tiles of vectors
are multiplied in that form, and only pairs whose bound reaches the threshold
are computed again in double precision. Tasks count the links of every vector and
pass on a spanning forest, so a large group of near copies never turns into rows
for all of its pairs.

``top_products`` answers inner-product queries with a pivot-distance index:
vectors are keyed by their nearest pivot and their distance to it, each query
visits the annuli in the order of their triangle-inequality bound, and it stops
when no annulus left can hold a better vector.

Vectors that are null or hold a null or non-finite component take no part; for
cosines neither do zero vectors. Vectors are compared within equal dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tables import merge_labels, read_table, sharded
from contrail.operators.graph import connected_components
from contrail.operators.lineage import written

TILE = 4096
STRIP = 512
PAIRS_AT_ONCE = 1 << 16


def usable(vector: Column | str) -> Column:
    """Whether every component is a finite number and there is one at least."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    lists = column.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return values.reshape(len(lists), -1)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit whole numbers (held as float32, whose products stay exact), the
    scale of each vector, and an upper bound of each vector's error length."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    error = np.sqrt(((unit - whole * scale[:, None]) ** 2).sum(axis=1))
    return whole.astype(np.float32), scale, error * (1 + 1e-9) + 1e-12


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs between two sets of vectors whose cosine is at
    least ``threshold``, in bounded lots."""
    left, right = left.astype(np.float64), right.astype(np.float64)
    unit = left / np.linalg.norm(left, axis=1, keepdims=True)
    other = right / np.linalg.norm(right, axis=1, keepdims=True)
    whole, scale, error = quantised(unit)
    other_whole, other_scale, other_error = quantised(other)
    for i in range(0, len(unit), STRIP):
        rows = slice(i, i + STRIP)
        # x.y = x'.y' + x'.dy + dx.y with |x'| <= 1 + |dx| and |y| = 1. Divided
        # by both scales, the bound is compared with whole-number products.
        product = whole[rows] @ other_whole.T
        worst = error[rows].max()
        least = (threshold - worst - (1 + worst) * other_error) / other_scale * (1 - 1e-6)
        a, b = np.nonzero(product * scale[rows, None].astype(np.float32) >= least.astype(np.float32) - np.float32(1e-3))
        for lot in range(0, len(a), PAIRS_AT_ONCE):
            x, y = a[lot : lot + PAIRS_AT_ONCE] + i, b[lot : lot + PAIRS_AT_ONCE]
            exact = np.einsum("ij,ij->i", unit[x], other[y]) >= threshold
            yield x[exact], y[exact]


def linked_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """One row per vector of ``(vec_id, embedding)``: ``n_links``,
    ``component_id`` (smallest id reachable over links) and ``kept``."""
    rows = vectors.select("vec_id", "embedding")
    taking_part = usable("embedding") & F.exists("embedding", lambda x: x != 0)
    # Equal vectors are one node, so that many copies cost no more than one.
    nodes = written(
        rows.where(taking_part).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors"
    )
    tiles = max(1, -(-nodes.count() // TILE))
    tiled = nodes.select(
        "node", "copies", "embedding", F.size("embedding").alias("width"), F.pmod(F.xxhash64("node"), F.lit(tiles)).alias("tile")
    )
    left = tiled.withColumn("other", F.explode(F.sequence("tile", F.lit(tiles - 1))))
    right = tiled.withColumnRenamed("tile", "other").withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), "other")))

    def multiply(mine: pa.Table, others: pa.Table) -> pa.Table:
        if not mine.num_rows or not others.num_rows:
            return pa.table({name: np.empty(0, np.int64) for name in ("node", "linked", "towards")})
        itself = mine["tile"][0].as_py() == mine["other"][0].as_py()
        both = mine if itself else pa.concat_tables([mine, others])
        ids, copies = both["node"].to_numpy(), both["copies"].to_numpy()
        first = 0 if itself else mine.num_rows
        vectors = _matrix(both["embedding"], np.float64)
        label, linked = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for a, b in similar_pairs(vectors[: mine.num_rows], vectors[first:], threshold):
            # A tile against itself finds each pair twice.
            once = a < b + first
            a, b = a[once], b[once] + first
            np.add.at(linked, a, copies[b])
            np.add.at(linked, b, copies[a])
            merge_labels(label, a, b)
        found = np.flatnonzero(linked)
        return pa.table({"node": ids[found], "linked": linked[found], "towards": ids[label[found]]})

    key = ["width", "tile", "other"]
    links = written(
        left.groupBy(*key).cogroup(right.select(*left.columns).groupBy(*key)).applyInArrow(multiply, "node long, linked long, towards long"),
        "vector-links",
    )
    degree = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    found = nodes.join(degree, "node", "left").join(connected_components(links, "node", "towards"), "node", "left")
    return (
        rows.join(found, "embedding", "left")
        .select(
            "vec_id",
            F.coalesce(F.col("copies") - 1 + F.coalesce("linked", F.lit(0)), F.lit(0)).alias("n_links"),
            F.coalesce("component", "node", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = 64, ring_rows: int = 512, rings_per_group: int = 64
) -> DataFrame:
    """For each row of ``queries`` the ``k`` vectors of ``vectors`` (other than
    itself) with the highest inner product, as ``(query_id, rank, vec_id,
    score)``; ties go to the smaller id. Both tables are ``(vec_id, v)`` with
    whole numbers in ``v``.

    With one more component sqrt(m - |x|^2), m the largest squared length, all
    vectors lie on a sphere, and the nearest ones have the highest products.
    ``pivots`` vectors, drawn by the hash of their id, are all that reaches the
    driver. Every vector is indexed, and the search is exact.
    """
    squared = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    rows = written(vectors.select("vec_id", "v", squared.alias("squared"), F.size("v").alias("width")), "index-rows")
    largest = rows.agg(F.max("squared")).first()[0] or 0.0
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("v", "squared").toArrow()
    centres: dict[int, list[np.ndarray]] = {}
    for v, s in zip(chosen["v"].to_pylist(), chosen["squared"].to_pylist()):
        centres.setdefault(len(v), []).append(np.array([*v, np.sqrt(largest - s)], np.float64))
    centre_of = {width: np.array(c) for width, c in centres.items()}

    def distances(v: np.ndarray, last: np.ndarray) -> np.ndarray:
        centre = centre_of.get(v.shape[1], np.zeros((1, v.shape[1] + 1)))
        full = np.concatenate([v, last[:, None]], axis=1)
        gap = (full**2).sum(axis=1)[:, None] + (centre**2).sum(axis=1) - 2 * full @ centre.T
        return np.sqrt(np.maximum(gap, 0))

    def place(batches):
        for batch in batches:
            cell, distance = np.zeros(len(batch), np.int32), np.zeros(len(batch))
            width = batch.column("width").to_numpy()
            for w in np.unique(width):
                mine = np.flatnonzero(width == w)
                part = pa.Table.from_batches([batch]).take(pa.array(mine))
                gap = distances(_matrix(part["v"], np.float64), np.sqrt(largest - part["squared"].to_numpy()))
                cell[mine], distance[mine] = gap.argmin(axis=1), gap.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(distance)], [*batch.schema.names, "cell", "distance"])

    keyed = rows.mapInArrow(place, "vec_id long, v array<bigint>, squared double, width int, cell int, distance double")
    index, groups = sharded(keyed, ["width", "cell", "distance", "vec_id"], ring_rows * rings_per_group, "index")
    asked = queries.select("vec_id", "v", F.size("v").alias("width"))
    lots = max(1, -(-asked.count() // 1024))
    asked = asked.withColumn("lot", F.pmod(F.xxhash64("vec_id"), F.lit(lots)))

    def everywhere(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)

    def search(wanted: pa.Table, there: pa.Table) -> pa.Table:
        out: list[np.ndarray] = [np.empty((0, 3), np.int64)]
        if wanted.num_rows and there.num_rows:
            there = there.sort_by([("cell", "ascending"), ("distance", "ascending")])
            ids, cell, distance = (there[c].to_numpy() for c in ("vec_id", "cell", "distance"))
            v, q = _matrix(there["v"], np.float64), _matrix(wanted["v"], np.float64)
            query_ids = wanted["vec_id"].to_numpy()
            # Rings: up to ring_rows neighbours of one cell.
            starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            ends = np.append(starts[1:], len(cell))
            rings = [(i, min(i + ring_rows, e)) for s, e in zip(starts, ends) for i in range(s, e, ring_rows)]
            to_centre = distances(q, np.zeros(len(q)))
            inner, outer = (np.array([distance[r] for r in edge]) for edge in ([a for a, _ in rings], [b - 1 for _, b in rings]))
            gap = to_centre[:, [cell[a] for a, _ in rings]]
            bound = np.maximum(np.maximum(inner - gap, gap - outer), 0) * (1 - 1e-9) - 1e-6
            # |q - x|^2 = |q|^2 + m - 2 q.x turns a distance into a product.
            most = ((q**2).sum(axis=1)[:, None] + largest - np.maximum(bound, 0) ** 2) / 2
            best = np.full((len(q), k), -np.inf)
            best_ids = np.full((len(q), k), np.iinfo(np.int64).max)
            for ring in np.argsort(-most.max(axis=0)):
                open_queries = np.flatnonzero(most[:, ring] >= best[:, -1] - 1e-6)
                if not len(open_queries):
                    continue
                a, b = rings[ring]
                score = q[open_queries] @ v[a:b].T
                score[query_ids[open_queries][:, None] == ids[a:b]] = -np.inf
                score = np.concatenate([best[open_queries], score], axis=1)
                names = np.concatenate([best_ids[open_queries], np.broadcast_to(ids[a:b], (len(open_queries), b - a))], axis=1)
                order = np.lexsort((names, -score), axis=1)[:, :k]
                best[open_queries] = np.take_along_axis(score, order, axis=1)
                best_ids[open_queries] = np.take_along_axis(names, order, axis=1)
            i, j = np.nonzero(np.isfinite(best))
            out.append(np.stack([query_ids[i], best_ids[i, j], best[i, j].astype(np.int64)], axis=1))
        rows = np.concatenate(out)
        return pa.table({"query_id": rows[:, 0], "vec_id": rows[:, 1], "score": rows[:, 2]})

    key = ["width", "lot", "shard"]
    found = (
        asked.select("*", everywhere("shard", groups))
        .groupBy(*key)
        .cogroup(index.withColumn("shard", F.col("shard").cast("long")).select("*", everywhere("lot", lots)).groupBy(*key))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def linked_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors among all embeddings of a table folder."""
    return linked_vectors(read_table(spark, folder, "embeddings"))


def top_products_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector, components
    taken as whole 64ths."""
    rows = read_table(spark, folder, "embeddings").where(usable("embedding"))
    whole = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("v"))
    return top_products(whole, whole.where(F.col("vec_id") % 20 == 0), k=20)
