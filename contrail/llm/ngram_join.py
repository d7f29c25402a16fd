"""Similarity join of documents on the Jaccard similarity of their five-word
shingles, with Bayesian pruning of candidate pairs.

1. Documents with equal text are one node; their number is kept as a weight.
2. Each text gets a MinHash signature. Texts that agree on all values of a band
   share a bucket. Buckets are split into blocks of bounded size and compared
   block against block, so a very common bucket spreads over many tasks.
3. A pair's signatures are compared a few values at a time. After n values, m
   of them equal, the similarity's posterior is Beta(m + 1, n - m + 1); the pair
   is dropped once the chance of reaching the threshold falls below a tolerance.
4. Texts connected by what is left are brought together, and each remaining pair
   is verified exactly on the texts' shingle sets. Tasks count the links of every
   text and pass on a spanning forest, so a large group of near copies never
   turns into rows for all of its pairs.

Null texts and texts without a word link with nothing. A text of one to four
words counts as a single shingle. A row without an id is never its class's first,
unless it stands alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import merge_labels, read_table
from contrail.llm.words import MinHash, shingle_hashes, slices, text_bytes, word_hashes
from contrail.operators.graph import connected_components
from contrail.operators.lineage import written

BANDS, ROWS = 24, 4
STEP = 16
BUCKET_BLOCK = 512
PAIRS_AT_ONCE = 1 << 18


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal values among ``compared`` that leave the pair a chance
    of at least ``tolerance`` to reach ``threshold``."""
    n = compared + 1
    for matches in range(compared + 1):
        # P(similarity >= threshold) under Beta(matches + 1, compared - matches + 1)
        chance = sum(comb(n, j) * threshold**j * (1 - threshold) ** (n - j) for j in range(matches + 1))
        if chance >= tolerance:
            return matches
    return compared + 1


def _text_shingles(column: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, part in slices(column):
        yield first, *shingle_hashes(*word_hashes(*text_bytes(part)), k)


def with_signatures(df: DataFrame, text: str, bands: int = BANDS, rows: int = ROWS, k: int = 5) -> DataFrame:
    """``df`` without its text, with ``signature`` (32-bit values, packed);
    null where the text has no word."""
    kept = [f for f in df.schema.fields if f.name != text]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(bands * rows)
        for batch in batches:
            signed: list[bytes | None] = []
            for _, shingles, begin in _text_shingles(batch.column(text), k):
                values = minhash(shingles, begin)
                signed += [v.tobytes() if n else None for v, n in zip(values, np.diff(begin))]
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(signed, pa.binary())], [*[f.name for f in kept], "signature"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return df.mapInArrow(sign, f"{schema}, signature binary")


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows regrouped so that no bucket is split between two tables."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        group = table.column("group").to_numpy()
        last = int(np.searchsorted(group, group[-1], side="left")) if len(group) else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest and rest.num_rows:
        yield rest


def _pairs(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs within each run of equal ``group``, in bounded lots."""
    end = np.searchsorted(group, group, side="right")
    partners = end - np.arange(len(group)) - 1
    total = np.cumsum(partners)
    first = 0
    while first < len(group):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, side="right")))
        count = partners[first:last]
        left = np.repeat(np.arange(first, last), count)
        step = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
        yield left, left + 1 + step
        first = last


def _blocked(members: DataFrame, bucket: str, node: str) -> DataFrame:
    """``members`` of a bucket dealt into blocks of bounded size, each met with
    each: adds ``group`` (a pair of blocks), ``mine`` and ``one_block``."""
    sizes = members.groupBy(bucket).agg(F.count("*").alias("members")).where("members > 1")
    return (
        members.join(sizes, bucket)
        .withColumn("blocks", F.ceil(F.col("members") / BUCKET_BLOCK).cast("int"))
        .withColumn("mine", F.pmod(F.xxhash64(node), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("group", F.xxhash64(bucket, F.least("mine", "other"), F.greatest("mine", "other")))
        .withColumn("one_block", F.col("mine") == F.col("other"))
        .drop("members", "blocks", "other", bucket)
    )


class Pruning:
    """Drops pairs of signatures that have too small a chance of being similar."""

    def __init__(self, size: int, threshold: float, tolerance: float):
        self.fewest = {n: fewest_matches(n, threshold, tolerance) for n in range(STEP, size + 1, STEP)}

    def __call__(self, table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The signatures, and the row numbers of surviving pairs in bounded lots."""
        mine, one_block = table.column("mine").to_numpy(), table.column("one_block").to_numpy()
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(len(mine), -1)
        for left, right in _pairs(table.column("group").to_numpy()):
            keep = one_block[left] | (mine[left] != mine[right])
            left, right = left[keep], right[keep]
            equal = np.zeros(len(left), np.int64)
            for n, least in self.fewest.items():
                equal += (values[left, n - STEP : n] == values[right, n - STEP : n]).sum(axis=1)
                keep = equal >= least
                left, right, equal = left[keep], right[keep], equal[keep]
            yield values, left, right


def candidate_groups(
    signed: DataFrame, bands: int = BANDS, rows: int = ROWS, threshold: float = 0.8, tolerance: float = 1e-6
) -> DataFrame:
    """``(node, component)``: nodes linked by pairs that share a bucket and survive
    the Bayesian comparison. A bucket yields a spanning forest of its pairs, never
    more rows than it has members. ``signed`` is ``(node, signature)``."""
    width = 4 * rows
    band = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda i: F.xxhash64(i, F.col("signature").substr(i * width + 1, F.lit(width))),
    )
    members = _blocked(signed.select("node", F.explode(band).alias("bucket")), "bucket", "node")
    pruning = Pruning(bands * rows, threshold, tolerance)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            ids, label = table.column("node").to_numpy(), np.arange(table.num_rows)
            for _, left, right in pruning(table):
                merge_labels(label, left, right)
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], ["a", "b"])

    forest = (
        members.join(signed, "node")
        .repartition("group")
        .sortWithinPartitions("group", "node")
        .mapInArrow(compare, "a long, b long")
    )
    return connected_components(written(forest.distinct(), "candidates"), "a", "b")


def _shared(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each left set shares with each right one, by products of
    0-1 matrices over the values that occur on both sides."""
    values = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)), np.float32)

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        at = np.minimum(np.searchsorted(values, flat), len(values) - 1)
        found = values[at] == flat
        return row[found], at[found]

    if len(values):
        sides = places(left), places(right)
        for first in range(0, len(values), columns):
            matrices = []
            for (row, at), sets in zip(sides, (left, right)):
                matrix = np.zeros((len(sets), min(columns, len(values) - first)), np.float32)
                here = (at >= first) & (at < first + columns)
                matrix[row[here], at[here] - first] = 1
                matrices.append(matrix)
            total += matrices[0] @ matrices[1].T
    return total


def verified_links(nodes: DataFrame, size: int = BANDS * ROWS, threshold: float = 0.8, tolerance: float = 1e-6, k: int = 5) -> DataFrame:
    """``(node, linked, towards)``: how many documents each node is linked with
    (one row per block met), and a linked node that all of a set lead to. Pairs
    are pruned by their signatures and verified on their shingle sets. ``nodes``
    is ``(node, component, copies, signature, text)``."""
    pruning = Pruning(size, threshold, tolerance)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            ids, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
            group = table.column("group").to_numpy()
            texts = table.column("text").combine_chunks()
            sets = [np.unique(x[i:j]) for _, x, at in _text_shingles(texts, k) for i, j in zip(at, at[1:])]
            count = np.array([len(x) for x in sets])
            label, linked = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            for _, left, right in pruning(table):
                # Pairs of one group stand together.
                edges = np.flatnonzero(np.append(True, group[left[1:]] != group[left[:-1]])) if len(left) else []
                for i, j in zip(edges, [*edges[1:], len(left)]):
                    a, b = left[i:j], right[i:j]
                    rows, columns = np.unique(a), np.unique(b)
                    both = _shared([sets[x] for x in rows], [sets[x] for x in columns])
                    both = both[np.searchsorted(rows, a), np.searchsorted(columns, b)].astype(np.float64)
                    similar = both >= threshold * (count[a] + count[b] - both) - 1e-9
                    a, b = a[similar], b[similar]
                    np.add.at(linked, a, copies[b])
                    np.add.at(linked, b, copies[a])
                    merge_labels(label, a, b)
            found = np.flatnonzero(linked)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[found]), pa.array(linked[found]), pa.array(ids[label[found]])], ["node", "linked", "towards"]
            )

    return (
        _blocked(nodes, "component", "node")
        .repartition("group")
        .sortWithinPartitions("group", "node")
        .mapInArrow(verify, "node long, linked long, towards long")
    )


def near_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8, tolerance: float = 1e-6
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id reachable
    over links), ``n_links`` (other documents at or above ``threshold``, copies
    included) and ``kept`` (the document is its class's first)."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # 128 bits of hash stand for the text.
    rows = rows.select("doc_id", "text", F.xxhash64(F.lit(1), "text").alias("h1"), F.xxhash64(F.lit(2), "text").alias("h2"))
    signed = written(with_signatures(rows, "text"), "signatures")
    nodes = written(
        signed.where(F.col("signature").isNotNull())
        .groupBy("h1", "h2")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("signature").alias("signature")),
        "texts",
    )
    groups = candidate_groups(nodes.select("node", "signature"), threshold=threshold, tolerance=tolerance)
    candidates = (
        nodes.select("node", "copies", "signature")
        .join(groups, "node")
        .join(rows.select(F.col("doc_id").alias("node"), "text"), "node")
    )
    links = written(verified_links(candidates, threshold=threshold, tolerance=tolerance), "links")
    classes = (
        nodes.select("h1", "h2", "node", "copies")
        .join(links.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left")
        .join(connected_components(links, "node", "towards"), "node", "left")
    )
    return (
        signed.select("doc_id", "h1", "h2")
        .join(classes, ["h1", "h2"], "left")
        .select(
            "doc_id",
            F.coalesce("component", "node", "doc_id").alias("class_id"),
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        )
        .withColumn("kept", F.col("class_id").eqNullSafe(F.col("doc_id")))
    )


def near_copies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents of a table folder."""
    return near_copies(read_table(spark, folder, "documents"))
