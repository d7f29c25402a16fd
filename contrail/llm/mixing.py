"""Mixing the sources of a corpus to target weights.

Each source's words are laid end to end and cut into blocks of fixed length.
Every output shard draws how many blocks it takes of each source from a
multinomial distribution over what the targets leave, so the totals end on the
targets. A source's n-th slot maps to a block through a pseudorandom permutation
of the block numbers, once through all of them before any is taken again, and
the slots are joined with the texts by block number.

A word is a run of characters other than ASCII white space. The same input gives
the same mix. Null and empty texts have no words and take no part. Rows without a
source form one of their own. Ids may be missing or shared; only rows that agree in id,
source and text count as one document in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import read_table, unused_prefix, with_offsets
from contrail.llm.words import text_bytes, word_starts
from contrail.operators.lineage import written

BLOCK_WORDS = 256
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """``share`` times the sum of ``sizes`` split by weight, none above ``most``
    times its size; what exceeds that goes to the others by weight."""
    targets, open_sources = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n]
    left = share * sum(sizes)
    while open_sources:
        weight = sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if left * weights[i] / weight > most * sizes[i]]
        if not full:
            for i in open_sources:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in full]
    return targets


@dataclass(frozen=True)
class Plan:
    """Per source, in order: name, size in words, target, and blocks; and the
    number of blocks each output shard takes of each source."""

    names: list[str | None]
    sizes: list[int]
    targets: list[float]
    blocks: list[int]
    draws: np.ndarray


def drawn_plan(totals: dict[str | None, int], weights: tuple[float, ...], shards: int, seed: int, block: int = BLOCK_WORDS) -> Plan:
    """Sources in the order of their code points, null last; ``weights`` repeat."""
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[n] for n in names]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))])
    blocks = [-(-n // block) for n in sizes]
    quota = np.array([round(t * b / n) if n else 0 for t, b, n in zip(targets, blocks, sizes)], np.int64)
    random = np.random.default_rng(seed)
    draws = np.zeros((shards, len(names)), np.int64)
    for shard in range(shards):
        slots = int(quota.sum()) // (shards - shard)
        while slots:
            # A draw beyond a source's quota is cut there and the rest drawn again.
            taken = np.minimum(random.multinomial(slots, quota / quota.sum()), quota)
            draws[shard] += taken
            quota -= taken
            slots -= int(taken.sum())
    return Plan(names, sizes, targets, blocks, draws)


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 to size - 1, at the given places: a
    Feistel network over the next power of four, walked until it is in range."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    value = index.astype(np.uint64)
    todo = np.ones(len(value), bool)
    while todo.any():
        left, right = value[todo] >> np.uint64(half), value[todo] & mask
        with np.errstate(over="ignore"):
            for turn in range(4):
                code = (right + np.uint64(key * 4 + turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
                code = (code ^ (code >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
                left, right = right, left ^ ((code >> np.uint64(32)) & mask)
        value[todo] = (left << np.uint64(half)) | right
        todo &= value >= size
    return value.astype(np.int64)


def block_slots(spark: SparkSession, plan: Plan, at_once: int = 10_000) -> DataFrame:
    """``(source_no, block, shard)``: one row for every slot of the mix."""
    draws, before = [], np.zeros(len(plan.names), np.int64)
    for shard, counts in enumerate(plan.draws):
        draws += [(i, plan.blocks[i], shard, int(before[i]), int(n)) for i, n in enumerate(counts) if n]
        before += counts
    steps = F.sequence(F.lit(0).cast("long"), F.col("count") - 1, F.lit(at_once).cast("long"))
    lots = (
        spark.createDataFrame(draws, "source_no int, blocks long, shard int, first long, count long")
        .withColumn("step", F.explode(steps))
        .repartition("source_no", "shard", "step")
    )

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lot in frame.itertuples():
                turn = lot.first + np.arange(lot.step, min(lot.step + at_once, lot.count))
                block = permuted(turn % lot.blocks, lot.blocks, lot.source_no)
                yield pd.DataFrame({"source_no": lot.source_no, "block": block, "shard": lot.shard})

    return lots.mapInPandas(fill, "source_no int, block long, shard int")


def row_key() -> Column:
    """What tells the documents of a mix apart."""
    return F.xxhash64("doc_id", "source", "text")


def document_pieces(docs: DataFrame, plan: Plan, block: int = BLOCK_WORDS) -> DataFrame:
    """``(key, source_no, block, start, stop)``: the word runs of every
    document that lie in each block. ``docs`` is ``(key, source, size)``."""
    numbers = docs.sparkSession.createDataFrame(list(enumerate(plan.names)), "source_no int, _source string")
    rows = docs.where("size > 0").join(numbers, F.col("source").eqNullSafe(F.col("_source")))
    placed = with_offsets(rows.select("key", "source_no", "size"), ["source_no"], [F.xxhash64("key")], "size")
    first, last = F.floor(F.col("offset") / block), F.floor((F.col("offset") + F.col("size") - 1) / block)
    return placed.withColumn("block", F.explode(F.sequence(first, last))).select(
        "key",
        "source_no",
        "block",
        F.greatest(F.col("block") * block - F.col("offset"), F.lit(0)).cast("int").alias("start"),
        F.least((F.col("block") + 1) * block - F.col("offset"), F.col("size")).cast("int").alias("stop"),
    )


def mixed(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), shards: int = 16, seed: int = 3
) -> tuple[Plan, DataFrame, DataFrame]:
    """The plan of the mix, the documents as ``(key, doc_id, source, size)``, and
    the word runs taken: ``(key, start, stop, copies)``. ``docs`` holds
    ``doc_id``, ``source`` and ``text``. Only one row per source reaches the driver."""
    sizes = docs.select(row_key().alias("key"), "doc_id", "source", word_count("text").alias("size"))
    rows = written(sizes.dropDuplicates(["key"]), "mix-sizes")
    totals = {r["source"]: int(r["n"]) for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    plan = drawn_plan(totals, weights, shards, seed)
    # Written, so that the join plans with its true size and not the plan's.
    slots = written(
        block_slots(docs.sparkSession, plan).groupBy("source_no", "block").agg(F.count("*").alias("copies")), "mix-slots"
    )
    taken = document_pieces(rows, plan).join(slots, ["source_no", "block"])
    return plan, rows, taken.select("key", "start", "stop", "copies")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), shards: int = 16, seed: int = 3) -> DataFrame:
    """The mix as documents: ``docs`` with ``text`` cut to the words taken, one
    row for each time they are taken. White space between them is kept."""
    _, _, taken = mixed(docs, weights, shards, seed)
    names, own = docs.columns, unused_prefix(docs)
    runs = (
        taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .groupBy(F.col("key").alias(f"{own}key"), "copy")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(f"{own}runs"))
        .drop("copy")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for i, kept in enumerate(batch.column(f"{own}runs").to_pylist()):
                data, at = text_bytes(batch.column("text").slice(i, 1))
                starts, raw = np.append(word_starts(data, at)[0], len(data)), data.tobytes()
                texts.append(b"".join(raw[starts[r["start"]] : starts[r["stop"]]] for r in kept).decode())
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names], names)

    joined = docs.join(runs, row_key() == F.col(f"{own}key")).select(*names, f"{own}runs")
    return joined.mapInArrow(cut, docs.schema)


def mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents takes of each."""
    plan, rows, taken = mixed(read_table(spark, folder, "documents"))
    sources = spark.createDataFrame(
        list(zip(plan.names, plan.sizes, plan.targets)), "_source string, source_size long, target double"
    )
    words = taken.groupBy("key").agg(F.sum((F.col("stop") - F.col("start")) * F.col("copies")).alias("taken"))
    return (
        rows.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .join(words, "key", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
