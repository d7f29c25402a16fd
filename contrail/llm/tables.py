"""Helpers shared by the training-data operators: sharding by order, running
offsets without a global window, and groups of linked rows within a task."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.lineage import written


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def unused_prefix(*frames: DataFrame) -> str:
    """Underscores that no column name begins with, for columns an operator adds
    for itself and drops again."""
    prefix = "_"
    while any(name.startswith(prefix) for frame in frames for name in frame.columns):
        prefix += "_"
    return prefix


def merge_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of linked rows. ``label`` holds each row's group, named by
    its smallest row; it starts as ``arange`` and takes any number of lots of links."""
    while (label[left] != label[right]).any():
        a, b = label[left], label[right]
        least = np.minimum(a, b)
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        while (label[label] != label).any():
            label[:] = label[label]


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows sorted by ``column``, which holds no null, as tables that never part
    rows of equal values."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        if table.num_rows:
            last = pc.index(table[column], table[column][-1]).as_py()
            if last:
                yield table.slice(0, last)
            rest = table.slice(last)
    if rest:
        yield rest


def sharded(df: DataFrame, order: list[str], rows_per_shard: int, name: str) -> tuple[DataFrame, int]:
    """``df`` with a column ``shard``: neighbours in ``order`` share a shard of
    about ``rows_per_shard`` rows. Also the number of shards."""
    shards = max(1, -(-df.count() // rows_per_shard))
    ordered = df.repartitionByRange(shards, *order).withColumn("shard", F.spark_partition_id())
    ordered = written(ordered, name)
    return ordered, (ordered.agg(F.max("shard")).first()[0] or 0) + 1


def with_offsets(
    df: DataFrame, line: list[str], order: list[Column], size: str, offset: str = "offset", rows_per_block: int = 5_000
) -> DataFrame:
    """Lay the rows of every ``line`` (say, a source) end to end and add each
    row's start as ``offset``.

    ``order`` sorts a line; its last entry must be a 64-bit hash, which also
    deals the rows of a line into blocks. Sums are taken per block first, so no
    task sees a whole line, however large it is.
    """
    own = unused_prefix(df)
    *lead, spread = order
    blocks = max(1, -(-df.count() // rows_per_block))
    lead_names = [f"{own}order{i}" for i in range(len(lead))]
    # The high bits of the hash number the blocks, so blocks follow the order.
    block = F.floor((spread.cast("double") / 2.0**64 + 0.5) * blocks)
    df = df.select(
        "*",
        *[c.alias(n) for c, n in zip(lead, lead_names)],
        F.least(block, F.lit(blocks - 1)).alias(f"{own}block"),
        spread.alias(f"{own}spread"),
    )
    key = [*line, *lead_names, f"{own}block"]
    totals = df.groupBy(*key).agg(F.sum(size).alias(f"{own}total"))
    before = Window.partitionBy(*line).orderBy(*lead_names, f"{own}block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(k).alias(f"{own}s{i}") for i, k in enumerate(key)],
        F.coalesce(F.sum(f"{own}total").over(before), F.lit(0)).alias(f"{own}start"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"{own}s{i}")) for i, k in enumerate(key)]
    within = Window.partitionBy(*key).orderBy(f"{own}spread", *[c for c in ("doc_id",) if c in df.columns])
    running = F.coalesce(F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = df.withColumn(f"{own}within", running).join(starts, on=same)
    start = (F.col(f"{own}start") + F.col(f"{own}within")).cast("long")
    return placed.withColumn(offset, start).drop(*[name for name in placed.columns if name.startswith(own)])
