"""Bounded-memory summaries that Spark builds per task and merges.

* ``heavy_hitters``: mergeable Misra-Gries summaries. Each task keeps at most
  ``k`` counters however many distinct keys it sees; the summaries of all
  tasks are summed per key by an ordinary aggregation. Every estimate is an
  undercount by at most N / (k + 1), N being the number of keyed rows.
* ``minhash_candidates``: locality-sensitive hashing of sets. Each member's
  set gets ``bands * rows`` min-hash values computed with built-in
  ``xxhash64``; members sharing all values of one band become candidates.
  Only members that collide in a band are ever compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.lineage import RoundKeeper

SUMMARY_SCHEMA = "key bigint, count bigint, rows bigint"
#: Min-hash values computed in one aggregation.
HASHES_AT_ONCE = 80


def _misra_gries(k: int, key: str):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            keys = pdf[key].dropna().astype("int64")
            total += len(keys)
            counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                # Subtracting the (k+1)-th largest count from every counter
                # keeps at most k positive counters and loses at most that
                # count times (k + 1) rows in total.
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame(
            {
                "key": pd.array(counters.index.astype("int64"), dtype="Int64"),
                "count": counters.values.astype("int64"),
                "rows": 0,
            }
        )
        yield pd.DataFrame({"key": pd.array([None], dtype="Int64"), "count": [0], "rows": [total]})

    return summarise


def heavy_hitters(df: DataFrame, key: str, phi: float) -> DataFrame:
    """``(key, estimate)`` for every key holding more than ``phi`` of the rows
    with a non-null key; no key with at most ``phi / 2`` of them is reported,
    and every estimate is within ``phi / 4`` of the rows of the key.

    One pass over the rows: each task summarises its rows in at most
    k = ceil(4 / phi) - 1 counters.
    """
    k = max(1, math.ceil(4.0 / phi) - 1)
    summary = df.select(F.col(key).cast("bigint").alias(key)).mapInPandas(_misra_gries(k, key), SUMMARY_SCHEMA)
    summary = RoundKeeper(df.sparkSession).keep(summary)
    n = summary.agg(F.sum("rows")).first()[0] or 0
    threshold = 0.75 * phi * n
    return (
        summary.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.sum("count").alias("estimate"))
        .where(F.col("estimate") > F.lit(threshold))
        .select(F.col("key").alias(key), F.col("estimate").cast("double").alias("estimate"))
    )


def minhash_buckets(
    memberships: DataFrame, member: str, item: str, bands: int, rows: int, seed: int = 7
) -> DataFrame:
    """``(member, bucket)``, one row per band: a hash of the band and of the ``rows``
    min-hash values that each member's item set has in it.

    Spark compiles no aggregation of more than 100 columns, so the bands are dealt into
    parts that are aggregated as groups of their own."""
    parts = math.ceil(bands * rows / HASHES_AT_ONCE)
    in_part = math.ceil(bands / parts)
    dealt = memberships.select(member, item, F.explode(F.array(*[F.lit(i) for i in range(parts)])).alias("_part"))
    first = F.col("_part") * in_part
    mins = [F.min(F.xxhash64(first * rows + (seed + i), F.col(item))).alias(f"_h{i}") for i in range(in_part * rows)]
    # One number, not band and hash: rows are sorted by it without comparing any further.
    buckets = [F.xxhash64(first + j, *[f"_h{j * rows + i}" for i in range(rows)]) for j in range(in_part)]
    signed = dealt.groupBy(member, "_part").agg(*mins)
    return signed.select(member, first.alias("_first"), F.posexplode(F.array(*buckets)).alias("_at", "bucket")).where(
        F.col("_first") + F.col("_at") < bands
    ).select(member, "bucket")


def minhash_candidates(
    memberships: DataFrame, member: str, item: str, bands: int = 30, rows: int = 4, seed: int = 7
) -> DataFrame:
    """Distinct candidate pairs ``(a, b)`` with a < b that agree on all min-hash
    values of at least one band. A pair with Jaccard similarity J becomes a
    candidate with probability 1 - (1 - J^rows)^bands."""
    buckets = minhash_buckets(memberships, member, item, bands, rows, seed)
    left = buckets.select(F.col(member).alias("a"), "bucket")
    right = buckets.select(F.col(member).alias("b"), "bucket")
    return left.join(right, "bucket").where(F.col("a") < F.col("b")).select("a", "b").distinct()
