"""Resharding that moves the fewest bytes.

The old shards' sizes supply bytes, the new shards' capacities demand them; a
byte that stays in its shard costs nothing, every other one costs one. The
minimum-cost flow says how many bytes go from each old shard to each new one.
Rows of an old shard are then laid end to end, large ones first, and cut into
these transfers. Cuts thus fall among small rows, and new shards end up nearly
equal however long single rows are.

Only shard totals and cuts reach the driver. A null text has no bytes of its own. Repeated
rows, and rows without an id, are placed like any others.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tables import read_table, unused_prefix, with_offsets
from contrail.operators.lineage import written
from contrail.session import work_dir

ROW_BYTES = 16
BLOCK_BYTES = 64 << 20


def cheapest_flow(supply: list[int], demand: list[int]) -> dict[tuple[int, int], int]:
    """Amounts to move from each old shard to each new one, at least cost:
    successive cheapest paths from a shard with bytes left to one with room."""
    flow: dict[tuple[int, int], int] = {}
    left, room = list(supply), list(demand)
    old, new = range(len(supply)), range(len(demand))
    while any(left):
        # Nodes: old shards, then new ones. A path may take back earlier flow.
        cost = {i: 0 for i in old if left[i]}
        came: dict[int, int] = {}
        queue = deque(cost)
        while queue:
            node = queue.popleft()
            if node < len(supply):
                steps = [(len(supply) + j, int(node != j)) for j in new]
            else:
                j = node - len(supply)
                steps = [(i, -int(i != j)) for i in old if flow.get((i, j))]
            for to, price in steps:
                if cost[node] + price < cost.get(to, 1 << 60):
                    cost[to], came[to] = cost[node] + price, node
                    queue.append(to)
        end = min((len(supply) + j for j in new if room[j]), key=lambda n: (cost[n], n))
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        back = [flow[b, a - len(supply)] for a, b in zip(path, path[1:]) if a >= len(supply)]
        amount = min(left[path[0]], room[end - len(supply)], *back)
        for a, b in zip(path, path[1:]):
            pair, sign = ((a, b - len(supply)), 1) if a < len(supply) else ((b, a - len(supply)), -1)
            flow[pair] = flow.get(pair, 0) + sign * amount
        left[path[0]] -= amount
        room[end - len(supply)] -= amount
    return {pair: amount for pair, amount in flow.items() if amount}


def transfers(rows: DataFrame, shards: int) -> tuple[list[tuple[int, int, int, int]], int]:
    """``(old shard, new shard, from, to)``: which bytes of every old shard go where so
    that the new ones get equal numbers; and the sum of all sizes."""
    totals = {i: int(n) for i, n in rows.groupBy("old_shard").agg(F.sum("size")).collect()}
    supply = [totals.get(i, 0) for i in range(max(totals, default=-1) + 1)]
    total = sum(supply)
    demand = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    cuts, at = [], [0] * len(supply)
    # What stays comes first, so the large rows do not move.
    for (i, j), amount in sorted(cheapest_flow(supply, demand).items(), key=lambda move: (move[0][0] != move[0][1], move)):
        cuts.append((i, j, at[i], at[i] + amount))
        at[i] += amount
    return cuts, total


def _placed(rows: DataFrame, shards: int, even: float, spread: Column, own: str) -> tuple[DataFrame, Column]:
    """``rows`` with their new ``shard``, and the size by which large rows come first."""
    cuts, total = transfers(rows, shards)
    large = F.when(F.col("size") > F.lit(even * total / shards), F.col("size")).otherwise(0)
    moves = rows.sparkSession.createDataFrame(cuts, f"{own}old int, shard int, {own}from long, {own}to long")
    middle = F.col(f"{own}offset") + F.floor(F.col("size") / 2)
    there = (F.col("old_shard") == F.col(f"{own}old")) & (middle >= F.col(f"{own}from")) & (middle < F.col(f"{own}to"))
    placed = with_offsets(rows, ["old_shard"], [-large, spread], "size", f"{own}offset").join(moves, there)
    return placed.select(*rows.columns, "shard"), large


def resharded(rows: DataFrame, shards: int, even: float = 0.001) -> DataFrame:
    """``rows`` (``doc_id``, ``size``, ``old_shard`` from 0, and any others) with
    the new ``shard`` and the row's ``slot`` in it, without gaps from 0; columns
    of these two names are replaced. No rows give no rows.

    New shards get equal numbers of bytes. Rows above ``even`` of a shard's
    capacity are laid down by size before all others, which follow by the hash of
    their id.
    """
    rows = written(rows.drop("shard", "slot"), "shard-rows")
    own = unused_prefix(rows)
    spread = F.xxhash64("doc_id")
    placed = written(_placed(rows, shards, even, spread, own)[0].withColumn(f"{own}one", F.lit(1)), "shard-moves")
    return with_offsets(placed, ["shard"], [F.col("old_shard"), spread], f"{own}one", "slot").drop(f"{own}one")


def shard_cuts(rows: DataFrame, shards: int, even: float = 0.001) -> tuple[list[tuple[int, int, int, int]], int]:
    """``(old shard, -size, spread, new shard)``: the first row of every transfer in the
    order of an old shard, which is by ``-size`` for rows above ``even`` of a shard and 0
    for others, then by ``spread``, a 64-bit hash; and the size above which rows are large.
    There are fewer transfers than old and new shards together."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    placed, large = _placed(rows, shards, even, F.col("spread"), unused_prefix(rows))
    first = placed.groupBy("old_shard", "shard").agg(F.min(F.struct((-large).cast("long").alias("lead"), "spread")).alias("first"))
    cuts = [(r["old_shard"], r["first"]["lead"], r["first"]["spread"], r["shard"]) for r in first.collect()]
    return sorted(cuts), int(even * total / shards)


def with_new_shard(docs: DataFrame, cuts: list[tuple[int, int, int, int]], large: int) -> DataFrame:
    """``docs`` (``old_shard``, ``size``, ``spread`` and any others) with the ``shard`` that
    the cuts give each row, without a join or a shuffle."""
    lead = F.when(F.col("size") > large, -F.col("size")).otherwise(0).cast("long")
    listed = F.array(*[F.struct(*[F.lit(v).cast(t).alias(n) for v, t, n in zip(c, ("int", "long", "long", "int"), ("old", "lead", "spread", "new"))]) for c in cuts])
    before = F.filter(
        listed,
        lambda c: (c["old"] == F.col("old_shard")) & ((c["lead"] < lead) | ((c["lead"] == lead) & (c["spread"] <= F.col("spread")))),
    )
    return docs.withColumn("shard", F.element_at(before, -1)["new"] if cuts else F.lit(0))


def with_slots(rows: DataFrame, total: int, shards: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``rows`` with their ``slot`` in their ``shard``, without gaps from 0. Shards are
    dealt into blocks of about ``block_bytes`` by ``spread``; rows are shuffled once, by
    block, and stay in that order."""
    blocks = max(1, -(-total // (shards * block_bytes)))
    block = F.least(F.floor((F.col("spread").cast("double") / 2.0**64 + 0.5) * blocks), F.lit(blocks - 1)).alias("block")
    dealt = rows.select("*", block)
    counts = dealt.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("spread"))
    numbered = dealt.repartition("shard", "block").withColumn("number", number)
    return numbered.join(starts, ["shard", "block"]).withColumn("slot", F.col("start") + F.col("number") - 1).drop("block", "start", "number")


def shards_query(spark: SparkSession, folder: str, old_shards: int = 32, shards: int = 40) -> DataFrame:
    """All documents of a table folder moved from 32 shards by id to 40 of equal size. The
    shards that gain or lose a row are written to the work folder and described from their
    files; all others stay as they are."""
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + ROW_BYTES).cast("long").alias("size")
    # Ids may repeat or be missing; a row's place in its file does neither.
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        "text",
        size,
        F.pmod(F.xxhash64("doc_id"), F.lit(old_shards)).cast("int").alias("old_shard"),
        F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("spread"),
    )
    rows = written(docs.select("old_shard", "size", "spread"), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    cuts, large = shard_cuts(rows, shards)
    placed = with_new_shard(docs, cuts, large)
    affected = {shard for old, _, _, new in cuts if old != new for shard in (old, new)}
    files = work_dir(spark, "shards")
    moved = F.col("shard").isin(affected)
    with_slots(placed.where(moved), total, shards).select("doc_id", "text", "shard", "slot").write.partitionBy("shard").parquet(files)
    crc = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    described = spark.read.schema("doc_id long, text string, slot long, shard int").parquet(files).select("doc_id", size, crc, "shard", "slot")
    if len(affected) < max(shards, old_shards):
        rest = with_slots(placed.where(~moved).select("doc_id", "size", crc, "shard", "spread"), total, shards)
        described = described.union(rest.select("doc_id", "size", "text_crc32", "shard", "slot"))
    return described.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
