"""Runs of countries in a passenger's booking history.

Two readings of "the longest run of countries away from home":

* ``first_seen_run``: a text procedure over the booking file: distinct
  origins in file order, joined by spaces, split at the home
  code with JVM ``String.split`` rules, and the largest piece scored by its
  number of space-separated tokens. The distinct origins are reduced with a
  partial aggregation (first ``seq`` per passenger and origin) before they
  are collected, so the collected array is bounded by the number of country
  codes, not by the passenger's booking count.

* ``island_runs``: the dated itinerary (origin then destination of each row,
  ordered by date text, flight id and seq) cut at every home code, scored by
  the most distinct codes in one piece. Instead of a window over all rows of
  a passenger (one task for a passenger holding a large share of the rows),
  the rows are sorted by ranges and cut into stretches of a bounded length. An
  associative fold sums up every stretch, then the stretches of a passenger;
  a summary holds at most the set of distinct codes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import java_split, token_count

# ---------------------------------------------------------------------------
# First-seen origins and the text procedure
# ---------------------------------------------------------------------------


# Rows that one array of an itinerary may hold.
ROWS_PER_STRETCH = 10_000


def first_seen_origins(
    rows: DataFrame,
    key: str = "passengerId",
    code: str = "from",
    order: str = "seq",
) -> DataFrame:
    """``(key, first_seen)``: each key's distinct codes in order of first
    appearance. Rows with a null key or code are skipped."""
    firsts = (
        rows.where(F.col(key).isNotNull() & F.col(code).isNotNull())
        .groupBy(key, code)
        .agg(F.min(order).alias("_first"))
    )
    return firsts.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("_first"), F.col(code).alias("_code")))),
            lambda x: x["_code"],
        ).alias("first_seen")
    )


def text_run_score(first_seen: Column, home: str) -> Column:
    """Longest piece of the space-joined codes split at ``home``, scored by
    its number of space-separated tokens; 0 when there is no piece."""
    joined = F.array_join(first_seen, " ")
    pieces = java_split(joined, home)
    return F.coalesce(F.array_max(F.transform(pieces, lambda p: token_count(p))), F.lit(0)).cast(
        "int"
    )


def first_seen_run(
    rows: DataFrame,
    home: str = "UK",
    key: str = "passengerId",
    code: str = "from",
    order: str = "seq",
) -> DataFrame:
    """``(key, longestRun)`` by the text procedure, for every key with at
    least one non-null code."""
    firsts = first_seen_origins(rows, key, code, order)
    return firsts.select(key, text_run_score(F.col("first_seen"), home).alias("longestRun"))


# ---------------------------------------------------------------------------
# Island fold over the dated itinerary
# ---------------------------------------------------------------------------

SUMMARY_TYPE = "struct<h:boolean,p:array<string>,m:int,s:array<string>>"


def _summary(h: Column, p: Column, m: Column, s: Column) -> Column:
    return F.struct(
        h.alias("h"),
        p.cast("array<string>").alias("p"),
        m.cast("int").alias("m"),
        s.cast("array<string>").alias("s"),
    )


def empty_summary() -> Column:
    empty = F.array().cast("array<string>")
    return _summary(F.lit(False), empty, F.lit(0), empty)


def code_summary(code: Column, home: Column) -> Column:
    """Summary of a single code: a home code cuts; any other code is one
    island of one country; a null code is the empty sequence."""
    one = F.array(code)
    empty = F.array().cast("array<string>")
    return (
        F.when(code.isNull(), empty_summary())
        .when(code == home, _summary(F.lit(True), empty, F.lit(0), empty))
        .otherwise(_summary(F.lit(False), one, F.lit(0), one))
    )


def leg_summary(origin: Column, destination: Column, home: Column) -> Column:
    """Summary of one row's two codes (origin, then destination), written out
    directly: equal to combining the two code summaries, with far smaller
    expressions."""
    empty = F.array().cast("array<string>")
    ho = F.coalesce(origin == home, F.lit(False))
    hd = F.coalesce(destination == home, F.lit(False))
    o = F.when(origin.isNotNull() & ~ho, F.array(origin)).otherwise(empty)
    d = F.when(destination.isNotNull() & ~hd, F.array(destination)).otherwise(empty)
    both = F.array_union(o, d)
    return _summary(
        ho | hd,
        F.when(ho, empty).when(hd, o).otherwise(both),
        F.lit(0),
        F.when(hd, empty).when(ho, d).otherwise(both),
    )


def combine_summaries(a: Column, b: Column) -> Column:
    """Summary of sequence A followed by sequence B.

    h: whether a home code occurs; p: codes before the first home code (all
    codes when there is none); s: codes after the last home code (all codes
    when there is none); m: most distinct codes in a piece lying strictly
    between two home codes. The operation is associative and the empty
    summary is its identity, so pieces can be folded in any grouping.
    """
    bridge = F.when(a["h"] & b["h"], F.size(F.array_union(a["s"], b["p"]))).otherwise(F.lit(0))
    return _summary(
        a["h"] | b["h"],
        F.when(a["h"], a["p"]).otherwise(F.array_union(a["p"], b["p"])),
        F.greatest(a["m"], b["m"], bridge),
        F.when(b["h"], b["s"]).otherwise(F.array_union(a["s"], b["s"])),
    )


def summary_score(s: Column) -> Column:
    """Most distinct codes in one piece of the summarised sequence."""
    return F.when(s["h"], F.greatest(F.size(s["p"]), s["m"], F.size(s["s"]))).otherwise(
        F.size(s["p"])
    ).cast("int")


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_keys: Sequence[str],
    summary: str = "summary",
) -> DataFrame:
    """Fold ``summary`` in the order of ``order_keys`` within ``keys``.

    Runs one aggregation per order key, innermost first: level i groups by
    ``keys`` plus the order keys before it, collects ``(order_key, summary)``
    and folds the sorted list. Null order keys sort first.
    """
    current = df.select(*keys, *order_keys, summary)
    for i in range(len(order_keys) - 1, -1, -1):
        group = [*keys, *order_keys[:i]]
        ok = order_keys[i]
        current = current.groupBy(*group).agg(
            F.aggregate(
                F.array_sort(F.collect_list(F.struct(F.col(ok).alias("k"), F.col(summary).alias("v")))),
                empty_summary(),
                lambda acc, x: combine_summaries(acc, x["v"]),
            ).alias(summary)
        )
    return current


def island_runs(
    rows: DataFrame,
    home: str | None = "UK",
    key: str = "passengerId",
    order_keys: Sequence[str] = ("date", "flightId", "seq"),
    codes: Sequence[str] = ("from", "to"),
    home_column: str | None = None,
) -> DataFrame:
    """``(key, longestRun)``: for every key with at least one non-null code,
    the most distinct codes in one stretch of its ordered itinerary that
    contains no home code (0 when every code is home).

    The home code is the literal ``home``, or, when ``home_column`` names a
    column of ``rows``, each key's own home (one value per key).
    """
    present = rows.where(F.col(key).isNotNull())
    any_code = F.lit(False)
    for c in codes:
        any_code = any_code | F.col(c).isNotNull()
    present = present.where(any_code)
    # Sorting by ranges spreads a key that holds many rows over several tasks. Numbers
    # given in that order cut each key into stretches of a bounded size.
    order = [key, *order_keys]
    names = [f"c{i}" for i in range(len(codes))]
    columns = [F.col(c).alias(n) for c, n in zip(codes, names)]
    numbered = (
        present.select(*order, *columns, (F.col(home_column) if home_column else F.lit(home)).alias("home"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(key, *names, "home", F.monotonically_increasing_id().alias("at"))
    )

    def row_summary(row: Column, home: Column) -> Column:
        if len(codes) == 2:
            return leg_summary(row["c0"], row["c1"], home)
        out = empty_summary()
        for name in names:
            out = combine_summaries(out, code_summary(row[name], home))
        return out

    stretches = (
        numbered.groupBy(key, F.floor(F.col("at") / ROWS_PER_STRETCH).alias("stretch"))
        .agg(F.first("home").alias("home"), F.array_sort(F.collect_list(F.struct("at", *names))).alias("rows"))
        .select(
            key,
            "stretch",
            F.aggregate("rows", empty_summary(), lambda acc, row: combine_summaries(acc, row_summary(row, F.col("home")))).alias("summary"),
        )
    )
    folded = fold_in_order(stretches, [key], ["stretch"])
    return folded.select(key, summary_score(F.col("summary")).alias("longestRun"))
