"""Periodic runs: stretches of a text that say the same words over and over.

A run has a smallest period q (words q apart are equal), holds two periods and
``MIN_WORDS`` words at least, and cannot be extended. All runs of a text are found:

1. within a run of period q, the text and itself q words further agree on a
   stretch of q words or more, and of six at least. Seeds are therefore equal
   grams of six words for periods up to eleven, and of k = 12, 24, 48, ... words
   for periods from k to 2k - 1, where such pairs are rare;
2. occurrences of a gram that lie less than half its length apart belong to one
   run of a smaller period, which no pair within it can leave. Of such a chain only
   the end is paired with other chains, so words repeated for ever cost no more
   than any others;
3. a table of how far each lag is covered drops the seeds of a stretch already
   seen; the others are extended both ways, by a binary search on fingerprints of
   word ranges. Of equal stretches the smallest period counts.

A word is a run of characters other than ASCII white space. Null texts count as
empty and, like texts of under ``MIN_WORDS`` words, have no run. Texts of any length
are taken whole. Rows are handled one by one, so ids may repeat or be missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import FACTOR, mixed, slices, text_bytes, word_hashes

MIN_WORDS = 12
GRAM = MIN_WORDS // 2
PAIRS_AT_ONCE = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from ``first`` to before ``last``, range by range, and the
    number of the range each belongs to."""
    count = np.maximum(last - first, 0)
    which = np.repeat(np.arange(len(count)), count)
    return first[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count), which


def _gram_pairs(place: np.ndarray, code: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(place, lag)`` of pairs of equal grams of ``k`` words whose lag only this
    length of gram looks for. Grams are sorted by ``code``, then ``place``."""
    group = np.cumsum(np.append(True, code[1:] != code[:-1])) - 1
    if k == GRAM:
        chain, ends, least = np.arange(len(place)), np.arange(len(place)), 1
    else:
        near = (group[1:] == group[:-1]) & (place[1:] - place[:-1] <= k // 2)
        chain = np.cumsum(np.append(True, ~near)) - 1
        ends, least = np.flatnonzero(np.append(~near, True)), k
    # Places of one group stand together, so one sorted key finds a range of lags.
    width = 3 * int(place.max()) + 3 * k
    key = group * width + place
    for after in (True, False) if k > GRAM else (True,):
        lags = (least, 2 * k) if after else (1 - 2 * k, 1 - k)
        first, last = (np.searchsorted(key, np.maximum(key[ends] + lag, group[ends] * width)) for lag in lags)
        total = np.cumsum(last - first)
        at = 0
        while at < len(ends):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, side="right")))
            other, which = _ranges(first[at:to], last[at:to])
            mine = ends[at:to][which]
            apart = chain[mine] != chain[other]
            mine, other = mine[apart], other[apart]
            yield np.minimum(place[mine], place[other]), np.abs(place[other] - place[mine])
            at = to


def _uncovered(place: np.ndarray, lag: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The seeds that do not continue a seed before them: each covers ``k`` words
    of its lag."""
    order = np.lexsort((place, lag))
    place, lag = place[order], lag[order]
    new = np.append(True, (lag[1:] != lag[:-1]) | (place[1:] > place[:-1] + k))[: len(place)]
    return place[new], lag[new]


def _seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(place, lag)``: one seed or more for every run of ``words``."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    k, grams = GRAM, max(len(words) - GRAM + 1, 0)
    code = np.zeros(grams, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(k if grams else 0):
            code = mixed(code * FACTOR + words[i : i + grams])
    place = np.arange(grams)
    while len(place) > 1:
        order = np.argsort(code[place], kind="stable")
        place = place[order]
        sorted_code = code[place]
        same = sorted_code[1:] == sorted_code[:-1]
        again = np.append(same, False) | np.append(False, same)
        place, sorted_code = place[again], sorted_code[again]
        if not len(place):
            break
        lots = [_uncovered(*pair, k) for pair in _gram_pairs(place, sorted_code, k)]
        found.append(_uncovered(*(np.concatenate(side) for side in zip(*lots)), k))
        # A gram twice as long can only repeat where both its halves do.
        repeats = np.zeros(grams + k, bool)
        repeats[place] = True
        place = np.flatnonzero(repeats[:grams] & repeats[k:])
        longer = np.zeros(grams, np.uint64)
        with np.errstate(over="ignore"):
            longer[place] = mixed(code[place] * FACTOR + code[place + k])
        code, k = longer, 2 * k
    place, lag = (np.concatenate(side) for side in zip(*found))
    return place, lag


class Fingerprints:
    """Compares ranges of words by two polynomials over prime fields."""

    PRIMES = (2147483647, 2147483629)

    def __init__(self, words: np.ndarray):
        random = np.random.default_rng(11)
        self.power, self.sums = [], []
        for prime in map(np.uint64, self.PRIMES):
            power, base = np.ones(1, np.uint64), np.uint64(random.integers(1 << 20, int(prime)))
            while len(power) <= len(words):
                power = np.concatenate([power, power * base % prime])
                base = base * base % prime
            self.power.append(power)
            self.sums.append(np.append(np.uint64(0), np.cumsum(words % prime * power[: len(words)] % prime) % prime))

    def equal(self, start: np.ndarray, stop: np.ndarray, lag: np.ndarray) -> np.ndarray:
        """Whether the words from ``start`` to ``stop`` come again ``lag`` further."""
        same = np.ones(len(start), bool)
        for prime, power, sums in zip(map(np.uint64, self.PRIMES), self.power, self.sums):
            here, there = (sums[b] + prime - sums[a] for a, b in ((start, stop), (start + lag, stop + lag)))
            same &= here % prime * power[lag] % prime == there % prime
        return same


def _reach(equal, most: np.ndarray) -> np.ndarray:
    """The largest number up to ``most`` for which ``equal`` holds, one per entry."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        holds = equal(middle)
        low, high = np.where(holds, middle, low), np.where(holds, high, middle - 1)
    return low


def runs_of(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of all runs within texts, by start, then period.
    ``words`` holds the word hashes of one text after the other, ``first`` where each
    starts; starts count from the beginning of ``words``."""
    text = np.repeat(np.arange(1, len(first), dtype=np.uint64), np.diff(first))
    with np.errstate(over="ignore"):
        # Words of different texts never agree.
        words = mixed(words + text * FACTOR)
    place, lag = _seeds(words)
    if not len(place):
        return place, place, place
    known = Fingerprints(words)
    after = _reach(lambda n: known.equal(place, place + n, lag), len(words) - place - lag)
    before = _reach(lambda n: known.equal(place - n, place, lag), place)
    start, length = place - before, before + after + lag
    order = np.lexsort((lag, length, start))
    start, length, lag = start[order], length[order], lag[order]
    keep = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])) & (length >= np.maximum(MIN_WORDS, 2 * lag))
    start, length, lag = start[keep], length[keep], lag[keep]
    order = np.lexsort((lag, start))
    return start[order], length[order], lag[order]


def with_periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, every run of ``text`` as start, length and period in
    words, by start, then period; and ``collapsed``, the text's words joined by one
    space without those that any run says again. Columns of these names are replaced."""
    docs = docs.drop("runs", "collapsed")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column("text")):
                data, edges = text_bytes(part)
                words, first = word_hashes(data, edges)
                start, length, period = runs_of(words, first)
                # How many runs begin, less those that end, to say a word again.
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                kept = np.cumsum(change)[:-1] == 0
                raw = data.tobytes()
                collapsed = []
                for i in range(len(part)):
                    said = raw[edges[i] : edges[i + 1]].split()
                    mine = kept[first[i] : first[i + 1]]
                    collapsed.append(b" ".join(said if mine.all() else compress(said, mine)).decode())
                text = np.searchsorted(first, start, side="right") - 1
                fields = [pa.array(x) for x in (start - first[text], length, period)]
                runs = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32()),
                    pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
                )
                columns = [*batch.slice(at, len(part)).columns, runs, pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "runs", "collapsed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(find, f"{schema}, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document of ``(doc_id, text)``: the number of runs, the longest one (ties:
    smallest start, then period; null without runs), and digests of all runs and of the
    collapsed text."""

    def line(run: Column) -> Column:
        return F.concat_ws(",", run["start"], run["length"], run["period"])

    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"]))), 1)
    found = with_periodic_runs(docs.select("doc_id", "text")).withColumn(
        "longest", F.when(F.size("runs") > 0, longest.cast("struct<neg:bigint,start:bigint,period:bigint,length:bigint>"))
    )
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
