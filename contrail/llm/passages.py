"""Removal of passages that other documents hold as well.

Repeated passages often sit inside other text, so a paragraph here is any run
of 25 words, not a line.

1. Every paragraph of a text gets one MinHash value over its twelve-word
   shingles. Neighbours mostly share it, so there is about one key for seven
   words. A passage of 50 words or more at a Jaccard similarity of 0.8 always has
   25 words in a row unchanged, and equal paragraphs have equal keys: one band of
   one value finds them all;
2. each document is joined with the first document that holds a shared key. From
   every place of a shared key the two texts are compared word by word both ways,
   over gaps of up to two changed, added or missing words;
3. where such a comparison explains no shared key, as the first document only quotes a
   part of the passage, all documents with that key list their windows of ``min_words``
   words around it, and equal windows are found by their hashes. So an exact repeat
   goes whichever earlier document holds it; a changed one is looked for in the first
   document of each key;
4. stretches of at least ``min_words`` words whose five-word shingles have a
   Jaccard similarity of 0.8 are removed. Every passage stays in the document with
   the smallest id that holds it. Connected components over the matching runs
   number the clusters of passages.

Null texts, texts of fewer than ``min_words`` words and rows without an id never
lose anything. Repeats within one document stay, and rows with the same id count
as one document, each of whose texts loses its own passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tables import read_table, unused_prefix
from contrail.llm.words import FACTOR, mixed, slices, text_bytes, word_hashes, word_starts
from contrail.operators.graph import connected_components
from contrail.operators.lineage import written

PARAGRAPH, KEY, SHINGLE = 25, 12, 5
MIN_WORDS, SIMILARITY = 50, 0.8
# Words to skip in either text where they differ, fewest first.
GAPS = [(1, 1), (1, 0), (0, 1), (2, 2), (2, 1), (1, 2), (2, 0), (0, 2)]
# Keys are looked up in a table of so many bits; more keys make it list more windows
# than needed, never fewer.
BITS = 1 << 27


def _keys(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place within the text, and value of the smallest shingle of
    every paragraph, each place once."""
    choice = PARAGRAPH - KEY + 1
    windows = np.maximum(np.diff(first) - PARAGRAPH + 1, 0)
    if not windows.any():
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    padded = np.append(words, np.zeros(KEY, np.uint64))
    with np.errstate(over="ignore"):
        shingle = padded[: len(words)]
        for i in range(1, KEY):
            shingle = shingle * FACTOR + padded[i : i + len(words)]
        shingle = mixed(shingle)
    # The smallest of ``choice`` neighbours, with its place in the low bits.
    low = np.uint64(0xFFFFFFFF)
    smallest = np.append((shingle & ~low) | np.arange(len(words), dtype=np.uint64), np.full(choice, ~np.uint64(0)))
    width = 1
    while 2 * width <= choice:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    smallest = np.minimum(smallest[: len(words)], smallest[choice - width : len(words) + choice - width])
    text = np.repeat(np.arange(len(windows)), windows)
    at = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows - first[:-1], windows)
    place = (smallest[at] & low).astype(np.int64)
    new = np.append(True, place[1:] != place[:-1])
    text, place = text[new], place[new]
    return text, place - first[text], shingle[place].view(np.int64)


def paragraph_keys(docs: DataFrame) -> DataFrame:
    """``(doc_id, key)``: the paragraph keys of every text."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for at, part in slices(batch.column("text")):
                text, _, keys = _keys(*word_hashes(*text_bytes(part)))
                # Words said over and over give a key again and again.
                order = np.lexsort((keys, text))
                text, keys = text[order], keys[order]
                new = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[: len(text)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[at + text[new]]), pa.array(keys[new])], ["doc_id", "key"])

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(choose, "doc_id long, key long")


def _equal_words(x: np.ndarray, y: np.ndarray) -> int:
    """With how many equal words two texts begin."""
    at, step, most = 0, 32, min(len(x), len(y))
    while at < most:
        differ = x[at : min(at + step, most)] != y[at : min(at + step, most)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return most


def _runs_onward(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """``(place in x, place in y, length)`` of the runs of equal words from the
    start of both texts on, over small gaps. Only the last may be under a shingle."""
    runs = [(0, 0, _equal_words(x, y))]
    while True:
        i, j = runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]
        mine, other = x[i : i + SHINGLE + 2].tolist(), y[j : j + SHINGLE + 2].tolist()
        ahead = [sum(1 for _ in takewhile(bool, map(eq, mine[a : a + SHINGLE], other[b : b + SHINGLE]))) for a, b in GAPS]
        length = max(ahead)
        if not length:
            return runs
        a, b = GAPS[ahead.index(length)]
        if length < SHINGLE:
            return [*runs, (i + a, j + b, length)]
        runs.append((i + a, j + b, _equal_words(x[i + a :], y[j + b :])))


def _similar(runs: list[tuple[int, int, int]], min_words: int) -> Iterator[tuple[int, int, int]]:
    """``(start, stop, shift)`` of the stretches of ``runs`` that are long and
    similar enough; where the whole is not, its shortest run parts it."""
    parts = [runs]
    while parts:
        runs = parts.pop()
        if not runs or runs[-1][0] + runs[-1][2] - runs[0][0] < min_words:
            continue
        mine, other = (runs[-1][side] + runs[-1][2] - runs[0][side] - SHINGLE + 1 for side in (0, 1))
        common = sum(max(n - SHINGLE + 1, 0) for _, _, n in runs)
        if common >= SIMILARITY * (mine + other - common):
            yield runs[0][0], runs[-1][0] + runs[-1][2], runs[0][0] - runs[0][1]
        else:
            weakest = min(range(len(runs)), key=lambda i: runs[i][2])
            parts += [runs[:weakest], runs[weakest + 1 :]]


def shared_passages(
    x: np.ndarray, y: np.ndarray, x_keys: tuple[np.ndarray, np.ndarray], y_keys: tuple[np.ndarray, np.ndarray], min_words: int = MIN_WORDS
) -> list[tuple[int, int, int]]:
    """``(start, stop, shift)``: the passages of ``x`` that ``y`` holds ``shift``
    words further left. Texts are word hashes; keys are places and values."""
    places: dict[int, list[int]] = {}
    for place, key in zip(*(k.tolist() for k in y_keys)):
        known = places.setdefault(key, [])
        # Of words said over and over, the first and the last place will do.
        if len(known) > 1 and place - known[-1] < PARAGRAPH and known[-1] - known[-2] < PARAGRAPH:
            known[-1] = place
        else:
            known.append(place)
    found: list[tuple[int, int, int]] = []
    done = 0
    seen: dict[int, int] = {}
    for i, key in zip(*(k.tolist() for k in x_keys)):
        if i + KEY <= done:
            continue
        for j in places.get(key, ()):
            if i < seen.get(i - j, 0):
                continue
            after = _runs_onward(x[i:], y[j:])
            before = _runs_onward(x[:i][::-1], y[:j][::-1])
            middle = (i - before[0][2], j - before[0][2], before[0][2] + after[0][2])
            left = [(i - a - n, j - b - n, n) for a, b, n in before[:0:-1]]
            right = [(i + a, j + b, n) for a, b, n in after[1:]]
            for a, b, n in [middle, *right]:
                seen[a - b] = max(a + n, seen.get(a - b, 0))
            # A few equal words beyond the last gap count only where the passage needs them.
            inner = [*(r for r in left if r[2] >= SHINGLE), middle, *(r for r in right if r[2] >= SHINGLE)]
            new = list(_similar(inner, min_words)) or list(_similar([*left, middle, *right], min_words))
            found += new
            done = max([done, *(stop for start, stop, _ in new if start <= i < stop)])
    return found


def joined_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or nearly touching runs as one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(runs):
        if out and start - out[-1][1] <= 2:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def compared_with_first(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, version, first_id, start, stop, shift)``: word runs of a document that
    the earlier document ``first_id`` holds ``shift`` words further left. Rows of a
    ``key`` alone name shared keys that lie in no such run."""
    keys = written(paragraph_keys(docs), "paragraphs")
    # Written, so that the join below may split a very common key.
    shared = written(
        keys.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last")).where("first_id < last").drop("last"),
        "shared-paragraphs",
    )
    meetings = keys.join(shared, "key").where("doc_id > first_id").select("doc_id", "first_id").distinct()
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            open_keys: set[int] = set()
            for at, part in slices(batch.column("text")):
                sides = []
                for column in (part, batch.column("first_text").slice(at, len(part))):
                    words, first = word_hashes(*text_bytes(column))
                    text, place, key = _keys(words, first)
                    cut = np.searchsorted(text, np.arange(len(part) + 1))
                    sides.append([(words[first[i] : first[i + 1]], (place[cut[i] : cut[i + 1]], key[cut[i] : cut[i + 1]])) for i in range(len(part))])
                for i, ((x, x_keys), (y, y_keys)) in enumerate(zip(*sides)):
                    pair = [batch.column(c)[at + i].as_py() for c in ("doc_id", "version", "first_id")]
                    runs = set(shared_passages(x, y, x_keys, y_keys, min_words))
                    found += [(*pair, *run, None) for run in runs]
                    place, key = x_keys
                    unexplained = np.isin(key, y_keys[1])
                    for start, stop, _ in runs:
                        unexplained &= (place < start) | (place + KEY > stop)
                    open_keys.update(key[unexplained].tolist())
            found += [(None,) * 6 + (key,) for key in open_keys]
            columns = list(zip(*found)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.int32()] * 3 + [pa.int64()])],
                ["doc_id", "version", "first_id", "start", "stop", "shift", "key"],
            )

    return (
        meetings.join(texts, "doc_id")
        .join(texts.select(F.col("doc_id").alias("first_id"), F.col("text").alias("first_text")), "first_id")
        .mapInArrow(compare, "doc_id long, version long, first_id long, start int, stop int, shift int, key long")
    )


def _window_codes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each of ``starts`` on."""
    width = 1
    with np.errstate(over="ignore"):
        while 2 * width <= size:
            words = mixed(words[:-width] * FACTOR + words[width:])
            width *= 2
        return mixed(words[starts] * FACTOR + words[starts + size - width])


def equal_windows(docs: DataFrame, keys: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, version, first_id, start, stop, shift)``: runs of ``min_words`` words or more around
    one of ``keys`` that the first document with the same words holds."""
    place = F.pmod("key", F.lit(BITS)) + 1
    bitmaps = keys.groupBy(F.bitmap_bucket_number(place).alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    listed = np.zeros(BITS // 8, np.uint8)
    for number, bits in bitmaps.collect():
        listed[(number - 1) * len(bits) : number * len(bits)] = np.frombuffer(bits, np.uint8)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, version = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
            for at, part in slices(batch.column("text")):
                words, first = word_hashes(*text_bytes(part))
                text, place, key = _keys(words, first)
                bit = key % BITS
                wanted = (listed[bit >> 3] >> (bit & 7) & 1).astype(bool)
                text, place = text[wanted], first[text[wanted]] + place[wanted]
                begin, end = np.maximum(place + KEY - min_words, first[text]), np.minimum(place, first[text + 1] - min_words) + 1
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, begin[begin < end], 1)
                np.add.at(change, end[begin < end], -1)
                starts = np.flatnonzero(np.cumsum(change))
                if len(starts):
                    text = np.searchsorted(first, starts, side="right") - 1
                    columns = [ids[at + text], version[at + text], (starts - first[text]).astype(np.int32), _window_codes(words, starts, min_words).view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "version", "start", "code"])

    named = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).where("doc_id IS NOT NULL")
    held = written(named.mapInArrow(windows, "doc_id long, version long, start int, code long"), "windows")
    first = held.groupBy("code").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
    repeated = held.join(first.where("first.doc_id < last"), "code").where("doc_id > first.doc_id")
    line = ["doc_id", "version", "first_id", "shift"]
    repeated = repeated.select("doc_id", "version", F.col("first.doc_id").alias("first_id"), "start", (F.col("start") - F.col("first.start")).alias("shift"))
    # Windows that follow one another make one run.
    run = F.col("start") - F.dense_rank().over(Window.partitionBy(*line).orderBy("start"))
    runs = repeated.withColumn("run", run).groupBy(*line, "run").agg(F.min("start").alias("start"), (F.max("start") + min_words).alias("stop"))
    return runs.select("doc_id", "version", "first_id", "start", "stop", "shift")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, version, first_id, start, stop, shift)``: word runs of a document that
    the earlier document ``first_id`` holds ``shift`` words further left."""
    found = written(compared_with_first(docs, min_words), "compared-passages")
    runs, keys = found.where("key IS NULL").drop("key"), found.where("key IS NOT NULL").select("key")
    return runs if keys.isEmpty() else runs.union(equal_windows(docs, keys, min_words)).distinct()


def passage_clusters(runs: DataFrame) -> DataFrame:
    """``(doc_id, clusters)``: the numbers of the clusters whose passages a
    document has lost. Matching runs, and runs that overlap in one document,
    belong to one cluster."""
    runs = runs.drop("version").distinct()
    sides = runs.select("doc_id", "start", "stop").union(
        runs.select("first_id", F.col("start") - F.col("shift"), F.col("stop") - F.col("shift"))
    )
    line = Window.partitionBy("doc_id").orderBy("start", "stop")
    reach = F.max("stop").over(line.rowsBetween(Window.unboundedPreceding, -1))
    places = (
        sides.distinct()
        .withColumn("opens", F.when(F.col("start") < reach, None).otherwise(F.col("start")))
        .withColumn("region", F.xxhash64("doc_id", F.last("opens", True).over(line)))
        .select("doc_id", "start", "stop", "region")
    )
    mine = places.select("doc_id", "start", "stop", F.col("region").alias("a"))
    theirs = places.select(
        F.col("doc_id").alias("first_id"), F.col("start").alias("from"), F.col("stop").alias("to"), F.col("region").alias("b")
    )
    edges = written(
        runs.withColumn("from", F.col("start") - F.col("shift"))
        .withColumn("to", F.col("stop") - F.col("shift"))
        .join(mine, ["doc_id", "start", "stop"])
        .join(theirs, ["first_id", "from", "to"])
        .select("doc_id", "a", "b"),
        "passage-links",
    )
    return (
        edges.join(connected_components(edges, "a", "b").withColumnRenamed("node", "a"), "a")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("component")).alias("clusters"))
    )


def without_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``docs`` with the given word runs cut from ``text``; adds the number of words cut as
    ``removed_words`` and the numbers of their ``clusters`` (null where nothing was cut), in
    place of columns of these names. Other columns stay as they are."""
    docs = docs.drop("removed_words", "clusters")
    names, own = docs.columns, unused_prefix(docs)
    spans = runs.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "stop")).alias(f"{own}runs"))
    spans = spans.join(passage_clusters(runs), "doc_id").withColumnsRenamed(
        {"doc_id": f"{own}id", "version": f"{own}version", "clusters": f"{own}clusters"}
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column("text").to_pylist(), []
            for i, spans in enumerate(batch.column(f"{own}runs").to_pylist()):
                lost = joined_runs([(s["start"], s["stop"]) for s in spans or []])
                removed.append(sum(stop - start for start, stop in lost))
                if lost:
                    data, at = text_bytes(batch.column("text").slice(i, 1))
                    starts = np.append(word_starts(data, at)[0], len(data))
                    keep, raw = 0, data.tobytes()
                    pieces = []
                    for start, stop in lost:
                        pieces.append(raw[keep : starts[start]])
                        keep = starts[stop]
                    texts[i] = b"".join([*pieces, raw[keep:]]).decode()
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            columns += [pa.array(removed, pa.int32()), batch.column(f"{own}clusters")]
            yield pa.RecordBatch.from_arrays(columns, [*names, "removed_words", "clusters"])

    same = (F.col("doc_id") == F.col(f"{own}id")) & (F.xxhash64("text") == F.col(f"{own}version"))
    joined = docs.join(spans, same, "left").select(*names, f"{own}runs", f"{own}clusters")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return joined.mapInArrow(cut, f"{schema}, removed_words int, clusters array<bigint>")


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with passages of earlier documents removed; adds
    ``removed_words`` and ``clusters`` (null where nothing was removed), in place
    of columns of these names."""
    return without_runs(docs, written(repeated_runs(docs, min_words), "repeated-runs"))


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a table folder without the passages of earlier ones."""
    return without_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
