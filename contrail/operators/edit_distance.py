"""Pairs of texts within two edits of each other.

An edit inserts, deletes or replaces one character. Texts within two edits become equal
once up to two characters are left out of each. So every text is listed by all that is
left of it in this way, and hardly any two texts meet that are not close, however many
syllables or words the texts have in common.

What is left of a text grows with the square of its length, so pairs with a text of more
than ``SHORT`` characters meet by segments. If a text is cut into three, two edits leave
one segment whole, and a text within two edits holds that segment close to where it
stood. Every text is listed by its segments, and looked up by those of its own pieces
that can match a segment of a text as long or up to two characters shorter: at most
twelve look-ups a text, whatever its length.

What meets is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.lineage import written

MOST_EDITS = 2
SEGMENTS = MOST_EDITS + 1
SHORT = 30
# Texts of one length whose hashes are worked out at once.
AT_ONCE = 2000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _segment(length: Column, number: int) -> tuple[Column, Column]:
    """Where a segment of a text of this length begins (from 0), and its length."""
    sizes = [F.floor((length + i) / SEGMENTS).cast("int") for i in range(SEGMENTS)]
    start = F.lit(0)
    for size in sizes[:number]:
        start = start + size
    return start, sizes[number]


def _key(length: Column, number: int, text: Column, start: Column, size: Column) -> Column:
    return F.xxhash64(length, F.lit(number), F.substring(text, start + 1, size))


def _shortened(letters: np.ndarray) -> np.ndarray:
    """For every text, a row of characters, a row of hashes: of the text without any two,
    any one and none of its characters."""
    size = letters.shape[1] + 2
    value = (letters.astype(np.uint64) + np.uint64(1)) * MIX
    value = (value ^ (value >> np.uint64(32))) * MIX
    # Two places that count for nothing stand in for characters that are left in.
    value = np.pad(value, ((0, 0), (0, 2)))
    weight = np.cumprod(np.full(size, MIX))
    # Sums up to each place, of characters that stay or move up by one or by two.
    stay, one, two = (
        np.pad(np.cumsum(value * weight[np.maximum(np.arange(size) - moved, 0)], axis=1), ((0, 0), (1, 0)))
        for moved in range(MOST_EDITS + 1)
    )
    i, j = np.triu_indices(size, 1)
    return stay[:, i] + one[:, j] - one[:, i + 1] + two[:, [size]] - two[:, j + 1]


def _list_shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch["id"].to_numpy(), np.array(batch["text"].to_pylist(), dtype=object)
        lengths = np.array([len(text) for text in texts])
        for length in np.unique(lengths):
            alike = np.flatnonzero(lengths == length)
            for at in range(0, len(alike), AT_ONCE):
                rows = alike[at : at + AT_ONCE]
                letters = np.frombuffer("".join(texts[rows]).encode("utf-32-le"), np.uint32).reshape(len(rows), length)
                keys = np.sort(_shortened(letters), axis=1)
                new = np.pad(keys[:, 1:] != keys[:, :-1], ((0, 0), (1, 0)), constant_values=True)
                listed = [np.repeat(ids[rows], new.sum(axis=1)), keys[new].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in listed], ["id", "key"])


def _meet_shortened(texts: DataFrame, text: Column) -> DataFrame:
    """``(short, long)``: texts of up to ``SHORT`` characters that may be near."""
    numbered = written(texts.where(F.length(text) <= SHORT).select(F.monotonically_increasing_id().alias("id"), text.alias("text")), "texts")
    listed = numbered.mapInArrow(_list_shortened, "id long, key long")
    # Spark takes the lists for as small as the texts and would broadcast them.
    met = listed.hint("merge").join(listed.withColumnRenamed("id", "other"), "key").where("id < other").select("id", "other").distinct()
    others = numbered.select(F.col("id").alias("other"), F.col("text").alias("long"))
    return met.join(numbered.withColumnRenamed("text", "short"), "id").join(others, "other").select("short", "long")


def _meet_by_segments(texts: DataFrame, text: Column) -> DataFrame:
    """``(short, long)``: texts that may be near, the longer one of more than ``SHORT``
    characters."""
    length = F.length(text)
    listed = texts.where(length > SHORT - MOST_EDITS).select(
        text.alias("short"),
        F.explode(F.array(*[_key(length, i, text, *_segment(length, i)) for i in range(SEGMENTS)])).alias("key"),
    )
    looked_up = []
    for less in range(MOST_EDITS + 1):
        for i in range(SEGMENTS):
            start, size = _segment(length - less, i)
            # With i segments before it changed, a segment moves by i places at most, and
            # those behind it have to make up for the rest.
            rest = MOST_EDITS - i
            for move in range(max(-i, less - rest), min(i, less + rest) + 1):
                fits = (start + move >= 0) & (start + move + size <= length)
                looked_up.append(F.when(fits, _key(length - less, i, text, start + move, size)))
    wanted = texts.where(length > SHORT).select(text.alias("long"), F.explode(F.array_distinct(F.array(*looked_up))).alias("key"))
    return wanted.where("key IS NOT NULL").join(listed, "key").select("short", "long")


def candidates(texts: DataFrame, column: str) -> DataFrame:
    """``(short, long)``: every two different texts that may be near, once."""
    text = F.col(column)
    ordered = (F.length("short") < F.length("long")) | (F.col("short") < F.col("long"))
    return _meet_shortened(texts, text).unionByName(_meet_by_segments(texts, text).where(ordered).distinct())


def near_texts(texts: DataFrame, column: str) -> DataFrame:
    """``(text1, text2, edits)``: every pair of different texts one or two edits apart,
    once, the smaller in binary order first. ``column`` holds distinct texts."""
    return (
        candidates(texts, column)
        .select(F.least("short", "long").alias("text1"), F.greatest("short", "long").alias("text2"))
        .withColumn("edits", F.levenshtein("text1", "text2", MOST_EDITS))
        .where("edits > 0")
    )
