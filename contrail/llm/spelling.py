"""Spelling variants: words of a corpus one edit apart, each led to its usual form.

1. Words are runs of Latin letters with A to Z in lower case; those of ``MIN_LETTERS``
   letters that occur ``MIN_COUNT`` times make up the vocabulary.
2. If two words differ by one inserted, deleted or replaced letter, they agree on the
   first half of the shorter one or on its last half. Words are grouped by these halves,
   the last ones read backwards, and only compared within a group. Large groups are
   dealt into blocks that meet two by two.
3. In a group, every word is compared with the sorted list of the others by dynamic
   programming: neighbours in the list share a prefix, and with it the first rows of the
   edit matrix, of which only a band three cells wide can hold one edit or none. Where
   a row has no such cell left, all words with that prefix are skipped.

Any length of words and texts counts in full. Null texts have no words. Documents are
not told apart, so ids may repeat or be missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import whole_groups
from contrail.operators.lineage import written

MIN_LETTERS, MIN_COUNT = 5, 3
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK = 20_000
# Words compared with their lists at once.
ASKING = 4096


def letter_runs(text: Column | str) -> Column:
    """All words of a text, A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: the words that are long and frequent enough."""
    words = docs.select(F.explode(letter_runs(text)).alias("word")).where(F.length("word") >= MIN_LETTERS)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


class SortedLists:
    """Sorted lists of different words, one after the other, with the number of letters
    that neighbours in a list have in common."""

    def __init__(self, words: pa.ChunkedArray, lists: np.ndarray):
        self.length = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        begins = np.append(True, lists[1:] != lists[:-1])
        self.shared = np.where(begins, -1, 0)
        alike = np.flatnonzero(~begins)
        while len(alike):
            at = self.shared[alike]
            alike = alike[self.letter(alike, at) == self.letter(alike - 1, at, 1)]
            self.shared[alike] += 1

    def letter(self, row: np.ndarray, at: np.ndarray | int, beyond: int = 0) -> np.ndarray:
        """A letter of each row, or ``beyond`` outside the word."""
        inside = (at >= 0) & (at < self.length[row])
        return np.where(inside, self.letters[np.where(inside, self.start[row] + at, 0)], beyond)

    def one_edit_away(self, word: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of rows one edit apart: each of ``word`` and those from its ``first`` to
        before its ``stop``, a list or a part of one.

        The words of a list that begin alike are a range of it, and share a row of the
        edit matrix: the edits from their first i letters to i - 1, i and i + 1 letters of
        ``word``. A range whose row holds no 0 or 1 is left out."""
        found = [(word[:0], word[:0])]
        less, same, more = (np.full(len(word), n, np.int8) for n in (2, 0, 1))
        i = 0
        while len(word):
            ended = self.length[first] == i
            cell = self.length[word] - i
            edits = np.select([cell == -1, cell == 0, cell == 1], [less, same, more], 2)
            near = ended & (edits == 1)
            found.append((word[near], first[near]))
            # Every range parts where its words go on with different letters.
            parts = np.flatnonzero(self.shared <= i)
            first = first + ended
            inner = np.searchsorted(parts, first, side="right")
            count = np.where(first < stop, np.searchsorted(parts, stop) - inner + 1, 0)
            owner = np.repeat(np.arange(len(word)), count)
            turn = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            edge = np.append(parts, 0)
            begin = np.where(turn == 0, first[owner], edge[inner[owner] + turn - 1])
            end = np.where(turn == count[owner] - 1, stop[owner], edge[np.minimum(inner[owner] + turn, len(parts))])
            word, first, stop = word[owner], begin, end
            letter = self.letter(first, i)
            less = np.minimum(less[owner] + (letter != self.letter(word, i - 1, 1)), same[owner] + 1)
            same = np.minimum(np.minimum(same[owner] + (letter != self.letter(word, i, 1)), more[owner] + 1), less + 1)
            more = np.minimum(more[owner] + (letter != self.letter(word, i + 1, 1)), same + 1)
            open_ = np.minimum(np.minimum(less, same), more) < 2
            word, first, stop, less, same, more = (x[open_] for x in (word, first, stop, less, same, more))
            i += 1
        words, others = zip(*found)
        return np.concatenate(words), np.concatenate(others)


def _halves(words: DataFrame) -> DataFrame:
    """``words`` once for every half that a near word may share: adds ``shortest``, the
    length of the shorter word of a pair, ``back`` (whether the last half is meant),
    ``read``, the word read from that half, and ``front``, a code of the first half."""
    size = F.length("word")
    sides = F.explode(F.array(F.lit(False), F.lit(True))).alias("back")
    both = words.select("word", "n", F.explode(F.array(size - 1, size)).alias("shortest")).where(F.col("shortest") >= MIN_LETTERS)
    read = F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word"))
    half = F.substring(read, F.lit(1), F.floor(F.col("shortest") / 2).cast("int"))
    front = F.xxhash64(F.substring("word", F.lit(1), F.floor(F.col("shortest") / 2).cast("int")))
    return both.select("*", sides).select(
        "*", read.alias("read"), front.alias("front"), F.xxhash64("shortest", "back", half).alias("half")
    )


def _in_blocks(members: DataFrame, block: int) -> DataFrame:
    """``members`` of a half dealt into blocks of bounded size, each met with each: adds
    ``group`` (two blocks, or one met with itself) and the row's own block, ``mine``."""
    blocks = members.groupBy("half").agg(F.count("*").alias("members")).where("members > 1")
    blocks = blocks.select("half", F.ceil(F.col("members") / block).cast("int").alias("blocks"))
    return (
        members.join(blocks, "half")
        .withColumn("mine", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("group", F.xxhash64("half", F.least("mine", "other"), F.greatest("mine", "other")))
        .withColumn("itself", F.col("mine") == F.col("other"))
        .drop("half", "blocks", "other")
    )


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(word, n_near, near)`` for the words of ``(word, n)`` that have others one edit
    away: their number, and the most frequent one as ``near.word`` and ``near.n`` (ties:
    the first in code-point order)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            group, mine, itself, back, shortest, front, n = (
                table[c].to_numpy() for c in ("group", "mine", "itself", "back", "shortest", "front", "n")
            )
            begins = np.append(True, (group[1:] != group[:-1]) | (mine[1:] != mine[:-1]))
            lists = np.cumsum(begins) - 1
            edge = np.append(np.flatnonzero(begins), len(group))
            # A block that meets another has it before or after itself.
            before = np.append(-1, group[1:] == group[:-1])[edge[:-1]] == 1
            other = np.where(itself, lists, np.where(before[lists], lists - 1, lists + 1))
            words, length = SortedLists(table["read"], lists), pc.utf8_length(table["word"]).to_numpy()
            rank = pc.rank(table["word"]).to_numpy()
            asking = np.flatnonzero(other <= lists[-1])
            asking = asking[group[edge[other[asking]]] == group[asking]]
            for at in range(0, len(asking), ASKING):
                word = asking[at : at + ASKING]
                word, near = words.one_edit_away(word, edge[other[word]], edge[other[word] + 1])
                # Other pairs meet by their first halves, or with a longer half.
                here = (np.minimum(length[word], length[near]) == shortest[word]) & ~(back[word] & (front[word] == front[near]))
                word, near = word[here], near[here]
                order = np.lexsort((rank[near], -n[near], word))
                word, near = word[order], near[order]
                first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
                count = np.diff(np.append(first, len(word)))
                best = table.take(near[first])
                columns = [table["word"].take(word[first]), pa.array(count), best["n"], best["word"]]
                yield from pa.table(columns, ["word", "n_near", "n", "near"]).to_batches()

    order = ["group", "mine", "read"]
    met = (
        _in_blocks(_halves(words), block)
        .repartition("group")
        .sortWithinPartitions(*order)
        .mapInArrow(compare, "word string, n_near long, n long, near string")
    )
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("near").alias("word"), "n"))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("near"))


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per word of the vocabulary of ``docs``: how often it occurs (``n``), the
    number of words one edit away (``n_near``), and the most frequent of them as its
    ``form`` with its count ``form_n``, if that is at least twice as frequent. ``root`` is
    where the forms lead in the end, the word itself if it has none."""
    words = written(vocabulary(docs, text), "vocabulary")
    known = F.col("near.n") >= 2 * F.col("n")
    forms = written(
        words.join(near_words(words), "word", "left").select(
            "word",
            F.when(known, F.col("near.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(known, F.col("near.n")).alias("form_n"),
        ),
        "forms",
    )
    # Every round doubles the steps taken; counts double with each, so there are few.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        led = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = led.select("word", "root")
        if led.where("next IS NOT NULL").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
