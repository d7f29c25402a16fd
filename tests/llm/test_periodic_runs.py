"""Periodic runs against a search that tries every period at every place. All texts
are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from contrail.llm.periodic_runs import run_digests, runs_of, with_periodic_runs


def every_run(words) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            if length >= max(12, 2 * q):
                found.setdefault((at, length), q)
            at = end + 1
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def found_runs(texts: list[list[int]]) -> list[list[tuple[int, int, int]]]:
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    runs = list(zip(*(x.tolist() for x in runs_of(np.array(sum(texts, []), np.uint64), first))))
    return [[(s - a, n, q) for s, n, q in runs if a <= s < b] for a, b in zip(first, first[1:])]


@pytest.mark.parametrize("letters, seed", [(1, 0), (2, 1), (2, 2), (3, 3), (6, 4), (50, 5)])
def test_random_texts(letters, seed):
    r = random.Random(seed)
    texts = []
    for _ in range(120):
        words: list[int] = []
        for _ in range(r.randrange(6)):
            piece = [r.randrange(letters) for _ in range(r.randrange(1, 30))]
            times = r.choice([1, 1, 2, 3, 5])
            words += piece * times + piece[: r.randrange(len(piece))]
        texts.append(words)
    assert found_runs(texts) == [every_run(t) for t in texts]


def test_runs_of_one_small_period_that_touch():
    block = [1, 2] * 40 + [1]
    texts = [block * 2, block * 3, [1] * 70 + [2] + [1] * 80 + [2] + [1] * 75, ([1] * 9 + [2]) * 9 + [1] * 40 + [2] + [1] * 9]
    assert found_runs(texts) == [every_run(t) for t in texts]


def test_fibonacci_and_thue_morse_words():
    a, b = [1], [1, 2]
    while len(b) < 900:
        a, b = b, b + a
    thue_morse = [bin(i).count("1") % 2 for i in range(4096)]
    for text in (b, thue_morse):
        assert found_runs([text]) == [every_run(text)]


def test_very_long_texts():
    n = 300_000
    assert found_runs([[7] * n + [8] + [7] * n]) == [[(0, n, 1), (n + 1, n, 1)]]
    assert found_runs([[7] * n + [8] + [7] * n + [8]]) == [[(0, n, 1), (0, 2 * n + 2, n + 1), (n + 1, n, 1)]]


def test_digests_and_odd_rows(spark):
    chorus = "la  la\tla la la la la la la la la la oh"
    rows = [(1, f"so {chorus}", "mine"), (2, None, "mine"), (2, "", "mine"), (None, " \n ", None), (3, "one two " * 7 + "end", "x"), (3, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    assert with_periodic_runs(docs).columns == ["doc_id", "text", "runs", "collapsed"]
    found = {(r["doc_id"], r["collapsed_sha256"]): r for r in run_digests(docs).collect()}
    sha = {t: hashlib.sha256(t.encode()).hexdigest() for t in ("so la oh", "", "one two end", "b", "1,12,1\n", "0,14,2\n")}
    assert len(found) == 5 and found.keys() == {(1, sha["so la oh"]), (2, sha[""]), (None, sha[""]), (3, sha["one two end"]), (3, sha["b"])}
    first, other = found[1, sha["so la oh"]], found[3, sha["one two end"]]
    assert tuple(first)[1:7] == (1, 1, 12, 1, 12000, sha["1,12,1\n"])
    assert tuple(other)[1:7] == (1, 0, 14, 2, 7000, sha["0,14,2\n"])
    assert tuple(found[3, sha["b"]])[1:7] == (0, None, None, None, None, sha[""])
    assert with_periodic_runs(docs.limit(0)).collect() == []
