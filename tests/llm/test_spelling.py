"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm.spelling import SortedLists, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def expected(texts: list[str | None]) -> dict[str, tuple]:
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    count = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    best = {w: min(vs, key=lambda v: (-count[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and count[v] >= 2 * count[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), count[w], len(near[w]), count.get(form[w])) for w in count}


def variants(r: random.Random, letters: str, bases: int) -> list[str]:
    words = ["".join(r.choices(letters, k=r.randrange(4, 12))) for _ in range(bases)]
    for _ in range(6 * bases):
        w = r.choice(words)
        i = r.randrange(len(w))
        words.append(r.choice([w[:i] + w[i + 1 :], w[:i] + r.choice(letters) + w[i:], w[:i] + r.choice(letters) + w[i + 1 :]]) or "a")
    return words


@pytest.mark.parametrize("letters", ["ab", "abcdefghijßÿ"])
def test_scan_of_sorted_lists(letters):
    r = random.Random(3)
    lists = [sorted({*variants(r, letters, 30)}) for _ in range(3)] + [["a" * 50]]
    words = sum(lists, [])
    edges = np.cumsum([0, *map(len, lists)])
    which = np.repeat(np.arange(4), np.diff(edges))
    found = SortedLists(pa.chunked_array([words]), which)
    for other in range(4):
        size = len(words)
        pairs = found.one_edit_away(np.arange(size), np.full(size, edges[other]), np.full(size, edges[other + 1]))
        near = {(w, v) for w in words for v in lists[other] if one_edit(w, v)}
        assert {(words[i], words[j]) for i, j in zip(*pairs)} == near


def test_variants_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(8)
    words = variants(r, "abcEÉé", 80)
    texts = [" ".join(r.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(20)]
    texts += [None, "", "12 -- ×÷", "b" * 100_000, " ".join(["b" * 100_000, "b" * 99_999] * 3), *["colours, COLOURS; colourő"] * 4]
    docs = spark.createDataFrame([(t, "mine") for t in texts], "text string, word string")
    found = {x["word"]: (x["form"], x["root"], x["n"], x["n_near"], x["form_n"]) for x in spelling_variants(docs).collect()}
    assert found == expected(texts)
    assert len({v[1] for v in found.values()}) < len(found)
    assert spelling_variants(docs.limit(0)).collect() == []


def test_large_groups_meet_block_by_block(spark):
    words = sorted({w for w in variants(random.Random(5), "abc", 50) if len(w) >= 5})
    table = spark.createDataFrame([(w, len(w) * 7 % 5) for w in words], "word string, n long")
    whole, parts = ({tuple(r) for r in near_words(table, block).collect()} for block in (20_000, 7))
    assert whole == parts and len(whole) > 50
