"""Small documents made up for the tests, with odd rows among them: null, empty
and one-word texts, repeated rows, and columns with clashing names."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm.bpe import Encoder, Vocabulary, decoded, encoded, word_vocabulary
from contrail.llm.language import trained_network, with_language
from contrail.llm.ngram_join import fewest_matches, near_copies
from contrail.llm.passages import without_repeated_passages

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, letters: str = "abcdefghij") -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(words)]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force(spark):
    texts: list[str | None] = [None, "", "one", "one", "one two", " \n "]
    for group in range(6):
        base = prose(group, 80)
        texts.append(" ".join(base))
        for change in range(8):
            copy = list(base)
            for i in range(change % 5):
                copy[(17 * i + 7 * change) % 80] = f"new{change}{i}"
            texts.append("  ".join(copy) if change == 3 else " ".join(copy))
    sets = [shingles(t) for t in texts]
    links = {i: set() for i in range(len(texts))}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                links[i].add(j)
                links[j].add(i)
    # Extra columns named like the operator's own must not matter.
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, node int, signature string")
    found = {r["doc_id"]: r for r in near_copies(docs).collect()}
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        assert found[i]["class_id"] == min(seen)
        assert found[i]["kept"] == (min(seen) == i)


def test_pruning_keeps_pairs_at_the_threshold():
    # 96 values of a pair at similarity 0.8: about 77 are equal.
    assert fewest_matches(96, 0.8, 1e-6) < 60
    assert fewest_matches(96, 0.8, 0.5) > 70


def test_near_copies_of_nothing(spark):
    assert near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_passage_inside_other_text_goes(spark):
    passage = prose(1, 60)
    rows = [
        (3, " ".join(prose(2, 40) + passage + prose(3, 30))),
        (1, " ".join(prose(4, 70) + passage + prose(5, 90))),
        (7, " ".join(passage)),
        (8, " ".join(prose(6, 30) + passage[:30] + prose(7, 60))),
        (9, None),
        (10, ""),
        (11, " ".join(prose(8, 200))),
    ]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, start string")
    found = {r["doc_id"]: r for r in without_repeated_passages(docs).collect()}
    assert found[1]["text"] == dict(rows)[1] and found[1]["clusters"] is None
    assert found[3]["text"].split() == prose(2, 40) + prose(3, 30)
    assert found[7]["text"] == "" and found[7]["removed_words"] == 60
    assert found[3]["clusters"] == found[7]["clusters"]
    for i in (8, 9, 10, 11):
        assert found[i]["text"] == dict(rows)[i] and found[i]["removed_words"] == 0


def test_slightly_changed_passage_goes(spark):
    passage = prose(1, 90)
    changed = [*passage[:40], "other", *passage[41:]]
    docs = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(prose(2, 50) + changed))], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in without_repeated_passages(docs).collect()}
    assert found[2].split() == prose(2, 50)


def test_short_passages_with_a_changed_or_added_word_go(spark):
    rows, kept = [], {}
    for case in range(120):
        words, at = 50 + case % 3 * 10, 5 + case * 7 % 40
        passage, around = prose(1000 + case, words), prose(3000 + case, 80)
        changed = [*passage[:at], "other", *passage[at + case % 2 :]]
        rows.append((case, " ".join(prose(2000 + case, 30) + passage + prose(4000 + case, 30))))
        rows.append((1000 + case, " ".join(around[:40] + changed + around[40:])))
        kept[1000 + case] = around
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"].split() for r in without_repeated_passages(docs).where("doc_id >= 1000").collect()}
    assert found == kept


def test_every_place_of_a_key_is_compared(spark):
    passage = prose(1, 55)
    early = prose(2, 30) + passage[:40] + prose(3, 30) + passage + prose(4, 30)
    docs = spark.createDataFrame([(1, " ".join(early)), (2, " ".join(prose(5, 40) + passage))], "doc_id long, text string")
    found = {r["doc_id"]: r["text"].split() for r in without_repeated_passages(docs).collect()}
    assert found == {1: early, 2: prose(5, 40)}


def test_passages_that_only_later_documents_hold_whole(spark):
    rows, early, late = [], {}, {}
    for case in range(200):
        words, quoted = [(50, 45), (50, 49), (55, 49), (60, 49)][case % 4]
        passage, skipped = prose(case, words), case // 4 % (words - quoted + 1)
        around = [prose(1000 * i + case, 60) for i in range(1, 4)]
        held = passage[skipped : skipped + quoted], passage, passage
        rows += [(1000 * i + case, " ".join(a[:30] + h + a[30:])) for i, (a, h) in enumerate(zip(around, held))]
        early[case], late[2000 + case] = rows[-3][1], around[2]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in without_repeated_passages(docs).collect()}
    assert {i: found[i] for i in early} == early
    # Words beside a passage may happen to be those beside its quote.
    for i, around in late.items():
        left = found[i].split()
        assert len(left) >= 57 and left[:27] == around[:27] and left[-27:] == around[-27:] and set(left) <= set(around)


def test_exact_repeats_equal_brute_force(spark):
    r = np.random.default_rng(6)
    pieces = [prose(i, n) for i, n in enumerate(r.integers(15, 90, 40).tolist())]
    texts = [sum((pieces[i] for i in r.integers(0, 40, 6)), []) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {x["doc_id"]: x["text"].split() for x in without_repeated_passages(docs).collect()}
    known: set[tuple[str, ...]] = set()
    for i, text in enumerate(texts):
        windows = [tuple(text[at : at + 50]) for at in range(len(text) - 49)]
        repeated = {w for at, window in enumerate(windows) if window in known for w in range(at, at + 50)}
        known.update(windows)
        left = [w for at, w in enumerate(text) if at not in repeated]
        # Beyond exact repeats, a few words may go with a changed passage.
        assert len(found[i]) <= len(left) and len(found[i]) >= len(left) - 50


ODD_TEXTS = [
    "Hello  World's don't\n42 15", "<|startoftext|>a b<|endoftext|> x", "é É ﬁ \x00\x07 日本語", "",
    "!!! ... 's'S aaaaaaa", "   ", "a<|STARTOFTEXT|>b", "İstanbul ẞ ΟΔΟΣ", "x\x85y​ z\x1cq", "ab" * 3000,
]


@pytest.fixture(scope="module")
def vocabulary_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return word_vocabulary()


def test_tokens_equal_the_tokenizers_library(spark, vocabulary_path):
    expected = Tokenizer.from_file(vocabulary_path)
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (99, None)], "doc_id long, text string")
    for row in decoded(encoded(docs, vocabulary_path), vocabulary_path).collect():
        text = "" if row["doc_id"] == 99 else ODD_TEXTS[row["doc_id"]]
        ids = expected.encode(text, add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == expected.decode(ids, skip_special_tokens=False)


def test_encoder_forgets_words_without_harm(vocabulary_path, monkeypatch):
    monkeypatch.setattr("contrail.llm.bpe.KNOWN_WORDS", 3)
    encoder = Encoder(Vocabulary(vocabulary_path))
    first = encoder(["some words here", "more words"])
    assert all(np.array_equal(a, b) for a, b in zip(first, encoder(["some words here", "more words"])))


def test_languages_of_held_out_texts(spark):
    # Two made-up languages that differ in their letters.
    rows = [(i, " ".join(prose(i, 30, "abcde" if i % 2 else "vwxyz")), "left" if i % 2 else "right") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, "left"), (901, "12 !?", None), (902, "", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in with_language(docs, trained_network(docs)).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows]) > 0.98
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (900, 901, 902))


def test_no_labels_give_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert with_language(docs, trained_network(docs)).first()["lang_pred"] == "und"
