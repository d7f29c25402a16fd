"""Rows no operator should stumble over: nulls, repeats, empty and very long
texts, empty tables, and columns named like those the operators add. All rows
are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm.bpe import decoded, encoded
from contrail.llm.language import trained_network, with_language
from contrail.llm.mixing import mixed_documents
from contrail.llm.ngram_join import near_copies
from contrail.llm.passages import without_repeated_passages
from contrail.llm.sharding import resharded

LONG = " ".join(f"word{i * 7919 % 5003}" for i in range(3000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))
ROWS = [
    (1, LONG, "en", "a"),
    (2, LONG, "en", "a"),
    (2, LONG, "en", "a"),
    (None, LONG, None, None),
    (None, None, None, None),
    (3, None, "en", "b"),
    (4, "", "en", None),
    (5, f"x y {PASSAGE} z", "en", "b"),
    (6, f"q {PASSAGE} r s t u", "en", "b"),
    (7, " \t ", None, "b"),
    (8, "a" * 200_000, "en", "b"),
]
ADDED = "removed_words clusters lang_pred score token_ids decoded shard slot offset key count node _id _runs _lang _block __own copy".split()


def sized(docs):
    return docs.withColumn("size", F.length(F.coalesce("text", F.lit(""))) + 16).withColumn("old_shard", F.lit(0))


def tokens(docs):
    path = os.path.join(os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set"), "word_bpe_49k.json")
    return decoded(encoded(docs, path), path)


OPERATORS = {
    "passages": without_repeated_passages,
    "near copies": near_copies,
    "language": lambda docs: with_language(docs, trained_network(docs)),
    "mix": mixed_documents,
    "tokens": tokens,
    "shards": lambda docs: resharded(sized(docs), 4),
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_clashing_columns(docs, name):
    wide = docs.select("*", *[F.lit("mine").alias(c) for c in ADDED])
    plain, result = OPERATORS[name](docs), OPERATORS[name](wide)
    assert set(plain.columns) <= set(result.columns) and len(set(result.columns)) == len(result.columns)
    rows = result.collect()
    if name != "mix":
        assert len(rows) == len(ROWS)
    if "__own" in result.columns:
        assert {(r["__own"], r["_block"]) for r in rows} == {("mine", "mine")}
    assert sorted(map(str, result.select(plain.columns).collect())) == sorted(map(str, plain.collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows_give_no_rows(docs, name):
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_mix_takes_no_row_more_than_twice(docs):
    words = mixed_documents(docs.where("doc_id != 2")).groupBy("doc_id").agg(F.sum(F.size(F.split(F.trim("text"), r"\s+"))).alias("n"))
    taken = {r["doc_id"]: r["n"] for r in words.collect()}
    assert taken[1] <= 6000 and taken[5] <= 126 and not taken.keys() & {None, 3, 4, 7}


def test_rows_without_an_id_are_never_first_of_others(docs):
    found = near_copies(docs).collect()
    assert sorted((r["class_id"] or 0, r["kept"]) for r in found if r["doc_id"] is None) == [(0, True), (1, False)]


def test_texts_that_share_an_id_or_have_none(spark):
    rows = [(1, f"a b {PASSAGE} c", "s"), (2, f"{LONG} {PASSAGE}", "s"), (2, f"{PASSAGE} d e", "s"), (2, "f g", "s"), (None, LONG, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["text"].strip() for r in without_repeated_passages(docs).collect()}
    assert found == {rows[0][1], LONG, "d e", "f g"}
    # A single source is taken one and a half times, so every text at least once.
    taken = mixed_documents(docs).groupBy("doc_id").agg(F.sum(F.size(F.split(F.trim("text"), r"\s+"))).alias("n")).collect()
    assert {r["doc_id"] for r in taken} == {1, 2, None} and all(r["n"] >= 63 for r in taken)


def test_stages_take_odd_rows(spark, docs):
    rows = docs.withColumn("n_chars", F.length("text").cast("long")).select(*corpus_pipeline.COLUMNS)
    for table in (rows, rows.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, "").columns == corpus_pipeline.COLUMNS
            stage(spark, table, "").collect()
