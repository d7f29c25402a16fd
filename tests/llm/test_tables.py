"""Vectors, shards, mixes, pages and chats, on rows made up for the tests."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm.chat import chat_digests, formatted_chats, parsed_turns, text_under_mask
from contrail.llm.mixing import capped_targets, mixed, mixed_documents, permuted
from contrail.llm.pages import main_texts
from contrail.llm.sharding import cheapest_flow, resharded, shard_cuts, shards_query, with_new_shard, with_slots
from contrail.llm.tables import merge_labels
from contrail.llm.vectors import linked_vectors, top_products


def test_linked_vectors_equal_brute_force(spark):
    r = np.random.default_rng(1)
    base = r.normal(size=(30, 8))
    vectors = np.concatenate([base, base + r.normal(scale=0.12, size=base.shape), base[:5] * 3, base[:5]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] * 8), (104, []), (105, [1.0, 2.0])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = {x["vec_id"]: x for x in linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert [found[i]["n_links"] for i in range(len(vectors))] == links.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)
    assert found[65]["component_id"] == 0


def test_large_group_of_near_vectors_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr("contrail.llm.vectors.TILE", 100)
    r = np.random.default_rng(4)
    vectors = np.concatenate([np.ones((500, 8)) + r.normal(scale=0.15, size=(500, 8)), r.normal(size=(200, 8))])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    component = np.arange(700)
    while (least := np.where(near, component, 700).min(axis=1)).tolist() != component.tolist():
        component = least
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [x["n_links"] for x in found] == (near.sum(axis=1) - 1).tolist()
    assert [x["component_id"] for x in found] == component.tolist()


def test_labels_keep_links_of_earlier_lots():
    label = np.arange(9)
    for left, right in [([5, 5], [7, 8]), ([2], [8]), ([3, 4], [4, 6])]:
        merge_labels(label, np.array(left), np.array(right))
    assert label.tolist() == [0, 1, 2, 3, 3, 2, 3, 2, 2]


def test_top_products_equal_brute_force(spark):
    r = np.random.default_rng(2)
    v = r.integers(-20, 20, size=(400, 6))
    v[50:80] = v[50]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, v array<long>")
    found = top_products(table, table.where("vec_id % 20 == 0"), k=7, pivots=5, ring_rows=10, rings_per_group=8)
    got = [tuple(x) for x in found.orderBy("query_id", "rank").collect()]
    expected = []
    for q in range(0, 400, 20):
        score = v @ v[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-score[i], i))[:7]
        expected += [(q, k + 1, i, int(score[i])) for k, i in enumerate(best)]
    assert got == expected


def test_flow_moves_no_more_than_it_must():
    supply, demand = [50, 10, 40], [25, 25, 25, 25]
    flow = cheapest_flow(supply, demand)
    assert [sum(n for (i, _), n in flow.items() if i == k) for k in range(3)] == supply
    assert [sum(n for (_, j), n in flow.items() if j == k) for k in range(4)] == demand
    assert sum(n for (i, j), n in flow.items() if i != j) == 40


def test_shards_are_even_and_few_bytes_move(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id"), F.lit(90)) + 1).alias("size"), F.pmod("id", F.lit(3)).cast("int").alias("old_shard")
    )
    placed = resharded(rows, 5)
    shards = placed.groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    sizes = [x["size"] for x in shards]
    assert len(sizes) == 5 and max(sizes) - min(sizes) < 0.02 * max(sizes)
    assert all(x["n"] == x["slots"] == x["last"] + 1 for x in shards)
    # By cuts in the order of an old shard, without a join, the same rows go the same ways.
    spread = rows.withColumn("spread", F.xxhash64("doc_id"))
    cut = with_slots(with_new_shard(spread, *shard_cuts(spread, 5)), sum(sizes), 5, block_bytes=4000).collect()
    assert {(r["doc_id"], r["shard"]) for r in cut} == {(r["doc_id"], r["shard"]) for r in placed.collect()}
    assert {(r["shard"], r["slot"]) for r in cut} == {(i["shard"], n) for i in shards for n in range(i["n"])}
    moved = sum(r["size"] for r in cut if r["shard"] != r["old_shard"])
    assert abs(moved - sum(sizes) * 2 / 5) < 0.01 * sum(sizes)


def test_written_shards_hold_every_row_once(spark, tmp_path, monkeypatch):
    folders = []
    monkeypatch.setattr("contrail.llm.sharding.work_dir", lambda *_: folders.append(str(tmp_path / "shards")) or folders[-1])
    rows = [(None if i % 9 == 0 else i // 3, None if i % 50 == 0 else f"text {i} " * (i % 7)) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = shards_query(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or -1, r["text_crc32"]) for r in found) == sorted((i or -1, crc32((t or "").encode())) for i, t in rows)
    assert len({(r["shard"], r["slot"]) for r in found}) == 600
    stored = {(r["doc_id"], r["text"]) for r in spark.read.parquet(*folders).collect()}
    assert stored and stored <= set(rows)


def test_targets_stop_at_twice_the_size():
    assert capped_targets([100, 100, 10], [1, 1, 1]) == [147.5, 147.5, 20.0]
    assert capped_targets([], []) == []


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_takes_every_place_once(size):
    assert sorted(permuted(np.arange(size), size, 3)) == list(range(size))


def test_mix_meets_its_targets(spark):
    rows = [(i, "\n".join(f"w{i} x{k}" for k in range(40 + i % 50)), None if i % 5 == 0 else f"s{i % 5}") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, "s1"), (901, "", None)], "doc_id long, text string, source string")
    plan, sizes, taken = mixed(docs)
    assert plan.names == ["s1", "s2", "s3", "s4", None]
    words = {r["source"]: r["n"] for r in taken.join(sizes, "key").groupBy("source").agg(F.sum((F.col("stop") - F.col("start")) * F.col("copies")).alias("n")).collect()}
    assert all(abs(words[n] - t) <= 256 for n, t in zip(plan.names, plan.targets))
    texts = dict((i, t) for i, t, _ in rows)
    out = mixed_documents(docs).collect()
    assert sum(len(r["text"].split()) for r in out) == sum(words.values())
    assert all(set(r["text"].split()) <= set(texts[r["doc_id"]].split()) for r in out)


# Pages made up for the test.
PAGE = (
    '<html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header><nav><ul><li><a>Home</a></ul></nav>'
    '<div class="cookie-notice">We use cookies</div>{article}<aside>More</aside><footer>&copy; us</footer></body></html>'
)


def test_main_text_leaves_the_template_out(spark):
    marked = '<article><h1>Head &amp; tail</h1><p>One <b>bold</b>\n word<p>Two<div id="comments"><p>Nice!</p></div></article>'
    plain = '<div class="story"><p>First long paragraph of {0}</p><p>Second one</p></div>'
    rows = [(i, f"http://a.example/{i}", PAGE.format(article=marked)) for i in range(4)]
    rows += [(10 + i, f"http://b.example/{i}", PAGE.format(article=plain.format(i))) for i in range(4)]
    rows += [(20, None, None), (21, "not a url", ""), (22, "http://c.example/", "just text &lt;")]
    found = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "Head & tail\nOne bold word\nTwo"
    assert found[12] == "First long paragraph of 2\nSecond one"
    assert found[20] == found[21] == "" and found[22] == "just text <"


def test_article_among_containers_without_telling_names(spark):
    page = (
        '<body><div class="c1"><ul><li>Home</li><li>About</li></ul></div><div class="page"><h1>Title {0}</h1><div class="c2" id="post-{0}">'
        '<p>A long paragraph about the number {0}</p><p>More of it</p></div></div><div class="c3"><p>Read our terms</p></div></body>'
    )
    rows = [(i, f"http://a.example/{i}", page.format(1000 + i)) for i in range(30)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id = 7").first()
    assert found["text"] == "Title 1007\nA long paragraph about the number 1007\nMore of it"


def test_names_around_the_article_lose_no_text(spark):
    page = '<body class="{1}"><div class="c1"><p>Read our terms</p></div><{2}><h1>Title {0}</h1><p>A long paragraph about {0}</p></{3}></body>'
    kinds = [("no-sidebar", "div", "div"), ("", 'article class="post tag-social"', "article"), ("", 'div class="with-sidebar"', "div")]
    rows = [(10 * k + i, f"http://h{k}.example/{i}", page.format(i, *kind)) for k, kind in enumerate(kinds) for i in range(5)]
    found = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i % 10}\nA long paragraph about {i % 10}" for i, _, _ in rows}


def test_text_that_never_varies_is_the_templates(spark):
    page = '<body><article><h1>Title {0}</h1><p>A long paragraph about {0}</p><div class="c7"><p>Tell your friends</p></div></article></body>'
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(5)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id = 3").first()
    assert found["text"] == "Title 3\nA long paragraph about 3"


def test_rare_layouts_keep_their_article(spark):
    common = '<article class="post"><h1>Title {0}</h1><p>A long paragraph about {0}</p></article>'
    rare = [common.replace("post", "post category-x"), common.replace("article", "div").replace("post", "story")]
    rows = [(i, f"http://a.example/{i}", PAGE.format(article=common.format(i))) for i in range(60)]
    rows += [(100 + i, f"http://a.example/{100 + i}", PAGE.format(article=a.format(100 + i))) for i, a in enumerate(rare)]
    found = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nA long paragraph about {i}" for i, _, _ in rows}


def test_chats_read_back(spark):
    # Chat turns made up to clash with the format's own marks.
    turns = [
        (1, 0, 'us"<er', '</turn>\n<turn role="x" escapes="0">'), (1, 1, "assistant", "&lt;</turn> &amp; <b>"),
        (1, None, None, None), (1, 2, "assistant", ""), (2, 0, "user", "plain"), (2, 0, "user", "plain"),
    ]
    chats = formatted_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in chats.select("*", parsed_turns(F.col("formatted")).alias("turns"), text_under_mask(F.col("formatted"), F.col("loss_mask")).alias("loss")).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [turns[0][2:], turns[1][2:], turns[3][2:], ("", "")]
    assert found[1]["loss"] == turns[1][3]
    assert len(found[2]["turns"]) == 2 and found[2]["loss"] == ""
    assert found[1]["formatted"].count("</turn>") == 4
    assert chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
