"""Main texts of pages made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from contrail.llm.pages import Tokens, main_texts, read_page

SCHEMA = "page_id long, url string, html string"
START = '<html><head><title>T</title></head><body><div class="c1"><ul><li><a href="/">Home</a><li>About</ul></div>'
END = '<div class="c3"><p>Read our terms</p></div></body></html>'


def prose(seed: str, words: int) -> str:
    letters = random.Random(seed)
    return " ".join("".join(letters.choices("abcdefghij", k=5)) for _ in range(words))


def texts_of(spark, pages: dict[int, str], host: str = "a.example") -> dict[int, str]:
    rows = [(i, f"http://{host}/{i}", page) for i, page in pages.items()]
    return {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()}


def odd_pages(kind: str, opens: str, closes: str, i: int) -> tuple[str, str]:
    """A page of an awkward kind, and its main text."""
    title, text = f"Title {i}", prose(f"text{i}", 30)
    inner, expected = f"<h1>{title}</h1><p>{text}</p>", f"{title}\n{text}"
    start, before = START, ""
    if kind == "head without its end tag":
        start = START.replace("</head>", "")
    elif kind == "drawing closed in its own tag":
        inner = f'<svg class="icon"/>{inner}'
    elif kind == "notice longer than the article":
        before = f'<div class="c4"><p>{prose("notice", 90)}</p></div>'
    elif kind == "teaser longer than the article":
        before = f'<div class="c5"><p>{prose(f"teaser{i}", 45)}</p></div>'
    elif kind == "heading that all articles have":
        inner = f"<h1>{title}</h1><h2>Summary</h2><p>{text}</p>"
        expected = f"{title}\nSummary\n{text}"
    elif kind == "section on related work":
        inner += f'<section class="related-work"><h2>Others {i}</h2><p>{text[::-1]}</p></section>'
        expected += f"\nOthers {i}\n{text[::-1]}"
    return start + before + opens + inner + closes + END, expected


@pytest.mark.parametrize("opens, closes", [("<article>", "</article>"), ('<div class="c2">', "</div>")])
def test_awkward_pages(spark, opens, closes):
    kinds = [
        "head without its end tag",
        "drawing closed in its own tag",
        "notice longer than the article",
        "teaser longer than the article",
        "heading that all articles have",
        "section on related work",
    ]
    rows, expected = [], {}
    for k, kind in enumerate(kinds):
        for i in range(20):
            page, text = odd_pages(kind, opens, closes, i)
            rows.append((100 * k + i, f"http://h{k}.example/{i}", page))
            expected[100 * k + i] = (kind, text)
    found = main_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["page_id"]: (expected[r["page_id"]][0], r["text"]) for r in found} == expected


def test_notice_beside_the_paragraphs(spark):
    pages = {i: f"<body><p>We use cookies</p><h1>Title {i}</h1><p>{prose(f'a{i}', 20)}</p><p>All rights reserved</p></body>" for i in range(9)}
    assert texts_of(spark, pages) == {i: f"Title {i}\n{prose(f'a{i}', 20)}" for i in pages}


def test_boxes_in_changing_order_keep_the_article(spark):
    boxes = [f'<div class="c{n}"><p>{prose(f"box{n}", 9)}</p></div>' for n in range(4, 8)]
    pages = {}
    for i in range(24):
        order = random.Random(i).sample(boxes, 4)
        pages[i] = f'{START}{order[0]}{order[1]}<div class="c2"><h1>Title {i}</h1><p>{prose(f"a{i}", 20)}</p></div>{order[2]}{order[3]}{END}'
    assert texts_of(spark, pages) == {i: f"Title {i}\n{prose(f'a{i}', 20)}" for i in pages}


def test_odd_rows(spark):
    page = f"{START}<article><h1>One</h1><p>Same text</p></article>{END}"
    rows = [(1, "http://a.example/1", page, "x")] * 3 + [(None, None, page, "y"), (2, None, None, None), (3, "no url", "", None), (1, "http://a.example/1", "other", "z")]
    pages = spark.createDataFrame(rows, f"{SCHEMA}, host string").selectExpr("*", "host as layout", "host as page", "host as text", "host as tokens")
    found = sorted((r["page_id"] or 0, r["text"]) for r in main_texts(pages).collect())
    assert found == [(0, "One\nSame text"), *[(1, "One\nSame text")] * 3, (1, "other"), (2, ""), (3, "")]
    assert main_texts(pages.where("false")).count() == 0


@pytest.mark.parametrize("piece", ["<div ", '<a href="x', "<div>", "<svg>", "<p><x>", "</ ", "<!-", "<li><b>t", "</div>", "<title>", "&lt;<"])
def test_time_grows_with_the_length_only(piece):
    began = time.perf_counter()
    read_page(piece * (1_000_000 // len(piece)), Tokens())
    assert time.perf_counter() - began < 20


def test_tags_with_quotes_and_comments():
    out = Tokens()
    read_page('<p title="a > b">one</p><!-- <p>no</p> --><p class=x>2 < 3 &amp; 4<select><option>no</select><div>three<!-- open', out)
    assert [t for t in out.texts if t] == ["one", "2 < 3 & 4", "three"]
