"""Main text of web pages by deduced page templates.

A page is a sequence of tokens: the elements it opens, each named by its path of
element names and classes (its role), and the texts in them. The template of a
host's pages is deduced from where its tokens occur:

1. tokens with the same occurrence vector, that is the same number of occurrences
   on every page of the host, form an equivalence class. A vector is summed up in
   two sums of page codes, so even a host with a third of all pages is counted in
   partial aggregates;
2. a class is valid as far as its tokens follow each other in the same order on
   all pages; a token that has other neighbours on other pages is cut from it;
3. valid classes nest by the roles of their tokens. Their texts are the template's
   own, and roles with other texts are its slots;
4. the slots that hold the article are chosen once for all pages with the same
   containers. Only this choice looks at names, links and headings.

Texts of the template between the article's slots, such as a heading that all
articles have, belong to the article; boxes that hold no slot do not.

Null and empty pages have an empty text. Repeated pages count as one when texts are
compared, so copies of one page do not look like a template. Pages of any length are
read in one pass, in time proportional to their length. Other columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import read_table
from contrail.llm.words import slices
from contrail.operators.lineage import written

TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|(!--)|[!?/])")
TAG_END = re.compile(r"""=\s*(["'])|>""")
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content is never text of the page.
UNREAD = frozenset("script style title noscript template iframe svg math select textarea".split())
# Unread elements that end where a block opens, even without their end tag.
BROKEN_OFF = frozenset(["svg", "math", "select"])
BLOCK_OPENS = r"<(?=(?:article|body|div|footer|h[1-6]|header|main|nav|ol|p|section|table|ul)\b)"
# Elements that stay within a line; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter picture q s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open one of their own kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("article aside body div footer form header main nav section table ul ol dl".split())
# Elements that make up a layout; lists and tables come and go with the text.
FRAME = frozenset("article aside body div footer form header main nav section".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Elements and words of class names that mark what is not the article.
ASIDE = frozenset("nav footer aside form menu dialog button".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disclaimer disqus footer form menu modal nav navbar navigation newsletter notice notices popup promo related "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
HEADERS = frozenset(["header", "masthead"])
ARTICLE = frozenset(["article", "main"])
# Words after which a class name still means what the word before them says.
BOX_WORDS = frozenset(
    "area articles bar block bottom box buttons container content group inner items left links list message outer panel posts "
    "right section slot stories text top unit wrap wrapper".split()
)
# Words that make a class name speak of a state: "no-sidebar".
STATES = frozenset("has hide is no with without".split())
ROOT = 0
# The least share of a layout's prose around its heading that makes an article.
HEADED_SHARE = 0.2


def code_of(*parts: object) -> int:
    """A 64-bit number for some values."""
    content = "\0".join(map(str, parts)).encode("utf-8", "replace")
    return int.from_bytes(blake2b(content, digest_size=8).digest(), "big", signed=True)


@dataclass
class Tokens:
    """The tokens of one page or many, in order, each with the role it is inside.
    ``names`` is null for texts and ``texts`` for elements; an element's token is
    its role."""

    tokens: list[int] = field(default_factory=list)
    inside: list[int] = field(default_factory=list)
    names: list[str | None] = field(default_factory=list)
    letters: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)

    def element(self, role: int, parent: int, name: str) -> None:
        self.add(role, parent, name, 0, 0, None)

    def text(self, role: int, text: str, linked: int) -> None:
        self.add(code_of(role, text), role, None, len(text), min(linked, len(text)), text)

    def add(self, *values: object) -> None:
        for column, value in zip(vars(self).values(), values):
            column.append(value)


def tag_end(page: str, at: int, lost: set[str]) -> int:
    """Where the tag that is open at ``at`` ends, or -1. Quoted values may hold
    ``>``. ``lost`` remembers quotes that do not occur again."""
    while found := TAG_END.search(page, at):
        quote, at = found[1], found.end()
        if not quote:
            return at
        if quote not in lost:
            closed = page.find(quote, at)
            if closed < 0:
                lost.add(quote)
            else:
                at = closed + 1
    return -1


def element_name(tag: str, attributes: str) -> str:
    """The element with its classes, id and role: ``div.note.site-footer``."""
    named = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)) if "=" in attributes else ""
    # "c2" is a name of its own; the number in "post-1234" is the page's.
    named = re.sub(r"\d{3,}", "", re.sub(r"([a-z])([A-Z])", r"\1-\2", named)).lower()
    words = {"-".join(re.findall(r"[a-z]+\d*", name)) for name in named.split()}
    return ".".join([tag, *sorted(words - {""})])


def read_page(page: str, out: Tokens) -> None:
    """Append the tokens of a page."""
    stack: list[tuple[str, int]] = [("", ROOT)]
    opened: Counter[str] = Counter()
    codes: dict[tuple[int, str], int] = {}
    pieces: list[str] = []
    lost: set[str] = set()
    endless: set[str] = set()
    at, link, linked = 0, False, 0
    out.element(ROOT, ROOT, "")

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            out.text(stack[-1][1], text, linked)
        pieces.clear()
        linked = 0

    def close(depth: int) -> None:
        for tag, _ in stack[depth:]:
            opened[tag] -= 1
        del stack[depth:]

    def add_text(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        linked += len(text) if link else 0

    while found := TAG.search(page, at):
        add_text(page[at : found.start()])
        if found[3]:
            end = page.find("-->", found.start() + 2)
            at = end + 3 if end >= 0 else len(page)
            continue
        tag = (found[2] or "").lower()
        end = tag_end(page, found.end(), lost) if tag else page.find(">", found.end()) + 1 or -1
        if end < 0:
            # Nothing closes this tag, nor any after it.
            at = found.start()
            break
        at = end
        if not tag or tag in ("html", "head"):
            continue
        attributes = page[found.end() : end - 1]
        if tag in UNREAD:
            if not found[1] and not attributes.endswith("/") and tag not in endless:
                closed = re.compile(rf"</{tag}\b[^>]*>" + (f"|{BLOCK_OPENS}" if tag in BROKEN_OFF else ""), re.I).search(page, at)
                if closed:
                    at = closed.end() if closed[0] != "<" else closed.start()
                else:
                    endless.add(tag)
                    at = len(page) if tag in ("script", "style") else at
        elif tag in INLINE:
            if tag == "a":
                link = not found[1]
            elif tag == "br":
                pieces.append(" ")
        else:
            end_block()
            if found[1]:
                if opened[tag]:
                    close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            elif tag not in EMPTY:
                ended = SELF_CLOSING.get(tag, ())
                if any(opened[other] for other in ended):
                    for i in range(len(stack) - 1, 0, -1):
                        if stack[i][0] in ended:
                            close(i)
                            break
                        if stack[i][0] in CONTAINERS:
                            break
                parent, name = stack[-1][1], element_name(tag, attributes)
                if (parent, name) not in codes:
                    codes[parent, name] = code_of(parent, name)
                stack.append((tag, codes[parent, name]))
                opened[tag] += 1
                out.element(stack[-1][1], parent, name)
    add_text(page[at:])
    end_block()


def is_aside(name: str) -> bool:
    """Whether a class name tells of a menu, notice or the like. Its last word
    decides, apart from words for a box: "related-posts", not "related-work"."""
    words = [word.rstrip("0123456789") for word in name.split("-")]
    while len(words) > 1 and words[-1] in BOX_WORDS:
        words.pop()
    return words[-1] in ASIDE_NAMES and words[0] not in STATES


@dataclass
class Role:
    """A role of a layout. ``own`` counts the letters of the different texts in it
    that are not the template's, ``linked`` those of them in links, and ``fixed``
    the letters of the template's texts. ``all_*`` include the roles inside."""

    code: int
    parent: int
    name: str
    own: int
    linked: int
    fixed: int

    def __post_init__(self) -> None:
        self.tag, *self.names = self.name.split(".")
        self.all_own, self.all_linked, self.all_fixed = self.own, self.linked, self.fixed


def article_roles(found: list[Role]) -> tuple[set[int], set[int]]:
    """The roles that hold the article, and those of them that lie directly in the
    page's body, beside other things. The article is what ``article`` or ``main``
    marks. Else it is the smallest container around the page's heading with a good
    part of the prose, or the smallest with most of it."""
    roles = {role.code: role for role in found}
    inside: dict[int, list[Role]] = {}
    for role in found:
        if role.code != ROOT:
            inside.setdefault(role.parent, []).append(role)
    order = [roles[ROOT]]
    for role in order:
        order += inside.get(role.code, ())
    for role in reversed(order[1:]):
        around = roles[role.parent]
        around.all_own += role.all_own
        around.all_linked += role.all_linked
        around.all_fixed += role.all_fixed
    # Without slots there is nothing to tell a template by.
    slotless = not roles[ROOT].all_own

    def size(role: Role) -> int:
        return role.all_own + (role.all_fixed if slotless else 0)

    def around(some: list[Role]) -> set[int]:
        codes: set[int] = set()
        for role in some:
            while role.code not in codes:
                codes.add(role.code)
                role = roles[role.parent]
        return codes

    def beside(unnamed: set[int]) -> set[int]:
        """Roles in asides. The names of those in ``unnamed`` say nothing."""
        out: set[int] = set()
        marked: set[int] = set()
        for role in order[1:]:
            if role.parent in marked or role.tag in ARTICLE:
                marked.add(role.code)
            told = role.tag in ASIDE and not (role.tag == "form" and role.code in unnamed)
            if role.code not in unnamed and role.tag != "body":
                told |= any(map(is_aside, role.names))
                told |= role.parent not in marked and any(n.split("-")[-1] in HEADERS for n in [role.tag, *role.names])
            if told or role.parent in out:
                out.add(role.code)
        return out

    # What encloses the page's heading is no menu or notice, whatever its name.
    titles = [role for role in order if role.tag == "h1" and size(role)]
    articles = [role for role in order if role.tag in ARTICLE and size(role)]
    asides = beside(around(titles))
    if all(role.code in asides for role in titles + articles):
        # Nor is what encloses the only article.
        asides = beside(around(titles + articles))
    rest = [role for role in order if role.code not in asides]
    regions = {role.code for role in rest if role.tag in ARTICLE and (role.all_own or role.all_fixed)}
    prose_regions = {code for code in regions if 2 * roles[code].all_linked <= roles[code].all_own}
    regions = prose_regions or regions
    marked = bool(regions)
    if not marked:
        prose = {role.code: role.own - role.linked + (role.fixed if slotless else 0) for role in rest}
        for role in reversed(rest[1:]):
            prose[role.parent] += prose[role.code]
        frames = [role.code for role in rest if role.tag in CONTAINERS]
        headed = around([role for role in titles if role.code not in asides])
        near = [code for code in frames if code in headed and prose[code] >= HEADED_SHARE * prose[ROOT]]
        most = [code for code in frames if 2 * prose[code] > prose[ROOT]]
        regions = {(near or most or [ROOT])[-1]}
    kept: set[int] = set()
    for role in rest:
        if role.code in regions:
            kept.add(role.code)
        elif role.parent in kept:
            box = role.tag in FRAME and role.all_fixed and not role.all_own and any(roles[r].all_own for r in regions)
            links = not marked and role.tag in CONTAINERS and 3 * role.all_linked > 2 * role.all_own
            if not box and not links:
                kept.add(role.code)
        elif not marked and role.tag == "h1" and size(role):
            kept.add(role.code)
    bare = {code for code in regions if roles[code].tag in ("", "body")}
    return kept, {role.code for role in rest if role.code in kept and role.tag not in HEADINGS and not bare.isdisjoint([role.code, role.parent])}


def page_tokens(pages: DataFrame) -> DataFrame:
    """The tokens of every page as arrays in page order, with its ``host``, a code
    of the ``page`` and one of its ``layout``, the set of its containers."""
    types = {"names": pa.string(), "texts": pa.string(), "letters": pa.int32(), "linked": pa.int32()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("html")):
                out, ends, layouts = Tokens(), [0], []
                for page in part.to_pylist():
                    read_page(page or "", out)
                    frame = {r for r, n in zip(out.tokens[ends[-1] :], out.names[ends[-1] :]) if n and n.split(".")[0] in FRAME}
                    layouts.append(code_of(*sorted(frame)))
                    ends.append(len(out.tokens))
                offsets = pa.array(ends, pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v, types.get(n, pa.int64()))) for n, v in vars(out).items()]
                kept = [batch.column(n).slice(first, len(part)) for n in ("page_id", "url", "host", "page")]
                names = ["page_id", "url", "host", "page", "layout", *vars(out)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(layouts, pa.int64()), *lists], names)

    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), F.xxhash64("html").alias("page"), "html")
    return rows.mapInArrow(
        read,
        "page_id long, url string, host string, page long, layout long, tokens array<long>, inside array<long>, "
        "names array<string>, letters array<int>, linked array<int>, texts array<string>",
    )


def with_layouts(pages: DataFrame, layouts: DataFrame, size: str, broadcast_bytes: int) -> DataFrame:
    """Join pages with what is known of their layouts. ``layouts`` is broadcast
    while the arrays named ``size`` take no more than ``broadcast_bytes``."""
    total = layouts.agg(F.sum(16 * F.size(size) + F.length("host") + 32)).first()[0] or 0
    return pages.join(F.broadcast(layouts) if total <= broadcast_bytes else layouts, ["host", "layout"], "left")


def ordered_tokens(pages: DataFrame, classes: DataFrame, broadcast_bytes: int) -> DataFrame:
    """``(host, token)``: the tokens that follow the same token of their class
    wherever they occur; the first one on a page follows the last. ``classes`` is
    ``(host, layout, members)``, members being pairs of token and class."""

    def follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            before: dict[tuple[str, int], tuple[int, int]] = {}
            for host, tokens, members in zip(frame["host"], frame["tokens"], frame["members"]):
                if members is None:
                    continue
                of = {m["token"]: m["class"] for m in members}
                known = [(token, of[token]) for token in tokens.tolist() if token in of]
                last = {number: token for token, number in known}
                for token, number in known:
                    least, most = before.get((host, token), (last[number], last[number]))
                    before[host, token] = min(least, last[number]), max(most, last[number])
                    last[number] = token
            rows = [(*key, *found) for key, found in before.items()]
            yield pd.DataFrame(rows, columns=["host", "token", "least", "most"])

    joined = with_layouts(pages.select("host", "layout", "tokens"), classes, "members", broadcast_bytes)
    found = joined.mapInPandas(follow, "host string, token long, least long, most long")
    return found.groupBy("host", "token").agg(F.min("least").alias("a"), F.max("most").alias("b")).where("a = b").select("host", "token")


def layout_templates(pages: DataFrame, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """``(host, layout, kept, edges)``: for every layout of a host the roles that
    hold the article, and the template's texts that cannot open or end its text.
    ``pages`` is the result of ``page_tokens``."""
    parts = ["tokens", "inside", "names", "letters", "linked"]
    items = pages.select("host", "layout", "page", F.explode(F.arrays_zip(*parts)).alias("t"))
    # Page codes of 24 bits: their sums stay exact over 500 billion occurrences.
    low, high = F.col("page").bitwiseAND(0xFFFFFF), F.shiftrightunsigned("page", 24).bitwiseAND(0xFFFFFF)
    in_layouts = written(
        items.groupBy("host", "layout", F.col("t.tokens").alias("token")).agg(
            *[F.max(f"t.{many}").alias(one) for many, one in zip(parts[1:], ["inside", "name", "letters", "linked"])],
            F.count("*").alias("times"),
            F.sum(low).alias("low"),
            F.sum(high).alias("high"),
            F.min("page").alias("page"),
        ),
        "page-tokens",
    )
    vector = ["times", "low", "high"]
    tokens = in_layouts.groupBy("host", "token").agg(
        *[F.max(c).alias(c) for c in ("inside", "name", "letters", "linked")], F.min("page").alias("page"), *[F.sum(c).alias(c) for c in vector]
    )
    tokens = written(tokens, "host-tokens")
    # What occurs on one page only, or its copies, has that page's code times its occurrences.
    shared = tokens.where((F.col("low") != low * F.col("times")) | (F.col("high") != high * F.col("times")))
    # A class needs an element, and a second token.
    classes = shared.groupBy("host", *vector).agg(F.count("*").alias("n"), F.count("name").alias("elements")).where("n > 1 and elements > 0")
    members = shared.join(classes, ["host", *vector]).select("host", "token", F.xxhash64(*vector).alias("class"))
    by_layout = (
        in_layouts.select("host", "layout", "token")
        .join(members, ["host", "token"])
        .groupBy("host", "layout")
        .agg(F.collect_list(F.struct("token", "class")).alias("members"))
    )
    fixed = written(
        ordered_tokens(pages, written(by_layout, "page-classes"), broadcast_bytes).withColumn("fixed", F.lit(True)), "template-tokens"
    )
    is_fixed = F.coalesce("fixed", F.lit(False))
    letters = (
        tokens.where("name is null")
        .join(fixed, ["host", "token"], "left")
        .groupBy("host", F.col("inside").alias("token"))
        .agg(
            F.sum(F.when(~is_fixed, F.col("letters"))).alias("own"),
            F.sum(F.when(~is_fixed, F.col("linked"))).alias("own_linked"),
            F.sum(F.when(is_fixed, F.col("letters"))).alias("template"),
        )
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("own", "own_linked", "template")]
    roles = (
        in_layouts.where("name is not null")
        .join(letters, ["host", "token"], "left")
        .groupBy("host", "layout")
        .agg(F.collect_list(F.struct("token", "inside", "name", *counts)).alias("roles"))
    )
    texts = (
        in_layouts.where("name is null")
        .join(fixed, ["host", "token"])
        .groupBy("host", "layout")
        .agg(F.collect_list(F.struct("token", "inside")).alias("texts"))
    )

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept, edges = [], []
            for found, texts in zip(frame["roles"], frame["texts"]):
                chosen, loose = article_roles([Role(*(r[k] for k in ("token", "inside", "name", "own", "own_linked", "template"))) for r in found])
                kept.append(sorted(chosen))
                edges.append(sorted(t["token"] for t in (() if texts is None else texts) if t["inside"] in loose))
            yield pd.DataFrame({"host": frame["host"], "layout": frame["layout"], "kept": kept, "edges": edges})

    return roles.join(texts, ["host", "layout"], "left").mapInPandas(choose, "host string, layout long, kept array<long>, edges array<long>")


def main_texts(pages: DataFrame, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """``(page_id, url, text)``: the main text of every row of ``pages``
    (``page_id``, ``url``, ``html``), its blocks one a line; empty for a null or
    empty page. Pages with no readable host count as one host. Templates are
    broadcast while they take no more than ``broadcast_bytes``, else joined by
    host and layout."""
    parsed = written(page_tokens(pages), "pages")
    templates = written(layout_templates(parsed, broadcast_bytes), "page-templates")

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for tokens, inside, texts, kept, edges in zip(*(frame[c] for c in ("tokens", "inside", "texts", "kept", "edges"))):
                chosen, outer = set(kept.tolist()), set(edges.tolist())
                blocks = [(t, text) for t, role, text in zip(tokens.tolist(), inside.tolist(), texts) if text is not None and role in chosen]
                inner = [i for i, (token, _) in enumerate(blocks) if token not in outer]
                if inner:
                    blocks = blocks[inner[0] : inner[-1] + 1]
                out.append("\n".join(text for _, text in blocks))
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": out})

    blocks = parsed.select("page_id", "url", "host", "layout", "tokens", "inside", "texts")
    return with_layouts(blocks, templates, "kept", broadcast_bytes).mapInPandas(extract, "page_id long, url string, text string")


def main_texts_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a table folder, and its length."""
    texts = main_texts(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
