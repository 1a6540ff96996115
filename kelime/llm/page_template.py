"""Main text of web pages by deducing the templates of each host.

Pages of one host are filled from a few templates.  Their tokens, tags and fixed
texts at their place in the page, occur equally often on the same pages; tokens
with one occurrence vector form an equivalence class.  Classes that are frequent
among the pages of one layout and whose places lie inside the template, too, are
its fixed part.  What a page holds besides is the content of slots.  Tags and
names only tell which of the slots are the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from heapq import nlargest
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelime.llm.tables import store

#: A template token stands on this many pages of a layout at least, and on this share of them.
MIN_PAGES = 5
MIN_SHARE = 0.8

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)
    |<[/!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""", re.I | re.S | re.X)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr br".split())
#: Blocks of text, which what directly holds an article is full of.
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre".split())
#: Elements that make up a page's layout, unless they stand inside an article.
_LAYOUT = frozenset("body div section main article nav header footer aside form".split())
#: Elements, and words in class, id or role, whose slots are not the article.
_ASIDE_TAGS = frozenset("head nav footer aside form button select menu dialog".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice pagination popup "
    "promo promoted related respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Words that say where or how an element stands, and nothing about what it holds.
_NEUTRAL_NAMES = frozenset(
    "area article articles bar block bottom box button buttons container content count form group inner item items "
    "left link links list module outer page panel post posts right row section slot stories text title top wrap "
    "wrapper".split())


class Element(NamedTuple):
    """An element: its parent's number, its place in the page, and what its tag and names tell.

    ``place`` names the element below a hash of its parent's place, so it stays short in deep pages.
    """

    parent: int
    tag: str
    place: str
    aside: bool
    article: bool
    in_article: bool


class Text(NamedTuple):
    """A run of text, the block that it belongs to, and the number of its element."""

    block: int
    element: int
    text: str


def _set_apart(tag: str, attrs: list[tuple[str, ...]], inside: bool) -> bool:
    """Whether the names of an element set it apart from the article.

    Inside an article a name counts only if none of its words speaks of something
    else ("share-links", but not "share-price"), and never the id of a heading or
    paragraph, which repeats words of the text.
    """
    for kind, *values in attrs:
        for name in "".join(values).lower().split():
            words = {w for w in _WORDS.findall(name) if len(w) > 1}
            if words & _ASIDE_NAMES and not (inside and (words - _ASIDE_NAMES - _NEUTRAL_NAMES
                                                         or kind.lower() == "id" and tag in _PARAGRAPHS)):
                return True
    return False


def parse(page: str) -> tuple[list[Element], list[Text]]:
    """The page's elements, the page itself first, and its texts, in page order; open tags need no end."""
    stack: list[tuple[str, int]] = [("", 0)]
    elements, texts, block = [Element(0, "", "", False, False, False)], [], 0
    is_open: Counter[str] = Counter()

    def close(tag: str) -> None:
        """End the innermost open ``tag`` and what is open inside it."""
        while is_open[tag]:
            ended = stack.pop()[0]
            is_open[ended] -= 1
            if ended == tag:
                break

    for m in _TOKEN.finditer(page):
        tag = (m["tag"] or "").lower()
        if m["text"]:
            texts.append(Text(block, stack[-1][1], m["text"]))
        elif tag and m["close"]:
            close(tag)
            block += tag not in _INLINE
        elif tag:
            if tag not in _INLINE:
                block += 1
                # A new block ends an open paragraph.
                close("p")
            elif tag == "br":
                texts.append(Text(block, stack[-1][1], " "))
            if tag in _VOID:
                continue
            attrs = _NAMES.findall(m["attrs"])
            names = {w for _, *values in attrs for w in _WORDS.findall("".join(values).lower())}
            parent = stack[-1][1]
            around = elements[parent]
            place = f"{_token(around.place)}/{tag}" + "".join(f".{n}" for n in sorted(names))
            stack.append((tag, len(elements)))
            is_open[tag] += 1
            elements.append(Element(
                parent, tag, place, tag in _ASIDE_TAGS or tag == "header" and not around.article or _set_apart(tag, attrs, around.article),
                around.article or tag in ("article", "main"), around.in_article or tag == "article"))
    return elements, texts


def _token(place: str, text: str = "") -> int:
    return xxhash.xxh64_intdigest(f"{place}\n{' '.join(text.split())}") - (1 << 63)


def _layout(elements: list[Element]) -> int:
    """Hash of the places that make up the page's layout."""
    return _token("\n".join(sorted({e.place for e in elements if e.tag in _LAYOUT and not elements[e.parent].in_article})))


def _subject(texts: list[Text]) -> int:
    """Hash of the page's three longest texts, by which copies of a page are known."""
    return _token("\n".join(nlargest(3, {t.text for t in texts}, key=lambda t: (len(t), t))))


def templates(pages: DataFrame) -> DataFrame:
    """(host, fixed): hashes of the texts that belong to the templates of each host.

    Texts are judged among the pages of one layout, and among all pages of the
    host for those that all its layouts share.  An occurrence vector is held as
    the sum of a hash of (page, count) over the token's pages, which partial
    aggregation adds up before the shuffle however many pages a host has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, host, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                elements, texts = parse(source)
                places = [e.place for e in elements]
                seen = Counter((_token(e.place), _token(places[e.parent]), False) for e in elements)
                seen.update((_token(places[t.element], t.text), _token(places[t.element]), True)
                            for t in texts if t.text.strip())
                layout, subject = _layout(elements), _subject(texts)
                rows += [(host, layout, token, inside, text, subject, xxhash.xxh32_intdigest(f"{page} {n}"))
                         for (token, inside, text), n in seen.items()]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.string(), *[pa.int64()] * 3, pa.bool_(), *[pa.int64()] * 2), strict=True)],
                    ["host", "layout", "token", "inside", "text", "subject", "mark"])

    group = ["host", "layout"]
    tokens = store(pages.select("page_id", "host", "html")
                   .mapInArrow(run, "host string, layout long, token long, inside long, text boolean, subject long, mark long")
                   .withColumn("layout", F.explode(F.array(F.lit(0).cast("long"), "layout")))
                   .groupBy(*group, "token", "inside", "text")
                   .agg(F.sum("mark").alias("vector"), F.count("*").alias("pages"),
                        (F.min("subject") != F.max("subject")).alias("varied"))
                   .filter(F.col("pages") >= MIN_PAGES), "tokens")
    # Every page has the page itself as an element.
    sizes = tokens.filter((F.col("token") == _token("")) & ~F.col("text")).select(*group, F.col("pages").alias("all_pages"))
    frequent = tokens.join(sizes, group).filter(F.col("pages") >= MIN_SHARE * F.col("all_pages"))
    # A class is valid if it has several tokens; its texts are fixed if their elements nest into the template, too.
    valid = frequent.groupBy(*group, "vector").agg(F.count("*").alias("size")).filter("size > 1").drop("size")
    elements = frequent.filter("NOT text").select(*group, F.col("token").alias("inside")).distinct()
    # What always stands beside the same texts is a page that was stored several times, and no template.
    return (frequent.filter("text AND varied").join(valid, [*group, "vector"]).join(elements, [*group, "inside"])
            .groupBy("host").agg(F.collect_set("token").alias("fixed")))


def _asides(elements: list[Element], slots: list[Text]) -> list[bool]:
    """Whether each element lies in a part of the page that its tags or names set apart from the article.

    Names of the page's body and of marked articles say nothing about what they
    hold, and neither do those of an element around the article: around what
    directly holds the most paragraphs, of the longest marked article if there is one.
    """
    never = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        never[i] = never[e.parent] or (not e.article if e.tag == "header" else e.tag in _ASIDE_TAGS and e.tag != "form")

    # Elements follow their parents, so one pass down or up the list settles a question for all of them.
    block_of, lengths = [0] * len(elements), [0] * len(elements)
    for i, e in enumerate(elements):
        block_of[i] = block_of[e.parent] if e.tag in _INLINE else i
    for t in slots:
        if not never[t.element]:
            block = block_of[t.element]
            lengths[elements[block].parent if elements[block].tag in _PARAGRAPHS else block] += len(t.text.strip())
    holders = {i: n for i, n in enumerate(lengths) if n}
    for i in range(len(elements) - 1, 0, -1):
        lengths[elements[i].parent] += lengths[i]
    longest = max((i for i, e in enumerate(elements) if e.tag == "article"), key=lambda i: (lengths[i], i), default=0)
    if longest and lengths[longest]:
        within = [False] * len(elements)
        for i, e in enumerate(elements):
            within[i] = i == longest or within[e.parent]
        holders = {i: n for i, n in holders.items() if within[i]}
    elif any(elements[i].article for i in holders):
        holders = {i: n for i, n in holders.items() if elements[i].article}
    around, at = set(), max(holders, key=holders.__getitem__, default=0)
    while at:
        around.add(at)
        at = elements[at].parent
    aside = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        named = e.aside and i not in around and e.tag not in ("html", "body", "main", "article")
        aside[i] = never[i] or aside[e.parent] or named
    return aside


def article(page: str, fixed: set[int]) -> str:
    """The article of one page: the blocks of its slots in page order.

    Blocks of nothing but template texts go, wherever they stand; one in which
    anything varies is a slot and keeps its constant words.  Among the slots that are
    left, those of a marked article come first, then all that are not set apart.
    """
    elements, texts = parse(page)
    filled = {t.block for t in texts if t.text.strip() and _token(elements[t.element].place, t.text) not in fixed}
    slots = [t for t in texts if t.block in filled]
    aside = _asides(elements, slots)
    slots = [t for t in slots if not aside[t.element]]
    if any(elements[t.element].article and t.text.strip() for t in slots):
        slots = [t for t in slots if elements[t.element].article]
    blocks: dict[int, list[str]] = {}
    for t in slots:
        blocks.setdefault(t.block, []).append(t.text)
    joined = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(b for b in joined if b)


def host_of(url: Column) -> Column:
    """Host of an address in lower case; an address without one counts as the host ''."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def extract(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Null pages count as empty and have an empty text.  Hosts with few pages have
    no template; their texts are told apart by element and name alone.  Repeated
    rows give repeated results and other columns are ignored.
    """
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article(p, set(f or ())) for p, f in zip(
                batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                  ["page_id", "url", "text"])
    return (rows.join(store(templates(rows), "templates"), "host", "left")
            .select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "fixed")
            .mapInArrow(run, "page_id long, url string, text string"))
