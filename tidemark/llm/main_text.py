"""The main text of web pages, found by composite text density.

An element's density is its characters per tag, raised where text outweighs links
and lowered where links do. The element whose children have the largest sum of
densities holds the article. Other parts of the page belong to it if they are as
dense as the sparsest element between that one and the page's body. Menus,
adverts, comments and the like are left out by their element or name before
densities are computed, since a long comment can be as dense as an article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr br img".split()
)
#: Elements that are never text of an article.
NEVER = frozenset(
    "head script style noscript template svg canvas iframe object nav aside footer dialog button select textarea"
    " datalist input menu audio video map".split()
)
#: Words that name such parts in an element's class, id or role.
BOILERPLATE = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright disclaimer discussion disqus footer gdpr login masthead menu modal"
    " nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion"
    " related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe"
    " subscription toolbar topbar widget".split()
)
#: Elements and names that may hold the article itself.
ARTICLE = frozenset(("article", "main"))
OWN_HEADER = frozenset("article entry post story".split())
METADATA = frozenset("base link meta noscript script style template title".split())
#: Open elements that the start of each of these ends, and the elements that shield them from it.
ENDS = {
    tag: (frozenset(ended.split()), frozenset(shield.split()))
    for tag, ended, shield in [
        ("p", "p", "table button"),
        ("li", "li", "ul ol"),
        ("dt", "dt dd", "dl"),
        ("dd", "dt dd", "dl"),
        ("td", "td th", "table"),
        ("th", "td th", "table"),
        ("tr", "tr", "table"),
    ]
}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Page(HTMLParser):
    """A page's elements in order, each with its parent, and its texts by element and block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.boilerplate = ["html"], [0], [False]
        self.open, self.block = [0], 0
        self.opened = Counter()
        self.texts: list[tuple[int, int, str]] = []
        self.feed(html)
        self.close()

    def _end(self, tags: frozenset[str], limits: frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``limits`` stands inside it."""
        if not any(self.opened[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                closed = [self.tags[i] for i in self.open[depth:]]
                self.opened.subtract(closed)
                self.block += not INLINE.issuperset(closed)
                del self.open[depth:]
                return
            if tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data("\n")
        if self.tags[self.open[-1]] == "head" and tag not in METADATA:
            self._end(frozenset(["head"]), frozenset())
        if tag not in INLINE:
            self._end(*ENDS["p"])
            self._end(*ENDS.get(tag, ENDS["p"]))
            self.block += 1
        if tag in VOID:
            return
        self.open.append(len(self.tags))
        self.opened[tag] += 1
        self.parents.append(self.open[-2])
        self.tags.append(tag)
        self.boilerplate.append(tag in NEVER or tag in ("header", "form") or _named_so(dict(attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end(frozenset([tag]), frozenset(["article", "main", "table"]) - {tag})

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], self.block, data))


def _named_so(attrs: dict[str, str | None]) -> bool:
    """Whether an element is hidden, or its class, id or role names it as no part of an article."""
    if "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", "").lower():
        return True
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''} {attrs.get('role') or ''}".split():
        words = [word.lower() for word in _NAME.findall(name)]
        if words and words[0] not in ("has", "no", "with"):
            if not BOILERPLATE.isdisjoint(words) or "header" in words and OWN_HEADER.isdisjoint(words):
                return True
    return False


def _left_out(page: _Page) -> list[bool]:
    """Which elements are no part of an article, by their own kind or that of one around them."""
    holds = [tag in ARTICLE or tag == "h1" for tag in page.tags]
    for i in range(len(holds) - 1, 0, -1):
        holds[page.parents[i]] |= holds[i]
    out, inside = [False], [False]
    for i in range(1, len(holds)):
        tag, parent = page.tags[i], page.parents[i]
        own = page.boilerplate[i] and tag not in ("body", "html", *ARTICLE)
        if own and tag not in NEVER:
            own = not (inside[parent] and tag == "header" or holds[i] and tag != "header")
        out.append(out[parent] or own)
        inside.append(inside[parent] or tag in ARTICLE)
    return out


def _densities(page: _Page, out: list[bool]) -> list[float]:
    """Characters per tag of each element, adjusted by the characters and tags of its links."""
    n = len(page.tags)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    linked = [False] * n
    for i in range(1, n):
        linked[i] = linked[page.parents[i]] or page.tags[i] == "a"
    for at, _, text in page.texts:
        if not out[at]:
            size = len(text) - text.count(" ")
            chars[at] += size
            link_chars[at] += size * linked[at]
    for i in range(n - 1, 0, -1):
        if not out[i]:
            parent = page.parents[i]
            chars[parent] += chars[i]
            tags[parent] += tags[i] + 1
            link_chars[parent] += link_chars[i]
            link_tags[parent] += link_tags[i] + (page.tags[i] == "a")
    share = link_chars[0] / max(chars[0], 1)
    density = []
    for c, t, lc, lt in zip(chars, tags, link_chars, link_tags):
        t, other = max(t, 1), max(c - lc, 1)
        base = max(log(c / other * lc + share * c + e), e)
        density.append(c / t * log(max(c * t / (max(lc, 1) * max(lt, 1)), 1), base) if c else 0.0)
    return density


def _ancestors(page: _Page, i: int) -> list[int]:
    """An element and all around it, innermost first."""
    path = [i]
    while path[-1]:
        path.append(page.parents[path[-1]])
    return path


def _article(page: _Page, density: list[float]) -> set[int]:
    """The elements that hold the article.

    The first is the one whose children have the largest sum of densities, or the
    ``article`` or ``main`` element around it. Elements beside its path to the body
    join it if they are no sparser than the sparsest element on that path.
    """
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        sums[page.parents[i]] += density[i]
    path = _ancestors(page, max(range(len(sums)), key=sums.__getitem__))
    threshold = min(density[i] for i in path)
    top = next((i for i in reversed(path) if page.tags[i] in ARTICLE), None)
    if top is not None:
        return {top}
    around = set(path[1:])
    return {path[0]} | {i for i in range(1, len(density)) if page.parents[i] in around and i not in around and density[i] >= threshold}


def main_text(html: str) -> str:
    """The text of a page's article, a line for each block; empty if the page has none."""
    page = _Page(html)
    out = _left_out(page)
    density = _densities(page, out)
    held = [False] * len(out)
    for i in _article(page, density):
        held[i] = True
    for i in range(1, len(held)):
        held[i] |= held[page.parents[i]]
    kept = ((block, text) for at, block, text in page.texts if held[at] and not out[at])
    blocks = (" ".join("".join(text for _, text in part).split()) for _, part in groupby(kept, key=lambda piece: piece[0]))
    return "\n".join(filter(None, blocks))


def extract_main_text(html: str | Column) -> Column:
    """The article of a web page as plain text; a null page counts as empty and has none.

    White space inside a block is one space, blocks are joined by line breaks.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py() or "") for page in batch], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars (its code points)."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
