"""Main text of web pages by tree scoring.

Every paragraph passes points for its length and commas to the elements around
it, less for text in links. The element with the most points holds the article or
a part of it; the article, main or content element around it belongs to it with
titles and short sections, unless that adds mostly links or other articles.
Without such an element, neighbours with a fair share of points do. Menus, notices, adverts,
forms and reader comments are left out by element and by name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.text import table

# Attributes up to the end of a tag. A quote opens a value only behind "=", so a stray one hides no text.
_REST = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
# Comments, elements without readable text (to their end tag or the page's end), tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg\b{_REST}(?<=/)>"
    rf"|<(script|style|noscript|template|title|svg|iframe|object|textarea|select)\b{_REST}>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_REST})(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner\w*|comments?|disqus|replies|sidebar|side-bar|aside|cookies?|consent"
    r"|notice|alert|popup|modal|newsletter|subscribe|share|sharing|social|related|recommend\w*|menu|nav\w*|breadcrumbs?"
    r"|footer|foot|masthead|login|signup|search|contentinfo|complementary|dialog)(?:$|[\s_-])",
    re.I,
)
_ABOUT = re.compile(r"(?<!\S)(?:no|has|with|without)[_-]\S*", re.I)  # "no-sidebar" tells of the page around it
_CONTENT = re.compile(r"(?:^|[\s_-])(?:content|article|post|entry|story|main)(?:$|[\s_-])", re.I)
_SKIPPED = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head", "fieldset"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_PARAGRAPHS = {"p", "pre", "blockquote", "li", "dd", "dt", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "figcaption", "caption", "summary"}
_GROUPS = {"html", "body", "main", "article", "section", "div", "ul", "ol", "dl", "table", "tbody", "thead", "tfoot", "tr", "figure", "details", "address", "center"}
_BLOCKS = _PARAGRAPHS | _GROUPS | _SKIPPED
_BONUS = {"article": 25, "main": 15, "div": 2, "section": 2, "ul": -3, "ol": -3, "table": -3}
# A start tag ends an open element of the same row, up to the group around it.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class _Page:
    """The elements of a page (by number, parents first) and its text blocks."""

    def __init__(self, html: str):
        self.parent, self.tag, self.skip, self.content = [-1], ["html"], [False], [False]
        self.aside = [False]  # by name
        self.is_open = Counter()  # open elements by tag
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.open, self.links = [0], 0
        self.pieces: list[tuple[str, bool]] = []
        at = 0
        for m in _MARKUP.finditer(html):
            if m.start() > at:
                self.pieces.append((html[at : m.start()], self.links > 0))
            at = m.end()
            if m[3] and m[2]:
                self._end(m[3].lower())
            elif m[3]:
                self._start(m[3].lower(), m[4])
        self.pieces.append((html[at:], self.links > 0))
        self._flush()
        self._leave_out_asides()

    def _leave_out_asides(self) -> None:
        """Drops what lies in elements named like a menu or a notice, unless one
        holds the title or main element and most of the text."""
        size = len(self.tag)
        chars, titled = [0] * size, [tag in ("h1", "main") for tag in self.tag]
        for element, text, _ in self.blocks:
            chars[element] += len(text)
        for element in range(size - 1, 0, -1):
            chars[self.parent[element]] += chars[element]
            titled[self.parent[element]] |= titled[element]
        for element in range(1, size):
            named = self.aside[element] and not (titled[element] and 2 * chars[element] > chars[0])
            self.skip[element] |= named or self.skip[self.parent[element]]
        self.blocks = [x for x in self.blocks if not self.skip[x[0]]]

    def _close(self) -> str:
        name = self.tag[self.open.pop()]
        self.is_open[name] -= 1
        return name

    def _flush(self) -> None:
        if self.pieces:
            text = " ".join(unescape("".join(t for t, _ in self.pieces)).split())
            if text and not self.skip[self.open[-1]]:
                self.blocks.append((self.open[-1], text, sum(len(t.strip()) for t, linked in self.pieces if linked)))
            self.pieces = []

    def _start(self, name: str, attributes: str) -> None:
        if name in ("br", "hr"):
            self.pieces.append((" ", False))
        if name == "a":
            self.links = 1  # links do not nest
        if name in _VOID or name not in _BLOCKS or name == "html":
            return
        self._flush()
        if self.tag[self.open[-1]] == "p":  # a block ends an open paragraph
            self._close()
        while self.tag[self.open[-1]] in _ENDS.get(name, ()):
            self._close()
        above = self.open[-1]
        self.parent.append(above)
        self.tag.append(name)
        named = " ".join(x.strip("\"'") for x in _NAMES.findall(attributes)) if attributes else ""
        self.aside.append(bool(named and name not in ("body", "article", "main") and _ASIDE.search(_ABOUT.sub("", named))))
        self.skip.append(self.skip[above] or name in _SKIPPED)
        self.content.append(name in ("article", "main") or bool(named and name != "body" and _CONTENT.search(named)))
        self.open.append(len(self.tag) - 1)
        self.is_open[name] += 1

    def _end(self, name: str) -> None:
        if name == "a":
            self.links = 0
        if self.is_open[name]:
            self._flush()
            while self._close() != name:
                pass


def _container(page: _Page, best: int, chars: list[int]) -> int:
    """The outermost content element around ``best`` that adds neither mostly
    links nor, to an article, other articles; ``best`` if there is none."""
    size = len(page.tag)
    links, articles = [0] * size, [int(t == "article" and not s) for t, s in zip(page.tag, page.skip)]
    for element, _, in_links in page.blocks:
        links[element] += in_links if page.tag[element] != "h1" else 0  # titles often link to their page
    for element in range(size - 1, 0, -1):
        links[page.parent[element]] += links[element]
        articles[page.parent[element]] += articles[element]
    above = page.parent[best]
    while above > 0:
        if page.content[above]:
            more = articles[above] - articles[best] - (page.tag[above] == "article")
            if 2 * (links[above] - links[best]) > chars[above] - chars[best] or articles[best] and more:
                break
            best = above
        above = page.parent[above]
    return best


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none.

    Character references are decoded, white space inside a block becomes one
    space and empty blocks vanish. NULL is read as an empty page.
    """
    page = _Page(html or "")
    if not page.blocks:
        return ""
    size = len(page.tag)
    points, chars, linked = [0.0] * size, [0] * size, [0] * size
    for element, text, in_links in page.blocks:
        worth = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(in_links / len(text), 1))
        holder, share = (page.parent[element] if page.tag[element] in _PARAGRAPHS else element), 1.0
        while holder >= 0 and share > 0.2:
            points[holder] += worth * share
            holder, share = page.parent[holder], share / 2
        chars[element] += len(text)
        linked[element] += in_links
    for element in range(size - 1, 0, -1):
        chars[page.parent[element]] += chars[element]
        linked[page.parent[element]] += linked[element]
    score = [
        (points[e] + _BONUS.get(page.tag[e], 0)) * (1 - min(linked[e] / chars[e], 1)) if points[e] > 0 else 0.0
        for e in range(size)
    ]
    best = max(range(size), key=score.__getitem__)
    fair = max(5.0, score[best] / 5)
    top = _container(page, best, chars)
    kept = [False] * size
    for element in range(size):
        above = page.parent[element]
        beside = element and above == page.parent[best] and best == top and best and (
            score[element] >= fair or page.tag[element] in _PARAGRAPHS and chars[element] >= 80 and linked[element] * 4 < chars[element]
        )
        kept[element] = element == top or bool(beside) or above >= 0 and kept[above]
    return "\n".join(text for element, text, _ in page.blocks if kept[element])


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the main text of each page's ``html`` in a column ``text``."""
    columns = [c for c in pages.columns if c != "text"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(x) for x in batch[html]]
            yield batch[columns].assign(text=texts)

    schema = pages.select(*columns).schema.add("text", "string")
    return pages.mapInPandas(read, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract(pages).selectExpr("page_id", "url", "text", "cast(char_length(text) as bigint) as n_chars")
