"""The main text of web pages, found by the distribution of text over lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3  # lines whose text lengths are summed
SURGE = 1 / 3  # of a page's largest sum; smaller peaks don't tell where the main text is

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NEVER_TEXT = set("aside audio button canvas datalist dialog fieldset footer form head iframe menu nav noscript object "
                 "script select style svg template textarea title video".split())
CONTENT = {"article", "main"}
DIVISIONS = {"section", "ul", "ol"}  # their parts count as parts of what is around them
# Words in class, id and role that mark what surrounds an article.
SURROUNDING = set("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
                  "consent contentinfo cookie cookies dialog disqus footer login masthead menu modal nav navbar "
                  "navigation newsletter notice notices popup promo related replies search share sidebar signup social "
                  "sponsor sponsored subscribe toolbar widget".split())
ADVERTS = set("ad ads advert advertisement adverts promo sponsor sponsored".split())  # left out inside a line, too
# A start tag ends open elements of these kinds, and a paragraph if it begins a block.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
KEEPS_PARAGRAPH = set("button canvas iframe noscript object script select style svg template textarea title".split())
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")


class _Lines(HTMLParser):
    """Collects the lines of a page: (text, characters in links, inside an article or not, numbers of the two elements around it)."""

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers  # numbers of elements that stay, whatever their names
        self.named: list[tuple[int, int]] = []  # open elements that their names leave out: place in ``open``, number
        self.sizes: dict[int, int] = {}  # characters in each of them
        self.titled: set[int] = set()  # those with a title
        self.size = self.titles = 0
        self.lines: list[tuple[str, int, bool, set[int]]] = []
        self.parts: list[str] = []
        self.linked = self.link = self.inside = 0
        self.open: list[tuple[str, bool, int]] = []  # block elements with: is it left out? and a number
        self.opened = 0
        self.counts: dict[str, int] = {}
        self.left_out = 0

    def end_line(self, gap: int = 0) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.linked, self.inside > 0, {number for _, _, number in self.open[-2:]}))
        self.lines += [("", 0, self.inside > 0, set())] * gap
        self.parts, self.linked = [], 0

    def surrounds(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if (tag in NEVER_TEXT and tag != "form") or (tag == "header" and not self.inside):
            return True
        if tag in ("html", "body", "main") or self.opened + 1 in self.wrappers:
            return False
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        if hidden or not (tag == "form" or self.names(attrs) & SURROUNDING):
            return hidden
        self.named.append((len(self.open), self.opened + 1))
        return True

    @staticmethod
    def names(attrs: list[tuple[str, str | None]]) -> set[str]:
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        return {part.lower() for part in NAME_PARTS.findall(named)}

    def wrapped(self) -> frozenset[int]:
        """The elements left out for their names that hold the page's title, if it has one, and most of its text."""
        return frozenset(n for n, size in self.sizes.items() if 2 * size > self.size and (n in self.titled or not self.titles))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in INLINE:
            self.link += tag == "a"
            if self.counts.get(tag) or self.names(attrs) & ADVERTS:  # an advert in a line, or something inside it
                self.open.append((tag, True, 0))
                self.counts[tag] = self.counts.get(tag, 0) + 1
                self.left_out += 1
            return
        if tag not in KEEPS_PARAGRAPH:
            while self.open and (self.open[-1][0] == "p" or self.open[-1][0] in ENDS.get(tag, ())):
                self.end_element()
        if tag in ("body", "main", "article"):  # a menu or head that was never closed ends here
            while self.open and self.open[-1][0] in ("nav", "menu", "head", "title"):
                self.end_element()
        out = self.surrounds(tag, attrs)
        if not self.left_out:
            self.end_line(WINDOW if tag in CONTENT or (out and not self.inside) else 0)
        self.opened += 1
        if tag == "h1" and len(self.named) == self.left_out + out:
            self.titles += 1
            self.titled.update(number for _, number in self.named)
        self.open.append((tag, out, self.open[-1][2] if tag in DIVISIONS and self.open else self.opened))
        self.counts[tag] = self.counts.get(tag, 0) + 1
        self.left_out += out
        self.inside += tag in CONTENT and not self.left_out

    def end_element(self) -> None:
        if not self.left_out:
            self.end_line()
        tag, out, _ = self.open.pop()
        if self.named and self.named[-1][0] == len(self.open):
            self.named.pop()
        if not self.left_out and tag in CONTENT:
            self.inside -= 1
            self.end_line(WINDOW)
        self.counts[tag] -= 1
        self.left_out -= out

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = max(0, self.link - 1)
        if not self.counts.get(tag):
            return
        while self.open[-1][0] != tag:
            self.end_element()
        self.end_element()

    def handle_data(self, data: str) -> None:
        if len(self.named) == self.left_out:  # nothing but names leaves this text out
            size = len(data.strip())
            self.size += size
            for _, number in self.named:
                self.sizes[number] = self.sizes.get(number, 0) + size
        if not self.left_out:
            self.parts.append(data)
            self.linked += len(data) if self.link else 0


def _read(html: str, wrappers: frozenset[int] = frozenset()) -> _Lines:
    page = _Lines(wrappers)
    page.feed(html)
    HTMLParser.close(page)  # hands over text that waited for the end of a tag or reference
    page.end_line()
    return page


def main_text(html: str) -> str:
    """The article of a page, its blocks joined by blank lines.

    Markup is stripped to lines of text.  What can't be part of an article, such as
    menus, forms, adverts and comments, leaves a gap of empty lines, as do three or more
    lines of nothing but links outside article and main elements.  The text lengths are summed over a sliding
    window of lines: text starts where the sums surge from zero and ends where they
    dive back to it.  All text from the first to the last stretch with a high enough peak is
    kept, and so are lower stretches that stand in the same element as text of a high one, such as
    a short last paragraph after an advert.  If there is text in article or main elements, only
    that is looked at.  Names never leave out an element that holds the page's title and most of its text.
    """
    page = _read(html)
    wrappers: frozenset[int] = frozenset()
    while found := page.wrapped():
        wrappers |= found
        page = _read(html, wrappers)
    lines = page.lines
    if any(text and inside for text, _, inside, _ in lines):
        lines = [line if line[2] else ("", 0, False, set()) for line in lines]
    lengths = np.array([len(text) for text, *_ in lines] + [0], dtype=np.int64)
    links = np.array([text != "" and linked >= len(text) and not inside for text, linked, inside, _ in lines] + [False])
    edges = np.flatnonzero(np.diff(np.concatenate(([False], links)).astype(np.int8)))
    for start, end in zip(edges[::2], edges[1::2]):
        if end - start >= 3:
            lengths[start:end] = 0
    sums = np.convolve(lengths, np.ones(WINDOW, dtype=np.int64))
    if not sums.any():
        return ""
    stretches, start = [], 0
    for dive in [*np.flatnonzero(sums == 0), len(sums)]:
        if dive > start:
            stretches.append((start, min(dive, len(lines)), sums[start:dive].max() >= sums.max() * SURGE))
        start = dive + 1
    high = [(start, end) for start, end, peaks in stretches if peaks]
    first, last = high[0][0], high[-1][1]
    around = set().union(*(lines[i][3] for start, end in high for i in range(start, end) if lengths[i]))
    chosen = set(range(first, last))
    for start, end, _ in stretches:
        texts = [i for i in range(start, end) if lengths[i]]
        if any(lines[i][3] & around for i in texts):
            chosen.update(texts)
    kept = [lines[i][0] for i in sorted(chosen) if lines[i][0]]
    return "\n\n".join(kept)


def extract_text(html: Column) -> Column:
    """``main_text`` of each whole page; empty for null and for pages without text."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return extract(html)
