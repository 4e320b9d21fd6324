"""Extract the main text of web pages.

The standard library's parser streams through the page, and block elements cut
its text into lines. Elements that HTML or common class names mark as
boilerplate are left out, unless they turn out to hold the article. For the
rest, the ratio of text to tags is taken per line and smoothed with a Gaussian.
Lines above a threshold form clusters, and these select the content: the article
element that holds most of them or, where none does, the innermost block around
most of them. Within it every line stays, short ones too.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.common import map_rows

# Elements whose text is never read.
UNREAD = frozenset("script style noscript template title button select textarea iframe object svg canvas audio video datalist".split())
# These and elements they hold are left out as boilerplate.
LEFT_OUT = UNREAD | frozenset("nav header footer aside form dialog menu".split())
BLOCKS = frozenset("address article blockquote body br caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr "
                   "html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Open elements that end where the given one begins; a paragraph ends at any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in class, id or role that mark boilerplate.
MARKS = frozenset("ad ads advert adverts advertisement advertising alert banner comment comments complementary "
                  "consent contentinfo cookie cookies disclaimer disqus footer gdpr header masthead modal newsletter notice notification "
                  "popup promo promoted promotion recommended related replies sidebar signup sponsor sponsored subscribe subscription "
                  "widget".split())
# Words that mark strips of links or buttons; an element with prose in it is none, whatever its name.
STRIPS = frozenset("breadcrumb breadcrumbs menu nav navbar navigation pagination search share sharing social toolbar".split())
PROSE = 40  # characters outside links per tag
# Blocks that can hold a whole article.
CONTAINERS = LEFT_OUT | frozenset("blockquote center dd details div fieldset section table tbody td".split())
WIDTHS = (0.06, 0.24, 0.4, 0.24, 0.06)  # a Gaussian over five lines
FAVOUR = 4  # how much denser a line counts within an article or main element


@dataclass(eq=False)
class Element:
    """A block element, or another one that is marked as boilerplate."""

    tag: str
    parent: Element | None
    boilerplate: bool = False
    strip: bool = False  # boilerplate only as long as it holds no prose
    region: int = 0  # number of the article or main element around it; 0 outside
    tags_before: int = 0
    depth: int = 1  # how often an inline element is open within itself
    closed: bool = False  # by its own end tag
    plain: int = 0  # characters outside links
    tags: int = 0
    dropped: bool = False


@dataclass
class Line:
    text: str
    tags: int
    plain: int
    element: Element

    @property
    def region(self) -> int:
        return self.element.region


class LineParser(HTMLParser):
    """Collects the lines of a page and the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.pieces: list[str] = []
        self.tags = self.plain = self.regions = self.unread = 0
        self.in_link = False
        self.elements = [Element("", None)]  # parents come before their children
        self.open = self.elements[:]
        self.open_tags: Counter[str] = Counter()

    def end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.lines.append(Line(text, self.tags, self.plain, self.open[-1]))
            self.tags = 0
        self.pieces, self.plain = [], 0

    def end_element(self) -> None:
        self.end_line()
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        self.unread -= element.tag in UNREAD
        if element.boilerplate:
            self.tags = element.tags_before

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS or tag in LEFT_OUT:
            self.end_line()
            self.end_implied(tag)
        if tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)
        if tag in VOID or tag in ("html", "body"):
            return
        sure = tag in LEFT_OUT or bool(attrs) and tag != "main" and marked(attrs, MARKS)
        strip = not sure and bool(attrs) and tag != "main" and marked(attrs, STRIPS)
        boilerplate = sure or strip
        if boilerplate or tag in BLOCKS:
            self.end_line()
            self.regions += tag in ("article", "main")
            region = self.regions if tag in ("article", "main") else self.open[-1].region
            self.open.append(Element(tag, self.open[-1], boilerplate, strip, region, self.tags))
            self.elements.append(self.open[-1])
            self.open_tags[tag] += 1
            self.unread += tag in UNREAD
            if boilerplate:
                self.tags = 0
        elif self.open[-1].tag == tag:
            self.open[-1].depth += 1

    def end_implied(self, tag: str) -> None:
        """End open elements whose end tag may be left out before ``tag``."""
        if tag == "br" or tag in UNREAD:
            return
        for k in range(len(self.open) - 1, 0, -1):
            name = self.open[k].tag
            if name == "p" or name in ENDED_BY.get(tag, ()):
                while len(self.open) > k:
                    self.end_element()
            elif name in BLOCKS or name in LEFT_OUT:
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in LEFT_OUT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        self.in_link = self.in_link and tag != "a"
        if tag in BLOCKS or tag in LEFT_OUT:
            self.end_line()
            found = self.open_tags[tag] > 0
            while found:  # elements inside that are still open end with it
                found = self.open[-1].tag != tag
                self.open[-1].closed = not found
                self.end_element()
        elif self.open[-1].tag == tag:
            self.open[-1].depth -= 1
            if not self.open[-1].depth:
                self.open[-1].closed = True
                self.end_element()

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.pieces.append(data)
            self.plain += 0 if self.in_link else len(data.strip())

    def kept_lines(self) -> list[Line]:
        """Lines outside boilerplate.

        An element marked as boilerplate stays if it holds the page's largest
        article and that is no shorter than the text outside all marked
        elements. It also stays if it holds most of the page's text, and the page
        has no article or the element no end tag.
        """
        for line in self.lines:
            line.element.plain += line.plain
            line.element.tags += line.tags
        for element in self.elements[:0:-1]:
            element.boilerplate &= not element.strip or element.plain < PROSE * max(1, element.tags)
            element.parent.plain += element.plain
            element.parent.tags += element.tags
        for element in self.elements[1:]:
            element.dropped = element.boilerplate or element.parent.dropped
        outside = sum(x.plain for x in self.lines if not x.element.dropped)
        article = max((x for x in self.elements if x.tag in ("article", "main")), key=lambda x: x.plain, default=None)
        holders, around = set(), article if article and article.plain >= outside else None
        while around:
            holders.add(around)
            around = around.parent
        for element in self.elements[1:]:
            most = 2 * element.plain > self.elements[0].plain and not (article and element.closed)
            element.dropped = element.parent.dropped or element.boilerplate and not most and element not in holders
        return [x for x in self.lines if not x.element.dropped]


def marked(attrs: list[tuple[str, str | None]], marks: frozenset[str]) -> bool:
    """Whether class, id or role hold one of the words; hidden elements count too."""
    for name, value in attrs:
        if name == "hidden" or name in ("class", "id", "role") and value and not marks.isdisjoint(re.split(r"[^a-z]+", value.lower())):
            return True
    return False


def clustered(lines: list[Line]) -> np.ndarray:
    """Numbers of the lines in clusters of much text per tag.

    The smoothed ratio must reach the threshold, its standard deviation or half
    its peak. Smoothing also lifts the neighbours of a cluster, so the first and
    last line must reach it by themselves.
    """
    ratio = np.array([(FAVOUR if x.region else 1) * len(x.text) / max(1, x.tags) for x in lines])
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), WIDTHS, mode="valid")
    least = min(smooth.std(), smooth.max() / 2)
    alone = np.flatnonzero(ratio >= least)
    found = np.flatnonzero(smooth >= least)
    return found[(found >= alone[0]) & (found <= alone[-1])]


def enclosed(lines: list[Line], dense: list[Line], elements: list[Element]) -> list[Line]:
    """All lines of the innermost block that holds two thirds of the ``dense`` ones.

    Those count by the square root of their length outside links, so that a
    single long paragraph doesn't outweigh the others. Where only the page itself
    holds them all, lines of links at its start and end are left out; headings
    are not.
    """
    weight = dict.fromkeys(elements, 0.0)
    for line in dense:
        weight[line.element] += line.plain ** 0.5
    for element in elements[:0:-1]:
        weight[element.parent] += weight[element]
    page = elements[0]
    block = next((x for x in reversed(elements) if x.tag in CONTAINERS and 3 * weight[x] >= 2 * weight[page] > 0), page)
    if block is page:
        text = [i for i, x in enumerate(lines) if x.plain or re.fullmatch("h[1-6]", x.element.tag)]
        return lines[text[0]:text[-1] + 1] if text else lines
    inside = {block}
    for element in elements[1:]:
        if element.parent in inside:
            inside.add(element)
    return [x for x in lines if x.element in inside]


def content(lines: list[Line], dense: list[Line], elements: list[Element]) -> list[Line]:
    """The lines around the clusters: those of the article with most of their text, else of the block around them."""
    weight: dict[int, int] = {}
    for line in dense:
        weight[line.region] = weight.get(line.region, 0) + len(line.text)
    if inside := {k: v for k, v in weight.items() if k}:
        region = max(inside, key=inside.get)
        return [x for x in lines if x.region == region]
    return enclosed(lines, dense, elements) if dense else []


def main_text(html: str) -> str:
    """The content's lines, joined by spaces."""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    if not (lines := parser.kept_lines()):
        return ""
    return " ".join(x.text for x in content(lines, [lines[i] for i in clustered(lines)], parser.elements))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Return id, url, text and n_chars (code points) for every row of ``pages``.

    A null or empty page, or one without main text, gives an empty text.
    Repeated rows each give a row; further columns are left out.
    """
    rows = pages.select(F.col(id_column), F.col(url_column), F.col(html_column))

    def make(columns: list[list]) -> list[list]:
        texts = [main_text((x or b"").decode("utf-8", "replace")) for x in columns[2]]
        return [columns[0], [x and x.decode() for x in columns[1]], texts, [len(x) for x in texts]]

    types = [f.dataType.simpleString() for f in rows.schema]
    return map_rows(rows, make, f"`{id_column}` {types[0]}, `{url_column}` string, text string, n_chars long")
