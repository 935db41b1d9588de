"""The main text of web pages by a minimum cut.

A page is a row of text blocks. What surrounds a block, how long it is and how
much of it is links speak for or against content: these are its capacities to
the two terminals. Blocks that follow one another, or lie in the same element,
are tied by edges of their own, so that a doubtful block goes with its
neighbours. The maximum flow through this graph separates content from
boilerplate at the least cost.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm.tables import table

#: What an element around a block says for (or, below 0, against) content.
ELEMENTS = {
    "article": 4.0, "main": 3.0, "p": 0.5, "blockquote": 0.5, "pre": 0.5, "h1": 1.0, "h2": 0.5, "h3": 0.5,
    "nav": -8.0, "footer": -8.0, "aside": -8.0, "menu": -8.0, "dialog": -8.0, "header": -4.0, "form": -4.0, "fieldset": -4.0,
}
#: What a word in an element's class, id or role says.
NAMES = {
    **dict.fromkeys(("content", "article", "post", "story", "entry", "main"), 1.0),
    **dict.fromkeys((
        "ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "notice",
        "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "sidebar", "widget",
        "comment", "comments", "respond", "reply", "replies", "share", "social", "related", "recommended", "newsletter",
        "subscribe", "signup", "login", "search", "popup", "modal", "complementary", "contentinfo"), -8.0),
}
#: Of these names, those that inside an article only tell how it is built: a page builder calls each paragraph a widget.
BUILDING = {"header", "masthead", "banner", "widget", "notice", "search", "popup", "modal"}
#: An article's own title belongs to it, whatever header it stands in.
TITLES = {"h1", "h2", "h3"}
#: Text in these is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "button", "textarea"}
#: These can't hold blocks: where one begins, or the element around ends, an end tag is missing.
INLINE = {"svg", "select", "button"}
BREAKS = {
    *ELEMENTS, "body", "html", "head", "div", "section", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "caption",
    "thead", "tbody", "tfoot", "tr", "td", "th", "figure", "figcaption", "address", "details", "summary", "hr", "center",
}
#: Elements that end when one of the same kind begins.
UNNESTED = {"p", "li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements without an end tag.
EMPTY = {"hr"}

DOUBT = -1.0
LENGTH_GAIN, FULL_LENGTH = 2.0, 200
LINK_COST = 4.0
NEXT_TIE, ELEMENT_TIE = 0.5, 0.5


class Block(NamedTuple):
    text: str
    gain: float
    parent: int
    burden: float | None  # what names around its article say against it; None outside of articles


class Element(NamedTuple):
    tag: str
    gain: float  # what it and those around it say
    number: int
    against: float  # the part of names that speak against content
    burden: float | None  # that part around the innermost article or main element
    own_header: float  # what headers inside the article say against it


class _Blocks(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        self.burdens: dict[str, list[float]] = {"article": [], "main": []}
        self.elements = 0
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False
        self.hidden = ""

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            gain, burden = (self.open[-1].gain, self.open[-1].burden) if self.open else (0.0, None)
            gain += DOUBT + LENGTH_GAIN * min(1, len(text) / FULL_LENGTH) - LINK_COST * min(1, self.linked / len(text))
            around = self.open[-2].number if len(self.open) > 1 else 0
            self.blocks.append(Block(text, gain, around, burden))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.hidden in INLINE and tag in BREAKS:
            self.hidden = ""
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "a":
            self.in_link = True
        elif tag in ("br", "img"):
            self.parts.append(" ")
        elif tag in BREAKS:
            self.end_block()
            if self.open and self.open[-1][0] in ("p", tag if tag in UNNESTED else "p"):
                self.open.pop()
            if tag not in EMPTY:
                # Names on the whole page tell how it is laid out, not what a block is.
                named = "" if tag in ("html", "body") else " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
                around = self.open[-1] if self.open else Element("", 0.0, 0, 0.0, None, 0.0)
                burden, own_header = around.burden, around.own_header
                inside = burden is not None
                says = [NAMES.get(x, 0.0) for x in set(re.split(r"[^a-z]+", named)) if not (inside and x in BUILDING)] if named else []
                gain = around.gain + ELEMENTS.get(tag, 0.0) + sum(says)
                if inside and tag == "header":
                    own_header += ELEMENTS[tag]
                elif inside and tag in TITLES:
                    gain -= own_header
                if tag in self.burdens:
                    burden = around.against
                    self.burdens[tag].append(burden)
                self.elements += 1
                self.open.append(Element(tag, gain, self.elements, around.against + sum(x for x in says if x < 0), burden, own_header))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden in INLINE and tag in BREAKS and any(tag == x.tag for x in self.open):
            self.hidden = ""
        if self.hidden:
            if tag == self.hidden:
                self.hidden = ""
        elif tag == "a":
            self.in_link = False
        elif tag in BREAKS:
            self.end_block()
            if any(tag == name for name, *_ in self.open):
                while self.open.pop()[0] != tag:
                    pass

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Pass over ``<![...]>``, where the parser would raise."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return relieved(parser.blocks, max(parser.burdens["article"] or parser.burdens["main"] or [0.0]))


def relieved(found: list[Block], burden: float) -> list[Block]:
    """Blocks in articles without the ``burden`` of names on what holds the page's main article.

    It stays if the page has more content elsewhere: then the articles are
    teasers in a sidebar or the like.
    """
    if not burden:
        return found
    burdened = [b.burden is not None and b.burden <= burden for b in found]
    inside = sum(len(b.text) for b, own in zip(found, burdened) if own and b.gain - burden > 0)
    if inside <= sum(len(b.text) for b, own in zip(found, burdened) if not own and b.gain > 0):
        return found
    return [b if b.burden is None else b._replace(gain=b.gain - max(burden, b.burden)) for b in found]


def settled(left: list[float], room: list[dict[int, float]]) -> dict[int, bool]:
    """The nodes whose terminal outweighs all their ties: no cut of least cost parts them from it.

    Their ties are then ties to that terminal for the neighbours, which may
    settle these too. ``left`` and ``room`` keep what the other nodes have.
    """
    sides: dict[int, bool] = {}
    waiting = [*range(len(left))]
    while waiting:
        a = waiting.pop()
        held = sum(room[a].values())
        if a in sides or -held < left[a] <= held:
            continue
        sides[a] = left[a] > 0
        for b, width in room[a].items():
            left[b] += width if sides[a] else -width
            del room[b][a]
            waiting.append(b)
        room[a] = {}
    return sides


def least_cut(gains: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes fall to the source when the cheapest edges are cut.

    A node is tied to the source by its gain if that is positive, else to the
    sink; ``ties`` are edges between nodes, as wide in either direction. Nodes
    that can't go elsewhere are settled first; the flow through the others rises
    along shortest ways only, on all of them at a time, until none is left.
    """
    left = [*gains]
    room: list[dict[int, float]] = [{} for _ in gains]
    for a, b, width in ties:
        room[a][b] = room[a].get(b, 0.0) + width
        room[b][a] = room[b].get(a, 0.0) + width
    sides = settled(left, room)
    open_nodes = [i for i in range(len(gains)) if i not in sides]
    while True:
        level = {i: 0 for i in open_nodes if left[i] > 1e-9}
        queue, depth = deque(level), None
        while queue:
            a = queue.popleft()
            if left[a] < -1e-9 and depth is None:
                depth = level[a]
            for b, width in room[a].items() if depth is None else ():
                if width > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if depth is None:
            return [sides.get(i, i in level) for i in range(len(gains))]
        ways = {a: [b for b in room[a] if level.get(b) == level[a] + 1] for a in level}
        for start in [i for i in level if level[i] == 0]:
            path = [start]
            while path and left[start] > 1e-9:
                a = path[-1]
                if left[a] < -1e-9:
                    flow = min(left[start], -left[a], *(room[x][y] for x, y in zip(path, path[1:])))
                    left[start] -= flow
                    left[a] += flow
                    for x, y in zip(path, path[1:]):
                        room[x][y] -= flow
                        room[y][x] += flow
                    path = [start]
                elif ways[a] and room[a][ways[a][-1]] > 1e-9:
                    path.append(ways[a][-1])
                elif ways[a]:
                    ways[a].pop()
                else:
                    path.pop()
                    if path:
                        ways[path[-1]].pop()


def main_text(html: str) -> str:
    """The content blocks of a page in their order, an empty line between them."""
    found = blocks(html)
    ties = [(i, i + 1, NEXT_TIE) for i in range(len(found) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if block.parent in last:
            ties.append((last[block.parent], i, ELEMENT_TIE))
        last[block.parent] = i
    return "\n\n".join(b.text for b, kept in zip(found, least_cut([b.gain for b in found], ties)) if kept)


def extracted(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``out`` instead of its HTML.

    It is empty where there is none, and for null. An article's own title is part
    of it, also inside a header element. Rows that repeat a page get the same
    text each. A column that is called ``out`` already is replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, out)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(html_col)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], [*others, out])

    return pages.select(*others, html_col).mapInArrow(run, pages.select(*others, F.lit("").alias(out)).schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    found = extracted(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
