"""Visible text of web pages, laid out as a reader sees it.

A tolerant tree builder adds the tags that HTML lets authors leave out. The tree is then
rendered: hidden elements are skipped, blocks stand on lines of their own with blank lines
around paragraphs and headings, list items get bullets or numbers, and table cells are aligned
in columns.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Collection
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from reglink.llm.columns import with_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to the closing tag, whatever it looks like.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style template noscript iframe object svg math datalist noembed noframes canvas audio video".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section "
    "summary table tbody tfoot thead tr ul".split()
)
#: Blocks with a blank line before and after.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure".split())
#: An opening tag ends open elements of these kinds, up to the nearest of the second set.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, {"html"}),
}
ENDS_PARAGRAPH = BLOCKS - {"dd", "dt", "li", "option", "tr", "tbody", "thead", "tfoot", "body", "html", "legend"}
P_SCOPE = frozenset("table td th caption button object".split())

#: A tag up to the end of its attributes. No part is read twice, so time grows with the text.
_TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+)")
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_UNDISPLAYED = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\r\n\f]+")
#: Most columns that a cell may span, as in browsers.
WIDEST_SPAN = 1000


@dataclass(slots=True)
class Node:
    """``hidden`` elements are left out whole; ``shown`` says whether own text is visible, or is None if inherited."""

    tag: str
    hidden: bool = False
    shown: bool | None = None
    start: int = 1
    span: int = 1
    children: list = field(default_factory=list)


class Open:
    """The open elements, with the places of each tag among them, so that none has to be searched for."""

    def __init__(self, root: Node) -> None:
        self.nodes = [root]
        self.places: dict[str, list[int]] = {}

    def add(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.nodes))
        self.nodes.append(node)

    def last(self, tag: str) -> int:
        """The place of the innermost element of this kind, 0 without any."""
        found = self.places.get(tag)
        return found[-1] if found else 0

    def end(self, place: int) -> None:
        """Close the element at ``place`` and all within it."""
        while len(self.nodes) > place:
            self.places[self.nodes.pop().tag].pop()

    def end_within(self, tags: Collection[str], scope: Collection[str]) -> None:
        """Close the outermost element of ``tags`` that lies within the innermost one of ``scope``."""
        edge = max(map(self.last, scope))
        found = [places[i] for tag in tags if (places := self.places.get(tag)) and (i := bisect_right(places, edge)) < len(places)]
        if found:
            self.end(min(found))


def parse(page: str) -> Node:
    """The page as a tree of nodes and strings."""
    root = Node("html")
    stack, at, text_from = Open(root), 0, 0
    last = page.rfind(">")

    def text(end: int) -> None:
        if end > text_from:
            found = page[text_from:end]
            stack.nodes[-1].children.append(html.unescape(found) if "&" in found else found)

    while (begin := page.find("<", at)) >= 0:
        if page.startswith(("!", "?"), begin + 1):
            text(begin)
            comment = page.startswith("!--", begin + 1)
            end = page.find("-->" if comment else ">", begin + (4 if comment else 2))
            at = text_from = len(page) if end < 0 else end + (3 if comment else 1)
            continue
        # Nothing can be a tag after the last closing bracket.
        found = _TAG.match(page, begin + 1) if begin < last else None
        if not found or found.end() == len(page):
            at = begin + 1 if not found else len(page)
            continue
        text(begin)
        at = text_from = found.end() + 1
        tag = found[2].lower()
        if found[1]:
            _close(stack, tag)
            continue
        _imply(stack, tag)
        node = _open(tag, found[3])
        stack.nodes[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?![^\s/>])", re.I).search(page, at)
            inner = page[at : end.start() if end else len(page)]
            close = page.find(">", end.end()) if end else -1
            at = text_from = close + 1 if close >= 0 else len(page)
            if tag not in HIDDEN:
                node.children.append(html.unescape(inner))
        elif tag not in VOID:
            stack.add(node)
    text(len(page))
    return root


def _open(tag: str, attributes: str) -> Node:
    node = Node(tag, tag in HIDDEN)
    if attributes and attributes != "/":
        given = {name.lower(): (value or "").strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
        style = given.get("style", "")
        node.hidden |= "hidden" in given or bool(_UNDISPLAYED.search(style))
        if visibility := _VISIBILITY.search(style):
            node.shown = visibility[1].lower() == "visible"
        if tag == "ol" and given.get("start", "").isdecimal():
            node.start = int(given["start"])
        if tag in ("td", "th") and given.get("colspan", "").isdecimal():
            node.span = min(max(1, int(given["colspan"])), WIDEST_SPAN)
    node.hidden |= tag == "input" or (tag == "dialog" and not re.search(r"(?i)(?:^|\s)open\b", attributes))
    return node


def _imply(stack: Open, tag: str) -> None:
    """End what the opening ``tag`` ends, and open the table parts it needs."""
    if tag in ENDS_PARAGRAPH:
        stack.end_within({"p"}, P_SCOPE)
    if tag in IMPLIED_END:
        stack.end_within(*IMPLIED_END[tag])
    if tag in ("td", "th") and stack.nodes[-1].tag in ("table", "tbody", "thead", "tfoot"):
        row = Node("tr")
        stack.nodes[-1].children.append(row)
        stack.add(row)


def _close(stack: Open, tag: str) -> None:
    """End the innermost element of this kind, unless it lies outside the cell or table that is open."""
    place = stack.last(tag)
    edges = () if tag in ("tr", "tbody", "thead", "tfoot", "table") else ("td", "th", "table")
    if place and place >= max(map(stack.last, edges), default=0):
        stack.end(place)


class Flow:
    """Text under construction: collapses white space and holds back line breaks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space = 0, False

    def add(self, text: str, keep: bool = False) -> None:
        if not keep:
            text = _SPACES.sub(" ", text)
            if text[:1] == " ":
                self.space, text = True, text[1:]
        if not text:
            return
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and self.space and self.parts[-1][-1:] not in ("\n", " "):
            self.parts.append(" ")
        self.breaks, self.space = 0, False
        if not keep and text[-1] == " ":
            text, self.space = text[:-1], True
        self.parts.append(text)

    def line(self, breaks: int = 1) -> None:
        self.breaks = max(self.breaks, breaks)

    def text(self) -> str:
        return "".join(self.parts)


def render(root: Node) -> str:
    """The visible text below a node. Works without recursion, however deep the tree."""
    flows, tables, lists, shown = [Flow()], [], [], [True]
    todo: list = [(root, False)]
    kept = 0
    while todo:
        node, leaving = todo.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if shown[-1]:
                flow.add(node, keep=kept > 0)
            continue
        tag = node.tag
        if not leaving:
            if node.hidden:
                continue
            if tag == "br":
                flow.breaks = min(flow.breaks + 1, 2)
                continue
            if tag in BLOCKS:
                flow.line(2 if tag in SPACED and not lists else 1)
            if tag in ("ul", "ol"):
                lists.append([tag, node.start])
            elif tag == "li":
                flows.append(Flow())
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                flows.append(Flow())
            kept += tag == "pre"
            shown.append(shown[-1] if node.shown is None else node.shown)
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(node.children))
            continue
        kept -= tag == "pre"
        shown.pop()
        if tag in ("ul", "ol"):
            lists.pop()
        elif tag == "li":
            inner = flows.pop().text()
            flow = flows[-1]
            mark = "- "
            if lists and lists[-1][0] == "ol":
                mark = f"{lists[-1][1]}. "
                lists[-1][1] += 1
            if inner:
                flow.add(mark + inner.replace("\n", "\n" + " " * len(mark)), keep=True)
        elif tag in ("td", "th") and tables:
            inner = " ".join(flows.pop().text().split("\n"))
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append((inner, node.span))
            flow = flows[-1]
        elif tag == "table":
            flow.add(align(tables.pop()), keep=True)
        if tag in BLOCKS:
            flow.line(2 if tag in SPACED and not lists else 1)
    return flows[0].text()


def align(rows: list[list[tuple[str, int]]]) -> str:
    """Table rows of cells ``(text, columns spanned)``, padded to the width of their columns.

    Columns are as wide as the cells that lie in them alone.
    """
    rows = [row for row in rows if any(text for text, _ in row)]
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for text, span in row:
            if span == 1:
                widths[column] = max(widths.get(column, 0), len(text))
            column += span
    lines = []
    for row in rows:
        cells, column = [], 0
        for text, span in row:
            own = [widths[c] for c in range(column, column + span) if c in widths]
            cells.append(text.ljust(sum(own) + 2 * (len(own) - 1)))
            column += span
        lines.append("  ".join(cells).rstrip())
    return "\n".join(lines)


def page_text(page: str | None) -> str:
    return render(parse(page)) if page else ""


def extract_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Add ``text``: the visible text of each whole page; empty for null and empty pages."""
    return with_columns(pages, source, "text string", lambda: lambda found: [pa.array([page_text(p) for p in found], pa.string())])
