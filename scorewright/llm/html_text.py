"""Visible text of HTML pages, laid out as a reader sees it.

A small tree builder closes tags that HTML lets authors leave open and drops what a
browser does not show. The renderer then writes all visible text: blocks on their own
lines, paragraphs apart, list items marked, table cells aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style template noscript iframe noembed noframes object audio video canvas svg select datalist".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())  # all else ends an open head
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCKS = PARAGRAPHS | frozenset("address article aside body caption center dd details dialog div dt fieldset figcaption footer form "
                                "header html legend li main menu nav section summary tr".split())
#: A start tag closes the open elements named here, unless a tag of the second set stands between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})), "body": ({"head"}, set()),
}
SCOPES = frozenset("table td th caption button object".split())
TABLE_PARTS = frozenset("table tr thead tbody tfoot body html".split())  # their end tags close open cells too
MOST_COLUMNS = 1000  # of one cell, as in browsers
NO_TAG = r"<[!?/][^>]*>|([^<]+|<)"
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>\"']*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|" + NO_TAG, re.S)
OPEN_TAG = re.compile(rf"()()(){NO_TAG}", re.S)  # a tag that never ends, with the groups of TOKEN
TAG_START = re.compile("</?[a-zA-Z]")
QUOTE_OR_END = re.compile("[>\"']")
ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s]+))?")
NOT_DISPLAYED = re.compile(r"display\s*:\s*none")
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)")
BLANK = re.compile(r"[ \t\n\r\f]+")


def _seen(attributes: str) -> tuple[bool, bool | None]:
    """Whether an element's attributes remove it with all it holds, and whether they make its text visible (None: like its parent's)."""
    lower = attributes.lower()
    removed, visible = False, None
    if "hidden" in lower or "style" in lower:
        for name, value in ATTRIBUTE.findall(lower):
            removed |= name == "hidden" or name == "style" and bool(NOT_DISPLAYED.search(value))
            if name == "style" and (found := VISIBILITY.findall(value)):
                visible = found[-1] == "visible"
    return removed, visible


class TagEnds:
    """Tells whether the tag that starts at a place ends anywhere. Places must rise from call to call.

    A quote counts once for all tags whose ends are looked for beyond it, so the time is linear in the page."""

    def __init__(self, page: str) -> None:
        self.page, self.near, self.lost = page, 0, set()  # lost: quotes from which no end is reached

    def exists(self, at: int) -> bool:
        m = QUOTE_OR_END.search(self.page, max(at, self.near))
        self.near = m.start() if m else len(self.page)
        passed = []
        while m and m[0] != ">" and m.start() not in self.lost:
            passed.append(m.start())
            closing = self.page.find(m[0], m.end())
            m = QUOTE_OR_END.search(self.page, closing + 1) if closing >= 0 else None
        if m and m[0] == ">":
            return True
        self.lost.update(passed)
        return False


@dataclass
class Node:
    """An element; children are elements and strings."""

    tag: str
    hidden: bool = False  # with all it holds
    visible: bool | None = None  # its text; None: like the parent's
    start: int = 1  # number of an ordered list's first item
    span: int = 1  # columns that a table cell takes
    children: list = field(default_factory=list)


def parse(page: str) -> Node:
    """Build the element tree; end tags that were left out are implied, stray ones ignored."""
    root = Node("html")
    stack, at = [root], 0
    places: dict[str, list[int]] = defaultdict(list)  # where in the stack the open elements of each tag stand
    last_tag_end = page.rfind(">")
    ends_ahead: TagEnds | None = None  # asked once a tag was found that never ends

    def innermost(tags: Iterable[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=0)

    def cut(i: int) -> None:
        while len(stack) > i:
            places[stack.pop().tag].pop()

    def close(names: set[str], stops: frozenset[str] | set[str]) -> None:
        while (i := innermost(names)) > innermost(stops):  # a cell closes before its row
            cut(i)

    def add_text(text: str) -> None:
        text = html.unescape(text)
        if stack[-1].tag == "head" and text.strip(" \t\n\r\f"):
            cut(len(stack) - 1)
        stack[-1].children.append(text)

    while at <= last_tag_end:
        is_open = ends_ahead is not None and TAG_START.match(page, at) and not ends_ahead.exists(at)
        m = (OPEN_TAG if is_open else TOKEN).match(page, at)
        ends, name, attributes, text = m.groups()
        if not name and ends_ahead is None and TAG_START.match(page, at):
            ends_ahead = TagEnds(page)
        at = m.end()
        if text:
            add_text(text)
        if not name:
            continue
        name = name.lower()
        if ends:
            i = innermost([name])
            if i and (name in TABLE_PARTS or i >= innermost(SCOPES)):
                cut(i)
            continue
        if stack[-1].tag == "head" and name not in IN_HEAD:
            cut(len(stack) - 1)
        if name in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[name])
        if name in BLOCKS and name not in ("html", "body"):
            close({"p"}, SCOPES)
        number = re.search(r"\bstart\s*=\s*[\"']?(\d{1,9})", attributes) if name == "ol" else None
        span = re.search(r"\bcolspan\s*=\s*[\"']?(\d{1,4})", attributes, re.I) if name in ("td", "th") else None
        removed, visible = _seen(attributes)
        node = Node(name, name in HIDDEN or removed, visible, int(number[1]) if number else 1, min(int(span[1]), MOST_COLUMNS) if span else 1)
        stack[-1].children.append(node)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            node.children.append(html.unescape(page[at: end.start() if end else len(page)]) if name == "textarea" else "")
            at = end.end() if end else len(page)
        elif name not in VOID:
            places[name].append(len(stack))
            stack.append(node)
    if rest := page[at:].partition("<!--")[0]:  # no tag can end here any more
        add_text(rest)
    return root


class Layout:
    """Lines of one box (the page or a table cell), built from left to right."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False  # a space is due before the next word
        self.apart = False  # an empty line is due before the next text
        self.lead = ""  # marker of a list item whose text has not begun

    def text(self, s: str, kept: bool = False, indent: str = "") -> None:
        """Add running text; ``kept`` white space stays as it is."""
        if kept:
            first, *more = s.split("\n")
            if first:
                self._put(first, indent)
            for x in more:
                self.lines.append("".join(self.line))
                self.line = [x] if x else []
            return
        words = BLANK.sub(" ", s)
        if words.strip(" "):
            self.gap |= words[0] == " "
            self._put(words.strip(" "), indent)
            self.gap = words[-1] == " "
        else:
            self.gap |= bool(words)

    def _put(self, s: str, indent: str) -> None:
        if not self.line:
            if self.apart and self.lines and self.lines[-1]:
                self.lines.append("")
            self.apart = False
            self.line.append(indent + self.lead)
            self.lead, self.gap = "", False
        self.line.append(" " + s if self.gap else s)
        self.gap = False

    def block(self, apart: bool = False) -> None:
        """End the line; ``apart`` asks for an empty line before what follows."""
        if self.line:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []
        self.apart |= apart
        self.gap = False

    def done(self) -> list[str]:
        self.block()
        while self.lines and not self.lines[-1].strip():
            self.lines.pop()
        return self.lines


def _table(rows: list[list[list[str]]]) -> list[str]:
    """Cells (lists of lines) as text, every column as wide as its widest line."""
    widths = [max(len(line) for r in rows if k < len(r) for line in r[k] or [""]) for k in range(max(map(len, rows), default=0))]
    out = []
    for row in rows:
        for i in range(max((len(c) for c in row), default=0)):
            cells = ((c[i] if i < len(c) else "").ljust(w) for c, w in zip(row, widths))
            out.append("  ".join(cells).rstrip())
    return out


def render(root: Node) -> str:
    """All visible text of a tree. Walks with its own stack, so depth is no limit."""
    boxes, tables, lists = [Layout()], [], []
    preserved = 0
    todo: list[tuple[object, bool, bool]] = [(root, False, True)]
    while todo:
        node, leaving, visible = todo.pop()
        box = boxes[-1]
        if isinstance(node, str):
            if visible:
                box.text(node, preserved > 0, "  " * (len(lists) - 1))
            continue
        if node.hidden:
            continue
        tag, in_table = node.tag, bool(tables)
        if not leaving:
            visible = visible if node.visible is None else node.visible
            todo.append((node, True, visible))
            todo += [(c, False, visible) for c in reversed(node.children)]
            if tag == "br":
                box.line = box.line or [""]
                box.block()
            elif tag in BLOCKS and not (in_table and tag == "tr"):
                box.block(tag in PARAGRAPHS and not (lists and tag in ("ul", "ol")))
            if tag in ("ul", "ol", "menu"):
                lists.append([tag, node.start])
            elif tag == "li" and lists:
                marker = f"{lists[-1][1]}. " if lists[-1][0] == "ol" else "- "
                box.lead = marker if visible else ""
                lists[-1][1] += 1
            elif tag == "pre":
                preserved += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and in_table:
                tables[-1].append([])
            elif tag in ("td", "th") and in_table:
                boxes.append(Layout())
            continue
        if tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag == "pre":
            preserved -= 1
        elif tag in ("td", "th") and in_table:
            cell = boxes.pop().done()
            tables[-1] = tables[-1] or [[]]
            tables[-1][-1] += [cell, *[[]] * (node.span - 1)]
            continue
        elif tag == "table":
            lines = _table(tables.pop())
            if lines:
                box.block()
                if box.apart and box.lines and box.lines[-1]:
                    box.lines.append("")
                box.apart = False
                box.lines += lines
        if tag in BLOCKS and tag != "tr":
            box.block(tag in PARAGRAPHS and not (lists and tag in ("ul", "ol")))
    return "\n".join(boxes[0].done())


def extract_text(df: DataFrame, key: str = "page_id", page: str = "html") -> DataFrame:
    """One row per row of ``df``: the key and ``text``, everything the page shows.

    A null page gives null, one without visible text an empty text. Markup that is cut off
    counts as text or is closed at the end. Other columns are ignored; nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [None if p is None else render(parse(p)) for p in b.column("page").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = df.select(F.col(key).alias("id"), F.col(page).alias("page"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", key)
