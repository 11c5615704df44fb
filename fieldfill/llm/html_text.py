"""Render HTML pages as plain text, the way a reader would see them.

A tree builder closes tags that HTML lets authors leave open, visibility rules drop what a
browser would not show, and a renderer writes all remaining text: blocks on lines of their own, lists with
markers and indents, and tables with aligned columns.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.llm.text_features import python_rows

# Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text without tags, up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe noframes xmp template".split())
# Elements that browsers don't show.
HIDDEN = frozenset("head script style template noscript iframe noframes title datalist object svg canvas audio video".split())
# Elements that start and end on lines of their own, and those with an empty line around them.
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary
table tbody td tfoot th thead tr ul""".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul menu".split())
# What may stand in a page's head; anything else begins the body.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Elements of other languages, in which a tag ending in "/>" has no content, and those within them that hold HTML again.
FOREIGN, HTML_AGAIN = frozenset(("svg", "math")), frozenset(("foreignobject", "desc", "title"))
# Tables within tables that keep their columns.
DEEPEST = 20
# Width of a cell beyond which it doesn't widen its column, and columns that cells may span, as in browsers.
WIDEST, SPANNED = 100, 1000
# What an opening tag closes first, and the elements beyond which it doesn't look.
_LIST, _TABLE = frozenset(("ul", "ol", "menu", "dir")), frozenset(("table",))
IMPLIED_END = {
    "li": (frozenset(("li",)), _LIST), "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))), "option": (frozenset(("option",)), frozenset(("select",))),
    "tr": (frozenset(("tr", "td", "th", "caption")), _TABLE),
    **{t: (frozenset(("td", "th", "caption")), _TABLE | {"tr"}) for t in ("td", "th")},
    **{t: (frozenset(("tr", "td", "th", "thead", "tbody", "tfoot", "caption")), _TABLE) for t in ("thead", "tbody", "tfoot")},
}
_ROW_GROUPS = frozenset("table thead tbody tfoot".split())
# A paragraph also ends where one of these begins.
ENDS_PARAGRAPH = BLOCK - frozenset("body caption html td th tr tbody thead tfoot option legend summary".split())
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_INVISIBLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)")
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    """An element with its attributes; children are nodes and strings."""

    __slots__ = ("tag", "attributes", "children", "foreign")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None, foreign: bool = False):
        self.tag, self.attributes, self.children, self.foreign = tag, attributes or {}, [], foreign

    @property
    def hidden(self) -> bool:
        return (self.tag in HIDDEN or "hidden" in self.attributes
                or self.tag == "input" or bool(_INVISIBLE.search(self.attributes.get("style", ""))))


def _ends_itself(attributes: str) -> bool:
    """Whether a tag ends in "/>", with the slash outside of any attribute's value."""
    if not attributes.endswith("/"):
        return False
    last = None
    for last in _ATTRIBUTE.finditer(attributes):
        pass
    return not (last and last[4] and last.end() == len(attributes))


def parse(html: str) -> Node:
    """Build the tree of a page. Any text is accepted: stray end tags are ignored, open elements end with the page."""
    root = Node("html")
    stack, at = [root], 0
    opened: dict[str, list[int]] = {}  # where in the stack the open elements of each name are

    def innermost(tags: Iterable[str]) -> int:
        return max((opened[t][-1] for t in tags if opened.get(t)), default=0)

    def enter(node: Node) -> None:
        opened.setdefault(node.tag, []).append(len(stack))
        stack.append(node)

    def leave(depth: int) -> None:
        while len(stack) > depth:
            opened[stack.pop().tag].pop()

    def close(tags: frozenset, beyond: frozenset) -> None:
        depth = innermost(tags)
        if depth > innermost(beyond):
            while depth > 1 and stack[depth - 1].tag in tags:
                depth -= 1
            leave(depth)

    def write(text: str) -> None:
        if stack[-1].tag == "head" and text.strip(" \t\n\r\f"):
            leave(len(stack) - 1)
        stack[-1].children.append(unescape(text))

    while found := _MARKUP.search(html, at):
        if found.start() > at:
            write(html[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            depth = innermost((tag,))
            if depth and depth >= innermost(("table",)):
                leave(depth)
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            leave(len(stack) - 1)
        if tag in ENDS_PARAGRAPH:
            close(frozenset(("p",)), frozenset(("table", "td", "th", "li", "div", "article", "section")))
        if tag in IMPLIED_END:
            close(*IMPLIED_END[tag])
        if tag in ("html", "body") or tag == "form" and stack[-1].tag in _ROW_GROUPS | {"tr"}:
            continue
        if tag in ("td", "th") and stack[-1].tag in _ROW_GROUPS:
            row = Node("tr")
            stack[-1].children.append(row)
            enter(row)
        foreign = tag in FOREIGN or stack[-1].foreign and stack[-1].tag not in HTML_AGAIN
        node = Node(tag, {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(found[3])}
                    if found[3].strip("/ \n\t") else None, foreign)
        stack[-1].children.append(node)
        if foreign and _ends_itself(found[3]):
            continue
        if tag in RAW:
            end = re.compile(rf"(?i)</{re.escape(tag)}\b[^>]*>").search(html, at)
            text = html[at:end.start() if end else len(html)]
            node.children.append(unescape(text) if tag in ("textarea", "title") else text)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            enter(node)
    if at < len(html):
        write(html[at:])
    return root


class _Page:
    """Lines of text under construction: white space folds, and blocks ask for breaks before the next text."""

    def __init__(self):
        self.lines, self.line, self.space, self.breaks = [], [], False, 0

    def write(self, text: str, keep_space: bool = False) -> None:
        if keep_space:
            first, *rest = text.split("\n")
            self._put(first)
            for part in rest:
                self._end()
                self._put(part)
            return
        folded = _SPACE.sub(" ", text)
        self.space |= folded.startswith(" ")
        if word := folded.strip(" "):
            self._put((" " if self.space and self.line else "") + word)
            self.space = folded.endswith(" ")

    def _put(self, text: str) -> None:
        if text:
            if self.breaks and (self.lines or self.line):
                self._end()
                self.lines += [""] * (self.breaks - 1)
                text = text.lstrip(" ") if self.space else text
            self.breaks = 0
            self.line.append(text)

    def _end(self) -> None:
        self.lines.append("".join(self.line).rstrip())
        self.line, self.space = [], False

    def block(self, empty_lines: int = 0) -> None:
        """Start a new line before the next text, after at least so many empty ones."""
        self.breaks, self.space = max(self.breaks, 1 + empty_lines), False

    def text(self) -> str:
        if self.line:
            self._end()
        return "\n".join(self.lines).strip("\n")


def _width(text: str) -> int:
    """Columns that a text takes on a terminal; wide East Asian characters take two."""
    return len(text) if text.isascii() else sum(
        0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def _rows(table: Node) -> list[list[Node]]:
    rows, waiting = [], [table]
    while waiting:
        node = waiting.pop()
        if node.tag == "tr":
            rows.append([c for c in node.children if isinstance(c, Node) and c.tag in ("td", "th") and not c.hidden])
        else:
            waiting += [c for c in reversed(node.children) if isinstance(c, Node) and not c.hidden
                        and c.tag in ("tr", "thead", "tbody", "tfoot")]
    return [r for r in rows if r]


def _outside_cells(table: Node) -> Node:
    """Captions, and whatever else stands between the cells of a table; browsers show it before the table."""
    found, waiting = Node("div"), list(reversed(table.children))
    while waiting:
        node = waiting.pop()
        if isinstance(node, Node) and node.tag in ("tr", "thead", "tbody", "tfoot") and not node.hidden:
            waiting += [*reversed(node.children), " "]
        elif isinstance(node, str) or node.tag not in ("td", "th"):
            found.children.append(node)
    return found


def _span(cell: Node, name: str, most: int) -> int:
    """A cell's columns or rows: one, unless its attribute says otherwise."""
    number = cell.attributes.get(name, "").strip()
    return min(most, max(1, int(number))) if number.isdecimal() and len(number) < 9 else 1


def _placed(rows: list[list[Node]]) -> Iterable[list[tuple[int, int, Node]]]:
    """(first column, columns, cell) for each row; cells pass over the columns that cells from above reach down to."""
    reaching: dict[int, int] = {}  # rows left, by column
    for number, row in enumerate(rows):
        column, placed, below = 0, [], {c: n - 1 for c, n in reaching.items() if n > 1}
        for cell in row:
            while column in reaching:
                column += 1
            columns = _span(cell, "colspan", SPANNED)
            down = _span(cell, "rowspan", len(rows) - number) - 1
            placed.append((column, columns, cell))
            if down:
                below.update(dict.fromkeys(range(column, min(column + columns, SPANNED)), down))
            column += columns
        reaching = below
        yield placed


def _aligned(table: Node, depth: int) -> str:
    """A table with its cells in columns; a cell of several lines makes its row as high, and spans take their columns.

    A line never takes much more room than the cells and columns it has: very wide cells leave their column as it is, and columns
    without text take no room.
    """
    rows = [[(column, span, render(cell, depth + 1).split("\n")) for column, span, cell in row] for row in _placed(_rows(table))]
    widths: dict[int, int] = {}
    for row in rows:
        for column, span, lines in row:
            if span == 1:
                widths[column] = max(widths.get(column, 0), *(w for w in map(_width, lines) if w <= WIDEST), 0)
    edges, total = {}, 0  # where each column begins
    for column in sorted(widths):
        edges[column] = total
        total += widths[column] + 2
    columns = sorted(edges)

    def edge(column: int) -> int:
        at = bisect_left(columns, column)
        return edges[columns[at]] if at < len(columns) else total

    out = []
    for row in rows:
        for number in range(max(len(lines) for *_, lines in row)):
            line, taken = [], 0
            for column, _, lines in row:
                if number < len(lines) and lines[number]:
                    # After a cell that was too wide, the next one follows at two spaces.
                    gap = max(edge(column) - taken, 2 if taken else 0)
                    line += [" " * gap, lines[number]]
                    taken += gap + _width(lines[number])
            out.append("".join(line).rstrip())
    return "\n".join(out)


def render(root: Node, depth: int = 0) -> str:
    """All visible text below ``root``, however deep the tree is.

    Only tables within tables call this again; beyond ``DEEPEST`` of them, cells become blocks.
    """
    page = _Page()
    waiting: list = [("open", c, "") for c in reversed(root.children)]
    numbers: list[int | None] = []
    while waiting:
        step, node, indent = waiting.pop()
        if step == "close":
            if node.tag in _LIST:
                numbers.pop()
            page.block(node.tag in SPACED and not numbers)
            continue
        if isinstance(node, str):
            page.write(node, indent == "pre")
            continue
        if node.hidden:
            continue
        if node.tag == "br":
            page._end() if not page.breaks else page.block(page.breaks)
            continue
        if node.tag == "img":
            page.write(node.attributes.get("alt", ""))
            continue
        if node.tag in BLOCK:
            page.block(node.tag in SPACED and not numbers)
            waiting.append(("close", node, indent))
        if node.tag == "table" and depth < DEEPEST:
            page.write(render(_outside_cells(node), depth + 1), True)
            page.block()
            page.write(_aligned(node, depth), True)
            continue
        if node.tag in _LIST:
            numbers.append(0 if node.tag == "ol" else None)
        elif node.tag == "li":
            if numbers and numbers[-1] is not None:
                numbers[-1] += 1
            marker = f"{numbers[-1]}. " if numbers and numbers[-1] is not None else "- "
            page._put("  " * max(0, len(numbers) - 1) + marker)
        waiting += [("open", c, "pre" if node.tag in ("pre", "textarea") else indent) for c in reversed(node.children)]
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a column ``text`` rendered from ``html``; a null page has a null text.

    Other columns pass unchanged; an earlier ``text`` column is replaced.
    """
    def rendered(pages: pa.Array) -> pa.Array:
        return pa.array([None if p is None else render(parse(p)) for p in python_rows(pages)], pa.string())

    return pages.withColumn("text", F.arrow_udf(rendered, "string")("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text")
