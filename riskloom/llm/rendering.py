"""Render the visible text of HTML pages with its layout.

Tags are read by the standard library's tokenizer.  A small tree builder
supplies the end tags that HTML allows to leave out, hidden parts are skipped,
and the rest is laid out in lines: blocks are set apart, list items get their
markers, and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "audio", "video", "datalist"}
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
FOREIGN = {"svg", "math"}  # elements that a slash in their start tag closes
# Blocks that stand between blank lines, and blocks that only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "article",
          "section", "hr", "fieldset"}
LINES = {"address", "aside", "body", "caption", "center", "dd", "details", "div", "dt", "figcaption", "footer", "form",
         "header", "html", "legend", "li", "main", "nav", "option", "summary", "tr", "tbody", "thead", "tfoot"}
BLOCKS = SPACED | LINES
# A start tag ends these open elements, unless one of the boundaries is nearer.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = BLOCKS - {"option", "html", "body"}
SCOPES = {"table", "td", "th", "caption"}  # an end tag outside doesn't reach in
DEEPEST = 150  # deeper elements become siblings, as in browsers
WIDEST_CELL, WIDEST_LINE = 80, 1000  # characters up to which cells are aligned
REMOVED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    removed: bool = False  # too deep in the tree to be skipped with a hidden ancestor
    concealed: bool = False  # has no visible text of its own, but elements within may

    @property
    def visible(self) -> bool:
        return not (self.removed or self.tag in HIDDEN or "hidden" in self.attributes
                    or self.tag == "dialog" and "open" not in self.attributes
                    or REMOVED.search(self.attributes.get("style") or ""))

    def number(self, name: str, default: int, most: int = 1000) -> int:
        value = (self.attributes.get(name) or "").strip()
        return min(int(value), most) if re.fullmatch(r"[0-9]{1,9}", value) else default


class TreeBuilder(HTMLParser):
    """Builds a tree from any text; what can't be placed is kept in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.depths: dict[str, list[int]] = {}  # of the open elements, by tag

    def nearest(self, tags: set[str]) -> int:
        return max((self.depths[t][-1] for t in tags if self.depths.get(t)), default=0)

    def end(self, depth: int) -> None:
        """End the open element at ``depth`` and all within it."""
        while len(self.open) > depth:
            ended = self.open.pop()
            self.depths[ended.tag].pop()
            if len(self.open) >= DEEPEST and ended.tag in BLOCKS:
                self.place(Element("div"))  # what follows stands on a line of its own

    def close_to(self, ended: set[str], boundaries: set[str]) -> None:
        """End the nearest open element of ``ended``, unless a boundary is nearer."""
        depth = self.nearest(ended)
        if depth and depth >= self.nearest(boundaries):
            self.end(depth)

    def end_head(self) -> None:
        """End an open head before content that can't stand in it."""
        if self.open[-1].tag == "head":
            self.end(len(self.open) - 1)

    def place(self, node: Element | str) -> None:
        self.open[min(len(self.open), DEEPEST) - 1].children.append(node)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in ENDS:
            self.close_to(*ENDS[tag])
        elif tag in ENDS_PARAGRAPH:
            self.close_to({"p"}, SCOPES | {"li", "button"})
        element, parent = Element(tag, dict(attrs)), self.open[-1]
        seen = VISIBILITY.search(element.attributes.get("style") or "")
        element.concealed = seen[1].lower() != "visible" if seen else parent.concealed
        element.removed = len(self.open) > DEEPEST and not parent.visible
        self.place(element)
        if tag not in VOID:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash of its own elements
        if tag in FOREIGN:
            self.end(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        self.close_to({tag}, SCOPES if tag not in SCOPES else {"table"})

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.open[-1].concealed and (len(self.open) <= DEEPEST or self.open[-1].visible):
            self.place(data)


class Flow:
    """Lines of laid-out text."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.apart = False

    def end_line(self, apart: bool = False) -> None:
        """Finish the current line; ``apart`` asks for a blank one after it."""
        text = BLANKS.sub(" ", "".join(self.inline)).strip(" ")
        self.inline.clear()
        if text:
            self.put([text])
        self.apart |= apart

    def put(self, lines: list[str]) -> None:
        if lines:
            if self.apart and self.lines:
                self.lines.append("")
            self.apart = False
            self.lines.extend(lines)

    def add(self, node: Element | str) -> None:
        if isinstance(node, str):
            self.inline.append(node)
        elif node.visible:
            block = node.tag in BLOCKS
            if block:
                self.end_line(node.tag in SPACED)
            if node.tag == "br":
                self.end_line()
            elif node.tag in ("ul", "ol"):
                self.put(list_lines(node))
            elif node.tag == "table":
                self.put(table_lines(node))
            elif node.tag == "pre":
                self.put(text_of(node).strip("\r\n").splitlines())
            else:
                for child in node.children:
                    self.add(child)
                if node.tag in ("td", "th"):
                    self.inline.append(" ")
            if block:
                self.end_line(node.tag in SPACED)


def text_of(node: Element) -> str:
    """Visible text with its white space as written."""
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else text_of(c) if c.visible else ""
                   for c in node.children)


def lines_of(nodes: list[Element | str]) -> list[str]:
    flow = Flow()
    for node in nodes:
        flow.add(node)
    flow.end_line()
    return flow.lines


def list_lines(node: Element) -> list[str]:
    """Items with a dash or their number; further lines are indented."""
    lines, number = [], node.number("start", 1, 10**9)
    for child in node.children:
        content = lines_of(child.children if isinstance(child, Element) and child.tag == "li" and child.visible else [child])
        if isinstance(child, Element) and child.tag == "li" and child.visible:
            number = child.number("value", number, 10**9)
            mark = f"{number}. " if node.tag == "ol" else "- "
            number += 1
        else:
            mark = "  "
        lines += [(mark if i == 0 else " " * len(mark)) + line if line else line for i, line in enumerate(content)]
    return lines


def table_rows(node: Element) -> list[Element | str]:
    """Rows of a table in order, and what stands between them."""
    found = []
    for child in node.children:
        if isinstance(child, Element) and child.tag in ("thead", "tbody", "tfoot"):
            found += table_rows(child) if child.visible else []
        else:
            found.append(child)
    return found


def table_lines(node: Element) -> list[str]:
    """Rows with their cells aligned; text outside of rows keeps its place."""
    grid: list[list[str] | dict[int, list[str]]] = []
    reserved: dict[int, int] = {}  # column: rows that a cell from above still takes
    for row in table_rows(node):
        if isinstance(row, str) or row.tag != "tr":
            grid.append(lines_of([row]))
        elif row.visible:
            column, cells = 0, {}
            taken, reserved = reserved, {c: n - 1 for c, n in reserved.items() if n > 1}
            for cell in row.children:
                if isinstance(cell, str) and not cell.strip() or isinstance(cell, Element) and not cell.visible:
                    continue
                while column in taken:
                    column += 1
                is_cell = isinstance(cell, Element) and cell.tag in ("td", "th")
                cells[column] = lines_of(cell.children if is_cell else [cell])
                span, down = (max(1, cell.number("colspan", 1)), cell.number("rowspan", 1, 65534)) if is_cell else (1, 1)
                if down > 1:
                    reserved |= {c: down - 1 for c in range(column, column + span)}
                column += span
            grid.append(cells)
    widths: dict[int, int] = {}
    for cells in grid:
        if isinstance(cells, dict):
            for c, content in cells.items():
                widths[c] = min(max(widths.get(c, 0), *map(len, content), 0), WIDEST_CELL)
    aligned, end = [], 0
    for c in sorted(widths):
        if end > WIDEST_LINE:
            break
        aligned.append(c)
        end += widths[c] + 2
    lines = []
    for cells in grid:
        if isinstance(cells, dict):
            further = sorted(c for c in cells if c > aligned[-1])
            for i in range(max(map(len, cells.values()), default=0)):
                parts = [(cells[c][i] if c in cells and i < len(cells[c]) else "").ljust(widths[c]) for c in aligned]
                lines.append("  ".join(parts + [cells[c][i] for c in further if i < len(cells[c])]).rstrip(" "))
        else:
            lines += cells
    return lines


def render(html: str | None) -> str:
    """Visible text of a page; empty for a null or an empty page."""
    builder = TreeBuilder()
    # HTML reads marked sections as comments; the tokenizer may refuse them.
    builder.feed((html or "").replace("<![", "<! ["))
    builder.close()
    return "\n".join(lines_of([builder.root]))


def rendered_text(html: Column) -> Column:
    """The visible text of a column of pages, laid out in lines.

    Null and empty pages give an empty text, broken ones all text that isn't
    hidden.  Table cells are aligned up to 80 characters each and 1,000 a line,
    so a long cell widens no other row; no text is cut."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([render(p) for p in pages], dtype=object)

    return extract(html)
