"""Visible text of HTML pages, laid out as a browser would show it.

A tree builder closes the elements that authors leave open, rules decide what is visible, and a
renderer puts blocks on lines of their own, marks list items and lines up table cells.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from eventcast.llm.arrow_text import chunks
from eventcast.llm.style_rules import StyleRules

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist object iframe desc metadata defs".split())
BOXES = frozenset("button select input textarea option".split())  # stand in a line, but apart from its words
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Blocks with an empty line before and after them, and those that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure fieldset hr".split())
BLOCKS = SPACED | frozenset("html body div section article header footer nav main aside address form "
                            "li dt dd tr thead tbody tfoot caption figcaption details summary".split())
# A start tag closes these open elements, searched for up to the elements behind the bar.
CLOSES = {"li": "li|ul ol", "dt": "dt dd|dl", "dd": "dt dd|dl", "td": "td th|table", "th": "td th|table",
          "tr": "tr|table", "tbody": "thead tbody tfoot|table", "tfoot": "thead tbody|table",
          "option": "option|select", "body": "head|html"}
CLOSES = {tag: tuple(frozenset(part.split()) for part in rule.split("|")) for tag, rule in CLOSES.items()}
ROW_GROUPS = frozenset("thead tbody tfoot".split())
BOUNDARY = frozenset("table td th caption button object".split())
BLANKS = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    tag: str
    hidden: bool = False      # with all that is in it
    unseen: bool = False      # keeps its place but shows nothing; elements in it may be seen
    start: int = 1
    columns: int = 1
    rows: int = 1
    children: list[Element | str] = field(default_factory=list)


def count(text: str | None, most: int = 1000) -> int:
    """A number in an attribute, 1 if it is none."""
    digits = (text or "").strip()
    return min(int(digits[:9]), most) if digits.isascii() and digits.isdigit() else 1


class TreeBuilder(HTMLParser):
    """Builds elements from tags, supplying the end tags that HTML lets authors omit."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.tags = Counter()  # of the open elements, so that none is searched for in vain
        self.tables = []
        self.styles = StyleRules()  # a sheet counts for what follows it

    def _close(self, wanted: frozenset[str], within: frozenset[str]) -> None:
        if not any(self.tags[tag] for tag in wanted):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in wanted:
                self.tags.subtract(element.tag for element in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def _leave_head(self) -> None:
        """What may not stand in a head ends it."""
        while self.open[-1].tag == "head":
            self.open.pop()
            self.tags["head"] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._leave_head()
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close(frozenset({"p"}), BOUNDARY)
        given = dict(attrs)
        style = self.styles.of(tag, given)
        hidden = tag in HIDDEN or "hidden" in given or style.get("display", False)
        hidden |= tag == "dialog" and "open" not in given
        element = Element(tag, hidden, style.get("visibility", self.open[-1].unseen), count(given.get("start"), 10 ** 9),
                          max(count(given.get("colspan")), 1), max(count(given.get("rowspan")), 1))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.tags[tag] += 1
        if tag == "table":
            self.tables.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "style" and self.open[-1].tag == tag:
            self.styles.read("".join(self.open[-1].children))
        self._close(frozenset({tag}), BOUNDARY - {tag} if tag not in ("table", "body", "html") else frozenset())

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are of no use here, and counting them takes time."""
        return j

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if not self.open[-1].unseen or self.open[-1].tag == "style":
            self.open[-1].children.append(data)


class Page:
    """Lines of text, with no more than one empty line in a row."""

    def __init__(self):
        self.lines, self.line, self.gap = [], "", False

    def text(self, text: str) -> None:
        self.line += text.lstrip(" ") if not self.line or self.line.endswith(" ") else text

    def end_line(self, spaced: bool = False) -> None:
        if line := self.line.rstrip(" "):
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append(line)
            self.gap = False
        self.line = ""
        self.gap |= spaced


def render(root: Element, tables: dict[int, list[str]]) -> list[str]:
    """The lines that an element shows, given those of the tables in it. Elements may be nested to any depth."""
    page, number = Page(), {}
    todo: list[tuple[str, object]] = [("open", root)]
    while todo:
        action, node = todo.pop()
        if action == "close":
            page.end_line(node.tag in SPACED)
        elif action == "part":
            page.text(" ")
        elif isinstance(node, str):
            page.text(BLANKS.sub(" ", node))
        elif node.hidden:
            continue
        elif node.tag == "br":
            page.end_line()
        elif node.tag == "table" and any(isinstance(c, Element) for c in node.children):
            page.end_line(True)
            for line in tables[id(node)]:
                page.line = line
                page.end_line(not line)
            page.end_line(True)
        elif node.tag == "pre":
            page.end_line(True)
            for line in "".join(visible(node)).strip("\n").split("\n"):
                page.line = line
                page.end_line()
            page.end_line(True)
        else:
            if node.tag in BLOCKS:
                page.end_line(node.tag in SPACED)
                todo.append(("close", node))
            elif node.tag in BOXES:
                page.text(" ")
                todo.append(("part", node))
            if node.tag in ("ul", "ol"):
                items = [c for c in node.children if isinstance(c, Element) and c.tag == "li" and not c.hidden]
                number |= {id(c): f"{i}. " if node.tag == "ol" else "- "
                           for i, c in enumerate(items, node.start)}
            if node.tag == "li":
                page.line = "" if node.unseen else number.get(id(node), "- ")
            todo += [("open", c) for c in reversed(node.children)]
    page.end_line()
    return page.lines


def visible(node: Element) -> Iterator[str]:
    """The strings an element shows, as they stand in the source."""
    todo: list[Element | str] = [node]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            yield node
        elif node.tag == "br":
            yield "\n"
        elif not node.hidden:
            todo += reversed(node.children)


def render_table(table: Element, tables: dict[int, list[str]]) -> list[str]:
    """The lines of each row, with those of its cells side by side and padded to the width of their column.

    A cell that spans more columns or rows shows its text in the first and leaves the others blank.
    """
    rows, lines, todo = [], [], [c for c in reversed(table.children)]
    taken: dict[int, int] = {}  # columns that a cell above reaches into, and for how many more rows
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            lines += [" ".join(node.split())] if node.strip() else []
        elif node.hidden:
            continue
        elif node.tag == "tr":
            cells = [c for c in node.children if isinstance(c, str) and c.strip()
                     or isinstance(c, Element) and not c.hidden]
            row, reaching = [], {}
            for cell in cells:
                while len(row) in taken:
                    row.append([])
                columns, height = (1, 1) if isinstance(cell, str) else (cell.columns, cell.rows)
                reaching |= {i: height for i in range(len(row), len(row) + columns)}
                row += [render(Element("td", children=[cell]), tables)] + [[]] * (columns - 1)
            taken = {i: n - 1 for i, n in (taken | reaching).items() if n > 1}
            rows.append(row)
        elif node.tag in ROW_GROUPS or node.tag != "table" and any(
                isinstance(c, Element) and (c.tag == "tr" or c.tag in ROW_GROUPS) for c in node.children):
            todo += reversed(node.children)
        else:
            lines += render(node, tables)
    columns = max(map(len, rows), default=0)
    widths = [max((len(line) for row in rows if len(row) > i for line in row[i]), default=0) for i in range(columns)]
    for row in rows:
        height = max(map(len, row), default=0) or int(len(row) > 1)
        padded = [[line.ljust(width) for line in cell + [""] * (height - len(cell))] for cell, width in zip(row, widths)]
        lines += [" | ".join(parts).rstrip() for parts in zip(*padded)]
    return lines


def html_to_text(html: str | None) -> str:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    tables = {}
    for table in reversed(builder.tables):  # inner ones first
        tables[id(table)] = render_table(table, tables)
    return "\n".join(render(builder.root, tables))


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible ``text`` of each row's ``html``, beside its ``page_id`` and ``url``.

    Broken markup is read as far as it makes sense; null, empty and fully hidden pages give an
    empty text.
    """
    schema = StructType([pages.schema["page_id"], pages.schema["url"], StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text=2):
            texts = [html_to_text(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], schema.names)

    return pages.select("page_id", "url", "html").mapInArrow(run, schema)
