"""Render the visible text of web pages, keeping paragraphs, lists and tables."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head script style template noscript iframe object svg canvas select textarea datalist title".split())
# Any other tag, or text, ends an open head.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure form".split())
BLOCKS = PARAGRAPHS | set("address article aside body dd details div dt fieldset figcaption footer header hr html li main nav section summary tr caption".split())
# A start tag ends these open elements, unless one of the second set lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(["tbody", "thead", "tfoot"], ({"tr", "tbody", "thead", "tfoot"}, {"table"})),
}
# Lists nested deeper are indented no further.
DEEPEST_INDENT = 20
CONCEALED = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass
class Element:
    tag: str
    hidden: bool
    items: int = 0
    rows: list[list[str]] = field(default_factory=list)


class PageText(HTMLParser):
    """Keeps the stack of open elements, with the tags that HTML implies, and writes text as it comes."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False)]
        # Where the elements of each tag stand among the open ones.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        # The page, and within it each open table cell, collects its own text.
        self.sinks: list[list[str]] = [[]]
        # Whether each of them holds block elements.
        self.blocks = [False]

    def _break(self, lines: int) -> None:
        """End the current line, and leave ``lines - 1`` empty ones."""
        sink = self.sinks[-1]
        while sink and sink[-1] == " ":
            sink.pop()
        have = 0
        while have < len(sink) and sink[-1 - have] == "\n":
            have += 1
        if have < len(sink):
            sink.extend(["\n"] * (lines - have))

    def _nearest(self, tags: set[str], stop: set[str] = frozenset()) -> int:
        """Place of the innermost open element of ``tags``, or 0 if there is none or one of ``stop`` lies within it."""
        last = lambda names: max((self.places[t][-1] for t in names if self.places[t]), default=0)
        at = last(tags)
        return at if at >= last(stop) else 0

    def _close_to(self, at: int) -> None:
        while len(self.open) > at:
            element = self.open.pop()
            self.places[element.tag].pop()
            if element.hidden:
                continue
            if element.tag in ("td", "th") and len(self.sinks) > 1:
                cell = "".join(self.sinks.pop())
                cell = cell.strip("\n").rstrip() if self.blocks.pop() else " ".join(cell.split())
                table = self.open[self._nearest({"table"})]
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append(cell)
            elif element.tag == "table":
                self._table(element.rows)
            if element.tag in BLOCKS:
                self._break(2 if element.tag in PARAGRAPHS and not self._nearest({"li"}) else 1)

    def _table(self, rows: list[list[str]]) -> None:
        """Write rows as lines of aligned cells; where a cell has several lines, the row's cells follow one another."""
        widths: list[int] = []
        for row in rows:
            widths += [0] * (len(row) - len(widths))
            for column, cell in enumerate(row):
                widths[column] = max(widths[column], len(cell) if "\n" not in cell else 0)
        # One very long cell does not pad its whole column.
        widths = [min(w, 40) for w in widths]
        for row in filter(None, rows):
            if any("\n" in cell for cell in row):
                for cell in filter(None, row):
                    self._break(2)
                    self.sinks[-1] += [cell, "\n"]
                self._break(2)
                continue
            self.sinks[-1] += [" | ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip(), "\n"]

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self._close_to(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS and (at := self._nearest({"p"}, {"td", "th", "table"})):
            self._close_to(at)
        if tag in ENDS and (at := self._nearest(*ENDS[tag])):
            self._close_to(at)
        given = dict(attrs)
        hidden = self.open[-1].hidden or tag in UNSEEN or "hidden" in given or bool(CONCEALED.search(given.get("style") or ""))
        if tag in BLOCKS and not hidden:
            self.blocks[-1] = True
        if tag in VOID:
            if not hidden and tag in ("br", "hr"):
                self.sinks[-1].append("\n")
            return
        if not hidden:
            if tag in BLOCKS:
                self._break(2 if tag in PARAGRAPHS and not self._nearest({"li"}) else 1)
            if tag == "li":
                self._bullet()
            elif tag == "tr":
                self.open[self._nearest({"table"})].rows.append([])
            elif tag in ("td", "th") and self._nearest({"table"}):
                self.sinks.append([])
                self.blocks.append(False)
            elif tag in ("td", "th"):
                tag = "span"
        self.places[tag].append(len(self.open))
        self.open.append(Element(tag, hidden))

    def _bullet(self) -> None:
        depth = len(self.places["ul"]) + len(self.places["ol"])
        mark = "- "
        if depth:
            inner = self.open[self._nearest({"ul", "ol"})]
            inner.items += 1
            mark = f"{inner.items}. " if inner.tag == "ol" else mark
        self.sinks[-1].append("  " * min(depth - 1, DEEPEST_INDENT) + mark)

    def handle_endtag(self, tag: str) -> None:
        if at := self._nearest({tag}, {"td", "th"} if tag not in ("td", "th", "tr", "tbody", "thead", "tfoot", "table") else frozenset()):
            self._close_to(at)

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if self.open[-1].hidden:
            return
        sink = self.sinks[-1]
        if self._nearest({"pre"}):
            sink.extend(re.split(r"(\n)", data))
            return
        words = " ".join(data.split())
        if data[:1].isspace() and sink and not sink[-1].endswith(("\n", " ")):
            sink.append(" ")
        if words:
            sink.append(words)
            if data[-1].isspace():
                sink.append(" ")


def visible_text(html: str | None) -> str:
    """Text that a reader of the page would see; a null page has none."""
    page = PageText()
    page.feed(html or "")
    page.close()
    page._close_to(1)
    return "".join(page.sinks[0]).strip()


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by the visible ``text`` in every row; a column ``text`` of ``pages`` is replaced."""
    kept = pages.drop("text")
    at, names = kept.columns.index("html"), [c if c != "html" else "text" for c in kept.columns]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            columns[at] = pa.array([visible_text(h.as_py()) for h in columns[at]], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return kept.mapInArrow(render, kept.withColumnRenamed("html", "text").schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
