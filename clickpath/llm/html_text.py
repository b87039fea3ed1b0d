"""Visible text of web pages, laid out as a reader sees it: blocks, lists and aligned tables."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickpath.sources.tables import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?""", re.S)
ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]*)))?""")
NOTED = re.compile("hidden|style|start|open", re.I)
HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INVISIBLE = set("head title template noscript iframe object datalist audio video canvas annotation annotation-xml".split())
# A drawing shows the text of these elements only, and none inside the others.
DRAWN = {"text", "foreignobject"}
UNDRAWN = set("defs symbol desc metadata clippath mask pattern marker".split())
RAW = set("script style textarea title xmp noembed noframes".split())
# Raw content that is shown as it was written.
WRITTEN = {"textarea", "xmp"}
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre xmp figure fieldset".split())
LISTS = {"ul", "ol"}
# Elements with lines of their own that may stand inside a paragraph.
CONTROLS = {"option", "optgroup", "textarea"}
BLOCKS = PARAGRAPHS | CONTROLS | set(
    "address article aside body center dd details dialog div dt figcaption footer form header hr html legend li main nav "
    "section summary caption".split())
# All that may stand in a head; any other tag or text ends it, as </head> and <body> may be left out.
IN_HEAD = set("title meta link style script base noscript template".split())
# An opening tag ends these elements when one is open, looking no further up than the given limits.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
} | {group: ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}) for group in ("thead", "tbody", "tfoot")}


def attributes_of(text: str) -> dict[str, str]:
    """Names, in lower case, and values of a tag's attributes; the first of a name counts. Empty if none matters here."""
    found: dict[str, str] = {}
    if NOTED.search(text):
        for name, *values in ATTRIBUTE.findall(text):
            found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


class _Flow:
    """Text under construction; line breaks and spaces wait until the next word."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.lines, self.space, self.indent = 0, False, ""
        # Only a list item's mark stands on this line so far.
        self.marked = False

    def add(self, text: str, exact: bool = False) -> None:
        words = text if exact else " ".join(text.split())
        if not words:
            self.space |= bool(text)
            return
        if self.parts and self.lines:
            self.parts.append("\n" * self.lines + self.indent)
        elif self.parts and not exact and not self.marked and (self.space or text[0].isspace()):
            self.parts.append(" ")
        self.parts.append(words.replace("\n", "\n" + self.indent) if exact else words)
        self.lines, self.space, self.marked = 0, not exact and text[-1].isspace(), False

    def gap(self, lines: int) -> None:
        self.lines, self.space = max(self.lines, lines), False

    def text(self) -> str:
        return "".join(self.parts).strip("\n")


class _Element:
    def __init__(self, name: str, hidden: bool, flow: _Flow):
        self.name, self.hidden, self.flow = name, hidden, flow
        self.drawing = self.exact = False
        self.indent, self.count = flow.indent, 0
        self.rows: list[list[str]] = []


def _aligned(rows: list[list[str]]) -> str:
    """A table with cells padded to their columns; cells of several lines follow each other instead."""
    rows = [row for row in rows if any(row)]
    if any("\n" in cell for row in rows for cell in row):
        return "\n".join(cell for row in rows for cell in row if cell)
    widths = [max(len(row[i]) for row in rows if i < len(row)) for i in range(max(map(len, rows), default=0))]
    return "\n".join("  ".join(cell.ljust(w) for cell, w in zip(row, widths)).rstrip() for row in rows)


class PageRenderer:
    """Builds the open part of the element tree from tags and writes text as elements close."""

    def __init__(self) -> None:
        self.flow = _Flow()
        self.open: list[_Element] = []
        self.n_open: Counter[str] = Counter()

    def close(self, at: int) -> None:
        """Closes the element at position ``at`` and all inside it."""
        while len(self.open) > at:
            element = self.open.pop()
            self.n_open[element.name] -= 1
            if element.name in ("td", "th") and element.flow is not self.flow:
                cell, self.flow = self.flow.text(), element.flow
                table = next((e for e in reversed(self.open) if e.name == "table"), None)
                if table and not element.hidden:
                    table.rows = table.rows or [[]]
                    table.rows[-1].append(cell)
            elif element.name == "table" and element.rows and not element.hidden:
                self.flow.gap(2)
                self.flow.add(_aligned(element.rows), exact=True)
            self.flow.indent = element.indent
            if element.name in BLOCKS and not element.hidden and (element.name == "li" or not self.flow.marked):
                self.flow.gap(2 if element.name in PARAGRAPHS else 1)

    def end_implied(self, names: set[str], limits: set[str]) -> None:
        lowest = None
        if not any(self.n_open[name] for name in names):
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].name in limits:
                break
            if self.open[at].name in names:
                lowest = at
        if lowest is not None:
            self.close(lowest)

    def end_head(self) -> None:
        if self.open and self.open[-1].name == "head":
            self.close(len(self.open) - 1)

    def start(self, name: str, tag: str) -> None:
        if name in IMPLIED:
            self.end_implied(*IMPLIED[name])
        elif name in BLOCKS and name not in CONTROLS:
            self.end_implied({"p"}, {"td", "th", "table", "li", "div", "button"})
        attributes = attributes_of(tag)
        inside = self.open[-1] if self.open else None
        hidden, drawing = (inside.hidden, inside.drawing) if inside else (False, False)
        if name == "svg" and not hidden:
            hidden = drawing = True
        elif drawing and name in DRAWN:
            hidden = drawing = False
            self.flow.space = True
        if (name in INVISIBLE or name in UNDRAWN and drawing or "hidden" in attributes or HIDING.search(attributes.get("style", ""))
                or name == "dialog" and "open" not in attributes):
            hidden, drawing = True, False
        if name in VOID:
            if not hidden and name in ("br", "hr"):
                self.flow.gap(self.flow.lines + 1 if name == "br" and self.flow.lines < 2 else 1)
            return
        element = _Element(name, hidden, self.flow)
        element.drawing, element.exact = drawing, name == "pre" or name in WRITTEN or bool(inside and inside.exact)
        self.open.append(element)
        self.n_open[name] += 1
        if hidden:
            return
        if name in BLOCKS:
            nested = name in LISTS and self.n_open["li"]
            if name in LISTS or name == "li" or not self.flow.marked:
                self.flow.gap(2 if name in PARAGRAPHS and not nested else 1)
        if name == "ol":
            element.count = int(found[0]) - 1 if (found := re.match("[0-9]{1,9}", attributes.get("start", "").strip())) else 0
        elif name == "li":
            parent = next((e for e in reversed(self.open[:-1]) if e.name in LISTS), None)
            mark = "- "
            if parent and parent.name == "ol":
                parent.count += 1
                mark = f"{parent.count}. "
            self.flow.add(mark, exact=True)
            self.flow.marked = True
            self.flow.indent += " " * len(mark)
        elif name in ("blockquote", "dd"):
            self.flow.indent += "  "
        elif name == "tr" and (table := next((e for e in reversed(self.open) if e.name == "table"), None)):
            table.rows.append([])
        elif name in ("td", "th") and self.n_open["table"]:
            self.flow = _Flow()

    def render(self, page: str) -> str:
        at = 0
        while at < len(page):
            tag = TAG.search(page, at)
            self.text(page[at:tag.start() if tag else len(page)])
            if not tag:
                break
            at, name = tag.end(), (tag[2] or "").lower()
            if not name:
                continue
            if not tag[1] and name not in IN_HEAD:
                self.end_head()
            if tag[1]:
                if self.n_open[name]:
                    self.close(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i].name == name))
                elif name == "p":
                    self.flow.gap(2)
            elif name in RAW:
                if tag[3].endswith("/") and any(e.drawing for e in self.open):
                    continue
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
                if name in WRITTEN:
                    content = page[at:end.start() if end else len(page)]
                    self.start(name, tag[3])
                    self.text(html.escape(content) if name == "xmp" else content)
                    self.close(len(self.open) - 1)
                at = end.end() if end else len(page)
            else:
                self.start(name, tag[3])
                if tag[3].endswith("/") and self.open and self.open[-1].name == name and self.n_open["svg"]:
                    self.close(len(self.open) - 1)
        self.close(0)
        return self.flow.text()

    def text(self, raw: str) -> None:
        if raw.strip():
            self.end_head()
        if raw and not (self.open and self.open[-1].hidden):
            self.flow.add(html.unescape(raw), exact=bool(self.open) and self.open[-1].exact)


def page_text(page: str | None) -> str:
    """The visible text of one page; empty for null, for hidden pages and for pages without text."""
    return PageRenderer().render(page or "")


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [page_text(page.as_py()) for page in part.column("html")]
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                      ["page_id", "url", "text"])

    pages = pages.select("page_id", "url", "html")
    return pages.mapInArrow(extract, pages.drop("html").schema.add("text", "string"))


def visible_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of all pages."""
    return extract_text(read_table(spark, root, "pages"))
