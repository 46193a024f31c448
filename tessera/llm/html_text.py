"""Visible text of web pages, laid out as a browser would show it.

A small tree builder closes the tags that authors leave open, visibility rules
drop what a reader would not see, and the renderer keeps block spacing, list
markers and the columns of tables.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements that never hold content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that no reader sees.
HIDDEN = set(
    "head script style template noscript noframes title iframe object audio video canvas datalist "
    "annotation annotation-xml mphantom".split()
)

#: Elements whose content is text up to their own end tag.
RAW = set("script style title textarea iframe noscript noframes".split())

#: Elements that end an open drawing or formula, except inside the second set.
LEAVES_DRAWING = set(
    "b blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li menu "
    "meta ol p pre s small span strong sub sup table u ul var".split()
)
PAGE_IN_DRAWING = set("foreignobject desc annotation-xml mi mo mn ms mtext".split())

#: Parts of a drawing that are not drawn where they stand.
UNDRAWN = set("defs symbol clippath mask pattern marker desc metadata".split())

#: Elements that start on a new line, and those also set apart by an empty line.
BLOCK = set(
    "address article aside body center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup html legend li main menu nav optgroup option search section "
    "summary tbody tfoot thead tr td th caption".split()
)
SPACED = set("blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())

#: An open element of the second set ends when the first set's element begins,
#: unless an element of the third set lies between them.
IMPLIED_ENDS = [
    (
        (BLOCK | SPACED) - set("td th tr tbody thead tfoot caption body html option optgroup".split()),
        {"p"},
        {"td", "th", "caption", "button", "object"},
    ),
    ({"li"}, {"li"}, {"ul", "ol", "menu", "table"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl", "table"}),
    ({"td", "th"}, {"td", "th"}, {"table"}),
    ({"tr"}, {"tr", "td", "th", "caption"}, {"table"}),
    ({"tbody", "thead", "tfoot"}, {"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    ({"option", "optgroup"}, {"option"}, {"select", "datalist"}),
    ({"body"}, {"head"}, set()),
    ({"input", "textarea", "select"}, {"select"}, {"table"}),
]
_ENDED_BY: dict[str, list[tuple[set, set]]] = {}
for _starts, _ends, _limits in IMPLIED_ENDS:
    for _tag in _starts:
        _ENDED_BY.setdefault(_tag, []).append((_ends, _limits))

#: Parts of a table; each ends what is open inside the part that it belongs to.
ROW_GROUPS = set("tbody thead tfoot".split())
CELLS = {"td", "th"}
TABLE_PARTS = ROW_GROUPS | CELLS | {"caption", "colgroup", "tr"}

#: Elements that end at the first text or other element than these.
ONLY_HOLDS = {
    "colgroup": {"col", "template"},
    "head": set("base basefont bgsound link meta noframes noscript script style template title".split()),
}

#: Elements nested deeper than this are placed at this depth, as in browsers.
DEEPEST = 512

#: The widest and the highest cell that HTML knows.
MOST_COLUMNS, MOST_ROWS = 1000, 65534

#: Cells up to this width line up in columns; longer ones push the row's rest on.
COLUMN_WIDTH = 60

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"|</([a-zA-Z][^\s/>]*+)[^>]*+>"
    r"""|<([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<([a-zA-Z][^\s/>]*+)([^>]*+)>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"']++))?+""")
_UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_DRAWING = re.compile(r"<(?:svg|math)\b", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


def _number(text: str | None, default: int, most: int = 1 << 31) -> int:
    """A whole number as an attribute gives it, at most ``most``."""
    if text is None or not (text := text.strip()).isascii() or not text.isdigit():
        return default
    text = text.lstrip("0") or "0"
    return most if len(text) > 10 else min(int(text), most)


class Element:
    __slots__ = ("tag", "attributes", "children", "hidden")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        self.hidden = (
            tag in HIDDEN
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
            or bool(_UNSEEN_STYLE.search(attributes.get("style", "")))
        )


def _place_in_table(stack: list[Element], tag: str) -> bool:
    """Close what a part of a table ends, and open the row that a cell lacks."""
    at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == "table"), 0)
    if not at:
        return False
    if tag in CELLS or tag == "tr":
        at += at + 1 < len(stack) and stack[at + 1].tag in ROW_GROUPS
    if tag in CELLS:
        if at + 1 < len(stack) and stack[at + 1].tag == "tr":
            at += 1
        else:
            row = Element("tr", {})
            stack[at].children.append(row)
            stack[at + 1 :] = [row]
            at += 1
    del stack[at + 1 :]
    return True


def parse(html: str) -> Element:
    """The page's tree, with the end tags that its author left out."""
    root = Element("html", {})
    stack, at = [root], 0
    last = html.rfind(">") + 1  # no tag ends after it
    drawings = bool(_DRAWING.search(html))

    def drawing() -> int:
        """Where the drawing or formula around the next element stands in the stack."""
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in PAGE_IN_DRAWING:
                break
            if stack[depth].tag in ("svg", "math"):
                return depth
        return 0

    def text(part: str) -> None:
        if part:
            if stack[-1].tag in ONLY_HOLDS and not part.isspace():
                stack.pop()
            stack[-1].children.append(unescape(part) if "&" in part else part)

    while found := _TAG.search(html, at, last):
        text(html[at : found.start()])
        at = found.end()
        if at == last and found[0].startswith("<!--") and not found[0].endswith("-->"):
            return root  # an open comment lasts to the end
        end, start, inside, odd_start, odd_inside = found.groups()
        if end:
            end = end.lower()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == end:
                    del stack[depth:]
                    break
                if stack[depth].tag == "table" or (stack[depth].tag in ("td", "th") and end not in ("tr", "table", "tbody", "thead", "tfoot")):
                    break
            continue
        tag = (start or odd_start or "").lower()
        if not tag or tag == "html":
            continue
        if tag not in ONLY_HOLDS.get(stack[-1].tag, {tag}):
            stack.pop()
        closed = False
        if drawings and (depth := drawing()):
            if tag in LEAVES_DRAWING:
                del stack[depth:]
            else:
                closed = (inside or odd_inside or "").endswith("/")
        if tag == "form" and stack[-1].tag in ROW_GROUPS | {"table", "tr"}:
            continue  # the rows in it belong to the table
        placed = tag in TABLE_PARTS and _place_in_table(stack, tag)
        for ends, limits in () if placed else _ENDED_BY.get(tag, ()):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in limits:
                    break
                if stack[depth].tag in ends:
                    del stack[depth:]
                    if tag not in ("tr", "tbody", "thead", "tfoot"):
                        break
        inside = inside if start else odd_inside
        attributes = {}
        if inside and not inside.isspace():
            for name, value in _ATTRIBUTE.findall(inside):
                attributes.setdefault(name.lower(), unescape(value.strip("\"'")))
        element = Element(tag, attributes)
        stack[-1].children.append(element)
        if closed:
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            if tag == "textarea":
                element.children.append(unescape(html[at : close.start() if close else len(html)]))
            at = close.end() if close else len(html)
        elif tag not in VOID and (len(stack) < DEEPEST or element.hidden and not stack[-1].hidden):
            stack.append(element)
    text(html[at:].partition("<!--")[0])
    return root


def shown_width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(
        0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1
        for c in text
    )


class _Page:
    """Lines of text, built from inline runs and whole blocks."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = False  # white space is due before the next word
        self.gap = False  # an empty line is due before the next line

    def write(self, text: str) -> None:
        words = _SPACE.sub(" ", text)
        if words[:1] == " ":
            self.space = True
            words = words[1:]
        if not words:
            return
        if self.space and self.line:
            self.line.append(" ")
        self.space = words[-1] == " "
        self.line.append(words[:-1] if self.space else words)

    def end_line(self, gap: bool = False) -> None:
        if self.line:
            self.add(["".join(self.line)])
            self.line = []
        self.space = False
        self.gap |= gap

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


def _rows(table: Element) -> Iterator[Element]:
    for child in table.children:
        if isinstance(child, Element) and not child.hidden:
            if child.tag == "tr":
                yield child
            elif child.tag in ROW_GROUPS:
                yield from _rows(child)


def _loose(table: Element) -> Iterator[Element | str]:
    """What stands in a table or its row groups outside of all rows."""
    for child in table.children:
        if isinstance(child, str) or child.tag not in ROW_GROUPS | {"tr", "colgroup"}:
            yield child
        elif child.tag in ROW_GROUPS and not child.hidden:
            yield from _loose(child)


def _table(element: Element) -> list[str]:
    """Caption and loose text first, then rows whose cells line up."""
    loose = Element("div", {})
    loose.children = list(_loose(element))
    rows = []
    below: list[int] = []  # rows that a cell above still takes in each column
    for row in _rows(element):
        cells = []
        for cell in row.children:
            if isinstance(cell, str) and not cell.strip() or isinstance(cell, Element) and cell.hidden:
                continue
            inner = cell if isinstance(cell, Element) else Element("td", {})
            if inner is not cell:
                inner.children = [cell]
            while len(cells) < len(below) and below[len(cells)]:
                cells.append([])
            at, width = len(cells), max(1, _number(inner.attributes.get("colspan"), 1, MOST_COLUMNS))
            height = _number(inner.attributes.get("rowspan"), 1, MOST_ROWS) or MOST_ROWS
            cells += [render(inner), *[[]] * (width - 1)]
            below += [0] * (len(cells) - len(below))
            below[at : len(cells)] = [height] * width
        below = [max(0, left - 1) for left in below]
        rows.append(cells)
    widths = [0] * max(map(len, rows), default=0)
    for cells in rows:
        for i, cell in enumerate(cells):
            widths[i] = max([widths[i], *(w for line in cell if (w := shown_width(line)) <= COLUMN_WIDTH)])
    lines = render(loose)
    for cells in rows:
        for n in range(max(map(len, cells), default=0)):
            parts = [cell[n] if n < len(cell) else "" for cell in cells]
            lines.append(
                "  ".join(p + " " * (w - shown_width(p)) for p, w in zip(parts, widths)).rstrip()
            )
    return lines


def render(element: Element) -> list[str]:
    """The lines that an element shows."""
    page = _Page()
    _fill(page, element, False)
    page.end_line()
    return page.lines


def _inner(element: Element) -> Iterator[Element]:
    """All elements within one, in the order of the page."""
    for child in element.children:
        if isinstance(child, Element):
            yield child
            yield from _inner(child)


def _chosen(select: Element) -> list[Element]:
    """The options that a closed menu or an open list shows."""
    options = [e for e in _inner(select) if e.tag == "option"]
    if "multiple" in select.attributes or _number(select.attributes.get("size"), 1) > 1:
        return [o for o in options if not o.hidden]
    selected = [o for o in options if "selected" in o.attributes]
    return selected[-1:] or [o for o in options if "disabled" not in o.attributes][:1]


def _drawn(drawing: Element) -> Iterator[Element]:
    """The texts of a drawing."""
    for child in drawing.children:
        if isinstance(child, Element) and not child.hidden and child.tag not in UNDRAWN:
            if child.tag in ("text", "foreignobject"):
                yield child
            else:
                yield from _drawn(child)


def _fill(page: _Page, element: Element, kept_space: bool) -> None:
    number = _number(element.attributes.get("start"), 1) if element.tag == "ol" else 1
    closed = element.tag == "details" and "open" not in element.attributes
    for child in element.children:
        if closed and (isinstance(child, str) or child.tag != "summary"):
            continue
        if isinstance(child, str):
            if kept_space:
                first, *more = child.replace("\r\n", "\n").split("\n")
                page.line.append(first)
                for line in more:
                    page.add(["".join(page.line).rstrip()])
                    page.line = [line]
            else:
                page.write(child)
            continue
        tag = child.tag
        if child.hidden:
            continue
        if tag == "br":
            if page.line:
                page.end_line()
            else:
                page.gap = True
        elif tag == "img":
            page.write(child.attributes.get("alt", ""))
        elif tag == "input":
            if child.attributes.get("type", "text").lower() in ("submit", "button", "reset", "text"):
                page.write(" " + child.attributes.get("value", "") + " ")
        elif tag in ("select", "svg"):
            for part in _chosen(child) if tag == "select" else _drawn(child):
                page.write(" ")
                if label := part.attributes.get("label") if tag == "select" else None:
                    page.write(label)
                else:
                    _fill(page, part, False)
                page.write(" ")
        elif tag == "mfrac":
            for i, part in enumerate(c for c in child.children if isinstance(c, Element)):
                several = sum(isinstance(c, Element) for c in part.children) > 1
                page.write("/" * (i > 0) + "(" * several)
                whole = Element("mrow", {})
                whole.children = [part]
                _fill(page, whole, False)
                page.write(")" * several)
        elif tag == "li" or tag == "table" or tag in ("blockquote", "dd"):
            gap = tag in SPACED
            page.end_line(gap)
            lines = _table(child) if tag == "table" else render(child)
            if tag == "li":
                number = _number(child.attributes.get("value"), number)
                mark = f"{number}. " if element.tag == "ol" else "- "
                number += 1
                lines = [(" " * len(mark) if i else mark) + line if line else "" for i, line in enumerate(lines)]
            elif tag != "table":
                lines = ["  " + line if line else "" for line in lines]
            if lines:
                page.add(lines)
            page.gap |= gap
        elif tag in BLOCK or tag in SPACED:
            # A list inside an item follows its text without an empty line.
            gap = tag in SPACED and not (tag in ("ul", "ol", "menu") and element.tag == "li")
            page.end_line(gap)
            _fill(page, child, kept_space or tag == "pre")
            page.end_line(gap)
        else:
            _fill(page, child, kept_space or tag == "textarea")


def visible_text(html: str | None) -> str | None:
    """What a page shows, as lines; null stays null, and an empty page is empty."""
    if html is None:
        return None
    # Rendering takes up to five calls for each level of nesting.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 5 * DEEPEST + 1000))
    return "\n".join(render(parse(html)))


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the ``html`` column by the page's visible ``text``.

    Other columns and repeated rows stay; a column already named ``text`` is
    replaced.  Null pages give null, broken markup gives what can be read.
    """
    kept = [c for c in pages.columns if c.lower() not in (html.lower(), text.lower())]
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{html}`").alias("__html"))
    schema = T.StructType([pages.schema[c] for c in kept] + [T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                shown = [visible_text(page.as_py()) for page in part.column(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(shown, pa.string())], [*kept, text]
                )

    return rows.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
