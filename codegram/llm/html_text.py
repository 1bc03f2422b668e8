"""The visible text of web pages, laid out as a reader sees it.

A page is parsed into a tree.  Tags that authors may leave out are implied: a
new list item ends the one before, a block ends an open paragraph, and so on.
What a browser does not show is left out: scripts, styles, the head, and
elements hidden by attribute or inline style.  Everything else is written with
its block spacing, list marks, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from codegram.llm.tables import map_texts

#: Comments, declarations, end tags, and start tags, where a quote opens a value only after an equals sign.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?|</([a-z][^\s/>]*+)[^>]*+>?"""
    r"""|<([a-z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)>?""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?""")
CONCEALED = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
SPAN = re.compile(r"\s*(\d{1,3})")
START = re.compile(r"\s*(-?\d{1,9})")

#: Elements without content.  Of a column group only the end is left out: what follows belongs to the table.
VOID = {"area", "base", "br", "col", "colgroup", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
UNSEEN = {"head", "script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "datalist"}
#: Blocks with an empty line before and after, and blocks that only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
LINED = {
    *{"address", "article", "aside", "body", "caption", "center", "dd", "details", "div", "dt", "fieldset"},
    *{"figcaption", "footer", "form", "header", "html", "legend", "li", "main", "nav", "section", "summary", "tr"},
}
ROW_PARTS = {"thead", "tbody", "tfoot"}
CELLS = {"td", "th"}
#: What has a place in a table, by parent; all else is written before the table.
PLACES = {"table": ROW_PARTS | {"tr"}, **dict.fromkeys(ROW_PARTS, {"tr"}), "tr": CELLS}
#: What a start tag ends, and the elements beyond which it ends nothing.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
    **{part: (ROW_PARTS | {"tr"}, {"table"}) for part in ROW_PARTS},
    "body": ({"head"}, {"html"}),
}
HEAD_PARTS = {"html", "head", "meta", "title", "link", "base", "script", "style", "template", "noscript"}
BUTTED = {"td", "th", "table", "button", "li", "caption"}
#: Elements nested deeper are placed beside their parent, as browsers do at their own limit.
MAX_DEPTH = 200
#: Widest column that cells are padded to; longer cells run over.
MAX_PADDING = 40


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.children = tag, []
        self.attributes: dict[str, str] = {}
        for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
            self.attributes.setdefault(name.lower(), unescape("".join(values)))


def parse(html: str) -> Element:
    """The element tree of a page; text is kept as strings with entities resolved."""
    root = Element("html")
    stack, opened = [root], Counter()

    def end(wanted: set[str], barriers: set[str]) -> None:
        """Close the outermost wanted element inside the innermost barrier, and all within it."""
        if not any(opened[tag] for tag in wanted):
            return
        found = 0
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in barriers:
                break
            if stack[depth].tag in wanted:
                found = depth
        if found:
            for element in stack[found:]:
                opened[element.tag] -= 1
            del stack[found:]

    at = 0
    while at < len(html):
        found = MARKUP.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            if opened["head"] and not text.isspace():
                end({"head"}, set())
            stack[-1].children.append(unescape(text))
        if not found:
            break
        at = found.end()
        if found[1]:
            tag = found[1].lower()
            if opened[tag]:
                depth = max(k for k, element in enumerate(stack) if element.tag == tag)
                if tag == "form" and any(element.tag == "table" for element in stack[depth:]):
                    continue  # it belongs to a form inside the table, which holds nothing
                for element in stack[depth:]:
                    opened[element.tag] -= 1
                del stack[depth:]
        elif found[2]:
            tag = found[2].lower()
            if opened["head"] and tag not in HEAD_PARTS:
                end({"head"}, set())
            if tag in SPACED or tag in LINED:
                end({"p"}, BUTTED)
            if tag in IMPLIED_ENDS:
                end(*IMPLIED_ENDS[tag])
            if tag in CELLS and stack[-1].tag in PLACES.keys() - {"tr"} and len(stack) < MAX_DEPTH:
                row = Element("tr")
                stack[-1].children.append(row)
                stack.append(row)
                opened["tr"] += 1
            element = Element(tag, found[3])
            stack[-1].children.append(element)
            if tag in RAW:
                close = re.compile(f"</{tag}", re.I).search(html, at)
                text = html[at : close.start() if close else len(html)]
                element.children.append(unescape(text) if tag == "textarea" else text)
                at = close.start() if close else len(html)
                if close:
                    at = (html.find(">", at) + 1) or len(html)
            elif tag not in VOID and len(stack) < MAX_DEPTH and not (tag == "form" and stack[-1].tag in PLACES):
                stack.append(element)
                opened[tag] += 1
    return root


class Layout:
    """Lines of text with collapsed white space and margins that don't add up."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = self.margin = False
        self.indent, self.mark = "", ""

    def words(self, text: str) -> None:
        words = text.split()
        if self.line and (self.gap or text[:1].isspace()) and words:
            self.line.append(" ")
        if words:
            self.line.append(" ".join(words))
            self.gap = text[-1].isspace()
        elif text:
            self.gap = True

    def end_line(self, always: bool = False) -> None:
        if self.line or always:
            if self.margin and self.lines:
                self.lines.append("")
            self.margin = False
            self.lines.append((self.indent + self.mark + "".join(self.line)).rstrip())
            self.mark = " " * len(self.mark)
        self.line, self.gap = [], False

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.margin |= spaced

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def _span(cell: Element, name: str) -> int:
    found = SPAN.match(cell.attributes.get(name, ""))
    return max(int(found[1]), 1) if found else 1


def _cells(table: Element) -> Iterator[list[list[str]]]:
    """The lines of the cells of each row; columns that a wide or high cell spans are empty."""
    held: dict[int, int] = {}
    for child in table.children:
        if isinstance(child, str) or child.tag not in PLACES[table.tag] or _unseen(child):
            continue
        if child.tag in ROW_PARTS:
            yield from _cells(child)
            continue
        row: list[list[str]] = []
        after = {column: rows - 1 for column, rows in held.items() if rows > 1}
        for cell in child.children:
            if isinstance(cell, str) or cell.tag not in CELLS or _unseen(cell):
                continue
            while len(row) in held:
                row.append([])
            inner = Layout()
            _write(cell, inner)
            columns, rows = _span(cell, "colspan"), _span(cell, "rowspan")
            if rows > 1:
                after.update(dict.fromkeys(range(len(row), len(row) + columns), rows - 1))
            row += [inner.text().split("\n"), *[[] for _ in range(columns - 1)]]
        held = after
        yield row


def _strays(part: Element) -> Iterator[str | Element]:
    """Captions, and what has no place in a table, its row groups or its rows."""
    for child in part.children:
        if isinstance(child, str) or child.tag not in PLACES[part.tag]:
            yield child
        elif child.tag in PLACES and not _unseen(child):
            yield from _strays(child)


def _unseen(element: Element) -> bool:
    own = element.attributes
    return element.tag in UNSEEN or "hidden" in own or bool(CONCEALED.search(own.get("style", "")))


def _write_table(table: Element, out: Layout) -> None:
    for child in _strays(table):
        out.words(child) if isinstance(child, str) else _write(child, out)
    out.end_line()
    rows = list(_cells(table))
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], min(max(map(len, cell), default=0), MAX_PADDING))
    for row in rows:
        if not any(map(any, row)):
            continue
        for parts in zip_longest(*row, fillvalue=""):
            out.line.append("  ".join(part.ljust(width) for part, width in zip(parts, widths, strict=False)).rstrip())
            out.end_line(always=True)


def _write(element: Element, out: Layout) -> None:
    tag = element.tag
    if _unseen(element):
        return
    if tag == "br":
        out.end_line(always=True)
        return
    spaced = tag in SPACED and not (out.mark and tag in ("ul", "ol"))
    if spaced or tag in LINED:
        out.block(spaced)
    if tag == "table":
        _write_table(element, out)
        out.block(True)
        return
    number = int(found[1]) if tag == "ol" and (found := START.match(element.attributes.get("start", ""))) else 1
    for child in element.children:
        if isinstance(child, str):
            if tag in ("pre", "textarea", "xmp"):
                first, *more = child.split("\n")
                out.line.append(first)
                for line in more:
                    out.end_line(always=True)
                    out.line.append(line)
            else:
                out.words(child)
        elif child.tag == "li" and not _unseen(child):
            out.block(False)
            before = out.indent, out.mark
            out.indent, out.mark = out.indent + " " * len(out.mark), f"{number}. " if tag == "ol" else "- "
            number += 1
            _write(child, out)
            out.end_line()
            out.indent, out.mark = before
        else:
            _write(child, out)
    if spaced or tag in LINED:
        out.block(spaced)


def visible_text(html: str) -> str:
    """All text that a browser would show of a page, with its layout."""
    out = Layout()
    _write(parse(html), out)
    return out.text()


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``text`` in place of ``html``.

    A null page stays null and an empty one gives an empty text.  Broken markup
    is read as a browser would.  Each row stands for itself, so repeated rows
    give equal texts; a column already named like ``text`` is replaced.
    """
    rest = [c for c in pages.columns if c not in (html, text)]
    schema = StructType([*pages.select(*rest).schema, *StructType.fromDDL(f"`{text}` string")])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (None if page is None else visible_text(page) for page in batch.column(html).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in rest], pa.array(texts, pa.string())], names=[*rest, text]
            )

    return map_texts(pages.select(*rest, html), extract, schema)
