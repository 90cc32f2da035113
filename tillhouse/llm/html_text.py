"""Layout-aware extraction of visible text from HTML pages.

Boilerplate is not removed. All visible text is extracted, with block elements on separate lines,
blank lines around paragraphs, list items marked and indented, and table cells aligned in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tillhouse.llm.documents import make_text_udf
from tillhouse.llm.html_tree import (
    BLOCKS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_SECTION_TAGS,
    Element,
    build_tree,
)
from tillhouse.operators.joins import column

HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script
    style template title video""".split()
)
PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
LINE_BREAKING_TAGS = BLOCKS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
PREFORMATTED_TAGS = frozenset(["pre", "textarea", "xmp"])
INDENTS = {"blockquote": "  ", "dd": "  "}
COLUMN_GAP = "  "
# Longer lines overflow their column, so that one huge cell does not pad every row of the table.
MAX_COLUMN_WIDTH = 80

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,9}")


def extract_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add the visible text of each page as ``text_col``, without a shuffle.

    Null HTML returns null, and a page with no visible text returns an empty string. Malformed, very
    long and deeply nested pages are rendered in full. Duplicate rows get the same text, and empty
    input returns an empty result. All existing columns except ``text_col`` are preserved.
    """

    def render_batch(batch: pa.Array) -> list[str | None]:
        encoded = batch.cast(pa.large_binary()).to_pylist()
        return [
            None if html is None else render(html.decode(errors="replace"))
            for html in encoded
        ]

    render_udf = make_text_udf(pages.sparkSession, render_batch, StringType())
    return pages.withColumn(text_col, render_udf(column(html_col)))


def render(html: str) -> str:
    """Return the visible text of a page. CSS is read only from inline ``style`` attributes."""
    buffer = _TextBuffer()
    buffer.fill(
        build_tree(html.removeprefix("\N{BYTE ORDER MARK}")),
        visible=True,
        verbatim=False,
    )
    return "\n".join(buffer.finish())


class _TextBuffer:
    """Accumulates the rendered lines of a page or table cell and tracks pending whitespace."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.breaks, self.blank = 0, False
        # indent prefixes every new line; lead prefixes only the next, so list markers appear once.
        self.indent = self.lead = ""
        # Stack with the next item number of each open list, or None for unordered lists.
        self.numbers: list[int | None] = []

    def finish(self) -> list[str]:
        if self.line:
            self.lines.append("".join(self.line).rstrip())
        return self.lines

    def fill(self, element: Element, visible: bool, verbatim: bool) -> None:
        for child in element.children:
            if not isinstance(child, str):
                self.place(child, visible, verbatim)
            elif visible and verbatim:
                self.write_verbatim(child)
            elif visible:
                self.write(child)

    def place(self, element: Element, visible: bool, verbatim: bool) -> None:
        tag, (display, visible) = element.tag, _resolve_display(element, visible)
        if display == "none":
            return
        if tag == "br":
            self.breaks += 1
            return
        verbatim = verbatim or tag in PREFORMATTED_TAGS
        if display == "inline":
            self.fill(element, visible, verbatim)
            return
        min_breaks = (
            2
            if tag in PARAGRAPH_TAGS and not (tag in LIST_TAGS and self.numbers)
            else 1
        )
        self.breaks, parent_indent = max(self.breaks, min_breaks), self.indent
        marker = self.next_marker(element) if tag == "li" else INDENTS.get(tag, "")
        self.lead, self.indent = self.lead + marker, parent_indent + " " * len(marker)
        if tag == "table":
            self.place_table(element, visible)
        elif tag in LIST_TAGS:
            self.numbers.append(
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            self.fill(element, visible, verbatim)
            self.numbers.pop()
        else:
            self.fill(element, visible, verbatim)
        self.breaks = max(self.breaks, min_breaks)
        self.lead, self.indent = self.lead[: len(parent_indent)], parent_indent

    def next_marker(self, item: Element) -> str:
        if not self.numbers or self.numbers[-1] is None:
            return "* "
        number = _parse_int_attribute(item, "value", self.numbers[-1])
        self.numbers[-1] = number + 1
        return f"{number}. "

    def place_table(self, table: Element, visible: bool) -> None:
        rows = [self.cells_of(*row) for row in self.parts_of(table, visible, {"tr"})]
        for line in _render_table(rows):
            self.breaks = max(self.breaks, 1)
            self.put(line)

    def parts_of(
        self, parent: Element, visible: bool, tags
    ) -> Iterator[tuple[Element, bool]]:
        """Yield displayed rows or cells, writing captions and misplaced content above the table."""
        for child in parent.children:
            if isinstance(child, str):
                self.write(child if visible else "")
            elif child.tag in tags or child.tag in TABLE_SECTION_TAGS:
                display, child_visible = _resolve_display(child, visible)
                if display != "none" and child.tag in tags:
                    yield child, child_visible
                elif display != "none":
                    yield from self.parts_of(child, child_visible, tags)
            else:
                self.place(child, visible, verbatim=False)

    def cells_of(self, row: Element, visible: bool) -> list[tuple[list[str], int, int]]:
        cells = []
        for cell, cell_visible in self.parts_of(row, visible, CELL_TAGS):
            buffer = _TextBuffer()
            buffer.fill(cell, cell_visible, verbatim=False)
            spans = (
                max(_parse_int_attribute(cell, name, 1), 1)
                for name in ("colspan", "rowspan")
            )
            cells.append((buffer.finish(), *spans))
        return cells

    def write(self, text: str) -> None:
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self.blank = self.blank or text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped)
            self.blank = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for i, line in enumerate(text.replace("\r\n", "\n").split("\n")):
            self.breaks += i > 0
            if line:
                self.put(line)

    def put(self, text: str) -> None:
        if self.breaks and self.line:
            self.lines += ["".join(self.line).rstrip()] + [""] * (self.breaks - 1)
            self.line = []
        self.line += [
            " " * self.blank if self.line else self.lead,
            text.replace("\xa0", " "),
        ]
        self.breaks, self.blank, self.lead = 0, False, self.indent


def _resolve_display(element: Element, visible: bool) -> tuple[str, bool]:
    """Return an element's display mode (none, inline or block) and its own text's visibility."""
    tag, attributes = element.tag, element.attributes
    if (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or tag == "dialog"
        and "open" not in attributes
    ):
        return "none", False
    display = "block" if tag in LINE_BREAKING_TAGS else "inline"
    for declaration in (
        attributes["style"].lower().split(";") if "style" in attributes else ()
    ):
        name, _, value = (
            part.strip() for part in declaration.partition("!")[0].partition(":")
        )
        if name == "display" and value in ("none", "inline", "block"):
            display = value
        elif name == "visibility" and value in ("visible", "hidden", "collapse"):
            visible = value == "visible"
    return display, visible


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, "").strip())
    return int(match[0]) if match else default


def _render_table(rows: list[list[tuple[list[str], int, int]]]) -> Iterator[str]:
    """Yield the text lines of a table from rows of ``(lines, colspan, rowspan)`` cells."""
    grid, span_ends = [], {}
    for row_idx, cells in enumerate(rows):
        grid.append([])
        col_idx = 0
        for lines, colspan, rowspan in cells:
            while span_ends.get(col_idx, (0, 0))[0] > row_idx:
                col_idx = span_ends[col_idx][1]
            grid[-1].append((col_idx, col_idx + colspan, lines))
            span_ends[col_idx] = (row_idx + rowspan, col_idx + colspan)
            col_idx += colspan

    # Place each column boundary just past the widest cell that ends there.
    col_offsets, offset = {0: 0}, 0
    for start, end, lines in sorted(
        (cell for row in grid for cell in row), key=lambda c: c[1]
    ):
        width = max(
            (len(line) for line in lines if len(line) <= MAX_COLUMN_WIDTH), default=0
        )
        col_offsets[end] = offset = max(
            offset, col_offsets[start] + width + len(COLUMN_GAP) * bool(lines)
        )

    for row in grid:
        for cell_lines in zip_longest(*(lines for _, _, lines in row)):
            parts, length = [], 0
            for (start, _, _), cell_line in zip(row, cell_lines):
                if cell_line:
                    padding = max(
                        col_offsets[start] - length, len(COLUMN_GAP) * bool(parts)
                    )
                    parts.append(" " * padding + cell_line)
                    length += len(parts[-1])
            if parts:
                yield "".join(parts)
