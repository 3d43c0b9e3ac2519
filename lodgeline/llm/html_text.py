"""Convert HTML to plain text, preserving block spacing, list markers and table alignment.

All visible text is kept, including navigation and footers. Non-rendered elements (scripts, styles, templates, etc.)
are dropped, as is content hidden by the `hidden` attribute, a closed `details` or the page's own simple CSS rules.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from lodgeline.llm.columns import map_texts
from lodgeline.llm.html_tree import (
    BLOCKS,
    HEADINGS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    Element,
    Page,
)

# Maximum padded column width. Longer cells are not truncated; they shift the rest of their line to the right.
MAX_COLUMN_WIDTH = 80
_COLUMN_GAP = 2
_MAX_COLUMN_SPAN = 1000
_QUOTE_INDENT = "    "

# Block elements with a default browser margin, which is rendered as a blank line.
_SPACED_BLOCKS = (
    HEADINGS
    | LISTS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "grid", "list-item", "table", "table-row"}
)
_COLLAPSIBLE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_LINE_START = re.compile(r"\n(?=[^\n])")


class _TextFlow:
    """Output buffer that collapses adjacent spaces and line breaks into the largest separator."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False

    def separate(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def write(self, text: str) -> None:
        """Append text verbatim."""
        if text:
            if self._parts:
                self._parts.append("\n" * self._breaks or " " * self._space)
            self._parts.append(text)
            self._breaks, self._space = 0, False

    def write_words(self, text: str) -> None:
        """Append text, collapsing each run of whitespace to a single space."""
        text = _COLLAPSIBLE.sub(" ", text)
        self._space |= text.startswith(" ")
        self.write(text.strip(" "))
        self._space |= text.endswith(" ")

    def write_lines(self, text: str) -> None:
        """Append preformatted text."""
        body = text.rstrip("\n")
        self.write(body)
        self._breaks += len(text) - len(body)

    def text(self) -> str:
        return "".join(self._parts)


@dataclass
class _ListMarkers:
    """Marker generator for one list: bullets, or numbers starting at `number`."""

    number: int | None = None
    step: int = 1

    def next_for(self, item: Element) -> str:
        if self.number is None:
            return "- "
        number = _int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{number}. "


class _InheritedStyle(NamedTuple):
    """Rendering state that an element inherits from its ancestors."""

    page: Page
    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None


class _Cell(NamedTuple):
    column: int
    end_column: int
    lines: list[str]


def _int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the width of the text in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )


def _inherit_style(
    element: Element, style: dict[str, str], inherited: _InheritedStyle
) -> _InheritedStyle:
    resolved = inherited
    if "visibility" in style:
        resolved = resolved._replace(
            visible=style["visibility"] not in ("hidden", "collapse")
        )
    if element.tag in PREFORMATTED or "white-space" in style:
        resolved = resolved._replace(
            preformatted=style.get("white-space", "pre").startswith(
                ("pre", "break-spaces")
            )
        )
    if element.tag == "ol" and "reversed" in element.attributes:
        resolved = resolved._replace(
            markers=_ListMarkers(
                _int_attribute(
                    element, "start", len(_displayed_children(element, inherited))
                ),
                -1,
            )
        )
    elif element.tag in LISTS:
        resolved = resolved._replace(
            markers=_ListMarkers(
                _int_attribute(element, "start", 1) if element.tag == "ol" else None
            )
        )
    return resolved


def _displayed_children(
    parent: Element, inherited: _InheritedStyle
) -> list[tuple[Element, _InheritedStyle]]:
    """Return each displayed child element with the style that its own children inherit."""
    styled = [
        (child, inherited.page.style(child))
        for child in parent.children
        if isinstance(child, Element)
    ]
    return [
        (child, _inherit_style(child, style, inherited))
        for child, style in styled
        if style.get("display") != "none"
    ]


def _content(element: Element) -> list[Element | str]:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    if element.tag in PREFORMATTED and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _render_block(element: Element, inherited: _InheritedStyle) -> str:
    """Render an element's content as a standalone block."""
    flow = _TextFlow()
    _lay_out(element.children, inherited, flow)
    return flow.text()


def _hanging_indent(marker: str, text: str) -> str:
    return marker + _LINE_START.sub("\n" + " " * len(marker), text) if text else ""


def _breaks_around(tag: str, display: str, inherited: _InheritedStyle) -> int:
    if display.startswith("inline"):
        return 0
    if tag in _SPACED_BLOCKS:
        return 1 if tag in LISTS and inherited.markers else 2
    return int(tag in BLOCKS or tag == "option" or display in _BLOCK_DISPLAYS)


def _lay_out(
    children: Iterable[Element | str], inherited: _InheritedStyle, flow: _TextFlow
) -> None:
    for child in children:
        if isinstance(child, str):
            if inherited.visible:
                (flow.write_lines if inherited.preformatted else flow.write_words)(
                    child
                )
            continue
        style = inherited.page.style(child)
        display = style.get("display", "")
        if display == "none":
            continue
        child_style = _inherit_style(child, style, inherited)
        breaks = _breaks_around(child.tag, display, inherited)
        flow.separate(breaks)
        if child.tag == "br":
            flow.break_line()
        elif child.tag == "table":
            flow.write(_render_table(child, child_style))
        elif child.tag == "li" and breaks:
            flow.write(
                _hanging_indent(
                    (inherited.markers or _ListMarkers()).next_for(child),
                    _render_block(child, child_style),
                )
            )
        elif child.tag in ("blockquote", "dd") and breaks:
            flow.write(
                _hanging_indent(_QUOTE_INDENT, _render_block(child, child_style))
            )
        else:
            _lay_out(_content(child), child_style, flow)
        flow.separate(breaks)


def _build_table_rows(
    row_group: Element, inherited: _InheritedStyle
) -> list[list[_Cell]]:
    """Build the cells of a row group, skipping columns occupied by rowspans from earlier rows."""
    rows: list[list[_Cell]] = []
    rowspans: dict[int, tuple[int, int]] = {}
    for row_index, (row, row_style) in enumerate(
        _displayed_children(row_group, inherited)
    ):
        cells, column = [], 0
        for cell, cell_style in _displayed_children(row, row_style):
            while column in rowspans and rowspans[column][0] > row_index:
                column = rowspans[column][1]
            end_column = column + min(
                max(_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            rowspans[column] = (
                row_index
                + (_int_attribute(cell, "rowspan", 1) or len(row_group.children)),
                end_column,
            )
            cells.append(
                _Cell(column, end_column, _render_block(cell, cell_style).split("\n"))
            )
            column = end_column
        rows.append(cells)
    return rows


def _column_starts(rows: list[list[_Cell]]) -> dict[int, int]:
    """Compute the start offset of each column so that every cell ends before the next column."""
    cells_by_end_column: dict[int, list[_Cell]] = defaultdict(list)
    for cells in rows:
        for cell in cells:
            cells_by_end_column[cell.end_column].append(cell)
    starts, start = {0: 0}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            if width := min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH):
                start = max(start, starts[cell.column] + width + _COLUMN_GAP)
        starts[column] = start
    return starts


def _render_row(cells: list[_Cell], starts: dict[int, int]) -> list[str]:
    height = max((len(cell.lines) for cell in cells if any(cell.lines)), default=0)
    lines = [[] for _ in range(height)]
    widths = [0] * height
    for cell in cells:
        for index, text in enumerate(cell.lines):
            if text:
                padding = max(
                    starts[cell.column] - widths[index],
                    _COLUMN_GAP if lines[index] else 0,
                )
                lines[index].append(" " * padding + text)
                widths[index] += padding + _display_width(text)
    return ["".join(line) for line in lines]


def _render_table(table: Element, inherited: _InheritedStyle) -> str:
    parts = sorted(
        _displayed_children(table, inherited),
        key=lambda part: (part[0].tag != "thead") + (part[0].tag == "tfoot"),
    )
    captions = [
        text
        for part, style in parts
        if part.tag == "caption" and (text := _render_block(part, style))
    ]
    rows = [
        row
        for part, style in parts
        if part.tag in ROW_GROUPS
        for row in _build_table_rows(part, style)
    ]
    starts = _column_starts(rows)
    return "\n".join(
        captions + [line for cells in rows for line in _render_row(cells, starts)]
    )


def render_page(markup: str) -> str:
    """Return a page's visible text, with non-breaking spaces converted to spaces and soft hyphens removed."""
    page = Page(markup)
    return (
        _render_block(page.root, _InheritedStyle(page))
        .replace("\xa0", " ")
        .replace("\xad", "")
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the visible text of each row's full `html`. Does not shuffle.

    Null or empty HTML yields an empty string. Malformed or truncated markup is parsed as in a browser and never raises.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(render_page, html_batch.to_pylist()), pa.string())

    return pages.withColumn("text", map_texts("html", render_batch, "string"))
