"""Extract all visible text from web pages, laid out as in a text-mode browser.

Block elements start new lines, and paragraphs, headings, lists and tables are surrounded by blank lines. List items
get a bullet or number, nested blocks are indented, preformatted text is preserved, and table cells are padded to
align columns. Visibility is determined from markup and inline styles; stylesheets and scripts are not evaluated.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)

# Padding is capped at these widths so that one huge cell cannot inflate every other row. Text is never truncated.
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 1000

# Tags that browsers hide, render with a margin, or treat as preformatted by default.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video".split()
)
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_LINE_BREAK_TAGS = (
    BLOCK_TAGS | {"caption", "optgroup", "option", "textarea", "tr"} | CELL_TAGS
)
_INDENTS = {"blockquote": "  ", "dd": "  "}
_COLUMN_GAP = 2

_IRREGULAR_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


class _Style(NamedTuple):
    """Style properties inherited by an element's children."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _TextBox:
    """Line buffer for one layout box, such as the page, a list item or a table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self.numbering: tuple[int, int] | None = None
        self._line: list[str] = []
        self._blank_due = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self.end_line()
        else:
            text = _IRREGULAR_WHITESPACE_PATTERN.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._line.append(text)

    def end_line(self) -> None:
        line, self._line = "".join(self._line).rstrip(" "), []
        if line or self.lines:
            self.add([line])

    def end_block(self, has_margin: bool = False) -> None:
        if self._line:
            self.end_line()
        self._blank_due |= has_margin

    def add(self, lines: list[str]) -> None:
        if lines:
            if self._blank_due and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            self.lines += lines
            self._blank_due = False

    def finished(self) -> list[str]:
        self.end_block()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _computed(element: Element, parent_style: _Style) -> tuple[str, _Style]:
    """Compute an element's display type (``none``, ``block`` or ``inline``) and the style of its content."""
    tag, attributes = element.tag, element.attributes
    declarations = (
        dict(_CSS_DECLARATION_PATTERN.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    display = declarations.get(
        "display",
        "none" if hidden else "block" if tag in _LINE_BREAK_TAGS else "inline",
    )
    if display == "none" or tag in _HIDDEN_TAGS:
        return "none", parent_style
    visible = {"visible": True, "hidden": False, "collapse": False}.get(
        declarations.get("visibility"), parent_style.visible
    )
    white_space = declarations.get(
        "white-space",
        "pre" if parent_style.preformatted or tag in _PREFORMATTED_TAGS else "normal",
    )
    style = _Style(
        visible,
        white_space.startswith(("pre", "break")),
        parent_style.in_list or tag in LIST_TAGS,
    )
    return "inline" if display.startswith(("inline", "contents")) else "block", style


def _render_nodes(nodes: list, parent_style: _Style, box: _TextBox) -> _TextBox:
    for node in nodes:
        if isinstance(node, str):
            # Invisible text still occupies space, so write a space to keep the adjacent text separated.
            box.write(node if parent_style.visible else " ", parent_style.preformatted)
            continue
        display, style = _computed(node, parent_style)
        if display == "none":
            continue
        if node.tag == "br":
            box.end_line()
        elif display == "inline":
            _render_nodes(node.children, style, box)
        else:
            has_margin = node.tag in _MARGIN_TAGS and not (
                node.tag in LIST_TAGS and parent_style.in_list
            )
            box.end_block(has_margin)
            _render_block(node, style, box)
            box.end_block(has_margin)
    return box


def _render_block(block: Element, style: _Style, box: _TextBox) -> None:
    children = block.children
    if block.tag == "table":
        box.add(_render_table(block, style))
    elif block.tag in LIST_TAGS:
        outer_numbering, box.numbering = box.numbering, _get_list_numbering(block)
        _render_nodes(children, style, box).numbering = outer_numbering
    elif block.tag == "li" or block.tag in _INDENTS:
        marker = _INDENTS.get(block.tag) or _next_list_marker(block, box)
        lines = _render_nodes(children, style, _TextBox()).finished()
        box.add(
            [
                line and (" " * len(marker) if index else marker) + line
                for index, line in enumerate(lines)
            ]
        )
    elif block.tag == "details" and "open" not in block.attributes:
        _render_nodes(list(_iter_children_by_tag(block, {"summary"}))[:1], style, box)
    elif block.tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        _render_nodes([children[0].removeprefix("\n"), *children[1:]], style, box)
    else:
        _render_nodes(children, style, box)


def _iter_children_by_tag(parent: Element, tags: set[str]) -> Iterator[Element]:
    return (
        child
        for child in parent.children
        if not isinstance(child, str) and child.tag in tags
    )


def _get_list_numbering(list_element: Element) -> tuple[int, int] | None:
    """Return ``(start, step)`` for an ordered list, or None for any other list."""
    if list_element.tag != "ol":
        return None
    if "reversed" in list_element.attributes:
        return (
            _get_int_attribute(
                list_element,
                "start",
                len(list(_iter_children_by_tag(list_element, {"li"}))),
            ),
            -1,
        )
    return _get_int_attribute(list_element, "start", 1), 1


def _next_list_marker(item: Element, box: _TextBox) -> str:
    if box.numbering is None:
        return "- "
    number = _get_int_attribute(item, "value", box.numbering[0])
    step = box.numbering[1]
    box.numbering = number + step, step
    return f"{number}. "


class _Cell(NamedTuple):
    lines: list[str]
    n_columns: int
    n_rows: int


def _collect_cells(
    parent: Element,
    parent_style: _Style,
    rows: list[list[_Cell]],
    caption_box: _TextBox,
) -> None:
    """Append visible rows and cells to ``rows``. Render captions and other non-cell content to ``caption_box``."""
    for node in parent.children:
        if (
            isinstance(node, str)
            or node.tag not in CELL_TAGS
            and node.tag not in ROW_GROUP_TAGS
            and node.tag != "tr"
        ):
            _render_nodes([node], parent_style, caption_box)
            continue
        display, style = _computed(node, parent_style)
        if display == "none":
            continue
        if node.tag == "tr" or not rows:
            rows.append([])
        if node.tag in CELL_TAGS:
            spans = (
                max(_get_int_attribute(node, attribute, 1), 1)
                for attribute in ("colspan", "rowspan")
            )
            rows[-1].append(
                _Cell(
                    _render_nodes(node.children, style, _TextBox()).finished(), *spans
                )
            )
        else:
            _collect_cells(node, style, rows, caption_box)


def _display_width(line: str) -> int:
    """Return the width of a line in terminal columns."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def _assign_cell_columns(rows: list[list[_Cell]]) -> Iterator[dict[int, _Cell]]:
    """Yield each row's cells keyed by start column, skipping columns occupied by rowspans from earlier rows."""
    spans_by_column: dict[int, tuple[int, int]] = {}
    for row_number, row in enumerate(rows):
        cells_by_column, column = {}, 0
        for cell in row:
            while (
                column < MAX_TABLE_WIDTH
                and spans_by_column.get(column, (0, 0))[0] > row_number
            ):
                column += spans_by_column[column][1]
            cells_by_column[column] = cell
            spans_by_column[column] = row_number + cell.n_rows, cell.n_columns
            column += cell.n_columns
        yield cells_by_column


def _render_table(table: Element, style: _Style) -> list[str]:
    rows, caption_box = [], _TextBox()
    _collect_cells(table, style, rows, caption_box)
    grid = list(_assign_cell_columns(rows))
    cells_by_end_column: dict[int, list[tuple[int, int]]] = {
        column: [] for row in grid for column in row
    }
    for row in grid:
        for column, cell in row.items():
            width = (
                min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
                + _COLUMN_GAP
                if cell.lines
                else 0
            )
            cells_by_end_column.setdefault(column + cell.n_columns, []).append(
                (column, width)
            )
    # Start each column at the smallest offset that fits all cells ending before it.
    column_offsets, offset = {}, 0
    for column in sorted(cells_by_end_column):
        column_offsets[column] = offset = max(
            [
                offset,
                *(
                    column_offsets[start_column] + width
                    for start_column, width in cells_by_end_column[column]
                ),
            ]
        )
    lines = caption_box.finished()
    for row in grid:
        for parts in zip_longest(*(cell.lines for cell in row.values())):
            line, line_width = [], 0
            for column, part in zip(row, parts):
                if part:
                    padding = max(
                        min(column_offsets[column], MAX_TABLE_WIDTH) - line_width,
                        _COLUMN_GAP if line else 0,
                    )
                    line.append(" " * padding + part)
                    line_width += padding + _display_width(part)
            lines.append("".join(line))
    return lines


def render_html(html: str) -> str:
    """Return the visible text of an HTML page."""
    return "\n".join(
        _render_nodes(parse_html(html).children, _Style(), _TextBox()).finished()
    )


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with each page's visible ``text``, without a shuffle.

    Produces one output row per input row, including duplicates. Null or empty HTML gives an empty string, malformed
    markup is parsed on a best-effort basis, and long pages are never truncated. An existing ``text`` column is replaced.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                render_html((html.as_py() or b"").decode(errors="replace"))
                for html in html_batch
            ],
            pa.string(),
        )

    return pages_df.withColumn(
        "text", F.arrow_udf(render_batch, "string")(F.col("html").cast("binary"))
    ).drop("html")
