"""Extract all visible text from HTML, with text-browser layout: separated blocks, list markers and aligned tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from reelrate.llm.batches import make_text_udf
from reelrate.llm.html_styles import SelectorState, StyleSheet
from reelrate.llm.html_tables import AlignedLine, Cell, render_table_lines
from reelrate.llm.html_tree import (
    BLOCKS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    build_tree,
)

WIDTH = 80

# Default browser styles: elements that are hidden, preserve whitespace, or have vertical margins.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript rp script style template title video".split()
)
_HIDDEN_SVG_TAGS = frozenset(
    "clippath defs desc marker mask metadata pattern symbol".split()
)
_PREFORMATTED = frozenset({"listing", "pre", "textarea", "xmp"})
_SPACED_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_BLOCK_DISPLAY_TAGS = BLOCKS | {"caption", "option"}
_INDENTED = frozenset({"blockquote", "dd"})
# The HTML standard clamps colspan and rowspan to these limits.
_MOST_COLUMNS, _MOST_ROWS = 1000, 65534

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\r\f][ \t\n\r\f]*| [ \t\n\r\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")

# A trampolined rendering task. Instead of recursing, it yields each subtask that must finish before it resumes.
type _Work = Iterator[_Work]


def with_visible_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    width: int = WIDTH,
) -> DataFrame:
    """Add or replace ``output_col`` with :func:`extract_visible_text` applied to ``html_col``. Does not shuffle.

    All rows are preserved, including duplicates. Null or empty HTML yields an empty string. Malformed markup is
    repaired as in a browser, and pages are rendered in full by the same rules regardless of size or nesting depth.
    """

    def render_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_visible_text(page, width) for page in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(output_col, make_text_udf(render_batch, "STRING")(html_col))


def extract_visible_text(html: str | None, width: int = WIDTH) -> str:
    """Render one page as text, applying its own CSS and ``hidden`` attributes but ignoring linked files and scripts.

    The body is always rendered, because pages that hide it only do so until a script has run. ``width``
    only affects whitespace: it sets the wrap width for table cells and the maximum indentation.
    """
    body, style_elements = build_tree(
        (html or "").removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
    )
    stylesheet = StyleSheet(style_elements)
    selector_state = SelectorState()
    flow = _TextFlow(width)
    for root in (Element("html"), body) if stylesheet.steps else ():
        _, selector_state = stylesheet.properties(root, selector_state)
    stack = [_render_children(body, flow, _InheritedStyle(stylesheet, selector_state))]
    while stack:
        if (subtask := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(subtask)
    return "\n".join(flow.finish())


class _InheritedStyle(NamedTuple):
    """Style state that children inherit from their parent element."""

    sheet: StyleSheet
    progress: SelectorState
    visible: bool = True
    preformatted: bool = False
    drawing: bool = False  # inside SVG, where only certain elements render their text


class _TextFlow:
    """Buffer that accumulates rendered text as indented lines."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.numbers: list[int | None] = (
            []
        )  # next item number for each open list, None if unordered
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._indents = [0]  # content indentation for each open block
        self._margins: list[str] = (
            []
        )  # first-line prefixes of open blocks with no output yet; later lines use spaces
        self._blank_line_due = False

    def write(self, text: str, preformatted: bool = False) -> None:
        if preformatted:
            *complete_lines, text = text.replace("\r\n", "\n").split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.end_line(even_if_empty=True)
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._pieces.append(text)

    def end_line(self, spaced: bool = False, even_if_empty: bool = False) -> None:
        line = (
            "".join(self._pieces).replace("\xa0", " ").replace("\xad", "").rstrip()
            if self._pieces
            else ""
        )
        self._pieces.clear()
        if line:
            self.add_lines([line])
        elif even_if_empty and self._lines:
            self._lines.append("")
        self._blank_line_due |= spaced

    def add_lines(self, lines: list[str]) -> None:
        """Append completed lines. The first line must not be empty."""
        if self._blank_line_due and self._lines and self._lines[-1]:
            self._lines.append("")
        if self._indents[-1]:
            first_margin = " " * min(
                self._indents[-1 - len(self._margins)], self.width
            ) + "".join(self._margins)
            margins = [
                first_margin,
                *[" " * min(self._indents[-1], self.width)] * (len(lines) - 1),
            ]
            lines = list(map(_indent_line, margins, lines))
        self._lines += lines
        self._margins.clear()
        self._blank_line_due = False

    def open_block(self, margin: str, spaced: bool) -> None:
        self.end_line(spaced)
        self._indents.append(self._indents[-1] + len(margin))
        self._margins.append(
            margin if margin.strip() or self._indents[-1] <= self.width else ""
        )

    def close_block(self, spaced: bool) -> None:
        self.end_line(spaced)
        self._indents.pop()
        del self._margins[-1:]

    def marker(self, list_item: Element) -> str:
        if not self.numbers or self.numbers[-1] is None:
            return "* "
        self.numbers[-1] = (
            number := _get_int_attribute(list_item, "value", self.numbers[-1])
        ) + 1
        return f"{number}. "

    def finish(self) -> list[str]:
        self.end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


def _indent_line(margin: str, line: str) -> str:
    return line and (
        AlignedLine(margin + line) if isinstance(line, AlignedLine) else margin + line
    )


def _compute_style(
    element: Element, style: _InheritedStyle
) -> tuple[str, _InheritedStyle]:
    """Return an element's CSS ``display`` value and the style its children inherit."""
    tag, attributes = element.tag, element.attributes
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or (tag == "dialog" and "open" not in attributes)
    ):
        return "none", style
    if style.drawing and tag in _HIDDEN_SVG_TAGS:
        return "none", style
    display = "block" if tag in _BLOCK_DISPLAY_TAGS else "inline"
    if tag in _PREFORMATTED:
        style = style._replace(preformatted=True)
    elif tag in ("foreignobject", "svg", "text"):
        style = style._replace(drawing=tag == "svg")
    if style.sheet.steps or "style" in attributes:
        declarations, selector_state = style.sheet.properties(element, style.progress)
        display = declarations.get("display", display)
        style = style._replace(progress=selector_state)
        if declarations.get("visibility") in ("collapse", "hidden", "visible"):
            style = style._replace(visible=declarations["visibility"] == "visible")
        if "white-space" in declarations:
            style = style._replace(
                preformatted=declarations["white-space"].startswith("pre")
            )
    return display, style


def _render_children(
    element: Element, flow: _TextFlow, style: _InheritedStyle
) -> _Work:
    is_collapsed = element.tag == "details" and "open" not in element.attributes
    for child in element.children:
        if isinstance(child, str):
            if style.visible and not is_collapsed and not style.drawing:
                flow.write(child, style.preformatted)
            continue
        display, child_style = _compute_style(child, style)
        if display == "none" or (is_collapsed and child.tag != "summary"):
            continue
        if child.tag == "br":
            flow.end_line(even_if_empty=True)
        elif child.tag == "table" or not display.startswith(("inline", "contents")):
            yield _render_block(child, flow, child_style)
        elif style.drawing and not child_style.drawing:
            yield _render_svg_text(child, flow, child_style)
        else:
            yield _render_children(child, flow, child_style)


def _render_svg_text(
    element: Element, flow: _TextFlow, style: _InheritedStyle
) -> _Work:
    """Pad SVG text with spaces, since each text element is positioned independently of its neighbours."""
    flow.write(" ")
    yield _render_children(element, flow, style)
    flow.write(" ")


def _render_block(element: Element, flow: _TextFlow, style: _InheritedStyle) -> _Work:
    tag = element.tag
    spaced = tag in _SPACED_TAGS and not (tag in LISTS and flow.numbers)
    flow.open_block(
        flow.marker(element) if tag == "li" else "  " if tag in _INDENTED else "",
        spaced,
    )
    if tag in LISTS:
        flow.numbers.append(
            _get_int_attribute(element, "start", 1) if tag == "ol" else None
        )
    yield (_render_table if tag == "table" else _render_children)(element, flow, style)
    if tag in LISTS:
        flow.numbers.pop()
    flow.close_block(spaced)


def _render_table(table: Element, flow: _TextFlow, style: _InheritedStyle) -> _Work:
    row_groups = []
    for section, section_style in sorted(
        _get_displayed_children(table, style),
        key=lambda pair: {"thead": 0, "tfoot": 2}.get(pair[0].tag, 1),
    ):
        if section.tag not in ROW_GROUPS:
            yield _render_block(section, flow, section_style)
            continue
        row_groups.append(rows := [])
        for row, row_style in _get_displayed_children(section, section_style):
            rows.append(cells := [])
            for cell, cell_style in _get_displayed_children(row, row_style):
                yield _render_children(
                    cell, cell_flow := _TextFlow(flow.width), cell_style
                )
                colspan = min(_get_int_attribute(cell, "colspan", 1), _MOST_COLUMNS)
                rowspan = _get_int_attribute(cell, "rowspan", 1)
                cells.append(
                    Cell(
                        cell_flow.finish(),
                        max(colspan, 1),
                        min(rowspan, _MOST_ROWS) if rowspan >= 0 else 1,
                    )
                )
    if lines := render_table_lines(row_groups, flow.width):
        flow.add_lines(lines)


def _get_displayed_children(
    parent: Element, style: _InheritedStyle
) -> list[tuple[Element, _InheritedStyle]]:
    """Return the displayed children of a table, row group or row, each with its computed style."""
    styled_children = (
        (child, *_compute_style(child, style)) for child in parent.children
    )
    return [
        (child, child_style)
        for child, display, child_style in styled_children
        if display != "none"
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
