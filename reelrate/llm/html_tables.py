"""Render table cells as aligned columns of plain text."""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, zip_longest
from typing import NamedTuple

_COLUMN_GAP = 2


class Cell(NamedTuple):
    """A cell's text lines, colspan and rowspan. A rowspan of 0 extends to the end of the row group."""

    lines: list[str]
    columns: int
    rows: int


class _PlacedCell(NamedTuple):
    start: int
    end: int
    lines: list[str]


class AlignedLine(str):
    """A rendered table line that an enclosing table must not wrap."""

    __slots__ = ()


def render_table_lines(
    row_groups: Sequence[Sequence[Sequence[Cell]]], width: int
) -> list[str]:
    """Render a table's row groups as text lines, with every cell starting exactly at its column offset.

    Text longer than ``width`` wraps within its column, except in the last non-empty cell of a row.
    """
    rows = [row for row_group in row_groups for row in _place_cells(row_group) if row]
    for row in rows:
        row[:-1] = (
            cell._replace(lines=list(_wrap_lines(cell.lines, width)))
            for cell in row[:-1]
        )
    offsets = _compute_column_offsets(rows, width)
    lines = []
    for row in rows:
        if len(row) == 1 and not offsets[row[0].start]:
            lines += row[0].lines
            continue
        for cell_texts in zip_longest(*(cell.lines for cell in row)):
            fragments, line_width = [], 0
            for cell, text in zip(row, cell_texts):
                if text:
                    fragments += " " * (offsets[cell.start] - line_width), text
                    line_width = offsets[cell.start] + text_width(text)
            lines.append(AlignedLine("".join(fragments)))
    return lines


def text_width(text: str) -> int:
    """Return the terminal display width, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _place_cells(row_group: Sequence[Sequence[Cell]]) -> Iterator[list[_PlacedCell]]:
    """Yield each row's non-empty cells with their column ranges, skipping columns occupied by earlier rowspans."""
    active_spans: list[tuple[int, int, float]] = (
        []
    )  # (start column, end column, end row), ends exclusive
    for row_index, row in enumerate(row_group):
        active_spans = sorted(span for span in active_spans if span[2] > row_index)
        placed_cells = []
        pending_spans = active_spans[::-1]
        column = 0
        for cell in row:
            while pending_spans and pending_spans[-1][0] <= column:
                column = max(column, pending_spans.pop()[1])
            if cell.rows != 1:
                active_spans.append(
                    (column, column + cell.columns, row_index + (cell.rows or math.inf))
                )
            if cell.lines:
                placed_cells.append(
                    _PlacedCell(column, column + cell.columns, cell.lines)
                )
            column += cell.columns
        yield placed_cells


def _compute_column_offsets(
    rows: Sequence[Sequence[_PlacedCell]], width: int
) -> dict[int, int]:
    """Map each column where a cell starts to the smallest offset that leaves room for all cells ending before it."""
    start_columns = sorted({cell.start for row in rows for cell in row})
    preceding_cells = defaultdict(list)
    for row in rows:
        for cell in row:
            if cell.end <= start_columns[-1]:
                cell_width = max(map(text_width, cell.lines))
                next_start = start_columns[bisect_left(start_columns, cell.end)]
                preceding_cells[next_start].append(
                    (
                        cell.start,
                        min(cell_width, width) if cell is row[-1] else cell_width,
                    )
                )
    offsets, offset = {}, 0
    for start in start_columns:
        min_offsets = (
            offsets[cell_start] + cell_width + _COLUMN_GAP
            for cell_start, cell_width in preceding_cells[start]
        )
        offsets[start] = offset = max([offset, *min_offsets])
    return offsets


def _wrap_lines(lines: Sequence[str], width: int) -> Iterator[str]:
    """Wrap lines at the last space that fits in ``width``, or mid-word if there is none."""
    for line in lines:
        start = 0
        if not isinstance(line, AlignedLine) and text_width(line) > width:
            char_offsets = (
                range(len(line) + 1)
                if line.isascii()
                else [0, *accumulate(map(text_width, line))]
            )
            while (
                end := max(
                    bisect_right(char_offsets, char_offsets[start] + width) - 1,
                    start + 1,
                )
            ) < len(line):
                space_index = line.rfind(" ", start + 1, end + 1)
                yield line[start : end if space_index < 0 else space_index].rstrip()
                start = end if space_index < 0 else space_index + 1
        yield line[start:] if start else line
