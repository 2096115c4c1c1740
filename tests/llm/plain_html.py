"""Random well-formed HTML pages as nested tuples, and a recursive reference renderer for them."""

from __future__ import annotations

import random
import re
from itertools import count, zip_longest

STYLESHEET = "<style>.gone {display: none} @media screen { .outer .inner, .outer > b {visibility: hidden} }</style>"
VISIBILITY_ATTRIBUTES = [
    "hidden",
    "class=gone",
    "class=outer",
    "class=inner",
    "style=visibility:hidden",
    "style=visibility:visible",
]
BREAK, EDGE, GAP = "break", "edge", "gap"


def random_nodes(rng: random.Random, depth: int, inline: bool = False) -> list:
    """Generate a random list of text nodes and ``(tag, attribute, children)`` elements."""

    def make_element(tag, children):
        return tag, rng.choice(VISIBILITY_ATTRIBUTES + [""] * 12), children

    def make_siblings(factory):
        return [factory() for _ in range(rng.randint(1, 3))]

    def make_node():
        tags = ["b", "span", "br"] + (
            [] if inline else ["p", "h2", "div", "blockquote", "ul", "ol", "table"]
        )
        if not depth or rng.random() < 0.35:
            return "".join(
                rng.choices(
                    ["one", "two", "x", " ", " ", " ", "\n", "\t"], k=rng.randint(1, 9)
                )
            )
        if (tag := rng.choice(tags)) == "br":
            return tag, "", []
        if tag in ("ul", "ol"):
            return make_element(
                tag,
                make_siblings(lambda: make_element("li", random_nodes(rng, depth - 1))),
            )
        if tag == "table":
            rows = make_siblings(
                lambda: make_element(
                    "tr",
                    make_siblings(
                        lambda: make_element("td", random_nodes(rng, depth - 1))
                    ),
                )
            )
            return make_element(tag, rows)
        return make_element(
            tag, random_nodes(rng, depth - 1, tag not in ("div", "blockquote"))
        )

    return make_siblings(make_node)


def to_html(nodes: list) -> str:
    """Serialize the nodes to HTML without omitting any end tags."""

    def serialize_element(tag, attribute, children):
        return (
            "<br>" if tag == "br" else f"<{tag} {attribute}>{to_html(children)}</{tag}>"
        )

    return "".join(
        node if isinstance(node, str) else serialize_element(*node) for node in nodes
    )


def render_text(nodes: list, width: int) -> str:
    """Render the text visible under ``STYLESHEET``, assuming no indentation exceeds ``width``."""
    return "\n".join(
        text
        for text, _ in _lines(_items(_filter_visible(nodes, [""], True), False, width))
    )


def _filter_visible(nodes, ancestor_attributes, parent_visible):
    visible_nodes = []
    for node in nodes:
        if isinstance(node, str):
            visible_nodes += [node] * parent_visible
        elif node[1] not in ("hidden", "class=gone"):
            tag, attribute, children = node
            hidden_by_stylesheet = (
                attribute == "class=inner" and "class=outer" in ancestor_attributes
            ) or (tag, ancestor_attributes[-1]) == ("b", "class=outer")
            is_visible = (
                attribute.endswith("visible")
                if attribute.startswith("style")
                else parent_visible and not hidden_by_stylesheet
            )
            visible_nodes.append(
                (
                    tag,
                    _filter_visible(
                        children, [*ancestor_attributes, attribute], is_visible
                    ),
                )
            )
    return visible_nodes


def _flatten_inline(nodes):
    for node in nodes:
        yield from (
            _flatten_inline(node[1])
            if not isinstance(node, str) and node[0] in ("b", "span")
            else [node]
        )


def _items(nodes, in_list, width, markers=None):
    """Lay out the nodes as ``(text, is_row)`` lines, with ``BREAK`` for blank lines and ``GAP`` for margins."""
    items, text = [], ""
    for node in [*_flatten_inline(nodes), (EDGE, [])]:
        if isinstance(node, str):
            text += node
            continue
        (tag, children), line, text = node, " ".join(text.split()), ""
        items += [(line, False)] if line else [BREAK] * (tag == "br")
        if tag == "table":
            items += [GAP, *_table(children, width), GAP]
        elif tag not in ("br", EDGE):
            child_markers = (
                f"{number}. " if tag == "ol" else "* " for number in count(1)
            )
            child_items = _items(
                children, in_list or tag in ("ul", "ol"), width, child_markers
            )
            prefix = next(markers) if tag == "li" else "  " * (tag == "blockquote")
            for index, item in enumerate(child_items):
                if item not in (BREAK, GAP) and item[0]:
                    child_items[index], prefix = (prefix + item[0], item[1]), re.sub(
                        ".", " ", prefix
                    )
            gap = [GAP] * (
                tag in ("p", "h2", "blockquote")
                or (tag in ("ul", "ol") and not in_list)
            )
            items += gap + child_items + gap
    return items


def _lines(items):
    lines, pending_gap = [], False
    for item in items:
        if item == GAP:
            pending_gap = True
        elif item == BREAK:
            lines += [("", False)] * bool(lines)
        else:
            lines += [("", False)] * bool(pending_gap and lines and lines[-1][0]) + [
                item
            ]
            pending_gap = False
    while lines and not lines[-1][0]:
        lines.pop()
    return lines


def _wrap(text, width):
    if len(text) <= width:
        return [text]
    head = text[: width + 1].rpartition(" ")[0]
    return [
        (head or text[:width]).rstrip(),
        *_wrap(text[len(head) + 1 if head else width :], width),
    ]


def _table(rows, width):
    grid = [
        [_lines(_items(children, False, width)) for _, children in cells]
        for _, cells in rows
    ]
    widths = [0, 0, 0]
    for row in grid:
        for column, cell in enumerate(row):
            if has_content_after := any(row[column + 1 :]):
                parts = (
                    [text] if is_row else _wrap(text, width) for text, is_row in cell
                )
                cell[:] = [(text, False) for part in parts for text in part]
            line_widths = [
                (len(text) if has_content_after else min(len(text), width)) + 2
                for text, _ in cell
            ]
            widths[column] = max([widths[column], *line_widths])
    lines = []
    for row in grid:
        nonempty_columns = [column for column, cell in enumerate(row) if cell]
        if len(nonempty_columns) == 1 and not any(widths[: nonempty_columns[0]]):
            lines += row[nonempty_columns[0]]
        else:
            for cells in zip_longest(*row, fillvalue=("", False)):
                lines.append(
                    (
                        "".join(
                            text.ljust(size) for (text, _), size in zip(cells, widths)
                        ).rstrip(),
                        True,
                    )
                )
    return lines
