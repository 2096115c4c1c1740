"""A lenient HTML tree builder that infers the tags the HTML standard allows authors to omit.

Nesting depth is unlimited. Open elements are indexed by tag and tag group, so lookups never scan the stack.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
BLOCKS = (HEADINGS | LISTS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
)
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = "iframe noembed noframes noscript script style textarea title xmp".split()
_FOREIGN = frozenset({"math", "svg"})
_INTEGRATION_POINTS = frozenset("desc foreignobject mi mn mo ms mtext".split())
_FOREIGN_BREAKOUT_TAGS = (
    BLOCKS | (_FORMATTING - {"a", "font"}) | {"br", "img", "span", "sub", "sup"}
)
_SKIPPED_TAGS = frozenset({"body", "col", "colgroup", "head", "html"})

_TABLE_CONTAINERS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_TABLE_SCOPE = frozenset({"table", "template"})
_FORMATTING_MARKER_TAGS = CELLS | {
    "caption",
    "object",
    "template",
}  # formatting does not propagate into or out of these
_SCOPE = _FORMATTING_MARKER_TAGS | {"button", "foreignobject", "table"}
_STRUCTURAL_TAGS = _SCOPE | BLOCKS
_ITEM_SCOPE = _STRUCTURAL_TAGS - {"address", "div", "p"}
_DEFINITIONS = frozenset({"dd", "dt"})
_ANNOTATIONS = frozenset({"rp", "rt"})
# Maps a start tag to (open elements it implicitly closes, scope that bounds the search for them).
_IMPLIED_END_TAGS = {
    "dd": (_DEFINITIONS, _ITEM_SCOPE),
    "dt": (_DEFINITIONS, _ITEM_SCOPE),
    "li": ("li", _ITEM_SCOPE),
    "option": ("option", _STRUCTURAL_TAGS),
    "rp": (_ANNOTATIONS, "ruby"),
    "rt": (_ANNOTATIONS, "ruby"),
    "table": ("table", _SCOPE),
}
_TAG_GROUPS = (
    *(HEADINGS, _ANNOTATIONS, _DEFINITIONS, _FOREIGN, _INTEGRATION_POINTS),
    *(_ITEM_SCOPE, _SCOPE, _STRUCTURAL_TAGS, _TABLE_SCOPE),
)
_MAX_DUPLICATE_FORMATTING = (
    3  # the standard reopens at most this many identical formatting elements
)
_STYLE_ATTRIBUTES = ("class", "hidden", "id", "style")

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ( (?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )? )*+ ) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element with a tag, attributes and children (elements and text nodes)."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag = tag
        self.children: list[Element | str] = []
        matches = reversed(_ATTRIBUTE.findall(attributes)) if attributes else ()
        self.attributes = {
            name.lower(): double_quoted or single_quoted or unquoted
            for name, double_quoted, single_quoted, unquoted in matches
        }

    def around(self, children: list[Element | str]) -> Element:
        """Return a shallow copy of this element with the given children."""
        copy = Element(self.tag)
        copy.attributes, copy.children = self.attributes, children
        return copy


def build_tree(html: str) -> tuple[Element, list[Element]]:
    """Parse a page and return its body and its ``style`` elements, excluding those inside templates.

    Head content stays where it appears in the tree and is not rendered.
    """
    builder = _TreeBuilder()
    position = 0
    style_elements = []
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.text(_decode_entities(html[position : match.start()]))
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None or (tag := tag.lower()) in _SKIPPED_TAGS:
            continue
        if closing_slash:
            builder.end(tag)
        elif builder.start(tag, attributes) and tag in _RAW_TEXT_END:
            raw_text = html[
                position : _RAW_TEXT_END[tag].search(html, position).start()
            ]
            builder.open[-1].children.append(
                _decode_entities(raw_text) if tag == "textarea" else raw_text
            )
            position += len(raw_text)
            if tag == "style" and not builder.find("template"):
                style_elements.append(builder.open[-1])
    builder.text(_decode_entities(html[position:]))
    return builder.open[0], style_elements


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body")]
        # Stack depths of the open elements for each tag and tag group. The leading 0 is a sentinel for "none open".
        self._depths: dict[str | frozenset[str], list[int]] = defaultdict(lambda: [0])
        self._indexes: dict[str, list[list[int]]] = {}
        # Implicitly closed formatting elements to reopen, with one list for the body and one per open marker element.
        self._interrupted: list[list[Element]] = [[]]

    def find(
        self, wanted: str | frozenset[str], scope: str | frozenset[str] = ""
    ) -> int:
        """Return the depth of the innermost open element matching a tag or tag group, or 0 if none is in ``scope``."""
        depth = self._depths[wanted][-1]
        return depth if depth >= self._depths[scope][-1] else 0

    def text(self, text: str) -> None:
        if self.open[-1].tag not in _TABLE_CONTAINERS or text.strip():
            self._resume_formatting()
            self._add(text)

    def start(self, tag: str, attributes: str = "") -> bool:
        """Handle a start tag and return whether it left an element open."""
        if tag in _TABLE_PARTS:
            return self._start_table_part(Element(tag, attributes))
        while (
            foreign_depth := self.find(_FOREIGN, _INTEGRATION_POINTS)
        ) and tag in _FOREIGN_BREAKOUT_TAGS:
            self._close_from(foreign_depth)
        if tag == "a":
            self._end_formatting(tag)
        elif tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close("p", _SCOPE)
        elif tag not in _RAW_TEXT_END:
            self._resume_formatting()
        if tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self._pop()
        self._add(element := Element(tag, attributes))
        if tag in _VOID or (
            attributes.endswith("/") and (foreign_depth or tag in _FOREIGN)
        ):
            return False
        self._push(element)
        return True

    def end(self, tag: str) -> None:
        if tag in _FORMATTING:
            self._end_formatting(tag)
        elif tag == self.open[-1].tag:
            self._pop()
        elif tag == "br":
            self.start(tag)
        elif tag in _TABLE_PARTS or tag == "table":
            self._close(tag, _TABLE_SCOPE)
        elif tag == "template":
            self._close(tag)
        elif tag not in _STRUCTURAL_TAGS:
            self._close(tag, _STRUCTURAL_TAGS)
        elif (
            not self._close(HEADINGS if tag in HEADINGS else tag, _SCOPE) and tag == "p"
        ):
            self._add(Element("p"))

    def _add(self, node: Element | str) -> None:
        """Append a node to the current element, or insert it before the table if between cells (foster parenting)."""
        if self.open[-1].tag in _TABLE_CONTAINERS:
            self.open[self.find("table") - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element using a simplified adoption agency algorithm.

        Blocks opened inside the element stay open. They are moved out of it, and their existing children are
        wrapped in a copy of it.
        """
        pending_formatting = self._interrupted[-1]
        for index in reversed(range(len(pending_formatting))):
            if pending_formatting[index].tag == tag:
                del pending_formatting[index]
                return
        if not (depth := self.find(tag, _SCOPE)):
            return
        self._close_from(max(self.find(_STRUCTURAL_TAGS), depth) + 1)
        popped = [self._pop() for _ in range(depth, len(self.open))][::-1]
        for parent, element in zip(popped, popped[1:]):
            if element.tag in _STRUCTURAL_TAGS:
                parent.children.pop()
        for element in popped[1:]:
            if element.tag in _FORMATTING:
                self._open(element.around([]))
            elif element.tag in _STRUCTURAL_TAGS:
                element.children = (
                    [popped[0].around(element.children)] if element.children else []
                )
                self._open(element)

    def _resume_formatting(self) -> None:
        if self._interrupted[-1]:
            counts, to_reopen = Counter(), []
            for element in reversed(self._interrupted[-1]):
                counts[
                    style_key := (
                        element.tag,
                        *map(element.attributes.get, _STYLE_ATTRIBUTES),
                    )
                ] += 1
                if counts[style_key] <= _MAX_DUPLICATE_FORMATTING:
                    to_reopen.append(element)
            self._interrupted[-1].clear()
            for element in reversed(to_reopen):
                self._open(element.around([]))

    def _start_table_part(self, element: Element) -> bool:
        if not (depth := self.find("table", "template")):
            return False
        for implied_tag in (
            ("tbody", "tr")
            if element.tag in CELLS
            else ("tbody",) if element.tag == "tr" else ()
        ):
            depth += 1
            if depth == len(self.open) or self.open[depth].tag not in _TABLE_CONTAINERS:
                self._open_at(depth, Element(implied_tag))
        self._open_at(depth + 1, element)
        return True

    def _open(self, element: Element) -> None:
        self._add(element)
        self._push(element)

    def _open_at(self, depth: int, element: Element) -> None:
        self._close_from(depth)
        self.open[-1].children.append(element)
        self._push(element)

    def _close(
        self, wanted: str | frozenset[str], scope: str | frozenset[str] = ""
    ) -> bool:
        if depth := self.find(wanted, scope):
            self._close_from(depth)
        return depth > 0

    def _close_from(self, depth: int) -> None:
        closed_formatting = []
        while len(self.open) > depth:
            if (element := self._pop()).tag in _FORMATTING:
                closed_formatting.append(element)
            elif element.tag in _FORMATTING_MARKER_TAGS:
                closed_formatting.clear()
        self._interrupted[-1][:0] = reversed(closed_formatting)

    def _push(self, element: Element) -> None:
        if (tag := element.tag) not in self._indexes:
            self._indexes[tag] = [
                self._depths[tag],
                *(self._depths[group] for group in _TAG_GROUPS if tag in group),
            ]
        for depths in self._indexes[tag]:
            depths.append(len(self.open))
        self.open.append(element)
        if tag in _FORMATTING_MARKER_TAGS:
            self._interrupted.append([])

    def _pop(self) -> Element:
        element = self.open.pop()
        for depths in self._indexes[element.tag]:
            depths.pop()
        if element.tag in _FORMATTING_MARKER_TAGS:
            self._interrupted.pop()
        return element
