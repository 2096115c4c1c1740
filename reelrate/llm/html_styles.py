"""A minimal CSS cascade for the properties that control how text is shown: display, visibility and white-space.

Supports tag, class and id selectors with descendant and child combinators. Rules with any other selector, and
media queries that do not apply to all screens, depend on the user's device or interaction and are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from reelrate.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_ALL_SCREENS_MEDIA = re.compile(
    r"\s*(?:(?:only\s+)?(?:all|screen)|not\s+(?:print|speech)|)\s*", re.IGNORECASE
)
_NAME = re.compile(r"\*|[.#]?[\w-]+")
_SELECTOR = re.compile(r"[\w\s.#*>-]+")
_SELECTOR_STEP = re.compile(r"([^\s>]+)\s*(>?)")
_INLINE_SPECIFICITY = (
    1,
    0,
    0,
    0,
    0,
)  # a style attribute is more specific than any stylesheet rule

type _Declarations = list[tuple[str, str, str]]


class SelectorState(NamedTuple):
    """Indices of the selector steps that can match next, either on any descendant or only on a direct child."""

    descendants: frozenset[int] = frozenset()
    children: frozenset[int] = frozenset()


class _SelectorStep(NamedTuple):
    number: int
    names: frozenset[str]
    is_first: bool
    is_parent: bool  # the next step must match a direct child
    rule: (
        tuple[tuple[int, ...], _Declarations] | None
    )  # specificity and declarations; set only on a selector's last step


class StyleSheet:
    """The rules in a page's ``style`` elements that set a supported property.

    Selectors are matched incrementally during top-down traversal, so an element's cost is independent of its depth.
    """

    def __init__(self, style_elements: Iterable[Element]) -> None:
        self.steps: dict[str, list[_SelectorStep]] = defaultdict(list)
        self._count = 0
        for element in style_elements:
            if _matches_all_screens(element.attributes.get("media", "")):
                for selectors, body in _blocks(element.children[0]):
                    if declarations := _DECLARATION.findall(body.lower()):
                        for selector in filter(
                            _SELECTOR.fullmatch, selectors.split(",")
                        ):
                            self._add(selector, declarations)

    def _add(self, selector: str, declarations: _Declarations) -> None:
        steps = [
            (
                frozenset(
                    name if name[0] in ".#" else name.lower()
                    for name in _NAME.findall(compound)
                ),
                bool(combinator),
            )
            for compound, combinator in _SELECTOR_STEP.findall(selector)
        ]
        if all(names for names, _ in steps):
            prefixes = [name[0] for names, _ in steps for name in names if name != "*"]
            specificity = (
                0,
                prefixes.count("#"),
                prefixes.count("."),
                len(prefixes),
                self._count,
            )
            for position, (names, is_parent) in enumerate(steps):
                rule = (
                    (specificity, declarations) if position == len(steps) - 1 else None
                )
                self.steps[min(names)].append(
                    _SelectorStep(
                        self._count + position, names, not position, is_parent, rule
                    )
                )
            self._count += len(steps)

    def properties(
        self, element: Element, parent_state: SelectorState
    ) -> tuple[dict[str, str], SelectorState]:
        """Return the element's cascaded property values and the selector state to pass to its children."""
        classes = (f".{name}" for name in element.attributes.get("class", "").split())
        names = frozenset(
            ("*", element.tag, f"#{element.attributes.get('id', '')}", *classes)
        )
        rules = [
            (
                _INLINE_SPECIFICITY,
                _DECLARATION.findall(element.attributes.get("style", "").lower()),
            )
        ]
        descendants, children = set(), set()
        for step in (
            step
            for name in names
            for step in self.steps.get(name, ())
            if step.names <= names
        ):
            if (
                step.is_first
                or step.number in parent_state.descendants
                or step.number in parent_state.children
            ):
                if step.rule:
                    rules.append(step.rule)
                else:
                    (children if step.is_parent else descendants).add(step.number + 1)
        cascade = sorted(
            (bool(important), specificity, position, name, value)
            for specificity, declarations in rules
            for position, (name, value, important) in enumerate(declarations)
        )
        merged_descendants = (
            parent_state.descendants
            if descendants <= parent_state.descendants
            else parent_state.descendants | descendants
        )
        return {name: value for *_, name, value in cascade}, SelectorState(
            merged_descendants, frozenset(children)
        )


def _matches_all_screens(media: str) -> bool:
    return any(map(_ALL_SCREENS_MEDIA.fullmatch, map(str.strip, media.split(","))))


def _blocks(css: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each top-level rule, including rules in ``@media`` blocks for all screens."""
    tokens = re.split("([{}])", _COMMENT.sub("", css))
    depth, selectors = 0, ""
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{" and not depth:
            selectors = text.rpartition(";")[2].strip()
            # Don't increment the depth, so this block's rules count as top-level and its closing brace is ignored.
            if selectors[:6].lower() == "@media" and _matches_all_screens(
                selectors[6:]
            ):
                continue
        elif (
            brace == "}"
            and depth == 1
            and "@" not in selectors
            and "(" not in selectors
        ):
            yield selectors, text
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
