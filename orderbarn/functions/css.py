"""Parser for the subset of CSS selectors that list profiles may use.

Supports tag names, ``*``, ``.class``, ``#id``, ``[attribute]`` with the operators ``= ~= |= ^= $= *=``,
``:first-child``, ``:last-child``, ``:nth-child(k | odd | even)``, the combinators `` ``, ``>``, ``+`` and ``~``, and
comma-separated lists. Anything else is rejected, so that unsupported syntax never silently matches nothing.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

_IDENTIFIER = r"(?:--|-?[a-z_\x80-\U0010ffff])[-\w\x80-\U0010ffff]*+"
_SELECTOR_TOKEN = re.compile(
    rf"""(?P<tag>{_IDENTIFIER}|\*) | (?P<mark>[.\#])(?P<name>{_IDENTIFIER})
    | \[\s*(?P<attribute>{_IDENTIFIER})\s*(?:(?P<operator>[~|^$*]?=)\s*(?P<value>"[^"\\\n]*"|'[^'\\\n]*'|{_IDENTIFIER})\s*)?\]
    | :(?:(?P<end>first|last)-child(?![-\w])|nth-child\(\s*(?P<place>\d+|odd|even)\s*\))
    | \s*(?P<combinator>[>+~,\s])\s*""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
# Regex template for each operator, matched against the full attribute value.
_OPERATORS = {
    "=": "{}",
    "|=": "{}(?:-.*)?",
    "~=": r"(?:.*\s)?{}(?:\s.*)?",
    "^=": "{}.*",
    "$=": ".*{}",
    "*=": ".*{}.*",
}
_NAMED_POSITIONS = {
    "first": range(1, 2),
    "odd": range(1, 2**62, 2),
    "even": range(2, 2**62, 2),
}


@dataclass(eq=False)
class Step:
    """A compound selector: the conditions on one element, and the combinator linking it to any previous step."""

    selector: str
    combinator: str | None = None
    following: "Step | None" = None
    tag: str = "*"
    attributes: list[tuple[str, re.Pattern]] = field(default_factory=list)
    places: list[range] = field(default_factory=list)
    is_last_child: bool = False

    def fits_tag(self, name: str, attributes: Mapping[str, str]) -> bool:
        attribute_matches = (
            key in attributes and pattern.fullmatch(attributes[key])
            for key, pattern in self.attributes
        )
        return self.tag in ("*", name) and all(attribute_matches)

    def fits_place(self, position: int, sibling_count: int) -> bool:
        return all(position in allowed for allowed in self.places) and (
            position == sibling_count or not self.is_last_child
        )


def parse_selector(selector: str) -> list[Step]:
    """Parse a selector into steps linked by ``following``. Raise ValueError if it is invalid or unsupported."""
    text = selector.strip()
    offset = 0
    steps = [Step(selector)]
    is_step_empty = True
    while offset < len(text) or is_step_empty:
        token = _SELECTOR_TOKEN.match(text, offset)
        step = steps[-1]
        if (
            not token
            or (token["combinator"] and is_step_empty)
            or (token["tag"] and not is_step_empty)
        ):
            raise ValueError(
                f"The selector {selector!r} cannot be read from {text[offset:]!r} on."
            )
        offset = token.end()
        is_step_empty = bool(token["combinator"])
        if token["combinator"] == ",":
            steps.append(Step(selector))
        elif token["combinator"]:
            step.following = Step(selector, token["combinator"].strip() or " ")
            steps.append(step.following)
        elif token["tag"]:
            step.tag = token["tag"].lower()
        elif token["mark"]:
            key, operator = ("class", "~=") if token["mark"] == "." else ("id", "=")
            step.attributes.append(
                (key, _compile_value_pattern(operator, token["name"]))
            )
        elif token["attribute"]:
            step.attributes.append(
                (
                    token["attribute"].lower(),
                    _compile_value_pattern(token["operator"], token["value"]),
                )
            )
        elif (position := (token["end"] or token["place"]).lower()) == "last":
            step.is_last_child = True
        else:
            step.places.append(
                _NAMED_POSITIONS.get(position)
                or range(int(position), int(position) + 1)
            )
    return steps


def _compile_value_pattern(operator: str | None, value: str | None) -> re.Pattern:
    if operator is None:
        return re.compile(".*", re.DOTALL)
    value = value[1:-1] if value[0] in "\"'" else value
    never_matches = (not value and operator not in ("=", "|=")) or (
        operator == "~=" and re.search(r"(?a)\s", value)
    )
    return re.compile(
        "(?!)" if never_matches else _OPERATORS[operator].format(re.escape(value)),
        re.ASCII | re.DOTALL,
    )
