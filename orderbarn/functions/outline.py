"""Flatten an HTML page's tree into an array of elements that Spark expressions can query.

Element nesting depends on implied end tags, and resolving those requires a stack, so this one step runs in
Python on Arrow batches. Row and field selection is left to Spark.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderbarn.functions.css import Step, parse_selector
from orderbarn.functions.markup import (
    COMMENT,
    RAW_TEXT_ELEMENTS,
    TAG_REST,
    raw_text_pattern,
)
from orderbarn.functions.text import WHITE_SPACE

# Matches a run of text and the tag or comment that follows it.
_TOKEN = re.compile(
    rf"((?:[^<]++|<(?![a-z/!?]))*+)(?:<(/?)([a-z][^\s/>]*+)({TAG_REST})(>?)|{COMMENT})?",
    re.IGNORECASE | re.ASCII,
)
_RAW_TEXT_PATTERNS = {
    name: re.compile(raw_text_pattern(name), re.IGNORECASE | re.ASCII)
    for name in RAW_TEXT_ELEMENTS
}
_ATTRIBUTE = re.compile(
    r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_SPACES = re.compile(r"[ \t\n\f\r]+")

# Element categories from the HTML standard's tree construction rules.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FORMATTING_ELEMENTS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN_ELEMENTS = ("svg", "math")
_SCOPES = frozenset("caption html object table td template th".split())
_BLOCKS = _HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_TABLE_PARENTS = {
    **dict.fromkeys(("td", "th"), ("tr",)),
    "tr": ("tbody", "thead", "tfoot"),
    "col": ("colgroup",),
    **dict.fromkeys(("tbody", "thead", "tfoot", "caption", "colgroup"), ("table",)),
}
_TABLE_CONTAINERS = frozenset("table tbody thead tfoot tr".split())
_TABLE_SCOPES = frozenset(("table", "template"))
_STRUCTURAL_ELEMENTS = _BLOCKS | _SCOPES
_ITEM_SCOPES = _STRUCTURAL_ELEMENTS - {"address", "div", "p"}
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": (("li",), _ITEM_SCOPES),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), _ITEM_SCOPES)),
    **{tag: ((tag,), _STRUCTURAL_ELEMENTS) for tag in ("a", "button", "option")},
    "body": (("head",), _SCOPES),
    "table": (("table",), _SCOPES),
}
# These tags can be list rows even without a class or attribute, in which case the tag name is their selector.
_BARE_ROW_TAGS = ("tr", "li")

_ELEMENT_ARROW_TYPE = pa.struct(
    {
        "selectors": pa.list_(pa.string()),
        "descendants": pa.int32(),
        "text": pa.string(),
        "order_id": pa.string(),
    }
)
_OUTLINE_SCHEMA = "array<struct<selectors: array<string>, descendants: int, text: string, order_id: string>>"
# None means all selectors.
Selectors = frozenset[str] | None
_NO_STEPS: frozenset[Step] = frozenset()


class _StartTag:
    """A parsed start tag, with its class and attribute ``selectors`` and the selector ``steps`` it matches."""

    def __init__(self, name: str, attribute_text: str, steps: Sequence[Step]):
        attributes = {
            key.lower(): unescape("".join(value))
            for key, *value in reversed(_ATTRIBUTE.findall(attribute_text))
        }
        self.name = name.lower()
        self.steps = [step for step in steps if step.fits_tag(self.name, attributes)]
        classes = filter(None, _SPACES.split(attributes.pop("class", "")))
        self.selectors = [f".{key}" for key in classes] + [
            f"[{key}]" for key in attributes
        ]
        if not self.selectors and self.name in _BARE_ROW_TAGS:
            self.selectors = [self.name]
        self.closes_itself = attribute_text.endswith("/")
        self.is_hidden_input = (
            self.name == "input" and attributes.get("type", "").lower() == "hidden"
        )
        self.order_id = attributes.get("data-order-id")


class _StartTagCache(dict):
    """Cache of start tags keyed by name and attribute text. Pages repeat the same few tags, so each is parsed once."""

    def __init__(self, steps: Sequence[Step]):
        self.steps = steps

    def __missing__(self, source: tuple[str, str]) -> _StartTag:
        return self.setdefault(source, _StartTag(*source, self.steps))


class _HtmlTree:
    """A page's parse tree. Each node is either a text string or a (start tag, child nodes) pair."""

    def __init__(self, html: str, tag_cache: _StartTagCache):
        self.tags, self.top = tag_cache, []
        # Stack of open elements, as (name, children, start tag).
        self.open = [("html", self.top, None)]
        position = 0
        while position < len(html):
            token = _TOKEN.match(html, position)
            (text, slash, name, attribute_text, closing_bracket), position = (
                token.groups(),
                token.end(),
            )
            if text:
                self._add(unescape(text), may_stay_in_table=text.isspace())
            if slash:
                self._end(name.lower())
            elif (
                closing_bracket
                and (tag := tag_cache[name, attribute_text]).name
                not in _RAW_TEXT_PATTERNS
            ):
                self._start(tag)
            elif closing_bracket:
                self._add((tag, []), may_stay_in_table=True)
                if not (self._is_foreign() and tag.closes_itself):
                    position = _RAW_TEXT_PATTERNS[tag.name].match(html, position).end()

    def _is_foreign(self) -> bool:
        """Check whether the parser is inside SVG or MathML, where a tag that ends in "/>" is self-closing."""
        return bool(self._find(_FOREIGN_ELEMENTS, _STRUCTURAL_ELEMENTS))

    def _find(self, names: Collection[str], boundaries: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``names``, or 0 if there is none within ``boundaries``."""
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name in names:
                return depth
            if name in boundaries:
                break
        return 0

    def _close(self, names: Collection[str], boundaries: Collection[str]) -> None:
        if depth := self._find(names, boundaries):
            del self.open[depth:]

    def _add(self, node: object, may_stay_in_table: bool) -> None:
        name, children, _ = self.open[-1]
        if name in _TABLE_CONTAINERS and not may_stay_in_table:
            # Foster parenting: browsers move content found between table cells to just before the table.
            self.open[self._find(("table",), ()) - 1][1].insert(-1, node)
        else:
            children.append(node)

    def _start(self, tag: _StartTag) -> None:
        name = tag.name
        if parents := _TABLE_PARENTS.get(name):
            if depth := self._find(parents, _TABLE_SCOPES):
                del self.open[depth + 1 :]
            elif self._find(("table",), _TABLE_SCOPES):
                self._start(self.tags[parents[0], ""])
            else:
                return
        if name in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[name])
        if name in _BLOCKS:
            self._close(_FOREIGN_ELEMENTS, _STRUCTURAL_ELEMENTS)
            self._close(("p",), _STRUCTURAL_ELEMENTS)
            if name in _HEADINGS and self.open[-1][0] in _HEADINGS:
                self.open.pop()
        children: list = []
        is_inert = name == "template"
        self._add(
            (tag, [] if is_inert else children),
            is_inert or tag.is_hidden_input or bool(parents),
        )
        if name not in _VOID_ELEMENTS and not (
            tag.closes_itself and (name in _FOREIGN_ELEMENTS or self._is_foreign())
        ):
            self.open.append((name, children, tag))

    def _end(self, name: str) -> None:
        if name in ("body", "html"):
            return
        if self.open[-1][0] == name:
            self.open.pop()
        elif name == "table" or name in _TABLE_PARENTS:
            self._close((name,), _TABLE_SCOPES)
        elif name in _BLOCKS:
            self._close(
                _HEADINGS if name in _HEADINGS else (name,),
                _SCOPES | {"ol", "ul"} if name == "li" else _SCOPES,
            )
        elif name in _FORMATTING_ELEMENTS:
            self._end_formatting(name)
        else:
            self._close((name,), () if name == "template" else _STRUCTURAL_ELEMENTS)

    def _end_formatting(self, name: str) -> None:
        """Close a formatting element. Any block still open inside it is reparented and stays open.

        The block's existing content is wrapped in a clone of the element, and other formatting around the block stays
        open. Browsers keep the original even if it ends up empty; here an empty original that has selectors is
        removed, because it would shadow its clone.
        """
        if not (depth := self._find((name,), _SCOPES)):
            return
        (_, parent_children, formatting_tag), *nested = self.open[depth:]
        del self.open[depth:]
        original_children = parent_children
        siblings = self.open[-1][1]
        while nested and nested[-1][0] not in _BLOCKS:
            nested.pop()
        for nested_name, children, tag in nested:
            if nested_name in _BLOCKS:
                del parent_children[
                    next(
                        i
                        for i in reversed(range(len(parent_children)))
                        if parent_children[i][-1] is children
                    )
                ]
            if nested_name in _BLOCKS or nested_name in _FORMATTING_ELEMENTS:
                content = [(formatting_tag, children)] if nested_name in _BLOCKS else []
                self._add((tag, content), may_stay_in_table=False)
                self.open.append((nested_name, content, tag))
            parent_children = children
        if (
            nested
            and formatting_tag.selectors
            and not original_children
            and len(siblings) > 1
            and siblings[-2][-1] is original_children
        ):
            del siblings[-2]


def _annotate_siblings(nodes: list, _: frozenset[Step]) -> Iterator[str | tuple]:
    """Yield sibling nodes, annotating each element with all simple selectors derived from its tag and position."""
    position = 0
    for node in nodes:
        if isinstance(node, str):
            yield node
            continue
        position = position + 1
        selectors = node[0].selectors
        if node[0].name == "td":
            is_last = node is next(
                sibling for sibling in reversed(nodes) if not isinstance(sibling, str)
            )
            edge_selectors = ["td:first-child"] * (position == 1) + [
                "td:last-child"
            ] * is_last
            selectors = [*selectors, f"td:nth-child({position})", *edge_selectors]
        yield *node, selectors, _NO_STEPS


def _match_siblings(nodes: list, expected: frozenset[Step]) -> Iterator[str | tuple]:
    """Yield sibling nodes, annotating each element with its fully matched selectors and its children's expected steps."""
    position, sibling_count = 0, 0
    inherited_steps = (
        frozenset(step for step in expected if step.combinator == " ")
        if expected
        else expected
    )
    for node in nodes:
        if isinstance(node, str):
            yield node
            continue
        position, selectors, child_steps, active_steps = (
            position + 1,
            [],
            inherited_steps,
            expected,
        )
        expected = (
            frozenset(step for step in active_steps if step.combinator != "+")
            if active_steps
            else active_steps
        )
        for step in node[0].steps:
            sibling_count = sibling_count or sum(
                not isinstance(sibling, str) for sibling in nodes
            )
            if (step.combinator and step not in active_steps) or not step.fits_place(
                position, sibling_count
            ):
                continue
            if step.following is None:
                selectors.append(step.selector)
            elif step.following.combinator in " >":
                child_steps |= {step.following}
            else:
                expected |= {step.following}
        yield *node, selectors, child_steps


def _flatten(
    root_nodes: list, matcher: Callable[..., Iterator], with_text: Selectors
) -> list[tuple]:
    """Return the matching elements in document order. Uses an explicit stack to support any nesting depth."""
    elements, texts, last_visible_index = [], [], -1
    stack = [(matcher(root_nodes, _NO_STEPS), None)]
    while stack:
        for node in stack[-1][0]:
            if isinstance(node, str):
                last_visible_index = (
                    len(texts) if node.strip(WHITE_SPACE) else last_visible_index
                )
                texts.append(node)
                continue
            (tag, children, selectors, expected), match_info = node, None
            if selectors:
                match_info = (len(elements), len(texts), selectors, tag.order_id)
                elements.append(None)
            stack.append((matcher(children, expected), match_info))
            break
        else:
            if match_info := stack.pop()[1]:
                index, text_start, selectors, order_id = match_info
                text = "" if last_visible_index < text_start else None
                if text is None and (
                    with_text is None or not with_text.isdisjoint(selectors)
                ):
                    text = _SPACES.sub(" ", "".join(texts[text_start:])).strip(
                        WHITE_SPACE
                    )
                elements[index] = (selectors, len(elements) - index - 1, text, order_id)
    return elements


def extract_page_elements(
    pages: Iterable[str | None],
    target_selectors: Selectors = None,
    with_text: Selectors = None,
) -> list[list]:
    """Compute the ``outline`` values for a batch of pages."""
    tag_cache = _StartTagCache(
        [
            step
            for selector in sorted(target_selectors or ())
            for step in parse_selector(selector)
        ]
    )
    matcher = _annotate_siblings if target_selectors is None else _match_siblings
    return [
        _flatten(_HtmlTree(html or "", tag_cache).top, matcher, with_text)
        for html in pages
    ]


def outline(
    html: Column, target_selectors: Selectors = None, with_text: Selectors = None
) -> Column:
    """Return the elements that match any of ``target_selectors`` (default: any simple selector), in document order.

    Each element has the ``selectors`` it matches (``.class``, ``[attribute]``, ``td:nth-child(2)``, ...), its
    data-order-id attribute as ``order_id``, and the number of matching ``descendants``, which directly follow it in
    the array. ``text`` is the visible text for elements that match any of ``with_text`` (default: all); for the
    others it is '' if blank and null otherwise. Raises ValueError immediately if ``css`` cannot parse a target selector.
    """
    for selector in target_selectors or ():
        parse_selector(selector)

    @F.arrow_udf(_OUTLINE_SCHEMA)
    def page_outline(pages: pa.Array) -> pa.Array:
        return pa.array(
            extract_page_elements(pages.to_pylist(), target_selectors, with_text),
            pa.list_(_ELEMENT_ARROW_TYPE),
        )

    return page_outline(html)
