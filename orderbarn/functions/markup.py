"""SQL expressions that extract HTML scripts, links and attributes in the JVM, following browser tokenisation rules.

The patterns skip whole comments, tags and raw-text elements, so markup quoted inside one of them is never
matched as an element. All quantifiers are possessive, which keeps matching linear in time and constant in
stack depth on pages of any length.
"""

from html import unescape
from html.entities import html5

from orderbarn.functions.arrays import bind, prefix_scan
from orderbarn.functions.text import literal

# Elements whose content is plain text up to their end tag.
RAW_TEXT_ELEMENTS = (
    "script",
    "style",
    "title",
    "textarea",
    "xmp",
    "iframe",
    "noembed",
    "noframes",
    "noscript",
)

NAME_END = r"(?=[\s/>])"
# Matches from the end of a tag name up to its '>'. Quotes escape a '>' only in an attribute value.
TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
# A comment, a doctype, or a malformed tag that browsers parse as a comment.
COMMENT = r"<!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)|<(?:[!?]|/(?![a-z]))[^>]*+>?"
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?"""

# Numeric references and legacy named references may omit the semicolon.
_CHARACTER_REFERENCE = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]++(?:;|(?!=)))"
# All HTML5 named entities and their characters, packed into one lookup string.
_NAMED_ENTITIES = literal(
    "".join(f"\x01{name}={characters}" for name, characters in html5.items())
)
# Browsers decode numeric references to these control characters as Windows-1252.
_WINDOWS_1252 = literal("".join(unescape(f"&#{code};") for code in range(0x80, 0xA0)))


def raw_text_pattern(tag_name: str) -> str:
    """Build a regex for the content of a raw-text element, up to its end tag or the end of the page."""
    return rf"(?:[^<]++|<(?!/{tag_name}{NAME_END}))*+"


def _next_element_pattern(tag_name: str) -> str:
    """Build a regex that skips to the next ``tag_name`` element and captures the rest of its tag and any raw text.

    Template start and end tags are also captured, in full. Inside SVG, a tag that ends in "/>" is self-closing.
    """
    raw = "|".join(
        f"<{raw_tag}{NAME_END}{TAG_REST}>{raw_text_pattern(raw_tag)}"
        for raw_tag in RAW_TEXT_ELEMENTS
    )
    token = rf"{COMMENT}|{raw}|</?[a-z][^\s/>]*+{TAG_REST}>?|<"
    svg_token = rf"[^<]++|(?!<(?:/svg|/template|{tag_name}){NAME_END})(?:<\w{TAG_REST}(?<=/)>|{token})"
    svg_element = rf"<svg{NAME_END}{TAG_REST}(?<!/)>(?:{svg_token})*+"
    skipped = rf"(?:[^<]++|(?!<(?:/?template|{tag_name}){NAME_END})(?:{svg_element}|{token}))*+"
    content = raw_text_pattern(tag_name) if tag_name in RAW_TEXT_ELEMENTS else ""
    return rf"(?i)\G{skipped}(?:<{tag_name}{NAME_END})?+(</?template{TAG_REST}>|{TAG_REST}>{content})"


def elements(html: str, tag_name: str) -> str:
    """Extract an array of a page's ``tag_name`` elements in document order, for use with ``attributes`` and ``body``.

    Template content is excluded. An element is outside all templates if the running count of template start tags
    minus end tags is at its minimum so far, which also ignores unmatched end tags.
    """
    deltas = "transform(tags, tag -> CASE WHEN startswith(tag, '</') THEN -1 ELSE int(startswith(tag, '<')) END)"
    outside = "filter(tags, (tag, turn) -> NOT startswith(tag, '<') AND counts[turn] = least(lowest[turn], 0))"
    filtered = bind(
        "counts",
        prefix_scan(deltas, "{} + {}"),
        bind("lowest", prefix_scan("counts", "least({}, {})"), outside),
    )
    matches = f"regexp_extract_all(coalesce({html}, ''), {literal(_next_element_pattern(tag_name))}, 1)"
    return bind(
        "tags",
        matches,
        f"IF(exists(tags, tag -> startswith(tag, '<')), {filtered}, tags)",
    )


def body(element: str) -> str:
    """Extract the source text inside a raw-text element."""
    return f"regexp_extract({element}, {literal(rf'(?s)\A{TAG_REST}>(.*)')}, 1)"


def attributes(element: str, *names: str) -> str:
    """Extract an array of decoded attribute values: '' for an attribute without a value, null for a missing one."""
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""

    def extract_raw_value(name: str) -> str:
        name_pattern = rf"{name}(?=[\s/>=])"
        pattern = rf"(?i)\A(?:[\s/]++|(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}(?:\s*+=\s*+{value_pattern})?"
        return f"get(regexp_extract_all({element}, {literal(pattern)}, 1), 0)"

    return f"transform(array({', '.join(map(extract_raw_value, names))}), encoded -> {decode_entities('encoded')})"


def decode_entities(text: str) -> str:
    """Decode the character references in an attribute value. ``&quot;``, by far the most common, is replaced first."""
    named_char = f"substring_index(substring_index({_NAMED_ENTITIES}, '\\u0001' || reference || '=', -1), '\\u0001', 1)"
    digits = "regexp_extract(reference, '#[xX]?0*([^;]+)', 1)"
    code_point = f"IF(length({digits}) > 7, 0, int(conv({digits}, IF(reference ILIKE '#x%', 16, 10), 10)))"
    numeric_char = f"""CASE
        WHEN code = 0 OR code > {0x10FFFF} OR (code >= {0xD800} AND code <= {0xDFFF}) THEN '\\uFFFD'
        WHEN code >= {0x80} AND code < {0xA0} THEN substring({_WINDOWS_1252}, code - {0x7F}, 1)
        ELSE decode(unhex('0000FEFF' || lpad(hex(code), 8, '0')), 'UTF-32')
    END"""
    replacement = f"IF(startswith(reference, '#'), {bind('code', code_point, numeric_char)}, {named_char})"
    replaced = bind(
        "meaning",
        replacement,
        "IF(meaning = '', piece, meaning || substring(piece, length(reference) + 2))",
    )
    decoded = bind(
        "reference",
        f"regexp_extract(piece, {literal(_CHARACTER_REFERENCE)}, 1)",
        replaced,
    )
    segments = f"""split(replace({text}, '&quot;', '"'), '(?=&)')"""
    return f"IF(contains({text}, '&'), array_join(transform({segments}, piece -> {decoded}), ''), {text})"
