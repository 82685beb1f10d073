"""SQL string literals and Unicode-aware text cleaning."""

from collections.abc import Iterable, Mapping

# Every code point with the Unicode property White_Space.
WHITE_SPACE = "".join(
    map(
        chr,
        [
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. ``${`` is also escaped to prevent Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def literals(texts: Iterable[str]) -> str:
    """Build a comma-separated list of string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, texts))


def map_code_to_name(code: str, names_by_code: Mapping[str, str]) -> str:
    """Look up the name for a code. Unknown codes pass through unchanged."""
    pairs = literals(text for pair in names_by_code.items() for text in pair)
    return f"coalesce(try_element_at(map({pairs}), {code}), {code})"


def first_group(text: str, pattern: str) -> str:
    """Extract the first capture group of the first match, or null if it is empty or there is no match."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, 1), '')"


def trim_white_space(text: str) -> str:
    """Trim Unicode whitespace, such as the ideographic space, from both ends."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def nfkc(text: str) -> str:
    """Apply Unicode NFKC normalisation, which folds full-width forms. Runs in the JVM using Spark's bundled ICU."""
    return f"IF({text} IS NULL, NULL, reflect('com.ibm.icu.text.Normalizer', 'compose', {text}, true))"
