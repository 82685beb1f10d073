"""Fallback searches of detail pages that the regular run skips: Next.js page props and order headers in script code."""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions import json_values
from orderbarn.functions.text import first_group
from orderbarn.operators.frames import aggregate, compute_once
from orderbarn.operators.scripts import (
    NEXT_DATA_EXPR,
    first_valid_json,
    to_script_regex,
    explode_scripts,
    with_scripts,
)
from orderbarn.schemas import ENVELOPE
from orderbarn.session import allow_duplicate_json_keys

# Patterns for the optional header search, in priority order.
HEADER_PATTERNS = (
    r'(\{[^{}]*"order_header"[^{}]*\{[^{}]*\})',
    r'(\{.*?"order_header"\s*:\s*\{.*?\})',
    r"""order_header["']?\s*:\s*(\{.+?\})(?=\s*[,}])""",
)
_HEADER_START = re.compile(r"""order_header["']?\s*:\s*(?=\{)""")
_JSON_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def unwrap_page_props(pages: DataFrame) -> DataFrame:
    """Extract each page's Next.js data, if any, unwrapping ``props.pageProps`` when it contains the order."""
    bodies = with_scripts(pages).selectExpr("page_id", f"{NEXT_DATA_EXPR} AS body")
    objects = compute_once(bodies, shape=json_values.parse_shape("body")).filter(
        json_values.is_object("shape")
    )
    has_order_exprs = (
        json_values.path_exists("shape", f".props.pageProps.{key}")
        for key in ("order", "order_header")
    )
    page_props = json_values.extract_raw_member(
        json_values.extract_raw_member("body", "props"), "pageProps"
    )
    flagged = objects.selectExpr("*", f"{' OR '.join(has_order_exprs)} AS unwrapped")
    documents = compute_once(flagged, document=f"IF(unwrapped, {page_props}, body)")
    top_keys = f"array_join(sort_array(array_distinct({json_values.members('document')}.key)), ',')"
    return documents.selectExpr(
        "page_id", "unwrapped", f"{top_keys} AS top_keys", "document"
    ).distinct()


def search_header_patterns(pages: DataFrame) -> DataFrame:
    """Return each page's first order header that one of ``HEADER_PATTERNS`` captures as valid JSON.

    The patterns stop at the first closing brace, so they miss headers with nested objects; see ``recover_headers``.
    """
    allow_duplicate_json_keys(pages.sparkSession)
    candidates = ", ".join(
        f"named_struct('pattern_no', {pattern_no}, 'json_text', {first_group('body', to_script_regex(pattern))})"
        for pattern_no, pattern in enumerate(HEADER_PATTERNS, start=1)
    )
    match_expr = first_valid_json(
        f"array({candidates})", "struct<pattern_no: int, json_text: string>"
    )
    matches = compute_once(_find_header_scripts(pages), hit=match_expr).filter(
        "hit IS NOT NULL"
    )
    return _select_first_per_page(matches, "hit.pattern_no, hit.json_text")


def recover_headers(pages: DataFrame) -> DataFrame:
    """Return the source text of each page's first order header that is a complete JSON object of any depth."""
    return _select_first_per_page(
        _extract_complete_headers(pages).filter("header_no = 0"), "json_text"
    )


def rescued_documents(pages: DataFrame) -> DataFrame:
    """Build a document feed of all candidates from the fallback searches, each with its ``method`` and ``rank``.

    'page_props' is the order inside the Next.js page props, or else the page props themselves; 'recovered_header' is
    a header found in script code.
    """
    explode_expr = f"posexplode(array_compact(array({json_values.extract_raw_member('document', 'order')}, document))) AS (place, raw)"
    props = (
        unwrap_page_props(pages).filter("unwrapped").selectExpr("page_id", explode_expr)
    )
    candidates = props.selectExpr(
        "page_id", "array(0, place) AS rank", "'page_props' AS method", "raw"
    ).union(
        _extract_complete_headers(pages).selectExpr(
            "page_id", "array(script_no, header_no)", "'recovered_header'", "json_text"
        )
    )
    envelopes = pages.select("page_id", *ENVELOPE).distinct()
    return (
        candidates.distinct()
        .join(envelopes, "page_id")
        .withColumnRenamed("page_id", "doc_id")
    )


def select_best_per_page(parsed: DataFrame) -> DataFrame:
    """Select one parsed ``rescued_documents`` row per page, preferring accepted, then readable, then lowest rank."""
    best_expr = f"min_by(struct({', '.join(parsed.columns)}), struct(NOT verdict <=> 'accepted', outcome != 'ok', rank))"
    return aggregate(parsed, ["doc_id"], f"{best_expr} AS best").select("best.*")


def _extract_complete_headers(pages: DataFrame) -> DataFrame:
    @F.arrow_udf("array<string>")
    def extract_headers(bodies: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(
            parse_constant=_reject_json_constant, parse_int=str
        ).raw_decode
        return pa.array(
            [list(_iter_headers(body, decode)) for body in bodies.to_pylist()],
            pa.list_(pa.string()),
        )

    return _find_header_scripts(pages).select(
        "*", F.posexplode(extract_headers("body")).alias("header_no", "json_text")
    )


def _find_header_scripts(pages: DataFrame) -> DataFrame:
    return explode_scripts(pages.filter("contains(html, 'order_header')")).filter(
        "contains(body, 'order_header')"
    )


def _select_first_per_page(matches: DataFrame, fields: str) -> DataFrame:
    return aggregate(
        matches, ["page_id"], f"min(struct(script_no, {fields})) AS first"
    ).select("page_id", "first.*")


def _iter_headers(
    body: str, decode: Callable[[str, int], tuple[object, int]]
) -> Iterator[str]:
    """Yield each valid header's text. Uses Python's decoder because Spark cannot report where a JSON value ends."""
    position, unclosed_positions = 0, set()
    while match := _HEADER_START.search(body, position):
        position = match.end()
        if position in unclosed_positions:
            continue
        bracket_stack: list[int] = []
        with suppress(ValueError):
            try:
                position = decode(body, position)[1]
            except RecursionError:
                position = _find_object_end(body, position, decode, bracket_stack)
            yield body[match.end() : position]
        # Objects left open by a parse error would hit it again; skipping them avoids quadratic time on nested headers.
        unclosed_positions.update(bracket_stack)


def _find_object_end(
    body: str,
    position: int,
    decode: Callable[[str, int], tuple[object, int]],
    bracket_stack: list[int],
) -> int:
    """Return the end offset of an object of any depth, or raise ValueError if it is invalid.

    ``bracket_stack`` is updated in place with the offsets of unclosed brackets.
    """

    def skip_whitespace(offset: int) -> int:
        return _JSON_WHITESPACE.match(body, offset).end()

    def expect_token(token: str, offset: int) -> int:
        if not body.startswith(token, offset):
            raise ValueError(f"{token} expected at {offset}")
        return skip_whitespace(offset + 1)

    while True:
        if is_first := body.startswith(("{", "["), position):
            bracket_stack.append(position)
        position = skip_whitespace(
            position + 1 if is_first else decode(body, position)[1]
        )
        while body.startswith(_CLOSING_BRACKETS[body[bracket_stack[-1]]], position):
            bracket_stack.pop()
            if not bracket_stack:
                return position + 1
            position = skip_whitespace(position + 1)
            is_first = False
        if not is_first:
            position = expect_token(",", position)
        if body[bracket_stack[-1]] == "{":
            expect_token('"', position)
            position = expect_token(":", skip_whitespace(decode(body, position)[1]))


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
