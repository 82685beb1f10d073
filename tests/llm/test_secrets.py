"""Tests for secret scanning. All passwords, keys and tokens are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderbarn.llm import queries
from orderbarn.llm.secrets import (
    GENERIC_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from orderbarn.llm.trigrams import MATCH_ALL, Query, build_index, derive_query
from orderbarn.sources.files import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_concatenations,
    collect_spans,
)
from tests.support import collect_by_key, rows, table_rows

REFERENCE_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_full_scan(spark):
    parts = [
        *"=: \"'🍅İ\n",
        "PassWord",
        "passwd=",
        "secret:",
        "token",
        "to\u212aen=",
        "API_KEY = ",
        "apikey",
        "AKIA",
    ]
    parts += ["ABC123", "0123456789abcdef", "short"]
    block_boundary_texts = [
        " " * (65_536 - offset) + "token=12345678" for offset in range(6)
    ]
    texts = [
        *random_concatenations(random.Random(2), parts, 3000, 12),
        *block_boundary_texts,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_key(
        find_secrets(documents(spark, texts), GENERIC_RULES), "doc_id", "spans"
    )
    expected = dict(enumerate(map(plain_spans, texts)))
    assert collect_spans(actual) == expected
    assert {kind for spans in expected.values() for kind, *_ in spans} == set(
        REFERENCE_DETECTORS
    )


def test_known_formats_are_redacted(spark):
    texts = [
        "see ghp_" + "x" * 36,
        "-----BEGIN PRIVATE KEY-----\nmade up\n-----END PRIVATE KEY-----.",
    ]
    assert collect_by_key(
        redact_secrets(documents(spark, [*texts, "db://me:pw@host", None])),
        "doc_id",
        "text",
    ) == {
        0: "see [SECRET]",
        1: "[SECRET].",
        2: "db[SECRET]host",
        3: None,
    }


def test_verifies_only_saved_index_candidates_unless_rule_has_no_trigram(spark):
    docs = documents(spark, ["Key1 77", "key2 88"])
    index = stage(build_index(docs.filter("doc_id = 0")))
    assert sorted(rows(index, "trigram")) == [
        (" 77",),
        ("1 7",),
        ("ey1",),
        ("key",),
        ("y1 ",),
    ]
    result = find_secrets(
        docs, [SecretRule("key", r"(?i)key\d"), SecretRule("pin", r"\d\d")], index
    )
    assert collect_by_key(result, "doc_id", "spans.value") == {
        0: ["Key1", "77"],
        1: ["88"],
    }


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.operator == "AND" else any)(
        matches_query(operand, text) for operand in query.operands
    )


@pytest.mark.parametrize(
    "pattern",
    ["[a-f]{9}", "ab", "abc|d", "(?:abc)*", "a.c", r"\p{L}abc", "[a[b]]cd", "[^a]bc"],
)
def test_patterns_without_a_mandatory_trigram(pattern):
    assert derive_query(pattern) == MATCH_ALL


def test_all_rules_except_hex_have_a_trigram_query():
    assert [rule.kind for rule in RULES if derive_query(rule.pattern) == MATCH_ALL] == [
        "hex"
    ]
    query = derive_query("ab[cd]e+(?:fgh|ijk)")
    assert [
        matches_query(query, text) for text in ("ABD fgh", "abc ijk", "abc", "fgh")
    ] == [True, True, False, False]


COMBINATIONS = st.sampled_from(
    ["{}{}", "(?:{}|{})", "({})?{}", "(?:{})+{}", "{}(?:{})*"]
)
PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "cab", "abca", "[ab]", "[^a]", "."]),
    lambda inner: st.builds(str.format, COMBINATIONS, inner, inner),
    max_leaves=6,
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        derive_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcB")),
    )


def test_report_matches_reference_on_full_table(spark, folder):
    expected = {}
    for row in table_rows(folder, "documents"):
        spans = plain_spans(row["text"])
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        expected[row["doc_id"]] = (
            *counts,
            sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )
    assert collect_by_key(queries.secret_spans(spark, folder)) == expected
