"""Detect and redact passwords, keys and tokens in documents, using only Spark SQL expressions.

Each rule's pattern runs only on the candidate documents selected by the trigram index, so additional rules are cheap.
A rule with no required trigram, such as one matching a run of hex digits, runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderbarn.functions.text import literal
from orderbarn.llm.corpus import DOCUMENT_KEY, PACKED_TEXT, pack, unpack
from orderbarn.llm.spans import find_spans, replace_spans
from orderbarn.llm.trigrams import MATCH_ALL, build_index, derive_query, find_candidates
from orderbarn.operators.frames import broadcast_if_small, compute_once
from orderbarn.sources.files import stage


@dataclass(frozen=True)
class SecretRule:
    """A match of ``pattern`` is a secret of this ``kind`` if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def spans(self, text: str) -> str:
        group_expr = (
            f"regexp_extract(span.value, {literal(self.pattern)}, {self.group})"
            if self.group
            else "span.value"
        )
        return find_spans(
            text, self.pattern, self.kind, f"length({group_expr}) >= {self.min_length}"
        )


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Credentials that can be identified by their documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer_token", "(?i)authorization: *bearer +[A-Za-z0-9._~+/=-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)
RULES = GENERIC_RULES + FORMAT_RULES
MASK = "[SECRET]"


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``spans`` to documents with ``doc_id`` and ``text``, sorted by start offset and then by order in ``rules``.

    Each rule finds leftmost, non-overlapping matches; spans of different rules may overlap. ``index`` is a precomputed
    ``trigrams.build_index`` of the same documents. Null and empty texts get no spans, and long texts are not truncated.
    Returns one row per input row, even if rows or ids are duplicated or null, so empty input gives empty output.
    An existing ``spans`` column is overwritten.
    """
    return unpack(_scan_for_secrets(docs, rules, index), spans="spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace the spans from ``find_secrets`` with ``[SECRET]``, preserving all rows, columns and texts without secrets."""
    redacted = replace_spans("body", "spans", literal(MASK))
    return unpack(
        _scan_for_secrets(docs, rules, index),
        text=f"IF(size(spans) = 0, doc.text, {redacted})",
    )


def prepare_scan(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None = None
) -> tuple[DataFrame, str]:
    """Return the packed documents with their ``key`` and candidate rules, and a SQL expression for the spans in ``body``."""
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each rule a kind of its own.")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := derive_query(rule.pattern)) != MATCH_ALL
    }
    packed = pack(docs, f"{DOCUMENT_KEY} AS key")
    if queries:
        candidates = stage(
            find_candidates(build_index(docs) if index is None else index, queries)
        )
        packed = packed.join(broadcast_if_small(candidates), "key", "left")

    def build_rule_expr(rule: SecretRule) -> str:
        is_candidate = (
            f"array_contains(names, {literal(rule.kind)})"
            if rule.kind in queries
            else "true"
        )
        return f"IF({is_candidate}, {rule.spans('body')}, array())"

    indexed_spans = f"transform({' || '.join(map(build_rule_expr, rules))}, (span, number) -> struct(span.start, number, span))"
    return packed, f"sort_array({indexed_spans}).span"


def _scan_for_secrets(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    packed, spans_expr = prepare_scan(docs, rules, index)
    return compute_once(
        packed.selectExpr("*", f"{PACKED_TEXT} AS body"), spans=spans_expr
    )
