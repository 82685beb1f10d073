"""An inverted trigram index, and the translation of regular expressions into Boolean queries against it.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries are lowercased, so one
index serves both case-sensitive and case-insensitive patterns. Queries may give false positives, but never false
negatives.
"""

import re
import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from re import _parser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions.text import literal
from orderbarn.llm.corpus import DOCUMENT_KEY, TEXT
from orderbarn.operators.frames import aggregate, compute_once

_BLOCK_BYTES = 1 << 16
# A subpattern that matches more exact strings than this is treated as a wildcard.
_MAX_EXACT_STRINGS = 16
_MAX_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """A Boolean ``operator`` (AND or OR) over trigrams and subqueries. An empty AND matches every text."""

    operator: str
    operands: frozenset["Query | str"]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {operand} if isinstance(operand, str) else operand.trigrams
                for operand in self.operands
            )
        )

    def holds_for(self, trigrams: str) -> str:
        """Render the query as a SQL predicate on an array of trigrams."""
        predicates = sorted(
            (
                f"array_contains({trigrams}, {literal(operand)})"
                if isinstance(operand, str)
                else operand.holds_for(trigrams)
            )
            for operand in self.operands
        )
        return f"({f' {self.operator} '.join(predicates) or 'true'})"


MATCH_ALL = Query("AND", frozenset())


def build_index(docs: DataFrame) -> DataFrame:
    """Build postings from ``doc_id`` and ``text``: distinct rows of ASCII ``trigram`` and document ``key``.

    If written sorted by ``trigram``, the index can serve later rules without rescanning the texts. If it is not
    materialized, Spark pushes a query's trigram filter below the aggregation, so only those postings are built.
    """
    texts = compute_once(
        docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text"),
        bytes=f"binary(lower({TEXT}))",
    )
    offsets = f"sequence(1, length(bytes) - 2, {_BLOCK_BYTES})"
    overlapping_blocks = (
        f"transform({offsets}, start -> substring(bytes, start, {_BLOCK_BYTES + 2}))"
    )
    blocks = texts.filter("length(bytes) >= 3").selectExpr(
        "key", f"explode({overlapping_blocks}) AS block"
    )
    positions = blocks.selectExpr(
        "*", "explode(sequence(1, length(block) - 2)) AS start"
    )
    postings = positions.selectExpr(
        "string(substring(block, start, 3)) AS trigram", "key"
    )
    return postings.distinct()


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Query the postings, returning each matching document ``key`` with the ``names`` of the queries it satisfies."""
    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    hits = aggregate(
        index.filter(F.col("trigram").isin(query_trigrams)),
        ["key"],
        "collect_set(trigram) AS trigrams",
    )
    names = ", ".join(
        f"IF({query.holds_for('trigrams')}, {literal(name)}, NULL)"
        for name, query in queries.items()
    )
    return hits.selectExpr("key", f"array_compact(array({names})) AS names").filter(
        "size(names) > 0"
    )


def derive_query(pattern: str) -> Query:
    """Derive the query that a text must satisfy to match ``pattern``, or ``MATCH_ALL`` if no trigram is required.

    Spark uses Java regular expressions, but they are parsed here with Python's parser. Java-only syntax, such as nested
    character classes, also returns ``MATCH_ALL``.
    """
    try:
        with warnings.catch_warnings(action="error", category=FutureWarning):
            return _to_query(_analyze_sequence(_parser.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _analyze_sequence(items: _parser.SubPattern) -> set[str] | Query:
    """Return the exact strings that a sequence of pattern items matches if there are few, otherwise a query."""
    required, exact_strings = [], {""}
    for opcode, argument in items:
        part = _analyze_item(opcode.name, argument)
        if isinstance(part, Query):
            required, exact_strings = [*required, _to_query(exact_strings), part], {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, _to_query(exact_strings)], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        Query("AND", frozenset([*required, _to_query(exact_strings)]) - {MATCH_ALL})
        if required
        else exact_strings
    )


def _analyze_item(opcode: str, argument) -> set[str] | Query:
    match opcode, argument:
        case "LITERAL", code_point if " " <= chr(code_point) <= "~":
            return {chr(code_point).lower()}
        case "IN", members:
            return _analyze_char_class(members)
        case "SUBPATTERN", (*_, items):
            return _analyze_sequence(items)
        case "BRANCH", (_, branches):
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in branches]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            max_repeats,
            items,
        ):
            body = _analyze_sequence(items)
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([body, {""}])
            return _to_query(body) if min_repeats else MATCH_ALL
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
    return MATCH_ALL


def _analyze_char_class(members: list) -> set[str] | Query:
    if (_parser.LITERAL, ord("[")) in members:
        raise re.error("Java reads a bracket in a class as the start of another class")
    alternatives = [
        _analyze_item(opcode.name, argument) for opcode, argument in members
    ]
    return (
        _merge_alternatives(alternatives)
        if len(alternatives) <= _MAX_CLASS_SIZE
        else MATCH_ALL
    )


def _merge_alternatives(alternatives: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(part, set) for part in alternatives):
        return set().union(*alternatives)
    return _or_query(frozenset(map(_to_query, alternatives)))


def _to_query(part: set[str] | Query) -> Query:
    if isinstance(part, Query):
        return part
    trigram_sets = (
        frozenset(text[start : start + 3] for start in range(len(text) - 2))
        for text in part
    )
    return _or_query(frozenset(Query("AND", trigrams) for trigrams in trigram_sets))


def _or_query(queries: frozenset[Query]) -> Query:
    return MATCH_ALL if MATCH_ALL in queries else Query("OR", queries)
