"""Detect and redact personal data (PII) and the terms that disclose it, using only Spark SQL expressions.

Regular expressions detect the protected entities: e-mail addresses, IP addresses, card numbers and phone numbers.
Masking these is not enough if a nearby surname or staff number identifies the same person. ``disclosure`` finds such
terms, and each is generalised to its nearest non-disclosing ancestor concept, or removed if there is none.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions.arrays import bind, prefix_scan
from orderbarn.functions.text import literal, literals
from orderbarn.llm import secrets
from orderbarn.llm.corpus import DOCUMENT_KEY, PACKED_TEXT, TEXT, pack, unpack
from orderbarn.llm.disclosure import (
    Disclosures,
    Evidence,
    disclosing_terms,
    sieve,
    sketch,
)
from orderbarn.llm.spans import find_spans, replace_spans
from orderbarn.operators.frames import (
    aggregate,
    broadcast_if_small,
    compute_once,
    join_aggregate,
)
from orderbarn.sources.files import ScratchDir, stage

# Generalisation taxonomy: maps each concept to its child terms and concepts.
CONCEPTS = {
    "[CITY]": "berlin hamburg kyoto london lyon madrid munich osaka paris sapporo seville tokyo".split(),
    "[COUNTRY]": "england france germany italy japan spain".split(),
    "[PLACE]": ["[CITY]", "[COUNTRY]"],
    "[INFECTION]": "hepatitis hiv malaria syphilis tuberculosis".split(),
    "[ILLNESS]": "[INFECTION] asthma cancer dementia depression diabetes epilepsy leukemia schizophrenia".split(),
    "[MEDIC]": "cardiologist dentist midwife nurse oncologist psychiatrist surgeon".split(),
    "[OCCUPATION]": "[MEDIC] accountant beekeeper farmer judge lawyer mayor pilot priest teacher".split(),
}
REDACTION_PLACEHOLDER = "[REMOVED]"

_LETTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_LETTER}+"
_UP_TO_TERM_END = f"[^{_LETTER[1:-1]}]*+(?:{_LETTER}++|\\z)"
_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"

# Maps each entity kind to (prefilter, regex, match validator). The possessive quantifiers and lookbehinds do not
# change the matches; they prevent quadratic runtime and stack overflows on long runs of letters or digits.
PATTERNS = {
    "email": (
        "contains(body, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        "has_digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(span.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": (
        "has_digit",
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS}) >= 13 AND length({_DIGITS}) <= 19 AND luhn_check({_DIGITS})",
    ),
    "phone": (
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) >= 9 AND length({_DIGITS}) <= 15",
    ),
}


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings that control what is redacted and how strictly.

    ``alpha``: at 1, a term discloses an entity only if it never occurs without it; larger values mask more terms.
    ``protected``: case-insensitive words or phrases to detect as ``protected`` entities, in addition to ``PATTERNS``.
    ``concepts``: the generalisation taxonomy, in the same format as ``CONCEPTS``.
    ``evidence``: the evidence required to associate a term with an entity.
    """

    alpha: float = 1.25
    protected: Sequence[str] = ()
    concepts: Mapping[str, Sequence[str]] = field(default_factory=CONCEPTS.copy)
    evidence: Evidence = Evidence()

    @property
    def ancestors(self) -> dict[str, list[str]]:
        """The ancestor concepts of each term, nearest first."""
        parents = {
            child: concept
            for concept, children in self.concepts.items()
            for child in children
        }

        def get_ancestors(term: str) -> list[str]:
            return (
                [parents[term], *get_ancestors(parents[term])]
                if term in parents
                else []
            )

        return {term: get_ancestors(term) for term in parents}


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add a ``spans`` column of detected personal data to documents with ``doc_id`` and ``text``.

    Entities come first, ordered by kind and start offset, followed by disclosing terms, whose kind is ``term``. Each
    span includes its ``replacement``. Every occurrence of a disclosing term is marked, even in documents without an
    entity. Null and empty texts get no spans, and texts are scanned in full regardless of length. Every input row
    counts as a document and produces one output row, even if rows or ids are duplicated or null. Empty input produces
    empty output. An existing ``spans`` column is overwritten.
    """
    return unpack(
        _annotate_personal_data(docs, pack(docs, f"{DOCUMENT_KEY} AS key"), policy),
        spans="spans",
    )


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    secret_rules: Sequence[secrets.SecretRule] = (),
) -> DataFrame:
    """Redact the spans detected by ``find_personal_data``, preserving all rows, columns and unmatched text.

    Matches of ``secret_rules`` are also redacted. Both detectors run on the original text, so masking one match cannot
    break up a match from the other.
    """
    packed = pack(docs, f"{DOCUMENT_KEY} AS key")
    spans_expr = "spans"
    if secret_rules:
        packed, secret_spans_expr = secrets.prepare_scan(docs, secret_rules)
        spans_expr = f"spans || transform({secret_spans_expr}, span -> {_with_replacement(literal(secrets.MASK))})"
    redacted_expr = f"IF(size(masks) = 0, doc.text, {replace_spans('body', 'masks', 'span.replacement')})"
    return unpack(
        _annotate_personal_data(docs, packed, policy),
        text=bind("masks", spans_expr, redacted_expr),
    )


def _annotate_personal_data(
    docs: DataFrame, packed: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Add entity and term spans. Texts are scanned for terms map-side; only those with a hit are joined to their hits."""

    def with_spans(df: DataFrame, spans_expr: str) -> DataFrame:
        return compute_once(
            df.selectExpr("*", f"{PACKED_TEXT} AS body"), spans=spans_expr
        )

    with ScratchDir(docs.sparkSession) as scratch:
        hits = stage(
            _find_term_hits(docs, _find_disclosing_terms(docs, policy, scratch), policy)
        )
    entities_expr = _entity_spans(policy)
    hit_keys = broadcast_if_small(hits.select("key"))
    docs_with_hits = join_aggregate(
        packed.join(hit_keys, "key", "left_semi"), hits, ["key"]
    )
    annotated = with_spans(
        docs_with_hits,
        bind(
            "entities",
            entities_expr,
            f"entities || {_exclude_entity_overlaps(_term_spans())}",
        ),
    )
    return annotated.drop("hits").unionByName(
        with_spans(packed.join(hit_keys, "key", "left_anti"), entities_expr)
    )


def _entity_spans(policy: RedactionPolicy) -> str:
    patterns = dict(PATTERNS)
    if phrases := "|".join(
        map(re.escape, sorted(filter(None, policy.protected), key=len, reverse=True))
    ):
        patterns["protected"] = (
            "true",
            f"(?iu)(?<!{_LETTER})(?:{phrases})(?!{_LETTER})",
            "true",
        )
    spans_expr = " || ".join(
        f"IF({prefilter}, {find_spans('body', pattern, kind, validator)}, array())"
        for kind, (prefilter, pattern, validator) in patterns.items()
    )
    labelled_span_expr = _with_replacement("'[' || upper(span.kind) || ']'")
    return bind(
        "has_digit",
        "body RLIKE '[0-9]'",
        f"transform({spans_expr}, span -> {labelled_span_expr})",
    )


def _with_replacement(replacement_expr: str) -> str:
    fields = ", ".join(
        f"'{name}', span.{name}" for name in ("start", "end", "kind", "value")
    )
    return f"named_struct({fields}, 'replacement', {replacement_expr})"


def _extract_terms(text_expr: str, policy: RedactionPolicy) -> str:
    """Return a SQL expression for the distinct terms in a text and their ancestor concepts."""
    ancestors = policy.ancestors
    terms_expr = f"regexp_extract_all(lower({text_expr}), {literal(_TERM)}, 0)"
    if not ancestors:
        return f"array_distinct({terms_expr})"
    map_entries = ", ".join(
        f"{literal(term)}, array({literals(concepts)})"
        for term, concepts in ancestors.items()
    )
    taxonomy_terms_expr = f"array_intersect(terms, array({literals(ancestors)}))"
    concepts_expr = f"array_distinct(flatten(transform({taxonomy_terms_expr}, term -> map({map_entries})[term])))"
    return bind("terms", f"array_distinct({terms_expr})", f"terms || {concepts_expr}")


def _extract_passages(policy: RedactionPolicy) -> str:
    """Return a SQL expression that splits ``body`` at its entities into non-empty arrays of terms."""
    delimited_expr = replace_spans("replace(body, chr(0), ' ')", "entities", "chr(0)")
    segments_expr = f"split(lower({bind('entities', _entity_spans(policy), delimited_expr)}), chr(0))"
    return f"filter(transform({segments_expr}, part -> regexp_extract_all(part, {literal(_TERM)}, 0)), run -> size(run) > 0)"


def _find_disclosing_terms(
    docs: DataFrame, policy: RedactionPolicy, scratch: ScratchDir
) -> Disclosures:
    """Find the terms and concepts that disclose an entity, based on corpus-wide counts."""
    texts = docs.selectExpr("xxhash64(text) AS text_hash", f"{TEXT} AS body")
    entity_key_expr = f"span.kind || ':' || IF(span.kind IN ('card', 'phone'), {_DIGITS}, lower(span.value))"
    annotated = compute_once(
        texts,
        entities=f"array_distinct(transform({_entity_spans(policy)}, span -> xxhash64({entity_key_expr})))",
    )
    features = annotated.filter("size(entities) > 0").selectExpr(
        "text_hash",
        f"struct(entities, {_extract_terms('body', policy)} AS terms, {sketch('body')} AS sketch) AS found",
    )
    entity_docs = aggregate(
        features, ["text_hash"], "count(*) AS copies", "any_value(found) AS found"
    )
    entity_docs = scratch.stage(entity_docs.select("text_hash", "copies", "found.*"))
    all_terms = texts.selectExpr(
        "text_hash", f"explode({_extract_terms('body', policy)}) AS term"
    )

    def load_passages(text_hashes: DataFrame) -> DataFrame:
        return compute_once(
            sieve(texts, text_hashes, "text_hash"), passages=_extract_passages(policy)
        )

    return disclosing_terms(
        entity_docs,
        all_terms,
        load_passages,
        docs.count(),
        policy.alpha,
        policy.evidence,
        scratch,
    )


def _find_term_hits(
    docs: DataFrame, disclosures: Disclosures, policy: RedactionPolicy
) -> DataFrame:
    """Return ``hits`` per document ``key``: each occurrence of a disclosing term, with its word index in the text."""
    unsafe_concepts = {
        row.term
        for row in disclosures.terms.filter(
            F.col("term").isin(list(policy.concepts))
        ).collect()
    }
    safe_ancestors = {
        term: [concept for concept in ancestors if concept not in unsafe_concepts]
        for term, ancestors in policy.ancestors.items()
    }
    map_entries = literals(
        text
        for term, ancestors in safe_ancestors.items()
        if ancestors
        for text in (term, ancestors[0])
    )
    replacement_expr = (
        f"nvl(try_element_at(map({map_entries}), term), '{REDACTION_PLACEHOLDER}')"
        if map_entries
        else f"'{REDACTION_PLACEHOLDER}'"
    )

    indexed_words_expr = (
        f"posexplode(regexp_extract_all({TEXT}, {literal(_TERM)}, 0)) AS (number, word)"
    )
    keyed_docs = docs.selectExpr(
        f"{DOCUMENT_KEY} AS key", "xxhash64(text) AS text_hash", "text"
    )
    # Lowercasing a sigma depends on what follows it, so a word may yield a different term in isolation than in its text.
    words = sieve(
        keyed_docs, disclosures.texts, "text_hash", also="contains(text, 'Σ')"
    ).selectExpr("key", indexed_words_expr)
    matches = sieve(words.withColumn("term", F.lower("word")), disclosures.terms).join(
        disclosures.terms, "term"
    )
    hit_expr = f"struct(number, word, {replacement_expr} AS replacement)"
    return aggregate(matches, ["key"], f"sort_array(collect_set({hit_expr})) AS hits")


def _term_spans() -> str:
    """Return a SQL expression for the spans of ``hits``. End offsets are a prefix sum of the distances between hits."""
    start_index_expr = "nvl(get(hits, turn - 1).number + 1, 0)"
    segment_length_expr = f"length(array_join(slice(steps, {start_index_expr} + 1, hit.number + 1 - {start_index_expr}), ''))"
    end_offsets_expr = prefix_scan(
        f"transform(hits, (hit, turn) -> {segment_length_expr})", "{} + {}"
    )
    fields = "'start', stop - length(hit.word), 'end', stop, 'kind', 'term', 'value', hit.word"
    spans_expr = f"zip_with(hits, {end_offsets_expr}, (hit, stop) -> named_struct({fields}, 'replacement', hit.replacement))"
    return bind(
        "steps", f"regexp_extract_all(body, {literal(_UP_TO_TERM_END)}, 0)", spans_expr
    )


def _exclude_entity_overlaps(term_spans_expr: str) -> str:
    """Return a SQL expression for the term spans that do not start inside any of the row's ``entities``."""
    tagged_span_expr = (
        "named_struct('start', span.start, 'is_term', span.kind = 'term', 'span', span)"
    )
    running_max_end_expr = prefix_scan(
        "transform(marks, mark -> IF(mark.is_term, 0, mark.span.end))",
        "greatest({}, {})",
    )
    filtered_spans_expr = "filter(marks, (mark, turn) -> mark.is_term AND mark.start >= reached[turn]).span"
    sorted_spans_expr = f"sort_array(transform(entities || {term_spans_expr}, span -> {tagged_span_expr}))"
    return bind(
        "marks",
        sorted_spans_expr,
        bind("reached", running_max_end_expr, filtered_spans_expr),
    )
