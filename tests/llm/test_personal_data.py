"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import ceil, isqrt, log, sqrt
from statistics import median

import pytest
import regex
from xxhash import xxh64_digest

from orderbarn.llm import queries, secrets
from orderbarn.llm.personal_data import RedactionPolicy, find_personal_data, sanitise
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_concatenations,
    collect_spans,
    random_prose,
)
from tests.support import collect_by_key, rows, table_rows


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    checksum = sum(
        sum(divmod(digit << position % 2, 10))
        for position, digit in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and checksum % 10 == 0


TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def plain_passages(text: str) -> list[list[str]]:
    passages, offset = [], 0
    for start, end in [
        *sorted(span[1:] for span in plain_spans(text)),
        (len(text), len(text)),
    ]:
        passages.append(regex.findall(TERM_PATTERN, text[offset:start].lower()))
        offset = max(offset, end)
    return list(filter(None, passages))


def reference_position_log_odds(texts: list[str]) -> dict[str, float]:
    """Return the log odds that each term is concentrated at the start or the end of its passages."""
    start_log_odds = Counter()
    end_log_odds = Counter()
    for passages in map(plain_passages, texts):
        uniform_prob = 1 / max(sum(map(len, passages)), 1)
        for passage in passages:
            for log_odds, words in (start_log_odds, passage), (
                end_log_odds,
                passage[::-1],
            ):
                for distance, term in enumerate(words, 1):
                    boundary_prob = 1 / (len(passages) * distance * (distance + 1))
                    log_odds[term] += log(
                        (uniform_prob + boundary_prob) / 2 / uniform_prob
                    )
    return {
        term: max(start_log_odds[term], end_log_odds[term]) for term in start_log_odds
    }


def wilson_lower_bound(hits: int, trials: int, z: float) -> float:
    proportion = hits / trials
    correction = z**2 / trials
    return (
        proportion
        + correction / 2
        - sqrt(correction * proportion * (1 - proportion) + correction**2 / 4)
    ) / (1 + correction)


def reference_terms(texts: list[str]) -> set[str]:
    """Return the disclosing terms under the default policy, evaluating one entity at a time."""
    terms_by_text = {
        text: set(regex.findall(TERM_PATTERN, text.lower())) for text in texts
    }
    doc_freq = Counter(term for text in texts for term in terms_by_text[text])
    texts_by_entity = defaultdict(list)
    disclosing_terms = set()
    for text in texts:
        values = (
            (kind, text[start:end].lower()) for kind, start, end in plain_spans(text)
        )
        for entity in {
            (kind, *(extract_digits(value) if kind in ("card", "phone") else value))
            for kind, value in values
        }:
            texts_by_entity[entity].append(text)

    def hash_text(text: str) -> int:
        return int.from_bytes(xxh64_digest(text.encode(), 42), signed=True)

    for entity_texts in texts_by_entity.values():
        seen, contexts = set(), []
        for text in sorted(set(entity_texts), key=hash_text):
            words = re.findall(r"(?a)\S+", text.lower())
            sketch = set(
                sorted(
                    {
                        hash_text(" ".join(bigram))
                        for bigram in zip(words, [*words[1:], ""])
                    }
                )[:64]
            )
            contexts += [text] if 3 * len(sketch - seen) > len(sketch) else []
            seen |= sketch
        cooccurrences = Counter(
            term for text in entity_texts for term in terms_by_text[text]
        )
        context_freq = Counter(
            term for text in contexts for term in terms_by_text[text]
        )
        variable_terms = {
            term
            for term, hits in context_freq.items()
            if 1 < hits < 0.99 * len(contexts)
        }
        associated_terms = Counter(
            {
                term: context_freq[term]
                for term in variable_terms
                if 2 * cooccurrences[term] > doc_freq[term]
            }
        )
        is_footer = (
            len(contexts) > min(99, isqrt(len(texts)))
            and 2 * associated_terms.total() > context_freq.total()
        )
        coverage = (
            median(
                [
                    ceil(100 * cooccurrences[term] / doc_freq[term])
                    for term in associated_terms.elements()
                ]
                or [0]
            )
            / 100
        )
        position_log_odds = reference_position_log_odds(contexts)
        for term, hits in context_freq.items():
            trials = hits + doc_freq[term] - cooccurrences[term]
            pmi = log(
                cooccurrences[term] * len(texts) / (len(entity_texts) * doc_freq[term])
            )
            is_spurious = len(contexts) ** hits > len(texts) ** (hits - 1)
            if is_footer and term in variable_terms:
                is_spurious |= (
                    wilson_lower_bound(hits, trials, sqrt(2 * log(len(texts))))
                    <= coverage
                )
                is_spurious |= cooccurrences[term] / doc_freq[term] < coverage ** (
                    1 - 1 / 1.25
                )
            has_position_bias = position_log_odds.get(term, 0) >= log(2 * len(texts))
            if (
                hits > 1
                and (has_position_bias or not is_spurious)
                and wilson_lower_bound(hits, trials, 1.96) >= 0.1
            ):
                disclosing_terms |= (
                    {term}
                    if pmi >= log(len(texts) / len(entity_texts)) / 1.25
                    else set()
                )
    return disclosing_terms


def reference_term_spans(text: str, terms: set[str]) -> list[tuple[str, int, int]]:
    term_spans = [
        match.span()
        for match in regex.finditer(TERM_PATTERN, text)
        if match[0].lower() in terms
    ]
    entity_spans = plain_spans(text) if term_spans else []
    return [
        ("term", *span)
        for span in term_spans
        if not any(start <= span[0] < end for _, start, end in entity_spans)
    ]


def test_entity_spans_match_reference_patterns(spark):
    parts = [*"a_.@-+ ()1\n🍅é", "x@y.z", "1.2", "255.", "256", "0000255."]
    parts += ["4111 1111 1111 1111", "+1 (555) 010-", "0199"]
    texts = [
        *random_concatenations(random.Random(1), parts, 1500, 14),
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_key(
        find_personal_data(documents(spark, texts)),
        "doc_id",
        "filter(spans, span -> span.kind != 'term')",
    )
    expected = dict(enumerate(map(plain_spans, texts)))
    assert collect_spans(actual) == expected
    assert {kind for spans in expected.values() for kind, *_ in spans} == set(
        REFERENCE_DETECTORS
    )


def test_long_runs_and_many_matches_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "x@y" + ".z" * 100_000,
        "é 10.0.0.1," * 20_000,
    ]
    assert collect_by_key(sanitise(documents(spark, texts)), "doc_id", "text") == {
        0: texts[0],
        1: texts[1],
        2: "[EMAIL]",
        3: "é [IP]," * 20_000,
    }


FILLER = [
    f"please write to the office in tokyo or paris about order {number}"
    for number in range(200)
]


def test_generalises_or_removes_disclosing_terms_and_preserves_common_terms(spark):
    texts = [
        "Please write to Quibble, the beekeeper in Sapporo: q@farm.example",
        "🍅 q@farm.example is the office of QUIBBLE in Sapporo, beekeeper",
        "Quibble is mentioned here without an address",
        *["Zork has z@farm.example"] * 5,
    ]
    sanitised = collect_by_key(
        sanitise(documents(spark, texts + FILLER)), "doc_id", "text"
    )
    # Other cities are common, so [CITY] discloses nothing. No other occupation occurs, so [OCCUPATION] would.
    assert (
        sanitised.pop(0)
        == "Please write to [REMOVED], the [REMOVED] in [CITY]: [EMAIL]"
    )
    assert (
        sanitised.pop(1) == "🍅 [EMAIL] is the office of [REMOVED] in [CITY], [REMOVED]"
    )
    assert sanitised.pop(2) == "[REMOVED] is mentioned here without an address"
    assert [sanitised[key] for key in sorted(sanitised)] == [
        *["Zork has [EMAIL]"] * 5,
        *FILLER,
    ]


def test_policy_applies_alpha_threshold_and_protected_words(spark):
    texts = [
        "Zorbitis needs blorpazine",
        "blorpazine for zorbitis",
        "blorpazine alone",
        *FILLER,
    ]

    def get_first_sanitised_text(alpha: float) -> str:
        policy = RedactionPolicy(alpha=alpha, protected=["ZORBITIS"], concepts={})
        return collect_by_key(
            sanitise(documents(spark, texts), policy), "doc_id", "text"
        )[0]

    # IC = ln(203 / 2) = 4.620 and PMI = ln(203 / 3) = 4.215, so the term is removed when alpha >= 1.096.
    assert (get_first_sanitised_text(1.09), get_first_sanitised_text(1.10)) == (
        "[PROTECTED] needs blorpazine",
        "[PROTECTED] needs [REMOVED]",
    )


def test_terms_are_masked_in_documents_without_an_entity(spark):
    texts = [
        "Quibble q@farm.example",
        "q@farm.example Quibble",
        "Quibble alone",
        None,
        *FILLER,
    ]
    sanitised = collect_by_key(sanitise(documents(spark, texts)), "doc_id", "text")
    assert [sanitised[key] for key in range(2, len(texts))] == [
        "[REMOVED] alone",
        None,
        *FILLER,
    ]


def test_masks_name_despite_context_sensitive_final_sigma_lowercasing(spark):
    texts = ["Ζορκος z@farm.example", "z@farm.example Ζορκος", "ΖΟΡΚΟΣ.Α", *FILLER]
    assert (
        collect_by_key(sanitise(documents(spark, texts)), "doc_id", "text")[2]
        == "[REMOVED].Α"
    )


def test_every_occurrence_outside_an_entity_gets_a_span(spark):
    texts = [
        "Quibble quibble@farm.example",
        "quibble@farm.example Quibble",
        "🍅 İ QUIBBLE, quibbles\n𝒳 quibble!?",
    ]
    actual = collect_spans(
        collect_by_key(
            find_personal_data(documents(spark, texts + FILLER)), "doc_id", "spans"
        )
    )
    assert {key: spans for key, spans in actual.items() if spans} == {
        0: [("email", 8, 28), ("term", 0, 7)],
        1: [("email", 0, 20), ("term", 21, 28)],
        2: [("term", 4, 11), ("term", 24, 31)],
    }


def test_masks_term_regardless_of_distance_from_entity(spark):
    padding = " please write to the office" * 40
    texts = [
        f"Quibble{padding} q@farm.example 10.0.0.1",
        f"10.0.0.1 q@farm.example{padding} Quibble",
    ]
    sanitised = collect_by_key(
        sanitise(documents(spark, [*texts, *FILLER, *["10 0 1"] * 9])), "doc_id", "text"
    )
    assert [sanitised.pop(0), sanitised.pop(1)] == [
        f"[REMOVED]{padding} [EMAIL] [IP]",
        f"[IP] [EMAIL]{padding} [REMOVED]",
    ]
    assert set(sanitised.values()) == {*FILLER, "10 0 1"}


def test_detects_disclosing_term_despite_duplicate_rows(spark):
    input_rows = [
        *[(None, "Quibble q@farm.example, q@farm.example")] * 100,
        (-1, "q@farm.example Quibble"),
    ]
    sanitised_df = sanitise(
        make_df(spark, DOCUMENTS, [*input_rows, *enumerate(FILLER)])
    ).filter("text LIKE '%[EMAIL]%'")
    assert sorted(rows(sanitised_df, "text")) == [
        ("[EMAIL] [REMOVED]",),
        *[("[REMOVED] [EMAIL], [EMAIL]",)] * 100,
    ]


def test_overlapping_entities_are_merged_into_one_mask(spark):
    sanitised_df = sanitise(
        documents(spark, ["\ufeffat me@10.0.0.1\ufeff or +1 10.20.30.40 5."])
    )
    assert collect_by_key(sanitised_df, "doc_id", "text") == {
        0: "\ufeffat [EMAIL]\ufeff or [PHONE]."
    }


def test_overlapping_secret_and_entity_are_fully_masked(spark):
    texts = [
        "password=my.mail.box@farm.example!",
        f"key {'ab' * 8}4111111111111111{'cd' * 8} ok",
    ]
    sanitised_df = sanitise(documents(spark, texts), secret_rules=secrets.RULES)
    assert collect_by_key(sanitised_df, "doc_id", "text") == {
        0: "[SECRET]!",
        1: "key [SECRET] ok",
    }


@pytest.mark.parametrize("flaw", ["near copies", "shared footer"])
def test_masks_name_everywhere_and_preserves_common_words(spark, folder, flaw):
    rng = random.Random(2)
    input_rows = table_rows(folder, "documents")
    texts = [row["text"] or "" for row in input_rows]
    if flaw == "near copies":
        entity_texts = [text for text in texts if plain_spans(text)]
        words = entity_texts[0].split(" ")
        near_duplicates = (
            " ".join(word if rng.random() < 0.95 else "edit" for word in words)
            for _ in range(60)
        )
        texts += [*(f"{text} " for text in entity_texts), *near_duplicates]
    else:
        texts = [
            text + " info@shop.example" * (row["lang"] == "de")
            for text, row in zip(texts, input_rows)
        ]
    texts += [
        f"{random_prose(rng, 30)} ask Quibble at q@farm.example" for _ in range(3)
    ] + ["Quibble alone"]
    actual = collect_spans(
        collect_by_key(find_personal_data(documents(spark, texts)), "doc_id", "spans")
    )
    terms = reference_terms(texts)
    assert actual == {
        key: plain_spans(text) + reference_term_spans(text, terms)
        for key, text in enumerate(texts)
    }
    assert actual[len(texts) - 1] == [("term", 0, 7)]
    assert sum(
        spans[0][0] == "term" for spans in actual.values() if spans
    ) < 0.005 * len(texts)


def test_masks_name_regardless_of_email_document_frequency(spark):
    rng = random.Random(3)
    suffixes = (
        ["Quibble q@farm.example"] * 120
        + ["q@farm.example"] * 30
        + ["Zork z@farm.example"] * 60
        + [""] * 1200
    )
    texts = [
        f"{random_prose(rng, 12, 'ka ri mo ta ne')} {suffix}" for suffix in suffixes
    ]
    # All texts in this language share a footer. The name in it is masked; the language's vocabulary is preserved.
    texts += [
        f"{random_prose(rng, 12, 'su lo wi be da')} Blorp b@farm.example"
        for _ in range(150)
    ]
    texts += [
        "Quibble, Zork and Blorp alone",
        *["a farm, for example, or b, q or z"] * 400,
    ]
    sanitised = collect_by_key(sanitise(documents(spark, texts)), "doc_id", "text")
    expected = (
        re.sub("Quibble|Zork|Blorp", "[REMOVED]", re.sub(r"\S+@\S+", "[EMAIL]", text))
        for text in texts
    )
    assert sanitised == dict(enumerate(expected))


def test_position_distinguishes_rare_names_from_vocabulary_in_texts_sharing_a_footer(
    spark,
):
    rng = random.Random(4)
    templates = (
        ["{} Zork Quibble b@farm.example"] * 70
        + ["{} b@farm.example, Blorp"] * 8
        + ["Snarf {} b@farm.example"] * 8
    )
    texts = [
        template.format(random_prose(rng, 40, "su lo wi be da"))
        for template in templates + ["{} b@farm.example"] * 64
    ]
    # Duplicates add no evidence, so common words near the start and end of this text are preserved.
    texts += [texts[-1]] * 60 + [
        random_prose(rng, 12, "ka ri mo ta ne") for _ in range(900)
    ]
    texts += [
        "Quibble, Zork, Snarf and Blorp alone",
        *["a farm, for example, or b"] * 400,
    ]
    sanitised = collect_by_key(sanitise(documents(spark, texts)), "doc_id", "text")
    masked_texts = (
        re.sub("Quibble|Zork|Blorp|Snarf", "[REMOVED]", text) for text in texts
    )
    assert sanitised == {
        key: text.replace("b@farm.example", "[EMAIL]")
        for key, text in enumerate(masked_texts)
    }


def test_masks_name_at_any_position_when_its_footer_association_exceeds_vocabulary_baseline(
    spark,
):
    rng = random.Random(5)
    templates = (
        ["{} Quibble {} b@farm.example"] * 80
        + ["{} {} b@farm.example"] * 130
        + ["{} {}"] * 90
    )
    texts = [
        template.format(
            *(random_prose(rng, rng.randint(10, 30), "su lo wi be da") for _ in "ab")
        )
        for template in templates
    ]
    texts += ["Quibble alone", *["a farm, for example, or b"] * 2000]
    sanitised = collect_by_key(sanitise(documents(spark, texts)), "doc_id", "text")
    expected = (
        text.replace("Quibble", "[REMOVED]").replace("b@farm.example", "[EMAIL]")
        for text in texts
    )
    assert sanitised == dict(enumerate(expected))


def test_report_matches_reference_on_full_table(spark, folder):
    actual = collect_by_key(queries.personal_data_spans(spark, folder))
    input_rows = table_rows(folder, "documents")
    terms = reference_terms([row["text"] or "" for row in input_rows])

    def format_spans(spans: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    for row in input_rows:
        spans = plain_spans(row["text"])
        *counts, digest, all_spans = actual.pop(row["doc_id"])
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert digest == sha256(format_spans(spans).encode()).hexdigest()
        assert all_spans == format_spans(
            spans + reference_term_spans(row["text"] or "", terms)
        )
    assert not actual
