"""Test how each operator handles empty tables, null and duplicate ids, and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderbarn.llm import (
    decontamination,
    languages,
    personal_data,
    pieces,
    quality,
    secrets,
    simhash,
    toxicity,
    url_filter,
)
from tests.llm.support import DOCUMENTS, EDGE_CASE_TEXTS, benchmark, make_df, labels
from tests.support import rows

# The email address and password are synthetic.
SENSITIVE_TEXT = "a@b.example password=12345678"
# The long run of a single letter is also a valid hex string, so it is redacted as a secret.
MASKED = {
    (personal_data.sanitise, SENSITIVE_TEXT): "[EMAIL] password=12345678",
    (secrets.redact_secrets, SENSITIVE_TEXT): "a@b.example [SECRET]",
    (secrets.redact_secrets, EDGE_CASE_TEXTS[-1]): "[SECRET]",
}
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(key, SENSITIVE_TEXT, "en") for key in (None, None, 3, 9, 9)],
]
CONFLICTING_COLUMNS = "doc key body words span terms entities names root digest bytes number start length label a.b".split()
OPERATORS = {
    personal_data.find_personal_data: (lambda docs: (), ["spans"]),
    personal_data.sanitise: (lambda docs: (), []),
    secrets.find_secrets: (lambda docs: (), ["spans"]),
    secrets.redact_secrets: (lambda docs: (), []),
    toxicity.score_toxicity: (
        lambda docs: [
            toxicity.train_toxicity_model(
                docs, labels(docs.sparkSession, [0, 1, None, 1])
            )
        ],
        ["clauses", "evidence", "score"],
    ),
    toxicity.drop_toxic: (lambda docs: (), []),
    quality.score_quality: (
        lambda docs: [
            quality.train_quality_model(
                docs, labels(docs.sparkSession, [0, 1, None, 1]), epochs=1
            )
        ],
        ["score"],
    ),
    languages.identify_languages: (
        lambda docs: [languages.train_language_model(docs)],
        ["lang_pred", "score"],
    ),
    decontamination.drop_contaminated: (
        lambda docs: [benchmark(docs.sparkSession, [(1, "absent")])],
        [],
    ),
    decontamination.remove_passages: (
        lambda docs: [benchmark(docs.sparkSession, [(1, "absent")])],
        [],
    ),
    pieces.encode: (lambda docs: [pieces.load_vocabulary()], ["ids"]),
    pieces.encode_verified: (
        lambda docs: [pieces.load_vocabulary()],
        ["ids", "round_trip"],
    ),
    url_filter.judge_urls: (
        lambda docs: [
            url_filter.create_rules_df(docs.sparkSession, [("block", "a", "/")])
        ],
        ["host", "path", "rule", "verdict"],
    ),
}


@pytest.fixture(params=[ROWS, []], ids=["odd rows", "no rows"])
def docs(request, spark):
    return make_df(spark, DOCUMENTS, request.param).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "url"], F.lit("own"))
    )


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda operator: operator.__name__)
def test_operator_preserves_input_rows_and_columns(docs, operator):
    build_args, added_columns = OPERATORS[operator]
    input_df = docs.withColumns(
        {name.upper(): F.lit("replaced") for name in added_columns}
    )
    result = operator(input_df, *build_args(input_df))
    assert result.columns == docs.columns + added_columns
    actual = rows(result)
    expected = [
        (key, MASKED.get((operator, text), text), *rest)
        for key, text, *rest in rows(docs)
    ]
    assert Counter(row[: len(docs.columns)] for row in actual) == Counter(expected)
    assert not any("replaced" in row for row in actual)


def test_near_duplicate_removal_preserves_input_columns(docs):
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and set(
        rows(deduplicated_df)
    ) <= set(rows(docs))
    assert simhash.group_near_duplicates(docs).count() == docs.count()


def test_contamination_is_measured_for_every_row(docs):
    result = decontamination.measure_contamination(
        docs, benchmark(docs.sparkSession, [(7, "example password")])
    )
    expected = [
        (key, 2, "7") if text == SENSITIVE_TEXT else (key, 0, "")
        for key, text in rows(docs, "doc_id", "text")
    ]
    assert Counter(
        rows(result, "doc_id", "n_hit", "array_join(items, ',')")
    ) == Counter(expected)
