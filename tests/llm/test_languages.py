import random
import re
from collections import Counter
from functools import cache
from math import exp, log

import pytest

from orderbarn.llm import languages, queries
from orderbarn.llm.languages import identify_languages, train_language_model
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_prose,
)
from tests.support import collect_by_key, rows, table_rows


def extract_features(word: str, size: int) -> list[str]:
    return (
        [f" {word} "[start : start + size] for start in range(len(word) + 3 - size)]
        if size
        else [word]
    )


@cache
def plain_counts(*training: tuple[str, str]) -> dict[tuple[str, int], Counter]:
    return {
        (lang, size): Counter(
            feature
            for word in sample.split()
            for feature in extract_features(word, size)
        )
        for lang, sample in training
        for size in range(5)
    }


def reference_prediction(training: dict[str, str], text: str) -> tuple[str, float]:
    counts = plain_counts(*training.items())
    min_probability = 0.1 / max(map(Counter.total, counts.values()))
    log_scores = dict.fromkeys(training, 0.0)
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        for size in (0, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in extract_features(word, size)
                if any(counts[lang, size][feature] for lang in training)
            ]:
                for lang in training:
                    probabilities = [
                        counts[lang, size][feature] / counts[lang, size].total()
                        or min_probability
                        for feature in known_features
                    ]
                    log_scores[lang] += sum(map(log, probabilities)) / len(
                        known_features
                    )
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, pytest.approx(
        1 / sum(exp(score - log_scores[best_lang]) for score in log_scores.values())
    )


def test_scores_match_reference_backoff_model(spark):
    rng = random.Random(5)
    training = {
        "aa": random_prose(rng, 90, "ka ri mo ta"),
        "bb": random_prose(rng, 80, "ka ri é 𝒳u"),
        "cc": random_prose(rng, 70),
    }
    texts = [
        random_prose(rng, rng.randint(1, 3), "ka Ri mo ta é 𝒳u ne q 7") + " z"
        for _ in range(100)
    ]
    samples = [(0, text, lang) for lang, text in training.items()] + [
        (1, "unlabelled", None),
        (2, None, "dd"),
    ]
    model = train_language_model(
        make_df(spark, DOCUMENTS, samples), max_features=150_000
    )
    predicted = collect_by_key(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predicted == {
        doc_id: reference_prediction(training, text)
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    "max_features",
    [1, 150, 10**9],
    ids=["no word in memory", "one word in memory", "all"],
)
def test_scores_include_words_and_ngrams_beyond_memory_limit(spark, max_features):
    rng = random.Random(6)
    training = {
        "aa": random_prose(rng, 90, "ka ri mo ta") + " sunésuné" + " to" * 30,
        "bb": random_prose(rng, 80, "su né ka") + " to",
    }
    texts = [
        "sunésuné",
        "to",
        "qé qé",
        *(random_prose(rng, 2, "ka ri mo su né q") + " to" for _ in range(60)),
    ]
    samples = make_df(
        spark, DOCUMENTS, [(0, text, lang) for lang, text in training.items()]
    )
    model = train_language_model(samples, max_features=max_features)
    predicted = collect_by_key(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predicted[0][0] == "aa"
    assert predicted == {
        doc_id: reference_prediction(training, text)
        for doc_id, text in enumerate(texts)
    }


def test_broadcasts_only_narrow_rows_with_200_languages(spark, monkeypatch):
    rng = random.Random(7)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    broadcast_tables = []
    monkeypatch.setattr(
        languages,
        "broadcast_if_small",
        lambda table: broadcast_tables.append(table) or table,
    )
    syllables_by_lang = {
        f"l{index}": " ".join(rng.sample(syllables, 6)) for index in range(200)
    }
    training = {
        lang: random_prose(rng, 300 - index, lang_syllables)
        for index, (lang, lang_syllables) in enumerate(syllables_by_lang.items())
    }
    texts = [
        f"{random_prose(rng, 2, lang_syllables)} {random_prose(rng, 1, lang_syllables)}x"
        for lang_syllables in list(syllables_by_lang.values())[::10]
    ]
    model = train_language_model(
        make_df(spark, DOCUMENTS, [(0, text, lang) for lang, text in training.items()])
    )
    predicted = collect_by_key(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predicted == {
        doc_id: reference_prediction(training, text)
        for doc_id, text in enumerate(texts)
    }
    assert broadcast_tables and not any(
        "array" in table.schema.simpleString() for table in broadcast_tables
    )


def test_handles_texts_without_letters_and_tied_scores(spark):
    model = train_language_model(
        make_df(spark, DOCUMENTS, [(0, "x", "aa"), (1, "x x", "bb")])
    )
    predicted = collect_by_key(
        identify_languages(documents(spark, EDGE_CASE_TEXTS), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predicted == {
        doc_id: ("bb", 0.5) if doc_id in (3, 6, 7) else ("und", 0)
        for doc_id in range(8)
    }
    assert rows(identify_languages(documents(spark, [None]), model), "lang_pred") == [
        ("und",)
    ]


def test_empty_model_predicts_undetermined(spark):
    docs = documents(spark, ["some words"])
    assert rows(
        identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
    ) == [("und", 0)]


def test_held_out_accuracy(spark, folder):
    true_labels = {
        row["doc_id"]: row["lang"] for row in table_rows(folder, "documents")
    }
    predicted = collect_by_key(queries.document_languages(spark, folder))
    correct = [
        lang == true_labels[doc_id]
        for doc_id, (held_out, lang, _) in predicted.items()
        if held_out and true_labels[doc_id]
    ]
    assert predicted.keys() == true_labels.keys() and sum(correct) / len(correct) > 0.97
