"""Tests for the quality classifier. Low-quality samples are synthetic, deliberately corrupted text."""

import random
from functools import reduce
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pytest

from orderbarn.llm import quality, queries
from orderbarn.llm.quality import (
    BatchFeatures,
    QualityModel,
    train_quality_model,
    score_quality,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, labels, random_prose
from tests.support import collect_by_key, rows, table_rows


def reference_feature_indices(text: str, num_buckets: int) -> list[int]:
    """Return the bucket indices of words, character n-grams and word bigrams, hashing one character at a time."""
    base, words, hashes = (
        0x9E3779B97F4A7C15,
        [word.decode() for word in text.encode().split()],
        [],
    )

    def hash_token(token: str) -> int:
        return reduce(lambda acc, char: (acc * base + ord(char)) % 2**64, token, 0)

    padded_words = [
        " <〃〃> " if word == prev_word else f" {word} "
        for prev_word, word in pairwise([None, *words])
    ]
    for prev_word, word in pairwise([" </s> ", *padded_words, " </s> "]):
        hashes += [
            hash_token(word),
            hash_token(prev_word) * base % 2**64 ^ hash_token(word),
        ]
        hashes += [
            hash_token(word[start : start + size])
            for size in (2, 3, 4)
            for start in range(len(word) - size + 1)
        ]
    return [(value * base % 2**64 >> 32) * num_buckets >> 32 for value in hashes]


def reference_probability(weights: np.ndarray, text: str, label: int = 1) -> float:
    exp_logits = np.exp(
        weights[-2:]
        @ weights[reference_feature_indices(text, len(weights) - 2)].mean(axis=0)
    )
    return exp_logits[label] / exp_logits.sum()


def test_scores_match_reference_hashing_and_averaging(spark):
    weights = np.random.default_rng(0).normal(size=(1002, 4))
    texts = ["One two two two, one ", *EDGE_CASE_TEXTS]
    scores = collect_by_key(
        score_quality(documents(spark, texts), QualityModel(weights)), "doc_id", "score"
    )
    assert scores == pytest.approx(
        {
            key: reference_probability(weights, text or "")
            for key, text in enumerate(texts)
        }
    )


def test_sgd_step_matches_numerical_gradient():
    weights = np.random.default_rng(1).normal(size=(22, 3))
    text = "one two two"
    gradient = np.zeros_like(weights)
    for index in np.ndindex(weights.shape):
        (delta := np.zeros_like(weights))[index] = 1e-6
        gradient[index] = log(
            reference_probability(weights - delta, text, 0)
            / reference_probability(weights + delta, text, 0)
        )
    model = QualityModel(weights.copy())
    model.step(*next(BatchFeatures(pa.array([text]), 20).bags()), label=0, rate=0.01)
    learning_rates = np.array([0.01 * quality._VECTOR_RATE] * 20 + [0.01] * 2)
    assert model.weights == pytest.approx(
        weights - learning_rates[:, None] * gradient / 2e-6, abs=1e-6
    )


def test_prediction_is_softmax_of_mean_vector():
    model = QualityModel(np.random.default_rng(0).normal(size=(1002, 4)))
    texts = pa.array(["one two two", *filter(None, EDGE_CASE_TEXTS), ""])
    logits = [
        model.output @ (frequencies @ model.vectors[indices])
        for indices, frequencies in BatchFeatures(texts, 1000).bags()
    ]
    expected = [np.exp(pair[1]) / np.exp(pair).sum() for pair in logits]
    assert model.predict(texts) == pytest.approx(expected, abs=1e-6)
    assert [
        model.predict(texts[row : row + 1])[0] for row in range(len(texts))
    ] == pytest.approx(expected, abs=1e-6)


def test_model_averaged_across_partitions_detects_corruption_in_unseen_words(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_CHARACTERS_PER_TASK", 20_000)
    rng = random.Random(6)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: " ".join(text.split()[:1] * 40),
    ]
    true_labels = [rng.randrange(2) for _ in range(300)]
    texts = [
        (str if is_clean else rng.choice(corruptions))(random_prose(rng, 40))
        for is_clean in true_labels
    ]
    docs = documents(spark, texts)
    model = train_quality_model(
        docs, labels(spark, [*true_labels[:200], None]), buckets=1 << 14
    )
    scores = collect_by_key(score_quality(docs, model), "doc_id", "score")
    assert [int(scores[key] > 0.5) for key in range(200, 300)] == true_labels[200:]


def test_scores_are_one_half_without_training_examples(spark):
    docs = documents(spark, ["a", None])
    assert rows(
        score_quality(docs, train_quality_model(docs, labels(spark, [None]))), "score"
    ) == [(0.5,), (0.5,)]


def test_held_out_accuracy(spark, folder):
    true_labels = {
        row["doc_id"]: row["quality"] for row in table_rows(folder, "labels")
    }
    results = collect_by_key(queries.quality_scores(spark, folder))
    for label in (0, 1):
        correct = [
            prediction == label
            for key, (held_out, _, prediction) in results.items()
            if held_out and true_labels.get(key) == label
        ]
        assert sum(correct) / len(correct) > 0.9
