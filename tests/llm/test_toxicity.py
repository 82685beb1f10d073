"""Tests for toxicity scoring. All insults and threats are synthetic test data and target no one."""

import os
import random
import re
from math import exp

import pytest

from orderbarn.llm import queries
from orderbarn.llm.abuse_grammar import CASCADE, LEXICON, Symbol, compose_grammar
from orderbarn.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.support import documents, labels, random_prose
from tests.support import collect_by_key, rows, table_rows

EXPECTED_SCORES = {
    "You are an idiot": 1,
    "You’re a complete IDIOT!": 1.5,
    "What a stupid rule": 0.5,
    "You are late. Stupid trains": 0.5,
    "You are not an idiot": 0.1,
    "No, you idiot": 1,
    "She said you are an idiot": 0.25,
    'The word "idiot" hurts you': 0.25,
    'He said "go." You idiot': 1,
    "I will kill you": 2,
    "Ich werde dich töten": 2,
    "I would never kill you": 0.2,
    "You kill the process": 0,
    "Kill the process you started": 0,
    "I will shoot you an email": 0,
    "I will shoot you": 2,
    "You should kill your darlings": 0,
    "I will kill your whole family": 2,
    "I will kill all of you": 2,
    "I will kill you a hundred times": 2,
    "I said I will kill you": 2,
    "I think she said I will kill you": 0.5,
    "No doubt you idiot": 1,
    "you moron, you loser\nscum": 2.5,
    "fine " * 100_000 + "you idiot": 1,
    "": 0,
    None: 0,
}


def test_clauses_are_weighted_by_target_negation_and_speaker(spark):
    docs_df = documents(spark, EXPECTED_SCORES)
    assert collect_by_key(
        score_toxicity(docs_df), "doc_id", "evidence"
    ) == pytest.approx(dict(enumerate(EXPECTED_SCORES.values())))
    non_toxic_rows = sorted(rows(drop_toxic(docs_df), "doc_id"))
    assert non_toxic_rows == [
        (doc_id,)
        for doc_id, evidence in enumerate(EXPECTED_SCORES.values())
        if evidence < 1
    ]


def test_composed_grammar_matches_sequential_transducers():
    grammar = compose_grammar()
    state = 0
    states = [start for _, start in CASCADE]
    for symbol in random.Random(7).choices(list(Symbol), k=20_000):
        (state, composed), output = grammar.arcs[state][symbol], [(symbol, 1.0)]
        for stage, (rule, _) in enumerate(CASCADE):
            stage_input, output = output, []
            for input_symbol, input_weight in stage_input:
                states[stage], emitted = rule(states[stage], input_symbol)
                output += [
                    (output_symbol, input_weight * weight)
                    for output_symbol, weight in emitted
                ]
        assert list(composed) == output


def plain_evidence(sentence: list[str]) -> float:
    """Compute reference evidence with a regex version of the grammar.

    Each word is encoded as one character, and each attack is weighted by its preceding context.
    """
    symbol_codes = dict(zip(Symbol, "wIiVSalpkmytvnrq,."))
    word_codes = {
        word: symbol_codes[symbol]
        for symbol, words in LEXICON.items()
        for word in words
    }
    encoded = "".join(word_codes.get(word, "w") for word in sentence) + "."
    # Replace the last word of each threat with "T". Earlier words cannot be reused in another threat.
    for index in range(len(encoded)):
        prefix = encoded[: index + 1].rpartition("T")[2]
        lookahead = encoded[index + 1 : index + 2]
        if re.search(r"S[li]*[ytv]$", prefix):
            encoded = (
                encoded[:index]
                + ("t" if lookahead == "a" else "T")
                + encoded[index + 1 :]
            )
        elif re.search(r"(V[li]*[ytv]|[VS][li]*p[li]*k|v[^,]{0,2}[VS])$", prefix):
            encoded = f"{encoded[:index]}T{encoded[index + 1 :]}"
    evidence = 0.0
    for attack in re.finditer("[IT]", encoded):
        prefix = encoded[: attack.start()]
        is_insult = attack[0] == "I"
        weight = (1.5 if re.search("i[^,I]?$", prefix) else 1) if is_insult else 2
        if re.search("n[^,]{0,3}$", prefix) and not (
            is_insult and re.search("y[iI]*$", prefix)
        ):
            weight *= 0.1
        if prefix.count("q") % 2 or re.search("(?<!m)(?<!mw)r", prefix):
            weight *= 0.25
        clause_end = (
            attack.start() + re.search("[,.]", encoded[attack.start() :]).start()
        )
        evidence += weight * (1 if re.search("[ytvpT]", encoded[:clause_end]) else 0.5)
    return evidence


def test_scores_match_reference(spark):
    rng = random.Random(9)
    words = 'tree idiot total kill shoot an all your family i you him dich not said " ,'.split()
    texts = [
        [rng.choices(words, k=rng.randint(1, 12)) for _ in range(2)]
        for _ in range(3000)
    ]
    scored_df = score_toxicity(
        documents(spark, [" . ".join(map(" ".join, text)).title() for text in texts])
    )
    expected = [
        1 / (1 + exp(4.6) / (1 + sum(map(plain_evidence, text))) ** 8) for text in texts
    ]
    assert collect_by_key(scored_df, "doc_id", "score") == pytest.approx(
        dict(enumerate(expected))
    )


def test_training_learns_insults_without_overfitting_to_duplicates(spark):
    rng = random.Random(8)
    synthetic_insults = ["grobnak", "zurfel", "plonkit"]
    true_labels = [int(rng.random() < 0.2) for _ in range(400)]

    def make_text(is_toxic: int) -> str:
        return " ".join(
            f"{random_prose(rng, 15)} {rng.choice(synthetic_insults) * is_toxic}"
            for _ in range(3)
        )

    duplicates = ["a rare aardvark met grobnak and zurfel"] * 50
    docs_df = documents(spark, duplicates + list(map(make_text, true_labels)))
    model = train_toxicity_model(docs_df, labels(spark, [1] * 50 + true_labels[:300]))
    assert (
        set(synthetic_insults) <= model.insults.keys()
        and "aardvark" not in model.insults
    )
    scores = collect_by_key(score_toxicity(docs_df, model), "doc_id", "score")
    assert [int(scores[doc_id] >= 0.3) for doc_id in range(350, 450)] == true_labels[
        300:
    ]


@pytest.mark.parametrize("given", [[], [None, 0], [1, 1]])
def test_training_falls_back_to_default_model_when_a_class_is_missing(spark, given):
    assert (
        train_toxicity_model(documents(spark, ["a", None]), labels(spark, given))
        == ToxicityModel()
    )


def test_held_out_accuracy(spark):
    # Smaller scale factors have too few labels to learn non-English insults.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    true_labels = {row["doc_id"]: row["toxic"] for row in table_rows(folder, "labels")}
    predictions = collect_by_key(queries.toxicity_scores(spark, folder))
    for label, min_recall in ((0, 0.98), (1, 0.9)):
        correct = [
            predicted == label
            for doc_id, (held_out, _, predicted) in predictions.items()
            if held_out and true_labels.get(doc_id) == label
        ]
        assert sum(correct) / len(correct) >= min_recall
