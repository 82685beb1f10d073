"""Toxicity scoring based on the clauses matched by the grammar in ``abuse_grammar``.

The grammar is fixed. Two things are learned from labels: additional insults, in any language found in the corpus, and
how much evidence makes a document toxic.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderbarn.functions.text import literal, literals
from orderbarn.llm.abuse_grammar import TOKEN, VERBS, LEXICON, Symbol, compose_grammar
from orderbarn.llm.batches import lengths_to_offsets, records
from orderbarn.llm.corpus import (
    TEXT,
    with_struct_fields,
    sample_labelled_examples,
    pack,
    unpack,
)
from orderbarn.operators.frames import aggregate, compute_once
from orderbarn.sources.files import ScratchDir

THRESHOLD = 0.3

_TOKENS_SQL = f"regexp_extract_all(replace(lower({TEXT}), '’', \"'\") || '.', {literal(TOKEN)}, 0)"
# Prior calibration: one untargeted insult scores 0.2; one targeted insult, or two untargeted ones, score 0.7.
_PRIOR_COEFFICIENTS = (-4.6, 8.0)
_PRIOR_PRECISION = 0.25
# Priors for a corpus: the number of insults missing from the lexicon, and the odds that a listed word is an insult.
_UNLISTED_INSULTS, _ODDS_IF_LISTED = 100, 1000
# Fraction of the documents containing an insult that are toxic.
_TOXIC_SHARE = 0.95
_MIN_SEVERITY = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Word severities from 0 to 1 (``insults``) and the logistic calibration's intercept and slope (``curve``).

    Defaults to the built-in lexicon and calibration, for use without labels.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(LEXICON[Symbol.INSULT], 1.0)
    )
    curve: tuple[float, float] = _PRIOR_COEFFICIENTS


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit a model on the full texts for a sample of ``max_examples`` labels (``doc_id``, ``label`` 0 or 1).

    The calibration is fitted on a 25% holdout using insults learned from the rest, so it accounts for words wrongly
    learned as insults. Null labels are ignored. Returns the built-in model if either class has no examples, as with
    empty input.
    """
    examples = sample_labelled_examples(docs, labels, max_examples).selectExpr(
        "*", "pmod(hash(doc_id), 4) = 0 AS is_spare"
    )
    if examples.select("label").distinct().count() < 2:
        return ToxicityModel()
    with ScratchDir(docs.sparkSession) as scratch:
        word_counts = scratch.stage(_count_words(examples))
        train_split_model = ToxicityModel(
            _fit_word_severities(word_counts.filter("NOT is_spare"))
        )
        coefficients = _fit_logistic_calibration(
            score_toxicity(examples.filter("is_spare"), train_split_model)
        )
        return ToxicityModel(_fit_word_severities(word_counts), coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add the count of matched ``clauses``, their total ``evidence`` and a ``score`` from 0 to 1, using only ``text``.

    Null or empty text has no evidence and gets the lowest score. Long texts are not truncated. Rows are scored
    independently, so none are added, dropped or shuffled, and empty input returns an empty result. Existing columns
    with these three names are overwritten.
    """
    return with_struct_fields(docs, _toxicity_score_column(model))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep rows that score below ``threshold`` or have no matched clauses, preserving all input columns.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and empty input returns an empty result.
    """
    return unpack(
        score_toxicity(pack(docs, "text"), model).filter(
            f"score < {threshold} OR clauses = 0"
        )
    )


def _toxicity_score_column(model: ToxicityModel) -> Column:
    grammar = compose_grammar()
    base_lexicon = {
        word: (symbol, 1.0)
        for symbol, words in LEXICON.items()
        if symbol is not Symbol.INSULT
        for word in words
    }
    insults = {
        word: (Symbol.INSULT, severity) for word, severity in model.insults.items()
    }
    lexicon = {"": (Symbol.WORD, 1.0)} | insults | base_lexicon
    words, (symbols, severities) = pa.array(list(lexicon)), map(
        np.array, zip(*lexicon.values())
    )
    is_trigger = np.isin(symbols, [Symbol.INSULT, *VERBS])
    is_sentence_end = symbols == Symbol.STOP

    def score_batch(tokens: pa.Array) -> pa.Array:
        """Score a batch, running the grammar only on sentences with an insult or violent verb, as no others match."""
        token_ids = pc.index_in(tokens.flatten(), words).fill_null(0).to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(is_sentence_end[token_ids]) + 1])
        candidates = np.unique(
            np.searchsorted(starts, np.flatnonzero(is_trigger[token_ids]), side="right")
            - 1
        )
        rows = (
            np.searchsorted(
                lengths_to_offsets(tokens.value_lengths().to_numpy()),
                starts[candidates],
                side="right",
            )
            - 1
        )
        clause_counts = np.zeros(len(tokens), np.int64)
        evidence = np.zeros(len(tokens))
        for row, start, end in zip(rows, starts[candidates], starts[candidates + 1]):
            sentence = token_ids[start:end]
            scores = list(
                grammar.clause_scores(
                    zip(symbols[sentence].tolist(), severities[sentence].tolist())
                )
            )
            clause_counts[row] += len(scores)
            evidence[row] += sum(scores)
        return records(
            clauses=clause_counts,
            evidence=evidence,
            score=_logistic(model.curve, np.log1p(evidence)),
        )

    return F.arrow_udf(score_batch, "clauses bigint, evidence double, score double")(
        F.expr(_TOKENS_SQL)
    )


def _logistic(
    coefficients: tuple[float, float] | np.ndarray, log_evidence: np.ndarray
) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -coefficients[0] - coefficients[1] * log_evidence))


def _count_words(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each word.

    The toxic count is capped at the word's number of distinct contexts (adjacent words) in those documents. Otherwise
    every rare word in a toxic text with many near-duplicates would be mistaken for an insult.
    """
    tokenized = compute_once(examples, tokens=_TOKENS_SQL)
    context_expr = "struct(word, hash(get(tokens, at - 1)) AS earlier, hash(get(tokens, at + 1)) AS later)"
    contexts = tokenized.filter("label = 1").selectExpr(
        "is_spare", "doc_id", f"inline(transform(tokens, (word, at) -> {context_expr}))"
    )
    capped_count_expr = "least(count(DISTINCT doc_id), count(DISTINCT earlier, later))"
    toxic_counts = aggregate(
        contexts, ["is_spare", "word"], f"{capped_count_expr} AS toxic", "0L AS clean"
    )
    clean_words = tokenized.filter("label = 0").selectExpr(
        "is_spare", "explode(array_distinct(tokens)) AS word"
    )
    return toxic_counts.union(
        aggregate(clean_words, ["is_spare", "word"], "0L AS toxic", "count(*) AS clean")
    )


def _fit_word_severities(word_counts: DataFrame) -> dict[str, float]:
    """Estimate each word's severity: the probability that it is an insult rather than in toxic texts by chance."""
    totals = word_counts.selectExpr(
        "(nvl(sum(toxic), 0) + 1) / (nvl(sum(toxic + clean), 0) + 2)",
        "count(DISTINCT word)",
    )
    base_rate, vocab_size = totals.first()
    is_listed = f"word IN ({literals(LEXICON[Symbol.INSULT])})"
    log_odds = (
        f"ln(IF({is_listed}, {_ODDS_IF_LISTED}, {_UNLISTED_INSULTS / max(vocab_size, 100 * _UNLISTED_INSULTS)}))"
        f" + sum(toxic) * {max(log(_TOXIC_SHARE / base_rate), 0)}D"
        f" + sum(clean) * {min(log((1 - _TOXIC_SHARE) / (1 - base_rate)), 0)}D"
    )
    scored_words = aggregate(
        word_counts, ["word"], f"1 / (1 + exp(-({log_odds}))) AS severity"
    )
    candidates = scored_words.filter(f"severity >= {_MIN_SEVERITY} OR {is_listed}")
    severities = {**ToxicityModel().insults, **dict(sorted(candidates.collect()))}
    return {
        word: severity
        for word, severity in severities.items()
        if severity >= _MIN_SEVERITY
    }


def _fit_logistic_calibration(scored: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression to binned evidence using damped Newton steps, regularized towards the prior."""
    bins = aggregate(
        scored, ["round(log1p(evidence), 2)"], "sum(label)", "count(*)"
    ).collect()
    log_evidence, positives, totals = np.array(sorted(bins), float).reshape(-1, 3).T
    design = np.array([np.ones_like(log_evidence), log_evidence])
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(100):
        predicted = _logistic(coefficients, log_evidence)
        gradient = design @ (positives - totals * predicted) - _PRIOR_PRECISION * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = design * totals * predicted * (
            1 - predicted
        ) @ design.T + _PRIOR_PRECISION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())
