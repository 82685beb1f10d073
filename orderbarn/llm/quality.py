"""A document quality classifier based on learned subword embeddings.

Follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Words, word bigrams and character
n-grams are hashed into one embedding table. A document is represented by its mean embedding, from which a softmax layer
predicts the label. Case and punctuation are preserved because they are strong quality signals.

Training is data-parallel: each task runs stochastic gradient descent (SGD) on one partition of the examples, and the
weights are averaged across partitions after every epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.llm.batches import (
    BASE,
    Characters,
    TokenBatch,
    lengths_to_offsets,
    ranges,
    records,
)
from orderbarn.llm.corpus import TEXT, with_struct_fields, sample_labelled_examples

_NGRAM_SIZES = (2, 3, 4)
_CLASSES = 2
# End token appended to every text. Its weight in the mean reflects text length, and an empty text has no other token.
_END = "</s>"
# Replaces a word that repeats the previous one, so keyword stuffing is detected regardless of the word.
_REPEAT = "<〃〃>"
_CHARACTERS_PER_TASK = 8 << 20
# Minimum SGD steps per epoch. A small partition is iterated several times to reach it.
_MIN_STEPS = 4000
# The mean spreads the gradient over hundreds of embeddings, so their learning rate is scaled up to match the output layer.
_VECTOR_RATE = 300
_NEGLIGIBLE_ERROR = 1e-4
_BLOCK_ROWS = 4096


class BatchFeatures:
    """Embedding indices for a batch of texts. Word and character n-gram indices are computed once per distinct word."""

    def __init__(self, texts: pa.StringArray, buckets: int):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), _END, " ")
        self.tokens = TokenBatch(
            pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
        )
        token_ids = self.tokens.numbers
        is_repeat = (token_ids == np.roll(token_ids, 1)) & (token_ids != token_ids[-1])
        self.tokens.numbers = np.where(is_repeat, len(self.tokens.distinct), token_ids)
        chars = Characters.of_words(
            pa.concat_arrays([self.tokens.distinct, pa.array([_REPEAT])])
        )
        word_hashes = chars.hashes()

        def to_bucket(hashes: np.ndarray) -> np.ndarray:
            return ((hashes * BASE >> 32) * buckets >> 32).astype(np.int32)

        features = [
            (np.arange(len(word_hashes), dtype=np.int32), to_bucket(word_hashes))
        ]
        features += [
            (word_ids, to_bucket(hashes))
            for word_ids, hashes in map(chars.ngram_hashes, _NGRAM_SIZES)
        ]
        self.owners, self.subwords = map(np.concatenate, zip(*features))
        self.per_word = np.bincount(self.owners)
        self.per_text = self.tokens.row_sums(self.per_word + 1.0)
        # The first word of a text always follows an end token, regardless of the text's position in the batch.
        token_hashes = word_hashes[self.tokens.numbers]
        self.pairs = to_bucket(np.roll(token_hashes, 1) * BASE ^ token_hashes)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average ``values``, given per embedding row, over the features of each text."""
        word_sums = self.tokens.row_sums(
            np.bincount(self.owners, values[self.subwords])
        )
        return (
            word_sums + np.bincount(self.tokens.rows, values[self.pairs])
        ) / self.per_text

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct embedding indices and their weights in the mean."""
        subwords = self.subwords[np.argsort(self.owners)]
        offsets = lengths_to_offsets(self.per_word)
        boundaries = lengths_to_offsets(self.tokens.counts)[1:-1]
        for word_ids, bigrams in zip(
            np.split(self.tokens.numbers, boundaries), np.split(self.pairs, boundaries)
        ):
            features = np.concatenate(
                [subwords[ranges(offsets[word_ids], self.per_word[word_ids])], bigrams]
            )
            rows, counts = np.unique(features, return_counts=True)
            yield rows, (counts / len(features)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A classifier stored as one ``weights`` matrix: the hashed embeddings, followed by one softmax row per label."""

    weights: np.ndarray

    @property
    def vectors(self) -> np.ndarray:
        return self.weights[:-_CLASSES]

    @property
    def output(self) -> np.ndarray:
        return self.weights[-_CLASSES:]

    def predict(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability of label 1. Both layers are linear, so the output layer is applied before averaging."""
        features = BatchFeatures(texts, len(self.vectors))
        return _softmax(
            np.array(
                [features.means(logits) for logits in self.output @ self.vectors.T]
            )
        )[1]

    def step(
        self, rows: np.ndarray, feature_weights: np.ndarray, label: int, rate: float
    ) -> None:
        """Take one SGD step on the cross-entropy loss of a single example."""
        vectors = self.vectors.take(rows, axis=0)
        mean = feature_weights @ vectors
        error = _softmax(self.output @ mean)
        error[label] -= 1
        if error[label] < -_NEGLIGIBLE_ERROR:
            self.vectors[rows] = vectors - np.outer(
                feature_weights, _VECTOR_RATE * rate * error @ self.output
            )
            self.output[:] -= rate / max(1, mean @ mean) * np.outer(error, mean)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    buckets: int = 1 << 17,
    dimensions: int = 8,
    epochs: int = 3,
    rate: float = 0.1,
) -> QualityModel:
    """Fit the classifier on the full texts of a sample of ``max_examples`` labels (``doc_id``, ``label`` 0 or 1).

    Null labels are ignored. With no training examples, the model scores every text 0.5.
    """
    vectors = (
        np.random.default_rng(0).uniform(-1, 1, (buckets, dimensions)) / dimensions
    )
    model = QualityModel(
        np.vstack([vectors, np.zeros((_CLASSES, dimensions))]).astype(np.float32)
    )
    examples = sample_labelled_examples(docs, labels, max_examples)
    n_tasks = ceil(
        examples.selectExpr("nvl(sum(length(text) + 1), 0)").first()[0]
        / _CHARACTERS_PER_TASK
    )
    for epoch in range(epochs if n_tasks else 0):
        shuffle_key = F.hash("doc_id", F.lit(epoch))
        shuffled = examples.repartitionById(
            n_tasks, F.pmod(shuffle_key, F.lit(n_tasks))
        ).sortWithinPartitions(shuffle_key, "text", "label")
        rates = rate * (1 - epoch / epochs), rate * (1 - (epoch + 1) / epochs)
        fitted = shuffled.mapInArrow(
            partial(_fit_partition, model, rates), "block int, weights binary"
        )
        blocks = (
            fitted.groupBy("block")
            .applyInArrow(_average_weights, fitted.schema)
            .toArrow()
            .sort_by("block")
        )
        weights = np.frombuffer(b"".join(blocks["weights"].to_pylist()), np.float32)
        model = QualityModel(weights.reshape(-1, dimensions))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, based only on ``text``. A null text is scored as an empty string.

    Long texts are not truncated. Rows are scored independently, so none are added, dropped or shuffled, and empty
    input gives empty output. An existing ``score`` column is overwritten.
    """
    predict_udf = F.arrow_udf(
        lambda texts: records(score=model.predict(texts)), "score double"
    )
    return with_struct_fields(docs, predict_udf(F.expr(TEXT)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _fit_partition(
    start: QualityModel, rates: tuple[float, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    examples = [
        (*bag, label)
        for batch in batches
        for bag, label in zip(
            BatchFeatures(batch["text"], len(start.vectors)).bags(),
            batch["label"].to_pylist(),
        )
    ]
    if not examples:
        return
    model = QualityModel(start.weights.copy())
    steps = examples * ceil(_MIN_STEPS / len(examples))
    for example, rate in zip(steps, np.linspace(*rates, len(steps)).tolist()):
        model.step(*example, rate)
    blocks = [
        model.weights[row : row + _BLOCK_ROWS].tobytes()
        for row in range(0, len(model.weights), _BLOCK_ROWS)
    ]
    yield pa.record_batch(
        {"block": pa.array(range(len(blocks)), pa.int32()), "weights": blocks}
    )


def _average_weights(copies: pa.Table) -> pa.Table:
    mean = np.mean(
        [
            np.frombuffer(buffer, np.float32)
            for buffer in sorted(copies["weights"].to_pylist())
        ],
        axis=0,
    )
    return pa.table({"block": copies["block"][:1], "weights": [mean.tobytes()]})
