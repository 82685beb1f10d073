"""PCA whitening of embeddings: the output coordinates are uncorrelated and have unit variance.

The mean and covariance are computed in one scan. Their size depends only on the dimension, so the driver computes the
principal components (see ``spectral``) and broadcasts them; the vectors are whitened map-side and never shuffled.

A vector is *valid* unless it is null or contains a null or non-finite element. Shorter vectors are treated as
zero-padded to the length of the longest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.llm.batches import lengths_to_offsets, lengths_to_parent_indices, ranges
from orderbarn.llm.corpus import with_struct_fields
from orderbarn.llm.spectral import EPSILON, eigenpairs
from orderbarn.operators.frames import aggregate

# At this dimension, the covariance matrix takes 512 MB.
MAX_DIMENSIONS = 8192
# Each task emits one matrix, so this bounds the shuffle size regardless of table size.
_MAX_TASKS = 10_000
_PARTIAL_MOMENTS_SCHEMA = "part int, count bigint, entries array<double>"


@dataclass(frozen=True)
class Moments:
    """Count, mean and scatter matrix (the sum of mean-centred outer products) of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        mean = matrix.sum(axis=0) / max(len(matrix), 1)
        centred = matrix - mean
        return cls(len(matrix), mean, centred.T @ centred)

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.count, 1)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets. Only deltas are multiplied, so a large common offset loses no precision."""
        width = max(len(self.mean), len(other.mean))
        count = self.count + other.count
        mean = _zero_pad(self.mean, width)
        weight = other.count / max(count, 1)
        delta = _zero_pad(other.mean, width) - mean
        within_scatter = _zero_pad(self.scatter, width) + _zero_pad(
            other.scatter, width
        )
        return Moments(
            count,
            mean + weight * delta,
            within_scatter + self.count * weight * np.outer(delta, delta),
        )


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted PCA whitening model. The columns of ``axes`` are the principal components, by descending ``variances``."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance


def compute_moments(vectors: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors, including duplicates, in one scan. Empty if no vector is valid."""
    embeddings = vectors.select(F.col(column).cast("array<double>")).coalesce(
        _MAX_TASKS
    )
    parts = (
        embeddings.mapInArrow(_compute_partial_moments, _PARTIAL_MOMENTS_SCHEMA)
        .groupBy("part")
        .applyInArrow(_sum_partial_moments, _PARTIAL_MOMENTS_SCHEMA)
        .toArrow()
    )
    parts = parts.sort_by("part")
    entries = _as_matrix(parts["entries"].combine_chunks())
    counts = parts["count"].to_numpy()
    means = entries[counts > 0]
    within_scatter = entries[counts == 0]
    counts = counts[counts > 0]
    if not len(counts):
        return Moments.of(np.zeros((0, 0)))
    mean = means[0] + counts @ (means - means[0]) / counts.sum()
    return Moments(
        int(counts.sum()),
        mean,
        within_scatter + (means - mean).T * counts @ (means - mean),
    )


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components of the valid vectors (default: all).

    Zero-variance directions cannot be scaled to unit variance and are dropped, so an empty table, a single vector or
    identical vectors yield no components. Components of equal variance are an arbitrary orthonormal basis of their
    subspace.
    """
    moments = compute_moments(vectors, column)
    variances, axes = eigenpairs(moments.covariance)
    tolerance = len(variances) * EPSILON
    noise_floor = (
        tolerance * variances.max(initial=0)
        + (10 * tolerance * np.linalg.norm(moments.mean)) ** 2
    )
    selected = np.flatnonzero(variances > noise_floor)[:n_components]
    return WhiteningModel(
        moments.count,
        moments.mean,
        axes[:, selected],
        variances[selected],
        float(moments.covariance.trace()),
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with one coordinate per component, or null for invalid vectors.

    Every input row produces one output row, so duplicates are preserved and an empty table stays empty. An existing
    ``whitened`` column is replaced. Elements beyond the fitted dimension belong to no component and are ignored.
    """
    scaled_axes = model.axes / np.sqrt(model.variances)
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(
        (model.mean, scaled_axes)
    )

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        mean, axes = broadcast_model.value
        is_valid = _valid_vector_mask(embeddings)
        coordinates = (_as_matrix(embeddings.filter(is_valid), len(mean)) - mean) @ axes
        offsets = pa.array(lengths_to_offsets(is_valid * axes.shape[1]), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=pa.array(~is_valid)
        )

    return with_struct_fields(
        vectors,
        F.struct(project(F.col(column).cast("array<double>")).alias("whitened")),
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity; 0 if empty."""
    covariance = compute_moments(whitened, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def describe_whitening(vectors: DataFrame, n_components: int) -> DataFrame:
    """Fit and apply whitening to quantised vectors (``vec_id`` and an integer ``embedding``) and report diagnostics.

    Returns one row per valid vector and ``component``, with the ``whitened`` coordinate, the component's ``explained``
    variance ratio and the measured ``identity_error``. ``deviation`` is the squared distance from the mean of
    all ``n`` vectors, times n squared. It is exact, or null on 64-bit overflow.
    """
    vectors = vectors.select("vec_id", "embedding").filter(
        "size(array_compact(embedding)) = size(embedding)"
    )
    model = fit_whitening(vectors, n_components)
    whitened = whiten(vectors, model)
    entries = vectors.selectExpr("posexplode(embedding) AS (dimension, entry)")
    sums = [
        total
        for _, total in sorted(
            aggregate(entries, ["dimension"], "try_sum(entry)").collect()
        )
    ]
    count = F.lit(model.count).cast("bigint")
    scaled_diffs = F.zip_with(
        "embedding",
        F.lit(sums).cast("array<bigint>"),
        lambda entry, total: F.try_subtract(
            F.try_multiply(count, F.coalesce(entry, F.lit(0))), total
        ),
    )
    zero = F.lit(0).cast("bigint")
    deviation = F.aggregate(
        scaled_diffs, zero, lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff))
    )
    coordinates = whitened.withColumn("deviation", deviation).selectExpr(
        "*", "posexplode(whitened) AS (place, value)"
    )
    return coordinates.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a partition's mean and count under a unique ``part`` key, and its scatter rows under shared keys to sum."""
    moments = Moments.of(np.zeros((0, 0)))
    for batch in batches:
        moments += Moments.of(_as_matrix(batch[0].filter(_valid_vector_mask(batch[0]))))
    if moments.count:
        width = len(moments.mean)
        part_ids = pa.array(
            [-1 - TaskContext.get().partitionId(), *range(width)], pa.int32()
        )
        entries = pa.array([moments.mean, *moments.scatter], pa.list_(pa.float64()))
        yield pa.record_batch(
            {
                "part": part_ids,
                "count": [moments.count] + [0] * width,
                "entries": entries,
            }
        )


def _sum_partial_moments(parts: pa.Table) -> pa.Table:
    total = _as_matrix(parts["entries"].combine_chunks()).sum(axis=0)
    return parts.select(["part", "count"])[:1].append_column(
        "entries", pa.array([total], pa.list_(pa.float64()))
    )


def _valid_vector_mask(vectors: pa.ListArray) -> np.ndarray:
    is_valid = np.array(vectors.is_valid())
    parent_indices = lengths_to_parent_indices(
        vectors.value_lengths().fill_null(0).to_numpy()
    )
    is_valid[
        parent_indices[~np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))]
    ] = False
    return is_valid


def _as_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width`` (default: the maximum length)."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0)) if width is None else width
    if width > MAX_DIMENSIONS:
        raise ValueError(
            f"A vector has {width} dimensions; at most {MAX_DIMENSIONS} can be whitened."
        )
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width))
    clipped_lengths = np.minimum(lengths, width)
    matrix[np.arange(width) < clipped_lengths[:, None]] = values[
        ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    return matrix


def _zero_pad(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, (0, width - len(values)))
