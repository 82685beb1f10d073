"""Buyer segmentation by recency, frequency and monetary value (RFM), using k-means.

MLlib's k-means samples initial centroids from each partition, so its results depend on how the input is partitioned.
This implementation initialises from a coarse histogram of all buyers, then runs Lloyd's algorithm on the full data.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from orderbarn.functions.amounts import total
from orderbarn.functions.dates import timestamp_literal, utc_day
from orderbarn.operators.frames import aggregate
from orderbarn.sources.files import stage

_RFM_FEATURES = {
    "x": "double(recency_days)",
    "y": "ln(order_count)",
    "z": "log1p(greatest(spend, 0))",
}
# Histogram cells per standard deviation, clipped at four standard deviations: at most 33 ** 3 cells.
_CELLS_PER_UNIT, _CELL_LIMIT = 4, 16
_NUM_INITS = 8
# Convergence threshold: stop once at most this fraction of buyers would be reassigned to another cluster.
_TOLERANCE = 0.01


def segment_customers(
    orders: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Assign each buyer a ``segment`` based on orders before ``as_of``, numbered from 1 by ascending mean spend."""
    buyers = stage(
        aggregate(
            orders.filter(
                f"customer_id IS NOT NULL AND order_date < {timestamp_literal(as_of)}"
            ),
            ["customer_id"],
            f"datediff(DATE '{as_of}', {utc_day('max(order_date)')}) AS recency_days",
            "count(*) AS order_count",
            f"{total('total_amount')} AS spend",
        )
    )
    points = _standardise(buyers)
    histogram = _build_histogram(points)
    if not len(histogram):
        return buyers.selectExpr("*", "1 AS segment")
    centroids, mean_spend = _refine_centroids(
        points,
        _init_centroids(histogram[:, 1:], histogram[:, 0], num_segments),
        num_segments,
    )
    segment_ids = ", ".join(
        map(str, np.argsort(np.argsort(mean_spend, kind="stable")) + 1)
    )
    return points.selectExpr(
        *buyers.columns,
        f"array({segment_ids})[{_nearest_centroid(centroids)}.centre] AS segment",
    )


def _standardise(buyers: DataFrame) -> DataFrame:
    """Add the RFM feature columns, scaled to zero mean and unit variance. Constant features are set to 0."""
    feature_stats = buyers.selectExpr(
        *(
            f"IF(min({expr}) < max({expr}), array(avg({expr}), stddev_pop({expr})), NULL)"
            for expr in _RFM_FEATURES.values()
        )
    ).first()
    # Round the statistics to ten digits to remove floating-point noise caused by summation order.
    scaled_exprs = (
        f"({expr} - {stats[0]:.10e}) / {stats[1]:.10e}" if stats else "0D"
        for expr, stats in zip(_RFM_FEATURES.values(), feature_stats)
    )
    return buyers.selectExpr(
        "*",
        *(
            f"{scaled_expr} AS {name}"
            for name, scaled_expr in zip(_RFM_FEATURES, scaled_exprs)
        ),
    )


def _build_histogram(points: DataFrame) -> np.ndarray:
    """Return the point count and feature means of each non-empty cell, in deterministic order."""
    cell_exprs = [
        f"least(greatest(rint({feature} * {_CELLS_PER_UNIT}), {-_CELL_LIMIT}), {_CELL_LIMIT}) AS cell_{feature}"
        for feature in _RFM_FEATURES
    ]
    rows = aggregate(
        points,
        cell_exprs,
        "count(*)",
        *(f"avg({feature})" for feature in _RFM_FEATURES),
    ).collect()
    return np.array([row[len(cell_exprs) :] for row in sorted(rows)]).round(10)


def _init_centroids(
    cell_means: np.ndarray, weights: np.ndarray, num_segments: int
) -> np.ndarray:
    """Return the lowest-inertia centroids from several seeded k-means++ runs on the histogram."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centroids) ** 2).sum(axis=2)

    def fit_kmeans() -> np.ndarray:
        centroids = np.empty((0, cell_means.shape[1]))
        sampling_weights = weights
        while len(centroids) < num_segments and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [
                    np.average(cell_means[labels == i], 0, weights[labels == i])
                    for i in np.unique(labels)
                ]
            )
        return centroids

    return min(
        (fit_kmeans() for _ in range(_NUM_INITS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _nearest_centroid(centroids: np.ndarray) -> str:
    """Return SQL for a struct of the nearest centroid's index (``centre``) and squared ``distance``."""
    candidate_exprs = []
    for index, centroid in enumerate(centroids):
        distance_expr = " + ".join(
            f"pow({feature} - {value:.17e}, 2)"
            for feature, value in zip(_RFM_FEATURES, centroid)
        )
        candidate_exprs.append(
            f"named_struct('distance', {distance_expr}, 'centre', {index})"
        )
    return f"array_min(array({', '.join(candidate_exprs)}))"


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, num_segments: int
) -> tuple[np.ndarray, list]:
    """Run Lloyd's algorithm on all points and return the centroids and mean spend of the non-empty clusters."""
    previous_centroids = centroids
    previous_spend = None
    while True:
        assignments = points.selectExpr(
            "*",
            f"{_nearest_centroid(centroids)} AS nearest",
            f"{_nearest_centroid(previous_centroids)}.centre AS was",
        )
        clusters = sorted(
            aggregate(
                assignments,
                ["nearest.centre"],
                "count(*) AS buyers",
                "count_if(nearest.centre != was) AS moved",
                "double(sum(spend)) / count(*) AS spend",
                "array(avg(x), avg(y), avg(z)) AS mean",
                "min(array(x, y, z)) < max(array(x, y, z)) AS is_varied",
                "max(struct(nearest.distance, array(x, y, z) AS point)) AS farthest",
            ).collect()
        )
        means = np.array([cluster.mean for cluster in clusters])
        outliers = [cluster.farthest for cluster in clusters if cluster.is_varied]
        if len(clusters) < num_segments and outliers:
            # Reinitialise an empty cluster at the point farthest from its assigned centroid.
            centroids = np.vstack([means, max(outliers).point])
            previous_centroids = centroids
            previous_spend = None
        elif previous_spend and sum(
            cluster.moved for cluster in clusters
        ) <= _TOLERANCE * sum(cluster.buyers for cluster in clusters):
            return previous_centroids, previous_spend
        else:
            previous_centroids = centroids[[cluster.centre for cluster in clusters]]
            previous_spend = [cluster.spend for cluster in clusters]
            centroids = means
