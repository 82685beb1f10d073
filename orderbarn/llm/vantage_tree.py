"""Vantage-point trees over 64-bit fingerprints, based on Yianilos (1993).

A node splits its points by whether they lie within ``radius`` bits of its vantage point. By the triangle inequality,
two points at most r bits apart differ by at most r in their distance from the vantage point. A search therefore crosses
the boundary only for points within r of it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

_LEAF_SIZE = 128
_VANTAGE_TRIALS = 8
_TRIAL_SAMPLE_SIZE = 256
_BLOCK_SIZE = 8192


def hamming_distances(points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
    return np.bitwise_count((points ^ vantage).view(np.uint64))


@dataclass(frozen=True)
class ShardTree:
    """A node in a tree whose leaves are shards. Each child is either another node or a shard id."""

    vantage: np.int64
    radius: int
    inner: Self | int
    outer: Self | int


def fit_shards(
    sample: np.ndarray, max_shards: int, max_distance: int
) -> ShardTree | int:
    """Split distinct fingerprints into at most ``max_shards`` balanced shards. Overlap never adds a shard."""
    shard_ids = count()

    def build_tree(points: np.ndarray, num_shards: int) -> ShardTree | int:
        if min(num_shards, len(points)) > 1:
            vantage, radius, distances = _choose_split(points)
            radius = max(radius - max_distance // 2, 0)
            inner = points[distances <= radius + max_distance]
            outer = points[distances > radius]
            if len(inner) < len(points):
                inner_shards = min(
                    max(round(num_shards * len(inner) / (len(inner) + len(outer))), 1),
                    num_shards - 1,
                )
                return ShardTree(
                    vantage,
                    radius,
                    build_tree(inner, inner_shards),
                    build_tree(outer, num_shards - inner_shards),
                )
        return next(shard_ids)

    return build_tree(sample, max_shards)


def route(
    tree: ShardTree | int, points: np.ndarray, max_distance: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard id with the points routed to it.

    Inner children extend past the boundary by ``max_distance``, so near points always share a shard.
    """
    if isinstance(tree, int):
        yield tree, points
    elif len(points):
        distances = hamming_distances(points, tree.vantage)
        yield from route(
            tree.inner, points[distances <= tree.radius + max_distance], max_distance
        )
        yield from route(tree.outer, points[distances > tree.radius], max_distance)


def find_near_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair of distinct fingerprints within ``max_distance`` at least once, in batches.

    All points traverse the tree together as it is built. A pair that straddles a node's boundary is searched for only
    on the inner side, since it only needs to be found once.
    """
    stack = [(points, points[:0])]
    while stack:
        members, probes = stack.pop()
        if len(members) > _LEAF_SIZE:
            vantage, radius, distances = _choose_split(members)
            probe_distances = hamming_distances(probes, vantage)
            boundary = members[
                (distances > radius) & (distances <= radius + max_distance)
            ]
            stack.append(
                (
                    members[distances <= radius],
                    np.concatenate(
                        [boundary, probes[probe_distances <= radius + max_distance]]
                    ),
                )
            )
            stack.append(
                (
                    members[distances > radius],
                    probes[probe_distances > radius - max_distance],
                )
            )
            continue
        queries = np.concatenate([members, probes])
        for start in range(0, len(queries), _BLOCK_SIZE):
            rows, columns = np.nonzero(
                hamming_distances(queries[start : start + _BLOCK_SIZE, None], members)
                <= max_distance
            )
            is_new = rows + start > columns
            yield queries[rows[is_new] + start], members[columns[is_new]]


def _choose_split(points: np.ndarray) -> tuple[np.int64, int, np.ndarray]:
    """Return a vantage point, the radius that splits the points most evenly, and their distances from that point.

    The vantage point is the candidate whose distances to a sample have the highest standard deviation.
    """
    candidates, sample = (
        points[:: -(-len(points) // size)]
        for size in (_VANTAGE_TRIALS, _TRIAL_SAMPLE_SIZE)
    )
    vantage = candidates[
        hamming_distances(sample[:, None], candidates).std(axis=0).argmax()
    ]
    distances = hamming_distances(points, vantage)
    cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
    return vantage, int(np.abs(2 * cumulative_counts - len(points)).argmin()), distances
