"""Partitioning trees that scale with the table while the driver holds only a fixed-size top-level tree.

When a leaf receives too many rows, a task fits a subtree for it, and this repeats recursively. A *tier* is a DataFrame
holding one level of subtrees: the ``leaf`` that each one splits, the pickled ``tree``, and the number of salt buckets
(``parts``) its rows are spread over. A task holds one subtree at a time and streams rows through it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.llm.batches import BASE, split_on_key_change
from orderbarn.operators.frames import aggregate, broadcast_if_small
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import stage

# Parent id of the top-level tree's leaves.
ROOT = 0

# Takes a tree and a batch, and yields subsets of the batch's rows along with each row's leaf index in that tree.
Router = Callable[[object, pa.RecordBatch], Iterator[tuple[pa.RecordBatch, np.ndarray]]]


@dataclass(frozen=True)
class SplitPolicy:
    """Policy for splitting leaves that have more than ``most_points`` distinct values in the ``point`` column.

    ``fit`` builds a subtree from about ``sample_points`` sampled values and the total distinct count, and ``file``
    routes rows to its leaves.
    """

    point: str
    most_points: int
    sample_points: int
    part_rows: int
    fit: Callable[[pa.ChunkedArray, int], object]
    file: Router


def compute_leaf_ids(parent: int, leaf_indices: np.ndarray) -> pa.Array:
    """Compute each leaf's id as a hash of its path from the root."""
    return pa.array(
        (np.array([parent], np.int64).view(np.uint64) * BASE).view(np.int64)
        + leaf_indices
        + 1
    )


def route_through_top(
    top_tree: object, df: DataFrame, router: Router, schema: str
) -> DataFrame:
    """Route rows through the top-level tree, returning the ``schema`` columns plus each ``leaf`` and its ``parent``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _with_leaf_ids(ROOT, *routed)
            for batch in batches
            for routed in router(top_tree, batch)
        )

    return df.mapInArrow(route_batches, f"{schema}, parent bigint, leaf bigint")


def route_through_tier(
    tier: DataFrame, df: DataFrame, router: Router, schema: str
) -> DataFrame:
    """Route the rows whose ``leaf`` has a subtree in ``tier``, with the same output as ``route_through_top``."""
    columns = df.drop("parent", "leaf").columns
    part_counts = broadcast_if_small(tier.select("leaf", "parts"))
    salted_rows = df.join(part_counts, "leaf").selectExpr(
        *columns, "leaf", f"pmod(xxhash64({', '.join(columns)}), parts) AS part"
    )
    replicated_trees = tier.selectExpr(
        "leaf", "tree", "explode(sequence(0, parts - 1)) AS part"
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            for group in split_on_key_change(
                batch, batch["leaf"], batch["tree"].is_valid()
            ):
                if group["tree"][0].is_valid:
                    tree = cloudpickle.loads(group["tree"][0].as_py())
                else:
                    parent = group["leaf"][0].as_py()
                    yield from (
                        _with_leaf_ids(parent, *routed)
                        for routed in router(tree, group.select(columns))
                    )

    colocated = (
        union_feeds(salted_rows, replicated_trees)
        .repartition("leaf", "part")
        .sortWithinPartitions("leaf", F.isnull("tree"))
    )
    return colocated.mapInArrow(route_batches, f"{schema}, parent bigint, leaf bigint")


def build_tiers(
    top_tree: object, df: DataFrame, policy: SplitPolicy
) -> tuple[DataFrame, list[DataFrame]]:
    """Return all rows with their final ``parent`` and ``leaf``, along with the tiers below the top-level tree.

    A leaf stays oversized only if no tree can separate its points, i.e. it received nearly all of its subtree's points.
    """
    schema = df.schema.toNullable().toDDL()
    finalized = []
    tiers = []
    routed = stage(route_through_top(top_tree, df, policy.file, schema))
    while not (oversized := stage(_find_oversized_leaves(routed, policy))).isEmpty():
        tiers.append(stage(_fit_tier(routed, oversized, policy)))
        finalized.append(
            routed.join(
                broadcast_if_small(tiers[-1].select("leaf")), "leaf", "left_anti"
            )
        )
        routed = stage(route_through_tier(tiers[-1], routed, policy.file, schema))
    return union_feeds(routed, *finalized), tiers


def _find_oversized_leaves(routed: DataFrame, policy: SplitPolicy) -> DataFrame:
    distinct_count_expr = (
        f"least(count(*), approx_count_distinct(xxhash64({policy.point}))) AS points"
    )
    leaf_stats = aggregate(
        routed, ["parent", "leaf"], "count(*) AS size", distinct_count_expr
    )
    leaf_shares = leaf_stats.selectExpr(
        "*", "points / sum(points) OVER (PARTITION BY parent) AS share"
    )
    return leaf_shares.filter(
        f"points > {policy.most_points} AND (parent = {ROOT} OR share < 0.9)"
    )


def _fit_tier(
    routed: DataFrame, oversized: DataFrame, policy: SplitPolicy
) -> DataFrame:
    def fit_subtree(sample: pa.Table) -> pa.Table:
        leaf, num_rows, num_points = (
            sample[name][0].as_py() for name in ("leaf", "size", "points")
        )
        tree = cloudpickle.dumps(
            policy.fit(sample.sort_by("draw")[policy.point], num_points)
        )
        return pa.table(
            {
                "leaf": [leaf],
                "parts": [ceil(num_rows / policy.part_rows)],
                "tree": [tree],
            }
        )

    sample_key_expr = (
        f"shiftrightunsigned(xxhash64({policy.point}, leaf), 1) / {2**63}D AS draw"
    )
    candidates = routed.selectExpr("leaf", policy.point, sample_key_expr).join(
        broadcast_if_small(oversized), "leaf"
    )
    samples = candidates.filter(f"draw * points < {policy.sample_points}").distinct()
    return samples.groupBy("leaf").applyInArrow(
        fit_subtree, "leaf bigint, parts bigint, tree binary"
    )


def _with_leaf_ids(
    parent: int, batch: pa.RecordBatch, leaf_indices: np.ndarray
) -> pa.RecordBatch:
    batch = batch.append_column(
        "parent", pa.array(np.full(len(batch), parent, np.int64))
    )
    return batch.append_column("leaf", compute_leaf_ids(parent, leaf_indices))
