"""Approximate nearest neighbour search by cosine similarity, calibrated to a target recall.

A k-means tree assigns every vector to a leaf of bounded size. Only the top of the tree is held on the driver; the rest
is stored in tables of subtrees (see ``tiers``). Each query traverses the tree best-bin-first, carrying its priority
queue from tier to tier, and is then routed to the shards that contain its nearest leaves. A task loads one shard at a
time and scores a stream of queries against it. The number of leaves probed per query is increased until a sample of the
queries reaches the target recall against ground truth from a full scan. Large groups of duplicate vectors are indexed
in full but pruned to the rows that can be returned before scoring, which avoids all-pairs comparisons within a group.

The number of queries and the queue length both grow with the table, so the total queue size is quadratic. Queues are
partitioned to bound the number of bins per task, and carry their query's vector to avoid a join: Spark estimates them
to be no larger than the queries and might broadcast them.

Input tables need ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if its id is null, or if its
vector is null, zero, or contains a null or non-finite component.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import islice
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    records,
)
from orderbarn.llm.corpus import deterministic_sample
from orderbarn.llm.cosine_scan import (
    MATCH_SCHEMA,
    Vectors,
    to_scaled_matrix,
    scan_all,
    scan_shards,
)
from orderbarn.llm.kmeans_tree import KMeansTree, l2_normalise
from orderbarn.llm.tiers import (
    ROOT,
    SplitPolicy,
    route_through_tier,
    route_through_top,
    build_tiers,
    compute_leaf_ids,
)
from orderbarn.operators.frames import aggregate, broadcast_if_small
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import stage

_IS_USABLE = """vec_id IS NOT NULL AND exists(embedding, part -> part != 0)
    AND forall(embedding, part -> part IS NOT NULL AND abs(part) < double('inf'))"""
_LAYOUT = ("parent", "size", "first", "parts")
# Each query's queue is stored in one row. A bin with a null layout is not a final leaf: it has a subtree in the next tier.
_BINS = f"bins array<struct<distance double, leaf bigint, {' bigint, '.join(_LAYOUT)} bigint>>"
_FINAL_BINS = "sort_array(filter(bins, bin -> bin.size IS NOT NULL)) AS bins"
# Shard size, measured in 8-byte values.
_SHARD_VALUES = 1 << 22
_MIN_SHARD_ROWS = 1024
_MIN_SAMPLE_PER_LEAF = 16
# A leaf is split into a subtree once it reaches this multiple of its target row count.
_OVERFULL = 4
_BLOCK_BINS = 1 << 16
_BLOCK_PLANS = 1 << 10
# Maximum number of queued bins per task, and therefore per staged file, which Spark may read as a single batch.
_TASK_BINS = 1 << 20
# Up to this many duplicates of a vector are cheaper to score than to prune.
_FEW_COPIES = 128


class Calibration(NamedTuple):
    """The number of leaves to probe per query, with the recall and fraction of rows scored for the sampled queries."""

    visits: int
    recall: float
    share_scored: float


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, all valid rows of one dimensionality with their ``leaf``, and the ``leaves`` with their ``size``.

    Adjacent leaves share a shard. Each leaf spans ``parts`` shards, starting at shard ``first`` within its ``parent``.
    """

    top: KMeansTree
    tiers: list[DataFrame]
    dimensions: int
    rows: DataFrame
    leaves: DataFrame


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95
) -> DataFrame:
    """Index ``vectors``, calibrate to ``recall``, and find the ``k`` nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Scores are exact cosine similarities in double
    precision, with ties broken by the smaller id. Cosine similarity is undefined across dimensionalities, so each is
    searched separately. A query never matches its own id, and returns all candidates if there are fewer than ``k``.
    Repeated ids are deduplicated: a candidate uses its nearest vector, a query its lexicographically smallest.
    The result is empty if there are no valid vectors or queries.
    """
    results = [
        vectors.limit(0).selectExpr(
            "0L AS query_id", "0 AS rank", "0L AS vec_id", "0D AS score"
        )
    ]
    queries = stage(_deduplicate_queries(queries))
    for (dimensions,) in queries.selectExpr("size(embedding)").distinct().collect():
        if index := build_index(_filter_by_dimensions(vectors, dimensions)):
            matching_queries = _filter_by_dimensions(queries, dimensions)
            index = prune_duplicate_vectors(index, k)
            results.append(
                _search_index(
                    index,
                    matching_queries,
                    k,
                    _calibrate(index, matching_queries, k, recall).visits,
                )
            )
    return union_feeds(*results)


def build_index(
    vectors: DataFrame,
    branching: int = 16,
    leaf_rows: int = 128,
    max_sample_values: int = 1 << 22,
) -> VectorIndex | None:
    """Index all valid rows, which must have the same dimensionality. Return None if there are no valid rows.

    The top-level tree and each subtree are fitted on a sample of at most about ``max_sample_values`` vector components.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    if not (
        dimension_counts := valid_vectors.groupBy(F.size("embedding")).count().take(2)
    ):
        return None
    if len(dimension_counts) > 1:
        raise ValueError("An index holds vectors of one length. Build one for each.")
    ((dimensions, total_rows),) = dimension_counts

    def fit_tree(sample: pa.ChunkedArray, num_points: int) -> KMeansTree:
        points_per_leaf = max(
            leaf_rows * len(sample) / num_points, _MIN_SAMPLE_PER_LEAF
        )
        return KMeansTree.fit(
            l2_normalise(to_scaled_matrix(sample)), branching, points_per_leaf
        )

    sample_rows = ceil(max_sample_values / dimensions)
    top_tree = fit_tree(
        deterministic_sample(valid_vectors, "vec_id", sample_rows).toArrow()[
            "embedding"
        ],
        total_rows,
    )
    split_policy = SplitPolicy(
        "embedding",
        _OVERFULL * leaf_rows,
        sample_rows,
        ceil(_SHARD_VALUES / dimensions),
        fit_tree,
        _assign_leaves,
    )
    rows, tiers = build_tiers(top_tree, valid_vectors, split_policy)
    return VectorIndex(
        top_tree, tiers, dimensions, rows, _assign_shards(rows, dimensions)
    )


def prune_duplicate_vectors(index: VectorIndex, k: int) -> VectorIndex:
    """Prune heavily duplicated vectors to the rows that a search for ``k`` neighbours can return.

    Identical vectors have the same score, and ties are broken by the smaller id. Only the ``k`` smallest ids of each
    duplicate group can therefore be returned, plus one more if the query itself is among them.
    """
    rows = index.rows.withColumn("digest", F.xxhash64("embedding"))
    frequent_digests = stage(
        rows.groupBy("digest").count().filter(f"count > {_FEW_COPIES}").select("digest")
    )
    if frequent_digests.isEmpty():
        return index
    frequent_digests = broadcast_if_small(frequent_digests)
    duplicates, other_rows = (
        rows.join(frequent_digests, "digest", how).drop("digest")
        for how in ("left_semi", "left_anti")
    )
    # Spark applies the rank limit within each task before the shuffle, so no task receives a whole duplicate group.
    ranked = duplicates.distinct().selectExpr(
        "*", "dense_rank() OVER (PARTITION BY embedding ORDER BY vec_id) AS place"
    )
    top_ranked = stage(ranked.filter(f"place <= {k + 1}").drop("place"))
    rows = other_rows.union(top_ranked)
    return replace(index, rows=rows, leaves=_assign_shards(rows, index.dimensions))


def calibrate(
    index: VectorIndex, queries: DataFrame, k: int = 5, recall: float = 0.95
) -> Calibration:
    """Probe more leaves until a sample of up to 500 queries reaches ``recall`` with a margin of two standard errors."""
    valid_queries = stage(
        _deduplicate_queries(_filter_by_dimensions(queries, index.dimensions))
    )
    return _calibrate(prune_duplicate_vectors(index, k), valid_queries, k, recall)


def search(index: VectorIndex, queries: DataFrame, k: int, visits: int) -> DataFrame:
    """Search an existing index, probing ``visits`` leaves per query, or more if they contain too few rows.

    See ``find_nearest_neighbours`` for the output schema and matching rules.
    """
    valid_queries = stage(
        _deduplicate_queries(_filter_by_dimensions(queries, index.dimensions))
    )
    return _search_index(prune_duplicate_vectors(index, k), valid_queries, k, visits)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(_IS_USABLE).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )


def _filter_by_dimensions(vectors: DataFrame, dimensions: int) -> DataFrame:
    return vectors.filter(F.size("embedding") == dimensions)


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return aggregate(
        _filter_valid_vectors(queries), ["vec_id"], "min(embedding) AS embedding"
    )


def _assign_shards(rows: DataFrame, dimensions: int) -> DataFrame:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_shard = max(
        min(rows.count() // (2 * parallelism), _SHARD_VALUES // dimensions),
        _MIN_SHARD_ROWS,
    )
    first_shard_expr = f"(sum(size) OVER (PARTITION BY parent ORDER BY leaf) - size) DIV {rows_per_shard} AS first"
    leaf_sizes = aggregate(rows, ["parent", "leaf"], "count(*) AS size")
    return stage(
        leaf_sizes.selectExpr(
            "*", first_shard_expr, f"ceil(size / {rows_per_shard}) AS parts"
        )
    )


def _queue_length(visits: int, k: int) -> int:
    """Return the queue capacity in bins. It grows in steps so that one traversal can evaluate many ``visits`` values."""
    length = 16
    while length < max(visits, k + 1):
        length *= 4
    return length


def _build_probe_queues(
    index: VectorIndex, queries: DataFrame, length: int
) -> DataFrame:
    """Add ``bins`` to each query: its nearest leaves with their shard layouts, sorted by distance."""
    probe_fn = partial(_probe_subtree, length)
    schema = f"{queries.schema.toNullable().toDDL()}, {_BINS}"
    total_bins = queries.count() * length
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        total_bins // _TASK_BINS + 1, min(total_bins // _BLOCK_BINS, parallelism)
    )
    top_bundle = (
        index.top,
        ROOT,
        index.leaves.filter(f"parent = {ROOT}").toArrow().to_pylist(),
    )
    queues = route_through_top(
        top_bundle, queries.repartition(num_partitions, "vec_id"), probe_fn, schema
    )
    for tier in index.tiers:
        queues = stage(queues)
        pending_bins = queues.selectExpr(
            *queries.columns,
            "explode(filter(bins, bin -> bin.size IS NULL).leaf) AS leaf",
        )
        subtree_queues = route_through_tier(
            _with_layouts(tier, index.leaves), pending_bins, probe_fn, schema
        )
        nearest_bins_expr = (
            f"slice(sort_array(flatten(collect_list(bins))), 1, {length}) AS bins"
        )
        partial_queues = union_feeds(
            queues.selectExpr(*queries.columns, _FINAL_BINS), subtree_queues
        ).repartition(num_partitions, "vec_id")
        queues = aggregate(
            partial_queues,
            ["vec_id"],
            "any_value(embedding) AS embedding",
            nearest_bins_expr,
        )
    return queues.selectExpr(*queries.columns, _FINAL_BINS)


def _with_layouts(tier: DataFrame, leaves: DataFrame) -> DataFrame:
    @F.arrow_udf("binary")
    def serialise_bundles(
        trees: pa.Array, parents: pa.Array, layouts: pa.Array
    ) -> pa.Array:
        bundles = zip(
            map(cloudpickle.loads, trees.to_pylist()),
            parents.to_pylist(),
            layouts.to_pylist(),
        )
        return pa.array(map(cloudpickle.dumps, bundles), pa.binary())

    layouts = aggregate(leaves, ["parent"], "collect_list(struct(*))").toDF(
        "leaf", "layout"
    )
    return stage(
        tier.join(layouts, "leaf", "left").withColumn(
            "tree", serialise_bundles("tree", "leaf", "layout")
        )
    )


def _calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    max_queries: int = 500,
) -> Calibration:
    sampled_queries = stage(deterministic_sample(queries, "vec_id", max_queries))
    if not len(sample := sampled_queries.toArrow()):
        return Calibration(1, 1.0, 0.0)
    ground_truth = _rank_top_k(
        index.rows.mapInArrow(partial(scan_all, Vectors.of(sample), k), MATCH_SCHEMA), k
    )
    ground_truth = stage(
        aggregate(ground_truth, ["query_id AS vec_id"], "collect_list(leaf) AS wanted")
    )

    @cache
    def evaluate_queues(length: int) -> tuple[np.ndarray, DataFrame]:
        """Return the queue position of each true neighbour's leaf (0 if absent), and a DataFrame of bin ``sizes``."""
        queues = _build_probe_queues(index, sampled_queries, length).join(
            F.broadcast(ground_truth), "vec_id"
        )
        positions_expr = (
            "transform(wanted, leaf -> array_position(bins.leaf, leaf)) AS places"
        )
        queue_stats = stage(queues.selectExpr(positions_expr, "bins.size AS sizes"))
        return (
            pc.list_flatten(
                queue_stats.select("places").toArrow()["places"]
            ).to_numpy(),
            queue_stats,
        )

    visits = 1
    while True:
        positions, queue_stats = evaluate_queues(_queue_length(visits, k))
        sample_recall = (
            float(np.mean((positions > 0) & (positions <= visits)))
            if len(positions)
            else 1.0
        )
        if (
            sample_recall == 1
            or sample_recall
            - 2 * sqrt(sample_recall * (1 - sample_recall) / len(positions))
            >= recall
        ):
            probed_bins = queue_stats.selectExpr(
                f"explode(slice(sizes, 1, {visits})) AS size"
            )
            (rows_scored,) = probed_bins.selectExpr("nvl(sum(size), 0)").first()
            return Calibration(
                visits, sample_recall, rows_scored / len(sample) / index.rows.count()
            )
        visits = ceil(visits * 1.1)


def _search_index(
    index: VectorIndex, queries: DataFrame, k: int, visits: int
) -> DataFrame:
    schema = f"{queries.schema.toNullable().toDDL()}, parent bigint, part bigint, leaves array<bigint>"
    probe_plans = _build_probe_queues(
        index, queries, _queue_length(visits, k)
    ).mapInArrow(partial(_plan_probes, k, visits), schema)
    routed_queries = probe_plans.selectExpr(
        "xxhash64(parent, part) AS shard",
        "true AS is_query",
        "leaves",
        "vec_id",
        "embedding",
    )
    candidates = (
        index.rows.drop("parent")
        .join(broadcast_if_small(index.leaves), "leaf")
        .selectExpr(
            "xxhash64(parent, first + pmod(xxhash64(vec_id), parts))",
            "false",
            "array(leaf)",
            "vec_id",
            "embedding",
        )
    )
    partitioned = (
        routed_queries.union(candidates)
        .repartition("shard")
        .sortWithinPartitions("shard", "is_query")
    )
    return _rank_top_k(
        partitioned.mapInArrow(partial(scan_shards, k), MATCH_SCHEMA), k
    ).select("query_id", "rank", "vec_id", "score")


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    pairs = aggregate(
        matches.repartition("query_id"),
        ["query_id", "vec_id"],
        "max(score) AS score",
        "min(leaf) AS leaf",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return pairs.selectExpr("*", rank_expr).filter(f"rank <= {k}")


def _assign_leaves(
    tree: KMeansTree, rows: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    yield rows, tree.leaves_of(to_scaled_matrix(rows["embedding"]))


def _probe_subtree(
    length: int, bundle: tuple, queries: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Build each query's queue for one tree. ``bundle`` holds the tree, its parent leaf id and its leaf layouts."""
    (tree, parent, layout_rows), block_size = bundle, ceil(_BLOCK_BINS / length)
    layout = {
        name: pa.array([row[name] for row in layout_rows or ()], pa.int64())
        for name in ("leaf", *_LAYOUT)
    }
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size]
        nearest_bins = np.array(
            [
                list(islice(tree.best_bins(vector), length))
                for vector in to_scaled_matrix(block["embedding"])
            ]
        )
        local_leaf_ids = nearest_bins[:, :, 0].astype(np.int64)
        leaf_ids = compute_leaf_ids(parent, local_leaf_ids.ravel())
        layout_indices = pc.index_in(leaf_ids, layout["leaf"])
        bin_layouts = {name: layout[name].take(layout_indices) for name in _LAYOUT}
        bins = records(
            distance=-nearest_bins[:, :, 1].ravel(), leaf=leaf_ids, **bin_layouts
        )
        queues = pa.ListArray.from_arrays(
            np.arange(0, local_leaf_ids.size + 1, local_leaf_ids.shape[1]), bins
        )
        yield block.append_column("bins", queues), local_leaf_ids[:, 0]


def _plan_probes(
    k: int, visits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard, with the query's vector and the leaves to probe in that shard."""
    for batch in batches:
        queue_lengths, bins = (
            batch["bins"].value_lengths().to_numpy(),
            batch["bins"].flatten(),
        )
        leaf, parent, size, first_shard, num_shards = (
            bins.field(name).to_numpy() for name in ("leaf", *_LAYOUT)
        )
        query_indices = lengths_to_parent_indices(queue_lengths)
        row_offsets = lengths_to_offsets(size)[:-1]
        queue_starts = lengths_to_offsets(queue_lengths)[query_indices]
        probe_counts = num_shards * (
            (np.arange(len(bins)) - queue_starts < visits)
            | (row_offsets - row_offsets[queue_starts] <= k)
        )
        bin_indices = lengths_to_parent_indices(probe_counts)
        group_keys = {
            "query": query_indices[bin_indices],
            "parent": parent[bin_indices],
            "part": ranges(first_shard, probe_counts),
        }
        by_shard = pa.table({**group_keys, "leaf": leaf[bin_indices]}).group_by(
            list(group_keys), use_threads=False
        )
        for plan in by_shard.aggregate([("leaf", "list")]).to_batches(_BLOCK_PLANS):
            query_columns = {
                name: batch[name].take(plan["query"])
                for name in ("vec_id", "embedding")
            }
            yield pa.record_batch(
                dict(
                    query_columns,
                    parent=plan["parent"],
                    part=plan["part"],
                    leaves=plan["leaf_list"],
                )
            )
