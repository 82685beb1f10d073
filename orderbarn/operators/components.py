"""Connected components of an edge list.

Iterates the two steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase
the edge count and shorten paths geometrically. Before each iteration, every partition contracts its local edges,
which resolves most small components immediately.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.sources.files import RollingCheckpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from every non-root node directly to its root, the smallest id in its component.

    ``edges`` has the columns ``id`` and ``parent``, both strings or both 64-bit integers.
    """
    checkpoint = RollingCheckpoint()
    while True:
        # Rebalance to keep partitions at the advisory size even if the edges are skewed towards one id.
        edges = checkpoint.stage(
            edges.hint("rebalance", "id").mapInArrow(
                link_to_local_roots, edges.schema.toNullable()
            )
        )
        endpoints = edges.selectExpr("stack(2, id, 1, parent, 0) AS (node, is_child)")
        nodes = aggregate(
            endpoints, ["node"], "sum(is_child) > 0 AND count(*) > 1 AS is_unsettled"
        )
        if nodes.filter("is_unsettled").isEmpty():
            return edges
        edges = _compress_paths(edges)


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent, then redirect each edge to its grandparent, if any."""
    min_parents = aggregate(edges, ["id"], "min(parent) AS smallest")
    reparented = (
        join_aggregate(edges, min_parents, ["id"], "inner")
        .filter("parent != smallest")
        .select("parent", "smallest")
    )
    star_edges = min_parents.union(reparented).toDF("id", "parent")
    with_grandparent = join_aggregate(
        star_edges, min_parents.toDF("parent", "grandparent"), ["parent"]
    )
    return with_grandparent.selectExpr("id", "coalesce(grandparent, parent) AS parent")


def link_to_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over the edges of one partition."""
    parents: dict[str | int, str | int] = {}

    def find_root(node: str | int) -> str | int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["id"].to_pylist(), batch["parent"].to_pylist()):
            smaller, larger = sorted(map(find_root, edge))
            if smaller != larger:
                parents[larger] = smaller
    if ids := list(parents):
        yield pa.record_batch({"id": ids, "parent": [find_root(node) for node in ids]})
