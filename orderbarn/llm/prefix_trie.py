"""A trie of conversation prefixes that measures how much a trainer saves by computing shared prefixes once.

Each turn is hashed map-side, so no text is shuffled, and each conversation is reduced to its *path*: 16 bytes per turn.
Duplicates are counted, and the distinct paths are sorted globally and split into blocks. Each block builds its nodes
independently (see ``prefix_intervals``). A frequent prefix spans many blocks, and its partial results are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderbarn.llm.prefix_intervals import (
    BLOCK_NODE_SCHEMA,
    DIGEST_BYTES,
    SUM_COLUMNS,
    build_block_nodes,
)
from orderbarn.operators.frames import aggregate, broadcast_if_small, join_aggregate
from orderbarn.operators.sequences import cut_into_slices
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import stage

_PATH_ID = "unhex(sha2(path, 256)) AS path_id"
_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class Trie:
    """A prefix trie in which ``nodes`` has one row per distinct conversation prefix, including the empty prefix.

    A node is keyed by ``depth`` and ``first``. Its members, the conversations with that prefix, are those whose
    position lies between ``first`` and ``last``. It stores their count (``n_convs``) and minimum ``conv_id``, how many
    end at the node (``n_ends``, with their ``path_id``), ``n_children``, and the ``size`` of its last turn. For its
    subtree, including itself, it stores ``n_leaves`` and the size ``saved`` by keeping every node only once.
    ``parent_first`` and ``parent_conv_id`` are null for the root. ``paths`` maps each ``conv_id`` to its ``path_id``.
    """

    nodes: DataFrame
    paths: DataFrame

    def members(self) -> DataFrame:
        """Return each conversation's ``position`` and ``depth``, which identify its terminal node."""
        terminal_nodes = self.nodes.filter("n_ends > 0").selectExpr(
            "path_id", "first AS position", "depth"
        )
        return join_aggregate(self.paths, terminal_nodes, ["path_id"]).drop("path_id")


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: str = "octet_length(text)",
) -> Trie:
    """Build the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), comparing turns by role and text.

    ``conversations`` may list extra ``conv_id``s with no turns. ``size`` is a SQL expression over role and text.

    A null role or text is treated as empty, and null turn numbers sort first. Rows with a null ``conv_id`` and any other
    columns are ignored. Duplicate rows count as separate turns, and ties on turn number are broken by digest.
    Texts may have any length. With no conversations there are no nodes, not even a root.
    """
    paths = stage(_paths(turns, conversations, size))
    distinct_paths = aggregate(
        paths, ["path", "sizes"], "count(*) AS copies", "min(conv_id) AS conv_id"
    )
    sliced = cut_into_slices(distinct_paths, "path", [])
    # Each slice begins with a header row holding its start offset and the last path of the previous slice.
    headers = aggregate(
        sliced, ["slice"], "count(*) AS paths", "max(path) AS closing"
    ).selectExpr(
        "slice",
        "lag(closing) OVER (ORDER BY slice) AS path",
        "sum(paths) OVER (ORDER BY slice) - paths AS start",
    )
    sorted_paths = (
        union_feeds(sliced, headers)
        .repartition("slice")
        .sortWithinPartitions("slice", "path")
    )
    partial_nodes = stage(
        sorted_paths.selectExpr("*", _PATH_ID).mapInArrow(
            _build_nodes_by_block, BLOCK_NODE_SCHEMA
        )
    )
    return Trie(
        _merge_boundary_nodes(partial_nodes), paths.selectExpr("conv_id", _PATH_ID)
    )


def describe_nodes(trie: Trie) -> DataFrame:
    """Report each node by its minimum ``conv_id``, with the SHA-256 of the ascending, comma-joined ids that end there.

    Ids are sorted and concatenated in ranges of bounded size. Only the hash, which cannot be parallelised, reads all
    ranges of a node sequentially.
    """
    ids_expr = "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
    id_ranges = aggregate(
        trie.paths, ["path_id", "shiftright(conv_id, 12) AS id_range"], ids_expr
    )
    sorted_ranges = id_ranges.repartition("path_id").sortWithinPartitions(
        "path_id", "id_range"
    )
    digests = sorted_ranges.mapInArrow(
        _hash_id_lists, "path_id binary, ends_sha256 string"
    )
    terminal_nodes = trie.nodes.filter("n_ends > 0").join(digests, "path_id")
    return union_feeds(terminal_nodes, trie.nodes.filter("n_ends = 0")).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved AS saved_tokens",
        "nvl(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def _paths(turns: DataFrame, conversations: DataFrame | None, size: str) -> DataFrame:
    digest = f"left(sha2(concat(octet_length(role), ':', role, text), 256), {2 * DIGEST_BYTES})"
    filled = turns.selectExpr(
        "conv_id", "turn", "nvl(role, '') AS role", "nvl(text, '') AS text"
    )
    steps = filled.selectExpr(
        "conv_id",
        f"struct(turn, {digest} AS digest, bigint(nvl({size}, 0)) AS size) AS step",
    )
    if conversations is not None:
        steps = union_feeds(steps, conversations.select("conv_id"))
    steps_by_conv = aggregate(
        steps.filter("conv_id IS NOT NULL"),
        ["conv_id"],
        "sort_array(collect_list(step)) AS steps",
    )
    return steps_by_conv.selectExpr(
        "bigint(conv_id) AS conv_id",
        "unhex(array_join(steps.digest, '')) AS path",
        "steps.size AS sizes",
    )


def _build_nodes_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes of each block, where a block is the part of a slice within one Arrow batch."""
    prev_path, offset = None, 0
    for batch in batches:
        for first, end in pairwise(
            sorted({0, *np.flatnonzero(batch["start"].is_valid()), len(batch)})
        ):
            if batch["start"][first].is_valid:
                prev_path = batch["path"][first].as_py()
                offset = batch["start"][first].as_py()
                first = first + 1
            if first < end:
                yield build_block_nodes(batch[first:end], prev_path, offset)
                prev_path = batch["path"][end - 1].as_py()
                offset = offset + end - first


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial nodes at block boundaries and update their children's parent references."""
    merged = aggregate(
        partial_nodes.filter("edge IS NOT NULL"),
        ["edge", "parent_edge", "depth", "size"],
        *(f"min({name}) AS {name}" for name in ("first", "conv_id", "path_id")),
        "max(last) AS last",
        *(f"sum({name}) AS {name}" for name in SUM_COLUMNS),
    )
    merged = stage(merged)
    non_boundary = partial_nodes.filter("edge IS NULL")
    parents = merged.selectExpr(
        "edge AS parent_edge", "first AS parent_first", "conv_id AS parent_conv_id"
    )
    children = (
        non_boundary.filter("parent_edge IS NOT NULL")
        .drop("parent_first", "parent_conv_id")
        .unionByName(merged)
    )
    linked = children.join(broadcast_if_small(parents), "parent_edge", "left")
    return (
        non_boundary.filter("parent_edge IS NULL")
        .unionByName(linked)
        .drop("edge", "parent_edge")
    )


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the consecutive id ranges of each path as one list, in constant memory."""

    def iter_digests() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["path_id"].to_pylist(), batch["ids"].to_pylist())
        )
        for path_id, id_ranges in groupby(rows, itemgetter(0)):
            hasher = sha256(next(id_ranges)[1].encode())
            for _, ids in id_ranges:
                hasher.update(f",{ids}".encode())
            yield {"path_id": path_id, "ends_sha256": hasher.hexdigest()}

    for chunk in batched(iter_digests(), _BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(list(chunk))
