"""Build the trie nodes for one block of sorted paths without using a stack.

In sorted order, the paths sharing a prefix of length d form a contiguous interval, which extends as long as the longest
common prefix (LCP) of adjacent paths is at least d. A sparse table over the LCP array finds the bounds of each candidate
prefix independently. All node statistics are then range minima or range sums over that interval.
"""

from hashlib import sha256

import numpy as np
import pyarrow as pa

from orderbarn.llm.batches import lengths_to_offsets, lengths_to_parent_indices, ranges

# A path is the concatenation of a conversation's turn digests.
DIGEST_BYTES = 16
# Node statistics that are summed across all blocks the node's interval spans.
SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved")
_NUMERIC_COLUMNS = (
    "depth",
    "first",
    "last",
    "conv_id",
    "parent_first",
    "parent_conv_id",
    "size",
    *SUM_COLUMNS,
)
BLOCK_NODE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS)
    + ", path_id binary, edge binary, parent_edge binary"
)


class SparseTable:
    """Range minimum queries using the minima of all ranges of power-of-two length. Two of these cover any range."""

    def __init__(self, values: np.ndarray):
        self.minima = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self.minima)):
            prev_minima = self.minima[level - 1]
            half = 1 << level - 1
            self.minima[level, :-half] = np.minimum(
                prev_minima[:-half], prev_minima[half:]
            )

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        return np.minimum(
            self.minima[level, first], self.minima[level, last + 1 - (1 << level)]
        )

    def extents(
        self, rows: np.ndarray, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the widest interval around each row in which all values but the first are at least ``threshold``."""
        first = rows.astype(np.int64)
        last = rows.astype(np.int64)
        end = self.minima.shape[1]
        for level in reversed(range(len(self.minima))):
            minima, step = self.minima[level], 1 << level
            first -= step * (
                (first >= step)
                & (minima.take(first - step + 1, mode="clip") >= threshold)
            )
            last += step * (
                (last + step < end) & (minima.take(last + 1, mode="clip") >= threshold)
            )
        return first, last


def common_prefix_lengths(paths: list[bytes]) -> np.ndarray:
    """Return the LCP length, in turns, of each pair of adjacent paths."""
    lengths = np.fromiter(map(len, paths), np.int64) // DIGEST_BYTES
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, DIGEST_BYTES // 8)
    offsets = lengths_to_offsets(lengths)
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    differs = (
        turns[ranges(offsets[:-2], min_lengths)]
        != turns[ranges(offsets[1:-1], min_lengths)]
    ).any(axis=1)
    lcp = min_lengths.copy()
    np.minimum.at(
        lcp,
        lengths_to_parent_indices(min_lengths)[differs],
        ranges(np.zeros_like(min_lengths), min_lengths)[differs],
    )
    return lcp


def build_block_nodes(
    block: pa.RecordBatch, prev_path: bytes | None, block_offset: int
) -> pa.RecordBatch:
    """Return one node per prefix in the block, with partial statistics over the block's rows.

    The block holds distinct paths starting at position ``block_offset``, directly after ``prev_path``. A prefix of its
    first or last path may span other blocks, so it gets a digest, ``edge``, as the key for merging its partial results.
    """
    paths = block["path"].to_pylist()
    conv_counts = block["copies"].to_numpy()
    lengths = block["sizes"].value_lengths().to_numpy()
    lcp = common_prefix_lengths([prev_path or b"", *paths])
    lcp_table = SparseTable(lcp)
    conv_id_table = SparseTable(block["conv_id"].to_numpy())

    # A path's candidate nodes are the prefixes it does not share with the previous path in this block.
    min_depths = np.append(0, lcp[1:] + 1)
    node_counts = lengths + 1 - min_depths
    rows = lengths_to_parent_indices(node_counts)
    depths = ranges(min_depths, node_counts)
    starts_in_block = (depths > lcp[rows]) | (prev_path is None)
    first, last = lcp_table.extents(rows, depths)
    parent_first, _ = lcp_table.extents(rows, depths - 1)
    parents = np.maximum(
        lengths_to_offsets(node_counts)[parent_first]
        + depths
        - 1
        - min_depths[parent_first],
        0,
    )

    cum_sizes = lengths_to_offsets(block["sizes"].flatten().to_numpy())
    turn_offsets = lengths_to_offsets(lengths)[:-1]

    def get_prefix_size(
        depth: np.ndarray, row: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return (
            cum_sizes[turn_offsets[row] + np.maximum(depth, 0)]
            - cum_sizes[turn_offsets[row]]
        )

    def sum_over_intervals(values: np.ndarray) -> np.ndarray:
        cumsum = lengths_to_offsets(values)
        return cumsum[last + 1] - cumsum[first]

    # A path adds a leaf unless it extends the previous path. It saves their common prefix and its duplicates in full.
    is_branch = lcp < np.append(len(prev_path or b"") // DIGEST_BYTES, lengths[:-1])
    shared_sizes = get_prefix_size(lcp)
    ancestor_sizes = get_prefix_size(depths - 1, rows)
    n_convs = sum_over_intervals(conv_counts)
    saved = (
        sum_over_intervals(shared_sizes + (conv_counts - 1) * get_prefix_size(lengths))
        - n_convs * ancestor_sizes
    )
    is_root = depths == 0
    is_terminal = depths == lengths[rows]

    boundary_keys = np.full(len(rows), None)
    boundary_keys[first == 0], boundary_keys[last == len(paths) - 1] = _prefix_digests(
        paths[0]
    ), _prefix_digests(paths[-1])
    boundary_keys = pa.array(boundary_keys, pa.binary())
    min_conv_ids = conv_id_table.minimum(first, last)
    return pa.record_batch(
        {
            "depth": depths,
            "first": block_offset + first,
            "last": block_offset + last,
            "conv_id": min_conv_ids,
            "parent_first": pa.array(block_offset + parent_first, mask=is_root),
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=is_root),
            "size": get_prefix_size(depths, rows) - ancestor_sizes,
            "n_convs": n_convs,
            "n_ends": conv_counts[rows] * is_terminal,
            "n_children": np.bincount(
                parents[starts_in_block & ~is_root], minlength=len(rows)
            ),
            "n_leaves": sum_over_intervals(is_branch)
            + (starts_in_block & ~is_branch[first]),
            "saved": saved - starts_in_block * (shared_sizes[first] - ancestor_sizes),
            "path_id": block["path_id"].take(pa.array(rows, mask=~is_terminal)),
            "edge": boundary_keys,
            "parent_edge": boundary_keys.take(pa.array(parents, mask=is_root)),
        }
    )


def _prefix_digests(path: bytes) -> np.ndarray:
    hasher, digests = sha256(), [b""]
    for offset in range(0, len(path), DIGEST_BYTES):
        hasher.update(path[offset : offset + DIGEST_BYTES])
        digests.append(hasher.digest())
    return np.array(digests, object)
