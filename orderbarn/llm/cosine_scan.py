"""Task-local exact cosine similarity search between the queries routed to a shard and the vectors in their leaves."""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderbarn.llm.batches import lengths_to_parent_indices, split_on_key_change
from orderbarn.llm.kmeans_tree import l2_normalise

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf bigint"
# Number of 8-byte values processed per block.
BLOCK_VALUES = 1 << 20
# Rounding error in a matrix product varies by position, so all candidates this close to the cutoff are rescored exactly.
_ROUNDING_TOLERANCE = 1e-9


def to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to a matrix, scaling each row by a power of two.

    Scaling preserves cosine similarity and keeps the squared values within floating-point range.
    """
    values = (
        pa.chunked_array(embeddings)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(embeddings), -1)
    )
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values.astype(np.float64), -exponents)


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Vectors":
        return cls(batch["vec_id"].to_numpy(), to_scaled_matrix(batch["embedding"]))

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[indices], self.values[indices])


def scan_shards(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` matches per shard. Rows must be grouped by shard, with vectors before queries."""
    shard, vector_batches, vectors_by_leaf = None, [], {}
    for batch in batches:
        for group in split_on_key_change(batch, batch["shard"], batch["is_query"]):
            if group["shard"][0].as_py() != shard:
                shard, vector_batches, vectors_by_leaf = (
                    group["shard"][0].as_py(),
                    [],
                    {},
                )
            if not group["is_query"][0].as_py():
                vector_batches.append(group)
            elif vector_batches:
                vectors_by_leaf = vectors_by_leaf or dict(
                    _group_by_leaf(pa.concat_batches(vector_batches))
                )
                leaf_queries = (
                    (leaf, queries)
                    for leaf, queries in _group_by_leaf(group)
                    if leaf in vectors_by_leaf
                )
                matches = [
                    block
                    for leaf, queries in leaf_queries
                    for block in _find_nearest(queries, vectors_by_leaf[leaf], leaf, k)
                ]
                if matches:
                    yield _top_k_per_query(pa.concat_batches(matches), k)


def scan_all(
    probes: Vectors, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's exact ``k`` nearest neighbours among all rows in a partition."""
    top_k = []
    for batch in batches:
        matches = _find_nearest(probes, Vectors.of(batch), batch["leaf"].to_numpy(), k)
        top_k = [_top_k_per_query(pa.concat_batches([*top_k, *matches]), k)]
    yield from top_k


def _group_by_leaf(batch: pa.RecordBatch) -> Iterator[tuple[int, Vectors]]:
    vectors = Vectors.of(batch)
    leaves = batch["leaves"].flatten().to_numpy()
    order = np.argsort(leaves)
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    row_indices = np.split(
        lengths_to_parent_indices(batch["leaves"].value_lengths().to_numpy())[order],
        starts[1:],
    )
    return zip(unique_leaves.tolist(), map(vectors.take, row_indices))


def _find_nearest(
    queries: Vectors, candidates: Vectors, leaves: np.ndarray | int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest candidates, shortlisted with a matrix product and then rescored pairwise."""
    leaves = np.broadcast_to(np.int64(leaves), candidates.ids.shape)
    unit_vectors = l2_normalise(candidates.values)
    block_size = ceil(BLOCK_VALUES / len(candidates.ids))
    # Widen the shortlist to allow for a self-match and duplicate ids.
    cutoff_idx = max(len(np.unique(candidates.ids)) - k - 1, 0)
    for start in range(0, len(queries.ids), block_size):
        block = queries.take(slice(start, start + block_size))
        approx_scores = l2_normalise(block.values) @ unit_vectors.T
        is_shortlisted = (
            approx_scores
            >= np.partition(approx_scores, cutoff_idx, axis=1)[:, [cutoff_idx]]
            - _ROUNDING_TOLERANCE
        )
        rows, columns = np.nonzero(
            is_shortlisted & (block.ids[:, None] != candidates.ids)
        )
        chunks = np.array_split(
            np.arange(len(rows)), len(rows) * unit_vectors.shape[1] // BLOCK_VALUES + 1
        )
        scores = np.concatenate(
            [
                _cosine_similarities(
                    block.values[rows[idx]], candidates.values[columns[idx]]
                )
                for idx in chunks
            ]
        )
        match_arrays = [
            block.ids[rows],
            candidates.ids[columns],
            scores,
            leaves[columns],
        ]
        yield _top_k_per_query(
            pa.record_batch(match_arrays, ["query_id", "vec_id", "score", "leaf"]), k
        )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1))
    )


def _top_k_per_query(matches: pa.RecordBatch, k: int) -> pa.RecordBatch:
    ranked = matches.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = ranked["query_id"].to_numpy()
    candidate_ids = ranked["vec_id"].to_numpy()
    pair_order = np.lexsort([candidate_ids, query_ids])
    duplicates = pair_order[1:][
        (np.diff(query_ids[pair_order]) == 0)
        & (np.diff(candidate_ids[pair_order]) == 0)
    ]
    rows = np.delete(np.arange(len(ranked)), duplicates)
    return ranked.take(
        rows[
            np.arange(len(rows)) - np.searchsorted(query_ids[rows], query_ids[rows]) < k
        ]
    )
