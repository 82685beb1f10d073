"""Near-duplicate detection using SimHash (Charikar, 2002) and exact search in vantage-point trees.

Fingerprints are deduplicated first, so any number of copies costs a single point. The top-level tree partitions the
distinct fingerprints into overlapping shards, and subtrees split shards that would not fit in memory (see ``tiers``).
Each shard is searched with its own tree, and the edges from all shards are merged into connected components. The
samples used to fit the trees affect only shard balance, never which edges are found.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderbarn.llm.corpus import DOCUMENT_KEY, deterministic_sample, pack, unpack
from orderbarn.llm.tiers import SplitPolicy, build_tiers
from orderbarn.llm.vantage_tree import ShardTree, fit_shards, find_near_pairs, route
from orderbarn.operators.components import connected_components, link_to_local_roots
from orderbarn.operators.frames import aggregate, broadcast_if_small, join_aggregate
from orderbarn.sources.files import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# 64 MB of fingerprints.
SHARD_POINTS = 8_000_000

_SEED = 42
# Maximum shard count and approximate fitting sample size for the top-level tree and each subtree.
_TREE_SHARDS, _SAMPLE_POINTS = 256, 16_384
_MIN_SHARD_POINTS = 2_000
_BLOCK_SHINGLES = 1 << 15
_LINKS = pa.schema({"id": pa.int64(), "parent": pa.int64()})


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64 of more
    than half of the shingles. A text shorter than ``shingle_words`` is a single shingle. Fingerprints are linked if
    their Hamming distance is at most ``max_distance``.

    Null and blank texts have fingerprint 0 and are linked like any other. Long texts are not truncated. Duplicate rows
    are preserved, a null id is never the smallest, and other columns are ignored. Empty input returns an empty result.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = aggregate(members, ["root"], "min(key.doc_id) AS component_id")
    return join_aggregate(members, component_ids, ["root"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged copy of the row with the smallest id in each ``group_near_duplicates`` group.

    Ties on id are broken by the smaller text hash and then by the row's JSON sort order, so a rerun or a task retry
    after executor loss keeps the same row.
    """
    members = aggregate(
        _assign_components(docs, shingle_words, max_distance),
        ["root", "key"],
        "count(*) AS copies",
    )
    canonical_keys = aggregate(
        members, ["root"], "min(struct(key.doc_id IS NULL, key)).key AS kept"
    )
    duplicates = join_aggregate(members, canonical_keys, ["root"]).filter(
        "key != kept OR copies > 1"
    )
    duplicate_keys = stage(duplicates.selectExpr("key", "key = kept AS is_kept"))

    rows = pack(docs, f"{DOCUMENT_KEY} AS key")
    tied_keys = duplicate_keys.filter("is_kept")
    deduplicated = rows.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    if not tied_keys.isEmpty():
        tied_rows = rows.join(broadcast_if_small(tied_keys), "key", "left_semi")
        deduplicated = deduplicated.union(
            aggregate(tied_rows, ["key"], "min_by(doc, to_json(doc)) AS doc")
        )
    return unpack(deduplicated)


def shard_fingerprints(
    points: DataFrame, max_distance: int, shard_points: int = SHARD_POINTS
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to one or more shards (``leaf``) so that every near pair shares a shard.

    Each split replicates the points near its boundary, so only enough shards are created to give each core one and to
    keep each shard within about ``shard_points``, including replicas.
    """
    num_points = points.count()
    num_cores = points.sparkSession.sparkContext.defaultParallelism

    def fit_tree(
        sample: pa.ChunkedArray, size: int, min_shards: int = 1
    ) -> ShardTree | int:
        """Fit a tree with shards about two-thirds full, assuming n shards hold about n ** 0.25 copies of a point."""
        num_shards = max(ceil((1.5 * size / shard_points) ** (4 / 3)), min_shards)
        return fit_shards(
            sample.to_numpy(), min(num_shards, _TREE_SHARDS), max_distance
        )

    sample = deterministic_sample(points, "fingerprint", _SAMPLE_POINTS).toArrow()[
        "fingerprint"
    ]
    top_tree = fit_tree(
        sample, num_points, min(num_cores, num_points // _MIN_SHARD_POINTS)
    )
    policy = SplitPolicy(
        "fingerprint",
        shard_points,
        _SAMPLE_POINTS,
        shard_points,
        fit_tree,
        partial(_assign_shards, max_distance),
    )
    return build_tiers(top_tree, points, policy)[0].drop("parent")


def link_fingerprints(
    points: DataFrame, max_distance: int, shard_points: int = SHARD_POINTS
) -> DataFrame:
    """Return edges (``id``, ``parent``) that connect the distinct ``fingerprint`` values as all near pairs would."""
    shards = shard_fingerprints(points, max_distance, shard_points).groupBy("leaf")
    return shards.applyInArrow(
        lambda shard: _link_shard(shard, max_distance), "id bigint, parent bigint"
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text or b"", shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return F.arrow_udf(hash_batch, "bigint")(text.cast("binary"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root`` (the smallest fingerprint in its component)."""
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    rows = stage(docs.select(F.expr(f"{DOCUMENT_KEY} AS key"), fingerprint_col))
    edges = link_fingerprints(
        stage(rows.select("fingerprint").distinct()), max_distance
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    if roots.isEmpty():
        # Spark would eliminate the join after its shuffle, losing the skew handling for hot fingerprints.
        return rows.withColumn("root", F.col("fingerprint"))
    return join_aggregate(rows, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK_SHINGLES):
        bits = np.unpackbits(hashes[start : start + _BLOCK_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _assign_shards(
    max_distance: int, tree: ShardTree | int, rows: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    shard_ids, points = zip(*route(tree, rows["fingerprint"].to_numpy(), max_distance))
    yield pa.record_batch({"fingerprint": np.concatenate(points)}), np.repeat(
        shard_ids, list(map(len, points))
    )


def _link_shard(shard: pa.Table, max_distance: int) -> pa.Table:
    """Find a shard's near pairs and contract them to at most one edge per fingerprint."""
    pairs = find_near_pairs(shard["fingerprint"].to_numpy(), max_distance)
    batches = (
        pa.record_batch(list(endpoints), schema=_LINKS)
        for endpoints in pairs
        if len(endpoints[0])
    )
    return pa.Table.from_batches(list(link_to_local_roots(batches)), _LINKS)
