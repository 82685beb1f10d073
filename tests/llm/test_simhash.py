import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from orderbarn.llm import queries, simhash
from orderbarn.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from orderbarn.llm.vantage_tree import fit_shards, find_near_pairs, route
from orderbarn.operators.components import connected_components
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_concatenations,
    random_prose,
)
from tests.support import collect_by_key, rows, table_rows


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    component_ids = {}
    keys = np.array(sorted(fingerprints))
    values = np.array([fingerprints[key] % 2**64 for key in keys.tolist()], np.uint64)
    for root in keys.tolist():
        frontier = {root} - component_ids.keys()
        while frontier:
            component_ids[key := frontier.pop()] = root
            neighbours = keys[
                np.bitwise_count(values ^ np.uint64(fingerprints[key] % 2**64))
                <= max_distance
            ]
            frontier.update(
                neighbour
                for neighbour in neighbours.tolist()
                if neighbour not in component_ids
            )
    return component_ids


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Generate fingerprints forming short random walks, one long chain and a dense cluster."""
    rng = random.Random(9)
    fingerprints = set(range(1024))
    for steps, max_flips in [(4, 3)] * 600 + [(500, 2)]:
        point = rng.getrandbits(64)
        for _ in range(steps):
            fingerprints.add(
                point := point
                ^ sum(
                    1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
                )
            )
    return np.array(
        rng.sample(sorted(fingerprints), len(fingerprints)), np.uint64
    ).view(np.int64)


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_sharded_pair_search_matches_brute_force(points, max_distance):
    left, right = np.nonzero(
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= max_distance
    )
    shards = dict(
        route(fit_shards(points[:400], 64, max_distance), points, max_distance)
    )
    blocks = [
        block
        for shard in shards.values()
        for block in find_near_pairs(shard, max_distance)
    ]
    actual = {frozenset(pair) for block in blocks for pair in zip(*block)}
    assert len(shards) > 4
    assert actual == {
        frozenset(pair)
        for pair in zip(points[left], points[right])
        if pair[0] != pair[1]
    }


def test_connected_components_span_shards(spark, points):
    fingerprints_df = make_df(spark, {"fingerprint": pa.int64()}, zip(points.tolist()))
    expected = reference_components({point: point for point in points.tolist()})
    edges_df = link_fingerprints(fingerprints_df, 2, shard_points=400)
    assert collect_by_key(connected_components(edges_df)) == {
        key: root for key, root in expected.items() if key != root
    }


def test_subtrees_split_oversized_shards(spark, points, monkeypatch):
    monkeypatch.setattr(simhash, "_TREE_SHARDS", 8)
    fingerprints_df = make_df(spark, {"fingerprint": pa.int64()}, zip(points.tolist()))
    shards_df = (
        simhash.shard_fingerprints(fingerprints_df, 2, shard_points=300)
        .groupBy("leaf")
        .agg({"fingerprint": "collect_list"})
    )
    shards = [np.array(shard) for shard in collect_by_key(shards_df).values()]
    actual = {
        frozenset(pair)
        for shard in shards
        for block in find_near_pairs(shard, 2)
        for pair in zip(*block)
    }
    left, right = np.nonzero(
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= 2
    )
    # Exclude the dense cluster from the size check: its points are near every boundary, so splits barely shrink it.
    assert (
        len(shards) > 8
        and max(np.count_nonzero(shard >> 10) for shard in shards) < 1.2 * 300
    )
    assert actual == {
        frozenset(pair)
        for pair in zip(points[left], points[right])
        if pair[0] != pair[1]
    }


def test_overlap_preserves_shard_count_with_bounded_replication():
    sample, held_out = np.random.default_rng(0).integers(
        -(2**63), 2**63 - 1, (2, 16_000)
    )
    shards = dict(route(fit_shards(sample, 100, 2), held_out, 2))
    assert len(shards) == 100 and sum(map(len, shards.values())) < 3.5 * len(held_out)


def test_fingerprints_and_groups_match_reference(spark):
    rng = random.Random(10)
    long_text = random_prose(rng, 2000)
    texts = [
        *random_concatenations(rng, [*"aAÉé \t\v\f\r\n\xa0\x1c"], 200, 9),
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " more",
        "a b " * 40_000,
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    actual = collect_by_key(group_near_duplicates(documents(spark, texts)))
    assert {key: value % 2**64 for key, (value, _) in actual.items()} == fingerprints
    assert {key: group for key, (_, group) in actual.items()} == reference_components(
        fingerprints
    )


def test_deduplication_keeps_one_row_per_group(spark):
    input_rows = [
        (None, "a b"),
        (5, "A  b"),
        (5, "A  b"),
        (6, "a b"),
        (5, "other"),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(
            spark, DOCUMENTS, input_rows + [(key, "hot") for key in range(10, 3000)]
        )
    )
    expected = [(10, "hot"), (5, "A  b"), (5, "other"), (8, None), (None, "alone")]
    assert sorted(rows(deduplicated_df, "doc_id", "text"), key=str) == expected


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_id_and_text_ties_are_broken_deterministically(spark, sources):
    docs_df = spark.range(1, numPartitions=1).selectExpr(
        "id AS doc_id", "'a b' AS text"
    )
    tied_df = docs_df.selectExpr(
        "*", f"explode(split('{sources}', '')) AS source", "map('of', source) AS notes"
    )
    assert rows(drop_near_duplicates(tied_df), "source", "notes.of") == [("a", "a")]


def test_near_duplicate_report_matches_reference_on_full_table(spark, folder):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in table_rows(folder, "documents")
    }
    expected = {
        key: (f"{fingerprints[key]:016x}", group)
        for key, group in reference_components(fingerprints).items()
    }
    assert collect_by_key(queries.near_duplicate_groups(spark, folder)) == expected
