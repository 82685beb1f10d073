from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from orderbarn.llm import neighbours, queries
from orderbarn.llm.neighbours import (
    build_index,
    calibrate,
    find_nearest_neighbours,
    search,
)
from tests.llm.support import make_df
from tests.support import records, rows, table_rows

VECTOR_SCHEMA = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}


def recall(
    results: list[tuple], vectors: dict[int, list], query_ids: list[int]
) -> float:
    """Return recall@5 against a brute-force search, asserting that the returned scores and ranks are exact."""
    ids = np.array(list(vectors))
    values = np.array(list(vectors.values()))
    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        scores = dict(
            zip(
                ids.tolist(),
                (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1).tolist(),
            )
        )
        nearest = sorted(
            scores.keys() - {query_id}, key=lambda key: (-scores[key], key)
        )
        actual = sorted(row[1:] for row in results if row[0] == query_id)
        ranked_ids = sorted((key for _, key, _ in actual), key=nearest.index)
        assert actual == [
            (rank, key, pytest.approx(scores[key], abs=1e-12))
            for rank, key in enumerate(ranked_ids, 1)
        ]
        assert len(actual) == 5
        hits += len(set(ranked_ids) & set(nearest[:5]))
    return hits / (5 * len(query_ids))


def layout(index: neighbours.VectorIndex) -> dict:
    agg_exprs = (
        "sum(size) AS rows",
        "count(*) AS leaves",
        "max(size) AS largest",
        "max(parts) AS parts",
    )
    return records(index.leaves.selectExpr(*agg_exprs))[0]


def test_calibration_reaches_target_recall_and_probing_all_leaves_is_exact(spark):
    rng = np.random.default_rng(0)
    values = (
        rng.normal(size=(30, 12))[rng.integers(30, size=6000)]
        + rng.normal(size=(6000, 12)) / 2
    )
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist()))
    df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    query_ids = list(range(0, 6000, 100))
    index = build_index(df, leaf_rows=32)
    query_df = df.filter("vec_id % 100 = 0")
    num_leaves = layout(index)["leaves"]
    assert layout(index)["rows"] == 6000 and layout(index)["parts"] > 1

    num_probes, measured_recall, _ = calibrate(index, query_df, recall=0.9)
    recalls = [
        recall(rows(search(index, query_df, 5, count)), vectors, query_ids)
        for count in (1, num_probes, num_leaves)
    ]
    assert num_probes < num_leaves / 4
    assert (
        recalls[0] < 0.9 <= recalls[1] == pytest.approx(measured_recall)
        and recalls[2] == 1
    )


def test_duplicate_vectors_are_pruned_and_parallel_vectors_are_split_across_parts(
    spark,
):
    values = np.random.default_rng(1).normal(size=(6000, 8))
    values[::3] = values[0]
    values[1::3] = np.outer(np.arange(1, 2001), np.eye(8)[0])
    vectors = dict(enumerate(values.tolist()))
    query_ids = [0, 1, 2, 15, 18, 5997, 5998]
    df = make_df(spark, VECTOR_SCHEMA, [*vectors.items(), *[(3, vectors[3])] * 10])
    index = build_index(df)
    pruned_index = neighbours.prune_duplicate_vectors(index, 5)
    assert layout(index)["rows"] == 6010 and layout(pruned_index)["rows"] == 4000 + 6
    assert layout(pruned_index)["parts"] > 1
    result = search(
        index, df.filter(df.vec_id.isin(query_ids)), 5, layout(index)["leaves"]
    )
    assert recall(rows(result), vectors, query_ids) == 1


def test_fixed_size_top_level_keeps_leaves_small_and_scan_fraction_falls_as_data_grows(
    spark,
):
    rng, scan_fractions = np.random.default_rng(2), []
    for size in (3_000, 48_000):
        centres = rng.normal(size=(size // 100, 8))
        values = (
            centres[rng.integers(len(centres), size=size)]
            + rng.normal(size=(size, 8)) / 8
        )
        vectors = dict(enumerate(values.tolist()))
        step = size // 40
        df = make_df(spark, VECTOR_SCHEMA, vectors.items())
        index = build_index(df, leaf_rows=32, max_sample_values=8 * 64)
        query_df = df.filter(f"vec_id % {step} = 0")
        assert len(list(index.top.best_bins(values[0]))) <= 16 and index.tiers
        assert layout(index)["rows"] == size and layout(index)["largest"] < 5 * 32
        num_probes, _, scan_fraction = calibrate(index, query_df)
        scan_fractions.append(scan_fraction)
    assert (
        recall(
            rows(search(index, query_df, 5, num_probes)),
            vectors,
            list(range(0, size, step)),
        )
        >= 0.9
    )
    assert scan_fractions[1] < scan_fractions[0] / 4


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    df = make_df(
        spark,
        VECTOR_SCHEMA,
        enumerate([[1, 0], [0, 1], [-1, 0], [0, 0, 2], [0, 0, 1], [1]]),
    )
    result = find_nearest_neighbours(df, df.filter("vec_id >= 2"), k=1)
    assert sorted(rows(result)) == [(2, 1, 1, 0), (3, 1, 4, 1), (4, 1, 3, 1)]


def test_duplicate_vectors_are_pruned_before_shuffle(spark, monkeypatch, capsys):
    index = build_index(
        make_df(spark, VECTOR_SCHEMA, [(key, [1, 2]) for key in range(200)])
    )
    monkeypatch.setattr(neighbours, "stage", lambda df: df.explain() or df)
    assert sorted(
        rows(neighbours.prune_duplicate_vectors(index, 1).rows, "vec_id")
    ) == [(0,), (1,)]
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_search_plan_has_no_join_that_could_broadcast_probes(spark, capsys):
    df = make_df(
        spark,
        VECTOR_SCHEMA,
        enumerate(np.random.default_rng(3).normal(size=(300, 4)).tolist()),
    )
    search(build_index(df, leaf_rows=16), df, 5, 4).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert len(joins) == 1 and "[leaf#" in joins[0]


def test_partitioning_probe_queues_into_bounded_tasks_preserves_results(
    spark, monkeypatch
):
    df = make_df(
        spark,
        VECTOR_SCHEMA,
        enumerate(np.random.default_rng(4).normal(size=(600, 4)).tolist()),
    )
    index = build_index(df, leaf_rows=32, max_sample_values=4 * 32)
    expected = sorted(rows(search(index, df, 5, 4)))
    monkeypatch.setattr(neighbours, "_TASK_BINS", 1000)
    assert (
        index.tiers
        and neighbours._build_probe_queues(index, df, 16).rdd.getNumPartitions() == 10
    )
    assert sorted(rows(search(index, df, 5, 4))) == expected and len(expected) == 3000


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [-inf, 1], [1, 1, 1]]
    valid_rows = [
        (20, [1, 0]),
        (23, [1e200, 0]),
        (22, [1e-200, 0]),
        (21, [-1, 0]),
        *[(22, [1, 1])] * 9,
    ]
    df = make_df(
        spark, VECTOR_SCHEMA, [*enumerate(invalid_vectors), (None, [1, 0]), *valid_rows]
    )
    df = df.selectExpr("*", "1 AS leaf", "2 AS part")
    result = find_nearest_neighbours(df, df.filter("vec_id <= 20"))
    assert sorted(rows(result)) == [(20, 1, 22, 1), (20, 2, 23, 1), (20, 3, 21, -1)]


def test_returns_empty_result_when_there_are_no_neighbours(spark):
    single_row_df = make_df(spark, VECTOR_SCHEMA, [(1, [1.0])])
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    results = [
        find_nearest_neighbours(*dfs)
        for dfs in (
            (single_row_df, single_row_df),
            (single_row_df, empty_df),
            (empty_df, single_row_df),
        )
    ]
    assert [(result.dtypes, result.count()) for result in results] == [
        (results[0].dtypes, 0)
    ] * 3


def test_recall_on_full_table(spark, folder):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in table_rows(folder, "embeddings")
        if row["embedding"]
    }
    results = rows(queries.nearest_embeddings(spark, folder))
    assert recall(results, vectors, [key for key in vectors if key % 50 == 0]) >= 0.9
