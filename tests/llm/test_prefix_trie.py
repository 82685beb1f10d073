"""Test the prefix trie against a reference that enumerates every prefix. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderbarn.llm import prefix_trie, queries
from orderbarn.llm.prefix_intervals import SparseTable
from tests.llm.support import make_df
from tests.support import assert_same_rows, collect_by_key, records, table_rows

TURN_SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def reference_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_bytes = defaultdict(int)
    for prefix, conv_ids in members.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not children[prefix]
            saved_bytes[prefix[:depth]] += (
                (len(conv_ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )

    def build_node(prefix: tuple, conv_ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = members[prefix[:-1]][0] if prefix else None
        stats = (
            len(conv_ids),
            len(children[prefix]),
            leaf_counts[prefix],
            saved_bytes[prefix],
        )
        return (
            conv_ids[0],
            len(prefix),
            parent_id,
            *stats,
            sha256(terminal_ids.encode()).hexdigest(),
        )

    return [build_node(*entry) for entry in members.items()]


def build_conversation_trie(
    spark, conversations: dict[int, list[tuple[str, str]]]
) -> prefix_trie.Trie:
    turn_rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    ids_df = make_df(spark, {"conv_id": pa.int64()}, zip(conversations))
    return prefix_trie.build_trie(make_df(spark, TURN_SCHEMA, turn_rows), ids_df)


def test_sparse_table_matches_linear_scan():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 8, 37):
        values = rng.integers(0, 4, size)
        table, (first, last) = SparseTable(values), np.triu_indices(size)
        assert table.minimum(first, last).tolist() == [
            values[a : b + 1].min() for a, b in zip(first, last)
        ]
        for threshold in range(5):
            starts = [0, *(i for i in range(1, size) if values[i] < threshold), size]
            expected = [
                (a, b - 1) for a, b in zip(starts, starts[1:]) for _ in range(a, b)
            ]
            assert (
                list(zip(*table.extents(np.arange(size), np.full(size, threshold))))
                == expected
            )


@pytest.mark.parametrize("block_rows", [1, 5, 10_000])
def test_nodes_are_independent_of_block_boundaries(spark, settings, block_rows):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(block_rows),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(block_rows)
    choices = [("user", "hi"), ("use", "rhi"), ("assistant", "こんにちは"), ("", "")]
    conv_ids = range(-50_000, 250_000, 1000)
    conversations = {
        conv_id: rng.choices(choices, [6, 1, 3, 1], k=rng.randint(0, 7))
        for conv_id in conv_ids
    }
    conversations |= {conv_id + 1: choices[:3] for conv_id in conv_ids[:150]}
    trie = build_conversation_trie(spark, conversations)
    assert_same_rows(prefix_trie.describe_nodes(trie), reference_nodes(conversations))

    nodes = records(trie.nodes)
    positions = collect_by_key(trie.members(), "conv_id", "position")
    conv_id_by_node = {
        (node["depth"], node["first"]): node["conv_id"] for node in nodes
    }
    for node in nodes:
        prefix = conversations[node["conv_id"]][: node["depth"]]
        member_ids = {
            conv_id
            for conv_id, position in positions.items()
            if node["first"] <= position <= node["last"]
        }
        assert member_ids == {
            conv_id
            for conv_id, turns in conversations.items()
            if turns[: node["depth"]] == prefix
        }
        assert (
            conv_id_by_node.get((node["depth"] - 1, node["parent_first"]))
            == node["parent_conv_id"]
        )


def test_handles_nulls_duplicates_long_texts_and_column_collisions(spark):
    long_text = "é" * 500_000
    input_rows = [
        *[(1, 5, "user", long_text), (1, None, None, None), (1, 5, "user", long_text)],
        *[(2, -3, "", ""), (2, 0, "user", long_text), (None, 0, "user", "nobody's")],
    ]
    turns_df = make_df(spark, TURN_SCHEMA, input_rows).withColumns(
        dict.fromkeys(["path", "step", "size", "depth"], F.lit("own"))
    )
    expected = {
        1: [("", ""), ("user", long_text), ("user", long_text)],
        2: [("", ""), ("user", long_text)],
    }
    assert_same_rows(
        prefix_trie.describe_nodes(prefix_trie.build_trie(turns_df)),
        reference_nodes(expected),
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    input_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    nodes_df = prefix_trie.build_trie(
        make_df(spark, TURN_SCHEMA, input_rows), size="10"
    ).nodes
    assert collect_by_key(nodes_df, "depth", "n_convs", "saved") == {
        0: (2, 20),
        1: (2, 20),
        2: (2, 10),
    }


@pytest.mark.parametrize(
    "conversations", [{}, {4: [], 3: []}], ids=["none", "turnless"]
)
def test_conversations_without_turns(spark, conversations):
    assert_same_rows(
        prefix_trie.describe_nodes(build_conversation_trie(spark, conversations)),
        reference_nodes(conversations),
    )


def test_trie_matches_reference_on_full_table(spark, folder):
    conversations = defaultdict(list)
    for row in sorted(table_rows(folder, "conversations"), key=lambda row: row["turn"]):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_same_rows(
        queries.conversation_prefixes(spark, folder), reference_nodes(conversations)
    )
