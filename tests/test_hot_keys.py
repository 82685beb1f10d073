"""Tests that operators splitting hot keys across tasks match a sequential reference for any partition boundaries."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest

from orderbarn.analytics import baskets, identities, spellings
from orderbarn.operators.replay import replay_order_writes
from orderbarn.operators.sequences import cut_into_slices, find_value_runs
from orderbarn.schemas import CUSTOMERS, ORDER_ITEMS, ORDER_WRITES, ORDERS
from tests import models
from tests.support import (
    assert_same_rows,
    at,
    customer,
    line,
    order,
    rows,
    table_rows,
    write,
)


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def busy_writes(export, chance):
    user_ids = [None, "", "u1", "u2"]
    writes = [
        write(
            write_id,
            chance.choice(["insert", "upsert", "update", "delete", "delete", "merge"]),
            chance.choice(
                ["hot"] * 8 + ["warm"] * 3 + [None, "", "A", "B", f"cold{write_id}"]
            ),
            sent_at=at(chance.randrange(20)),
            caller_id=chance.choice(user_ids),
            user_id=chance.choice([None, *user_ids]),
            platform=chance.choice([None, "", "base", "base"]),
            order_date=at(),
            status=chance.choice(["new"] * 30 + ["done", None]),
        )
        for write_id in range(900)
    ]
    return export(
        order_writes=writes + writes[:50],
        shop_orders=[order("hot", user_id="u1"), order("A")],
    )


def test_slices_are_balanced_despite_key_skew(busy_writes):
    sliced_df = cut_into_slices(
        busy_writes.read(ORDER_WRITES), "id", ["sent_at", "write_id"], 10
    )
    assert max(Counter(rows(sliced_df, "slice")).values()) < 150


@pytest.mark.parametrize("slices", [3, 60])
def test_replay_across_slices_matches_reference_model(busy_writes, slices):
    expected = models.replay_writes(
        *(
            table_rows(busy_writes.folder, name)
            for name in ("order_writes", "shop_orders")
        )
    )
    assert_same_rows(
        replay_order_writes(*busy_writes.tables(ORDER_WRITES, ORDERS), slices), expected
    )


@pytest.mark.parametrize("slices", [3, 60])
def test_value_runs_across_slices_match_sequential_scan(busy_writes, slices):
    events = sorted(
        table_rows(busy_writes.folder, "order_writes"),
        key=lambda row: (repr(row["id"]), row["sent_at"], row["write_id"]),
    )
    expected = []
    for key, key_events in groupby(events, lambda row: row["id"]):
        runs = [
            (status, [row["sent_at"] for row in run])
            for status, run in groupby(key_events, lambda row: row["status"])
        ]
        end_times = [times[0] for _, times in runs[1:]] + [None]
        expected += [
            (key, i + 1, status, times[0], end_times[i], len(times))
            for i, (status, times) in enumerate(runs)
        ]
    runs_df = find_value_runs(
        busy_writes.read(ORDER_WRITES).distinct(),
        "id",
        "status",
        ["sent_at", "write_id"],
        slices,
    )
    assert_same_rows(runs_df, expected)


def test_identity_resolution_handles_long_chains_and_skewed_email(
    export, chance, settings
):
    # Use a tiny target partition size so Spark splits partitions and one ID's edges span several tasks.
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"})
    shuffled_ids = [f"s{i}" for i in chance.sample(range(300), 300)]
    ascending_ids = [f"a{i:03d}" for i in range(300)]
    customers = [
        customer(
            customer_id,
            email=f" {chain[0]}{position // 2}@Mail.example",
            phone=f"０{chain_id}-{(position + 1) // 2:03d}",
        )
        for chain_id, chain in enumerate((shuffled_ids, ascending_ids), start=1)
        for position, customer_id in enumerate(chain)
    ]
    customers += [
        customer(
            f"shared{i}", email=chance.choice(["x@mail.example", "X@mail.example "])
        )
        for i in range(300)
    ]
    customers += [
        customer(customer_id, email=" ", phone="000-0000")
        for customer_id in ("～", "🍅")
    ]
    customers += [
        customer(f"{customer_id}9", phone="9") for customer_id in ("～", "🍅")
    ]
    data = export(shop_customers=customers)
    expected = models.resolve_identities(table_rows(data.folder, "shop_customers"))
    assert Counter(count for *_, count in expected) == {300: 900, 1: 2, 2: 2}
    assert_same_rows(identities.resolve_identities(data.read(CUSTOMERS)), expected)


def test_finds_similar_names_with_salted_ngrams(export, chance, monkeypatch):
    monkeypatch.setattr(spellings, "_NAMES_PER_SALT", 20)
    product_names = [
        "".join(chance.choices("abＡB🍅 ", k=chance.randrange(1, 14)))
        for _ in range(400)
    ]
    data = export(
        shop_orders=[order("A", user_id="u1"), order("B", user_id=""), order("C")],
        shop_order_items=[
            line(chance.choice("AAABC"), line_no, product_name=name)
            for line_no, name in enumerate(product_names)
        ],
    )
    expected = models.find_similar_names(
        *(table_rows(data.folder, name) for name in ("shop_orders", "shop_order_items"))
    )
    assert len(expected) > 100
    assert_same_rows(
        spellings.find_similar_product_names(*data.tables(ORDERS, ORDER_ITEMS)),
        expected,
    )


def test_finds_frequent_itemsets_with_one_very_large_order(export, chance):
    products_by_order = {
        str(i): chance.choices([*"abcdefgh", "商品名不明"], k=chance.randrange(7))
        for i in range(400)
    }
    itemset_counts = Counter(
        itemset
        for products in [*products_by_order.values(), "abcdefgh"]
        for size in (2, 3, 4)
        for itemset in combinations(sorted(set(products) - {"商品名不明"}), size)
    )
    products_by_order["giant"] = [*"abcdefgh", *(f"rare {i}" for i in range(3000))]
    data = export(
        shop_orders=[order(order_id, user_id="u") for order_id in products_by_order],
        shop_order_items=[
            line(order_id, line_no, product_name=name)
            for order_id, names in products_by_order.items()
            for line_no, name in enumerate(names)
        ],
    )
    expected = [
        ("u", itemset, count, count / 401)
        for itemset, count in itemset_counts.items()
        if count >= 5
    ]
    assert_same_rows(
        baskets.find_frequent_itemsets(*data.tables(ORDERS, ORDER_ITEMS)), expected
    )
