"""Tests that applying a combined write log to all three tables matches applying each write sequentially."""

import random
from decimal import Decimal
from functools import partial

import pytest

from orderbarn.operators import line_states, write_log
from orderbarn.plans import editing
from orderbarn.queries import store as store_queries
from orderbarn.queries.dataset import RUN_TIME, Dataset
from orderbarn.schemas import ORDER_ITEMS, STORED_TABLES, WRITE_FEEDS
from tests import models
from tests.support import (
    assert_same_rows,
    at,
    customer,
    collect_by_key,
    line,
    order,
    rows,
    table_rows,
    write,
)


def assert_matches_sequential_writes(dataset: Dataset) -> None:
    stored, writes = (
        [table_rows(dataset.folder, table.name) for table in group]
        for group in zip(*WRITE_FEEDS.items())
    )
    store = dataset.store()
    report_df = editing.apply_permitted_writes(dataset.writes(), store, RUN_TIME)
    assert rows(report_df, "sum(writes)") == [(sum(map(len, writes)),)]
    for table, expected, rejected_ids in zip(
        STORED_TABLES, *models.apply_permitted_writes(stored, writes, RUN_TIME)
    ):
        assert (
            collect_by_key(
                store.read(editing.REJECTED_WRITES[table]), "write_id", "reason"
            ).keys()
            == rejected_ids
        )
        assert_same_rows(
            store.read(table),
            [tuple(map(row.get, table.columns)) for row in expected.values()],
        )


def test_full_dataset_matches_sequential_writes(spark, folder):
    assert_matches_sequential_writes(Dataset(spark, folder))


@pytest.mark.parametrize(
    "line_ids", [1, 6, 150], ids=["one line", "busy lines", "busy orders"]
)
def test_random_writes_to_hot_keys_match_sequential_writes(
    export, settings, monkeypatch, line_ids
):
    monkeypatch.setattr(
        write_log,
        "judge_line_events",
        partial(line_states.judge_line_events, slices=60),
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(line_ids)
    users = [None, "u", "u", ""]
    parent_ids = [*"aaabcd", "", None]

    def generate_writes(count: int, keys: list, **choices: list) -> list[dict]:
        choices |= {
            "caller_id": users,
            "sent_at": [at(second) for second in range(150)],
        }
        ops = ["insert", "insert", "upsert", "update", "update", "delete", "merge"]
        payloads = (
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(count)
        )
        return [
            write(index, rng.choice(ops), rng.choice(keys), **payload)
            for index, payload in enumerate(payloads)
        ]

    amounts = [None, Decimal(-(10**8)), *map(Decimal, range(6))]
    texts = [None, "", "x", "y"]
    customer_ids = parent_ids + [None] * 6
    dataset = export(
        shop_customers=[customer("a", user_id="u", email="kept"), customer("b")],
        shop_orders=[
            order(key, customer_id=buyer, user_id=user)
            for key, buyer, user in zip("abz", "acb", users)
        ],
        shop_order_items=[
            line(key, 1, id=str(line_id))
            for line_id, key in enumerate("aabcz", start=-1)
        ],
        customer_writes=generate_writes(
            100, parent_ids, name=texts, email=texts, user_id=users
        )
        * 2,
        order_writes=generate_writes(
            200,
            parent_ids,
            platform=texts,
            order_date=[at()],
            customer_id=customer_ids,
            tax=amounts,
            user_id=users,
        ),
        item_writes=generate_writes(
            900,
            list(map(str, range(line_ids))),
            order_id=parent_ids,
            product_name=texts,
            price=amounts,
            subtotal=amounts,
        ),
    )
    assert_matches_sequential_writes(dataset)


def test_skewed_line_id_is_split_across_tasks(export, settings, monkeypatch):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    slice_fn = line_states.cut_into_slices
    outputs = []
    monkeypatch.setattr(
        line_states,
        "cut_into_slices",
        lambda *args: outputs.append(slice_fn(*args)) or outputs[0],
    )
    lines = [line("A", number) for number in range(600)]
    writes = [
        write(key, "update", f"A-{key if key % 3 else 0}", price=Decimal(key))
        for key in range(600)
    ]
    assert_matches_sequential_writes(
        export(shop_orders=[order("A")], shop_order_items=lines, item_writes=writes)
    )
    assert (
        max(
            collect_by_key(
                outputs[0].filter("id = 'A-0'").groupBy("slice").count()
            ).values()
        )
        < 0.8 * 200
    )


def test_parent_writes_apply_first_and_order_deletes_cascade_to_lines(export):
    fields = {
        "order_id": "A",
        "product_name": "rice",
        "price": Decimal(2),
        "subtotal": Decimal(2),
    }
    dataset = export(
        order_writes=[
            write(
                9,
                "insert",
                "A",
                sent_at=at(1),
                platform="base",
                order_date=at(),
                user_id="u",
                caller_id="u",
            ),
            write(4, "delete", "A", caller_id="u"),
            write(5, "upsert", "A", platform="base", order_date=at()),
        ],
        item_writes=[
            write(0, "insert", "early", **fields),
            write(1, "insert", "A-1", caller_id="u", **fields),
            write(2, "insert", "A-1", caller_id="u", **fields),
            write(3, "delete", "A-1"),
            write(6, "update", "A-1", **fields),
            write(7, "upsert", "A-2", **fields),
        ],
    )
    result_df = store_queries.apply_permitted_writes(dataset.spark, dataset.folder)
    assert collect_by_key(
        result_df,
        "id",
        "table_name",
        "user_id",
        "status",
        "tax",
        "quantity",
        "unit",
        "created_at",
    ) == {
        "A": ("shop_orders", None, "未処理", 0, None, None, RUN_TIME),
        "A-2": ("shop_order_items", None, None, None, 1, "kg", RUN_TIME),
    }
    editing.apply_permitted_writes(dataset.writes(), store := dataset.store(), RUN_TIME)
    rejection_reasons = collect_by_key(
        store.read(editing.REJECTED_WRITES[ORDER_ITEMS]), "write_id", "reason"
    )
    assert rejection_reasons == {
        0: "unknown_parent",
        2: "duplicate",
        3: "denied",
        6: "missing",
    }
