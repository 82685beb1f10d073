"""Tests for direct upserts, updates and deletes on the stored tables."""

from decimal import Decimal

from orderbarn.operators import dashboard
from orderbarn.plans import editing, live_summary, serving
from orderbarn.schemas import (
    CUSTOMER_WRITES,
    CUSTOMERS,
    ITEM_WRITES,
    ORDER_ITEMS,
    ORDER_WRITES,
    ORDERS,
)
from tests.support import (
    assert_same_rows,
    at,
    customer,
    list_files,
    collect_by_key,
    line,
    order,
    rows,
    write,
)

NOW = at(days=31)


def test_order_upserts_apply_defaults_and_reject_invalid_writes(export):
    writes = [
        write(1, "upsert", "A", payment_method="", user_id=""),
        write(2, "upsert", "B", platform="base"),
        write(3, "upsert", "B", order_date=at(), customer_id="c"),
        write(4, "upsert", "C", platform="", order_date=at()),
        write(5, "upsert", "C", platform="base", tax=Decimal(-(10**8))),
        write(6, "upsert", "A", customer_id="nobody", status="lost"),
        write(7, "upsert", ""),
        write(8, "update", "A", status="ignored"),
    ]
    existing_order = order(
        "A", status="done", tax=Decimal(8), payment_method="cash", user_id="u"
    )
    data = export(
        order_writes=writes * 2,
        shop_orders=[existing_order],
        shop_customers=[customer("c")],
    )
    store = data.store()
    for _ in range(2):
        editing.apply_upserts(data.read(ORDER_WRITES), ORDERS, store, NOW)
    columns = (
        "id",
        "status",
        "total_amount",
        "tax",
        "payment_method",
        "user_id",
        "created_at",
        "updated_at",
    )
    assert collect_by_key(store.read(ORDERS), *columns) == {
        "A": ("未処理", 100, 0, "", "u", None, NOW),
        "B": ("未処理", 0, 0, None, None, NOW, NOW),
    }
    rejection_reasons = collect_by_key(
        store.read(editing.REJECTED_WRITES[ORDERS]), "write_id", "reason"
    )
    assert rejection_reasons == {
        4: "incomplete",
        5: "overflow",
        6: "unknown_parent",
        7: "no_id",
    }


def test_line_upserts_default_quantity_and_unit_but_preserve_subtotal(export):
    data = export(
        shop_orders=[order("A")],
        shop_order_items=[line("A", 1, quantity=Decimal(5), unit="箱")],
        item_writes=[
            write(1, "upsert", "A-1", quantity=Decimal(0), price=Decimal(7)),
            write(2, "upsert", "A-2", order_id="A"),
        ],
    )
    store = data.store()
    editing.apply_upserts(data.read(ITEM_WRITES), ORDER_ITEMS, store, NOW)
    assert collect_by_key(
        store.read(ORDER_ITEMS), "id", "quantity", "unit", "price", "subtotal"
    ) == {"A-1": (1, "kg", 7, 10)}


def test_noop_batches_write_no_files(export, store):
    writes_df = export(customer_writes=[write(1, "delete", "unknown")]).read(
        CUSTOMER_WRITES
    )
    assert not editing.apply_upserts(writes_df, CUSTOMERS, store, NOW)
    assert not editing.apply_deletes(writes_df, CUSTOMERS, store, NOW)
    assert not list_files(store.root)


def test_deletes_propagate_only_to_children_of_existing_rows(export):
    data = export(
        shop_customers=[customer("c"), customer("d")],
        shop_orders=[
            order("A"),
            order("B", customer_id="c"),
            order("C", customer_id="gone"),
        ],
        shop_order_items=[line("A", 1), line("B", 1), line("gone", 1)],
        order_writes=[
            write(write_id, "delete", key)
            for write_id, key in enumerate(("A", "A", "b", "gone", None))
        ],
        customer_writes=[
            write(1, "delete", "c"),
            write(2, "delete", "gone"),
            write(3, "update", "d"),
        ],
    )
    store = data.store()
    editing.apply_deletes(data.read(ORDER_WRITES), ORDERS, store, NOW)
    editing.apply_deletes(data.read(CUSTOMER_WRITES), CUSTOMERS, store, NOW)
    assert collect_by_key(store.read(ORDERS), "id", "customer_id", "updated_at") == {
        "B": (None, NOW),
        "C": ("gone", None),
    }
    assert sorted(rows(store.read(ORDER_ITEMS), "id")) == [("B-1",), ("gone-1",)]
    assert rows(store.read(CUSTOMERS), "id") == [("d",)]


def test_callers_can_modify_only_lines_of_visible_orders(export):
    data = export(
        shop_orders=[
            order("mine", user_id="me"),
            order("shared"),
            order("theirs", user_id="them"),
        ],
        shop_order_items=[line(key, 1) for key in ("mine", "shared", "theirs", "gone")],
        item_writes=[
            write(1, "update", "mine-1", caller_id="me", sku="changed"),
            write(2, "update", "mine-1", caller_id="me", order_id="theirs"),
            write(3, "update", "mine-1", caller_id="me", price=Decimal(10**8)),
            write(4, "delete", "mine-1"),
            write(5, "delete", "shared-1"),
            write(6, "delete", "gone-1", caller_id="me"),
            write(7, "update", "unknown", caller_id="me"),
        ],
    )
    store = data.store()
    editing.apply_permitted_changes(data.read(ITEM_WRITES), ORDER_ITEMS, store, NOW)
    assert collect_by_key(store.read(ORDER_ITEMS), "id", "sku") == {
        "mine-1": "changed",
        "theirs-1": None,
        "gone-1": None,
    }
    rejection_reasons = collect_by_key(
        store.read(editing.REJECTED_WRITES[ORDER_ITEMS]), "write_id", "reason"
    )
    assert rejection_reasons == {
        2: "moves_away",
        3: "overflow",
        4: "hidden",
        6: "hidden",
        7: "not_found",
    }


def test_backfill_persists_customer_owners_and_skips_conflicts(export):
    orders = [
        ("c", "u1", "base"),
        ("c", None, "base"),
        ("d", "u1", "base"),
        ("d", "u2", "BASE"),
    ]
    store = export(
        shop_customers=[customer("c", phone="1"), customer("d")],
        shop_orders=[
            order(str(i), customer_id=key, user_id=user, platform=platform)
            for i, (key, user, platform) in enumerate(orders)
        ],
    ).store()
    assert collect_by_key(
        editing.backfill_customer_owners(store, NOW), "id", "outcome"
    ) == {"c": "assigned", "d": "conflict"}
    assert collect_by_key(
        store.read(CUSTOMERS), "id", "user_id", "platform", "phone", "updated_at"
    ) == {
        "c": ("u1", "base", "1", NOW),
        "d": (None, None, None, None),
    }


def test_live_summary_reflects_reassigned_orders_and_external_writes(export):
    data = export(
        shop_customers=[customer("c"), customer("d")],
        shop_orders=[
            order("A", user_id="leaves", customer_id="c"),
            *(order(key, customer_id="c") for key in "BC"),
            order("D", user_id="swaps", customer_id="c"),
            order("E", user_id="deleted"),
        ],
        shop_order_items=[line("A", 1), line("A", 2), line("new", 1)],
        order_writes=[
            write(1, "upsert", "A", user_id="arrives"),
            write(2, "upsert", "B", customer_id="d"),
            write(3, "upsert", "D", customer_id="d"),
            write(4, "upsert", "new", platform="base", order_date=at()),
            write(5, "delete", "E"),
        ],
    )
    store = data.store()
    live_summary.publish_summary(store)
    editing.apply_deletes(data.read(ORDER_WRITES), ORDERS, store, NOW)
    assert collect_by_key(
        live_summary.upsert_orders(data.read(ORDER_WRITES), store, NOW).drop("platform")
    ) == {
        "leaves": ("removed", None, None, None, None),
        "arrives": ("added", 1, 200, 2, 1),
        None: ("changed", 3, 200, 1, 2),
    }
    recomputed_df = dashboard.order_summary(store.read(ORDERS), store.read(ORDER_ITEMS))
    assert_same_rows(store.read(serving.ORDER_SUMMARY), rows(recomputed_df))
