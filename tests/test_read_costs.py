"""Tests that selective queries and small batches scan only a fraction of a large store."""

from decimal import Decimal

import pytest

from orderbarn.operators.cells import in_cells_of
from orderbarn.operators.dashboard import OrderFilter, order_summary
from orderbarn.operators.merge import as_changes
from orderbarn.plans import editing, live_summary, loading, serving
from orderbarn.queries.dataset import RUN_TIME
from orderbarn.schemas import (
    CUSTOMER_WRITES,
    CUSTOMERS,
    ORDER_DOCUMENTS,
    ORDER_ITEMS,
    ORDER_WRITES,
    ORDERS,
    STORED_TABLES,
)
from orderbarn.sources.files import ScratchDir
from orderbarn.sources.store import Store
from orderbarn.streaming import ingest
from tests.support import (
    assert_same_rows,
    at,
    body,
    customer,
    document,
    collect_by_key,
    line,
    order,
    rows,
    write,
)


def count_scanned_rows(df, column: str) -> int:
    """Run the query and count the rows left after Parquet data skipping in scans that read the column."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    column_scans = (
        scan
        for scan in map(leaves.apply, range(leaves.size()))
        if column in scan.schema().fieldNames()
    )
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in column_scans
        if "Scan" in scan.nodeName()
    )


@pytest.fixture
def large_export(export, settings):
    """Return a 4,000-order dataset factory with AQE off, so sorted tables get one file per shuffle partition (8)."""
    settings({"spark.sql.adaptive.enabled": "false"})
    orders = [
        order(f"K{key}", user_id=f"u{key % 100}", customer_id=f"c{key}")
        for key in range(4000)
    ]
    return lambda **feeds: export(
        shop_orders=orders,
        shop_order_items=[line(row["id"], 1) for row in orders],
        **feeds,
    )


def test_summary_micro_batch_scans_only_cells_matching_its_ids(
    large_export, monkeypatch
):
    updated_body = body(
        "K7", total_amount=5, buyer={"id": "c7"}, orders=[{"amount": 3}]
    )
    dataset = large_export(order_documents=[document(1, updated_body, user_id="new")])
    pruned_dfs, prune = [], live_summary.in_cells_of
    monkeypatch.setattr(
        live_summary,
        "in_cells_of",
        lambda *args: pruned_dfs.append(prune(*args)) or pruned_dfs[-1],
    )
    root = dataset.store().root
    for feeds, _ in dataset.deliveries(ORDER_DOCUMENTS, count=1):
        ingest.ingest_documents(
            *feeds, root, RUN_TIME, keep_summary=True
        ).awaitTermination()
    assert [0 < count_scanned_rows(df, "cell") < 4000 / 3 for df in pruned_dfs] == [
        True
    ] * 3
    store = Store(dataset.spark, root)
    expected_df = order_summary(store.read(ORDERS), store.read(ORDER_ITEMS))
    assert_same_rows(store.read(serving.ORDER_SUMMARY), rows(expected_df))


def test_key_lookup_skips_most_rows_from_previous_large_batch(spark, store):
    count = 200_000
    change_metadata = ("timestamp_micros(0)", "0L", RUN_TIME)
    keys_df = spark.range(count, numPartitions=1).selectExpr("string(id) AS id")
    orders = as_changes(
        keys_df.selectExpr("id", "'base' AS platform", "2 AS total_amount"),
        ORDERS,
        *change_metadata,
    )
    lines = as_changes(
        keys_df.selectExpr("id", "id AS order_id", "3 AS quantity"),
        ORDER_ITEMS,
        *change_metadata,
    )
    with ScratchDir(spark) as scratch:
        store.commit(
            *live_summary.SummaryUpdate(store, scratch, orders, lines).writes()
        )
    assert rows(store.read(serving.ORDER_SUMMARY)) == [
        (None, "base", count, 2 * count, 3 * count, 0)
    ]
    for table in (live_summary.LINE_VERSIONS, live_summary.ORDER_FIGURES):
        pruned_df = in_cells_of(store.read(table), keys_df.filter("id = '7'"), "id")
        assert 0 < count_scanned_rows(pruned_df, "cell") < store.read(table).count() / 2
        assert ("7",) in rows(pruned_df, "id")


def test_late_document_for_deleted_order_does_not_change_summary(export):
    dataset = export(
        shop_orders=[order("A"), order("B")],
        order_writes=[write(9, "delete", "A")],
        order_documents=[
            document(1, body("A", total_amount=5, orders=[{"amount": 3}]))
        ],
    )
    editing.apply_deletes(
        dataset.read(ORDER_WRITES), ORDERS, store := dataset.store(), RUN_TIME
    )
    for feeds, _ in dataset.deliveries(ORDER_DOCUMENTS, count=1):
        ingest.ingest_documents(
            *feeds, store.root, RUN_TIME, keep_summary=True
        ).awaitTermination()
    assert rows(Store(dataset.spark, store.root).read(serving.ORDER_SUMMARY)) == [
        (None, "base", 1, 100, 0, 0)
    ]


def test_search_by_owner_skips_files_with_pending_changes(large_export, store):
    dataset = large_export(order_documents=[document(1, body("K1"), user_id="u7")])
    serving.publish_for_search(live_store := dataset.store(), store)
    loading.ingest_documents(
        dataset.read(ORDER_DOCUMENTS), live_store, RUN_TIME, "amend"
    )
    result_df = serving.search_orders(store, OrderFilter("u7", product_contains="rice"))
    assert (
        0 < count_scanned_rows(result_df, "user_id") < 4000 / 3
        and result_df.count() == 40
    )
    serving.publish_for_search(live_store, store)
    assert serving.search_orders(store, OrderFilter("u7")).count() == 41


@pytest.mark.parametrize("mode", ["merge", "amend"])
def test_read_after_rewrite_does_not_join_tombstones(export, capsys, mode):
    dataset = export(
        shop_customers=[customer("c")],
        shop_orders=[order("A"), order("B", customer_id="c")],
        shop_order_items=[line("A", 1), line("B", 1)],
        customer_writes=[write(5, "delete", "c")],
        order_writes=[
            write(
                1,
                "upsert",
                "A",
                platform="base",
                order_date=at(),
                total_amount=Decimal(1),
            ),
            write(5, "delete", "A"),
        ],
    )
    store = dataset.store()
    editing.apply_deletes(dataset.read(ORDER_WRITES), ORDERS, store, RUN_TIME, mode)
    editing.apply_deletes(
        dataset.read(CUSTOMER_WRITES), CUSTOMERS, store, RUN_TIME, mode
    )
    if mode == "amend":
        store.compact(*STORED_TABLES)
    for df in store.read_stored().values():
        df.explain()
    assert "Join" not in capsys.readouterr().out
    editing.apply_upserts(dataset.read(ORDER_WRITES), ORDERS, store, RUN_TIME)
    assert collect_by_key(store.read(ORDERS), "id", "customer_id") == {"B": None}
    assert rows(store.read(ORDER_ITEMS), "id") == [("B-1",)]
