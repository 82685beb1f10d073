"""Tests for store commits and upserts that are independent of arrival order."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from orderbarn.operators.merge import as_changes
from orderbarn.schemas import CUSTOMER_WRITES, CUSTOMERS, ORDERS
from orderbarn.sources.files import RollingCheckpoint, ScratchDir, get_checkpoint_dir
from orderbarn.sources.store import ConcurrentCommitError, Store, Write
from tests.support import at, customer, list_files, collect_by_key, order, rows, write


def test_failed_commit_leaves_all_tables_unchanged(export):
    dataset = export(shop_customers=[customer("c")], shop_orders=[order("A")])
    store = dataset.store()
    failing = dataset.read(ORDERS).selectExpr(
        "string(raise_error('made-up failure of ' || id)) AS id"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        store.commit(
            Write("replace", CUSTOMERS, dataset.read(CUSTOMERS).limit(0)),
            Write("replace", ORDERS, failing),
        )
    reopened = Store(dataset.spark, store.root)
    assert [rows(reopened.read(table), "id") for table in (CUSTOMERS, ORDERS)] == [
        [("c",)],
        [("A",)],
    ]


def test_stale_store_reads_its_snapshot_and_cannot_commit(export):
    dataset = export(shop_orders=[order("A")])
    store = dataset.store()
    stale_store = Store(dataset.spark, store.root)
    store.commit(Write("replace", ORDERS, dataset.read(ORDERS).limit(0)))
    assert rows(stale_store.read(ORDERS), "id") == [("A",)]
    with pytest.raises(ConcurrentCommitError):
        stale_store.commit(progress={"job": 1})
    assert Store(dataset.spark, store.root).read(ORDERS).isEmpty()


def test_store_opens_at_latest_commit(store):
    for batch_id in range(1, 14):
        store.commit(progress={"job": batch_id})
        assert Store(store.spark, store.root).progress("job") == batch_id


def test_exactly_one_concurrent_writer_commits(store):
    def try_commit(writer: Store) -> bool:
        barrier.wait()
        with suppress(ConcurrentCommitError):
            return writer.commit(progress={"winner": id(writer)})
        return False

    barrier = Barrier(8)
    with ThreadPoolExecutor(8) as pool:
        for _ in range(15):
            writers = [Store(store.spark, store.root) for _ in range(8)]
            winners = [
                id(writer)
                for writer, committed in zip(writers, pool.map(try_commit, writers))
                if committed
            ]
            assert winners == [Store(store.spark, store.root).progress("winner")]


def test_repeated_amend_commits_do_not_rewrite_table(export):
    dataset = export(
        shop_customers=[customer("a")],
        customer_writes=[write(1, "upsert", "b", name="new")],
    )
    store = dataset.store()
    changes = as_changes(
        dataset.read(CUSTOMER_WRITES), CUSTOMERS, "sent_at", "write_id", at()
    )
    for _ in range(34):
        store.commit(Write("amend", CUSTOMERS, changes))
    assert not store.superseded_folders()
    assert set(dataset.read(CUSTOMERS).inputFiles()) < set(
        store.read(CUSTOMERS).inputFiles()
    )


def test_upserts_are_independent_of_arrival_order_and_write_mode(export):
    rng = random.Random(1)
    fields = ("name", "email", "phone")
    writes = [
        write(write_id, "upsert", rng.choice("abcd"), sent_at=at(rng.randrange(9)))
        | {field: rng.choice([None, None, None, "", str(write_id)]) for field in fields}
        for write_id in range(60)
    ]
    expected = {"a": ["name of a", "stored", None], "z": ["name of z", None, None]}
    for row in sorted(writes, key=lambda row: (row["sent_at"], row["write_id"])):
        previous = expected.get(row["id"], [None] * 3)
        expected[row["id"]] = [
            old if row[field] is None else row[field]
            for field, old in zip(fields, previous)
        ]

    dataset = export(
        shop_customers=[customer("a", email="stored"), customer("z", updated_at=at(-5))]
    )
    store = dataset.store()
    source_files = list_files(dataset.folder)
    rng.shuffle(writes)
    for start, mode in zip(
        (0, 10, 20, 30, 5, 40), ("merge", "amend", "amend", "amend", "merge", "amend")
    ):
        batch_df = export(customer_writes=writes[start : start + 20]).read(
            CUSTOMER_WRITES
        )
        store.commit(
            Write(
                mode,
                CUSTOMERS,
                as_changes(batch_df, CUSTOMERS, "sent_at", "write_id", at(days=start)),
            )
        )

    def assert_expected_customers() -> None:
        customers_df = store.read(CUSTOMERS)
        assert (
            collect_by_key(customers_df, "id", f"array({', '.join(fields)})")
            == expected
        )
        times = collect_by_key(customers_df, "id", "created_at", "updated_at")
        assert (times["a"], times["b"], times["z"]) == (
            (None, at(days=40)),
            (at(), at(days=40)),
            (None, at(-5)),
        )

    assert_expected_customers()
    store.compact(CUSTOMERS, ORDERS)
    assert_expected_customers()
    current_dirs = {
        Path(file).parent.name for file in store.read(CUSTOMERS).inputFiles()
    }
    superseded_dirs = {Path(folder).name for folder in store.superseded_folders()}
    assert (
        len(current_dirs),
        len(superseded_dirs),
        current_dirs & superseded_dirs,
    ) == (1, 6, set())
    assert list_files(dataset.folder) == source_files


def test_scratch_dir_is_under_checkpoint_dir_and_removed_on_exit(spark):
    with ScratchDir(spark) as scratch:
        assert rows(scratch.stage(spark.range(1))) == [(0,)]
        assert get_checkpoint_dir(spark).removeprefix("file:") in scratch.path
        assert list_files(scratch.path)
    assert not list_files(scratch.path)


def test_rolling_checkpoint_retains_only_latest_dataframe(spark):
    checkpoint = RollingCheckpoint()
    first_df = checkpoint.stage(spark.range(1))
    second_df = checkpoint.stage(first_df.selectExpr("id + 1"))
    assert rows(second_df) == [(1,)]
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in first_df.inputFiles()
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
